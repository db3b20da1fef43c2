"""Column expressions for cleaning forum text and extracting n-grams.

Several of them reference their argument more than once. Pass a named column, as
``operators.text`` does, to avoid re-evaluating upstream expressions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation that ends a phrase: each mark becomes a token, and no n-gram spans one.
SENTENCE_MARKS = "!?;:.,"
# Characters removed from every token.
SYMBOLS = '#$%&*+<=>@^`~"\\(){}'

MARK_PATTERN = f"[{SENTENCE_MARKS}]"

GRAM_VIEWS = ("unigrams", "bigrams", "trigrams")
VIEWS = ("parsed", *GRAM_VIEWS)


@dataclass(frozen=True)
class TextOptions:
    """Bag-of-words options. A model must use the same options for training and scoring.

    Attributes:
        views: The text views whose terms are included in the bag of words.
        raw_whitespace: Tokenize on the space character only, so that actual line breaks and
            tabs stay inside tokens until the final terms are split on whitespace.
    """

    views: tuple[str, ...] = VIEWS
    raw_whitespace: bool = False

    def __post_init__(self) -> None:
        if not self.views or not set(self.views) <= set(VIEWS):
            raise ValueError(f"views must be chosen from {VIEWS}, got {self.views}")


DEFAULT_TEXT = TextOptions()


def unescape_line_breaks(text: Column) -> Column:
    """Replace each literal backslash-n with a space.

    If it has a whitespace character or plus sign on both sides, those are removed as well.
    """
    result = F.regexp_replace(text, r"(?U)[\s+]\\n[\s+]", " ")
    return F.when(
        text.contains("\\n"), F.replace(result, F.lit("\\n"), F.lit(" "))
    ).otherwise(text)


def flatten_whitespace(text: Column) -> Column:
    """Replace every Unicode whitespace character with a plain space."""
    # Ruling out printable ASCII first is much cheaper than a Unicode test of every character.
    return F.regexp_replace(text, r"(?U)[^ -~](?<=\s)", " ")


def strip_links(text: Column) -> Column:
    """Remove URLs and square brackets, keeping a Markdown link's text and trailing period."""
    text = F.regexp_replace(text, r"(?U)\(https?://\S+\)\.", ".")
    text = F.regexp_replace(text, r"(?U)https?://\S+", "")
    return F.replace(F.replace(text, F.lit("[")), F.lit("]"))


def normalize_mentions(text: Column) -> Column:
    """Remove the first slash in a text that mentions a board or user (``/r/name``, ``/u/name``).

    That slash may not be part of the mention; fitted vocabularies depend on this exact behavior.
    """
    without_slash = F.regexp_replace(text, r"(?sU)^([^/]*+)(?=.*?/[r|u]\S)/", "$1")
    return F.when(text.contains("/"), without_slash).otherwise(text)


def detach_punctuation(text: Column) -> Column:
    """Move each word's first run of punctuation after the word, one mark per token.

    The run's characters are removed throughout the word, while other marks stay in place:
    ``U.S.A.`` becomes ``USA .`` and ``1,000.50`` becomes ``1000.50 ,``.

    Most runs already end their word and only need spaces. The few suffixes that continue after a
    run are delimited with ``[`` and rewritten individually, so ``strip_links`` must be applied to
    ``text`` first.
    """
    suffix_pattern = f"{MARK_PATTERN}(?<!{MARK_PATTERN}{{2}}){MARK_PATTERN}*+[^ ]++"
    segments = F.split(F.regexp_replace(text, suffix_pattern, "[$0["), r"\[")

    def pad_marks(segment: Column) -> Column:
        return F.regexp_replace(segment, MARK_PATTERN, " $0")

    def rewrite_segment(segment: Column, index: Column) -> Column:
        run = F.regexp_extract(segment, f"{MARK_PATTERN}+", 0)
        rest = F.call_function("translate", segment, run, F.lit(""))
        return F.when(index % 2 == 0, pad_marks(segment)).otherwise(
            F.concat(rest, pad_marks(run))
        )

    return F.array_join(F.transform(segments, rewrite_segment), "")


def normalize_characters(text: Column) -> Column:
    """Lowercase the text and remove the characters in ``SYMBOLS``."""
    return F.regexp_replace(F.lower(text), f"[{re.escape(SYMBOLS)}]", "")


def split_tokens(text: Column) -> Column:
    """Split ``text`` on spaces and drop empty tokens."""
    return F.array_remove(F.split(text, " "), "")


def mask_punctuation_tokens(tokens: Column) -> Column:
    """Replace tokens that contain sentence punctuation with null, preserving positions."""
    return F.transform(tokens, lambda token: F.when(~token.rlike(MARK_PATTERN), token))


def extend_ngrams(ngrams: Column, words: Column, n: int) -> Column:
    """Append the next word to each (n-1)-gram to form an n-gram; null if there is no next word."""
    next_words = F.slice(words, n, F.size(words))
    return F.zip_with(
        ngrams, next_words, lambda ngram, word: F.concat(ngram, F.lit("_"), word)
    )
