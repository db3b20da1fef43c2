"""Text preprocessing: cleaning, token and n-gram views, and bag-of-terms extraction.

Each step is stored in its own column, so it is evaluated only once per row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions import text
from threadtone.functions.term_index import TermIndex
from threadtone.functions.text import DEFAULT_TEXT, GRAM_VIEWS, VIEWS, TextOptions


def with_clean_text(
    df: DataFrame, text_col: str = "body", options: TextOptions = DEFAULT_TEXT
) -> DataFrame:
    """Add ``clean_text``: the tokens of ``text_col``, separated by one or more spaces."""
    unescaped = text.unescape_line_breaks(F.col(text_col))
    if not options.raw_whitespace:
        unescaped = text.flatten_whitespace(unescaped)
    tokenized = text.detach_punctuation(text.normalize_mentions(F.col("clean_text")))
    without_links = df.withColumn("clean_text", text.strip_links(unescaped))
    return without_links.withColumn("clean_text", text.normalize_characters(tokenized))


def with_views(cleaned: DataFrame) -> DataFrame:
    """Add the four views of ``clean_text`` as arrays in token order; null if the text is null.

    ``parsed`` contains all tokens. ``unigrams``, ``bigrams`` and ``trigrams`` contain
    underscore-joined n-grams, excluding any that include sentence punctuation.
    """
    unigrams = F.col("unigrams")
    bigrams = F.col("bigrams")
    return (
        cleaned.withColumn("parsed", text.split_tokens(F.col("clean_text")))
        .withColumn("unigrams", text.mask_punctuation_tokens(F.col("parsed")))
        .withColumn("bigrams", text.extend_ngrams(unigrams, unigrams, 2))
        .withColumn("trigrams", text.extend_ngrams(bigrams, unigrams, 3))
        .withColumns({view: F.array_compact(view) for view in GRAM_VIEWS})
    )


def with_terms(cleaned: DataFrame, options: TextOptions = DEFAULT_TEXT) -> DataFrame:
    """Concatenate the selected views into ``terms``, keeping duplicates; empty for null text.

    With all four views, each word occurrence appears twice and sentence punctuation is included.
    """
    terms = F.concat(*options.views)
    if options.raw_whitespace:
        terms = text.split_tokens(text.flatten_whitespace(F.array_join(terms, " ")))
    return (
        with_views(cleaned)
        .withColumn("terms", F.coalesce(terms, F.array()))
        .drop(*VIEWS)
    )


def sanitize(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Add the four views of ``text_col`` as space-joined strings."""
    views = with_views(with_clean_text(df, text_col))
    return views.withColumns({view: F.array_join(view, " ") for view in VIEWS}).drop(
        "clean_text"
    )


def gram_lists() -> Column:
    """Return a generator expression emitting one (``gram_size``, ``grams``) row per n-gram view."""
    rows = [
        F.struct(F.lit(size).alias("gram_size"), F.col(view).alias("grams"))
        for size, view in enumerate(GRAM_VIEWS, start=1)
    ]
    return F.inline(F.array(*rows))


def explode_entries(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Replace ``array_col`` with one row per non-null element, stored in ``output_col``."""
    # With a plain explode, Spark pushes an empty-array filter to the scan and cleans text twice.
    exploded = df.withColumn(output_col, F.explode_outer(array_col)).drop(array_col)
    return exploded.filter(F.col(output_col).isNotNull())


def explode_with_first_flag(
    df: DataFrame, array_col: str, output_col: str
) -> DataFrame:
    """Explode like ``explode_entries``, setting ``is_first`` once per distinct value in each row.

    A single aggregation can then compute both term frequency and document frequency.
    """
    sorted_arrays = df.withColumn(output_col, F.sort_array(array_col)).drop(array_col)
    shifted = F.array_prepend(output_col, F.lit(None).cast("string")).alias("previous")
    other_cols = [column for column in sorted_arrays.columns if column != output_col]
    return (
        sorted_arrays.select(*other_cols, F.inline(F.arrays_zip(output_col, shifted)))
        .filter(F.col(output_col).isNotNull())
        .withColumn("is_first", ~F.col(output_col).eqNullSafe(F.col("previous")))
        .drop("previous")
    )


def explode_term_counts(cleaned: DataFrame, index: TermIndex) -> DataFrame:
    """Replace ``clean_text`` with one row per indexed ``term`` it contains, with its count ``n``.

    The index's weight columns are included. The index is small enough to broadcast by design.
    """
    vectors = cleaned.withColumn("vector", F.unwrap_udt(index.counts("clean_text")))
    vector_entries = F.inline(F.arrays_zip("vector.indices", "vector.values")).alias(
        "position", "n"
    )
    return (
        vectors.select("*", vector_entries)
        .join(F.broadcast(index.as_table()), "position")
        .withColumn("n", F.col("n").cast("bigint"))
        .drop("clean_text", "vector", "position")
    )
