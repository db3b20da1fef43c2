"""Quality rules, applied as a short-circuit cascade of built-in expressions.

Each rule's cost and rejection count are measured on a sample, and the rules are evaluated in order
of rejections per second. The sample affects only that order, never the outcome: a document is kept
if no rule rejects it.

Words are runs of characters other than ASCII whitespace. Null text is treated as empty.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from timeit import repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.llm.frames import (
    bounded_sample,
    let,
    materialize,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20
SAMPLE_SIZE = 500

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"

# Timing differences below this many seconds are noise.
_MIN_COST = 0.005
_TIMING_RUNS = 3

# Rules that reach this fraction of the best rule's rejections per second are tied with it.
_NEAR_TIE_RATIO = 0.75

# Maps each rule name to its rejection predicate.
Rules = Mapping[str, Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its runtime on the sample, and its rejection rate on the rows that reached it."""

    rule: str
    seconds: float
    rejected_share: float


def apply_quality_rules(
    docs: DataFrame, rules: Rules | None = None, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the first rule in the cascade to reject the row.

    If several rules would reject a row, the one reported depends on the measured order, with ties
    broken by name. A null predicate does not reject. Rows are evaluated independently on their full
    text, regardless of length, so null and duplicate ids pass through and empty input produces
    empty output. The standard rules reject null and empty texts as too short. Other columns are
    preserved; existing ``kept`` and ``rejected_by`` columns are replaced.
    """
    rules = standard_rules() if rules is None else rules
    rejected_by = F.when(F.lit(False), F.lit(""))
    for step in plan_cascade(docs, rules, sample_size):
        rejected_by = rejected_by.when(rules[step.rule], step.rule)
    # The generator prevents Spark from re-evaluating the cascade in a downstream filter.
    evaluated = docs.select(
        "*",
        F.explode(F.array(rejected_by)).alias(
            rule_col := unique_column_name(docs, "rule")
        ),
    )
    fields = F.struct(
        F.col(rule_col).isNull().alias("kept"), F.col(rule_col).alias("rejected_by")
    )
    return with_struct_fields(evaluated, fields).drop(rule_col)


def plan_cascade(
    docs: DataFrame, rules: Rules, sample_size: int = SAMPLE_SIZE
) -> list[CascadeStep]:
    """Profile the rules on at most ``sample_size`` documents and return their evaluation order."""
    if not rules:
        return []
    sample = materialize(bounded_sample(docs, sample_size, "doc_id"))
    reject_flags = F.array(
        *(F.coalesce(predicate, F.lit(False)) for predicate in rules.values())
    )
    outcomes = [
        dict(zip(rules, row[0])) for row in sample.select(reject_flags).collect()
    ]

    def time_rule(predicate: Column) -> float:
        return min(
            repeat(sample.select(predicate).collect, repeat=_TIMING_RUNS, number=1)
        )

    scan_cost = time_rule(F.col("text").isNull())
    costs = {
        name: max(time_rule(predicate) - scan_cost, _MIN_COST)
        for name, predicate in rules.items()
    }
    return order_rules(costs, outcomes)


def order_rules(
    costs: Mapping[str, float], outcomes: Sequence[Mapping[str, bool]]
) -> list[CascadeStep]:
    """Order rules greedily by rejections per unit cost on the rows not yet rejected.

    A rule made redundant by a cheaper one therefore moves to the end. Ties and near ties are broken
    by name, so timing noise rarely changes the order.
    """
    steps, remaining = [], sorted(costs)
    while remaining:
        rejections = {
            rule: sum(outcome[rule] for outcome in outcomes) for rule in remaining
        }
        scores = {rule: rejections[rule] / costs[rule] for rule in remaining}
        best = next(
            rule
            for rule in remaining
            if scores[rule] >= _NEAR_TIE_RATIO * max(scores.values())
        )
        steps.append(
            CascadeStep(best, costs[best], rejections[best] / max(len(outcomes), 1))
        )
        remaining.remove(best)
        outcomes = [outcome for outcome in outcomes if not outcome[best]]
    return steps


def standard_rules() -> dict[str, Column]:
    """Return rules that reject very short or repetitive texts, plus the ``style_rules``."""
    text = text_or_empty()
    has_min_words = text.rlike(rf"\A\s*+(?:\S++\s*+){{{MIN_WORDS}}}")
    repetitive = let(
        _words(text), lambda w: _is_repetitive(_count_repeated_words(w), F.size(w))
    )
    return {"too_short": ~has_min_words, "repetitive": repetitive} | style_rules()


def style_rules() -> dict[str, Column]:
    """Return rules that reject markup, menus, all-caps text, numeric tables and duplicate lines."""
    text = text_or_empty()
    length = F.length(text)
    return {
        "symbols": _occurrences(text, _SYMBOL) > 0.04 * length,
        "shouting": _occurrences(text, r"[\p{Lu}!]") > 0.4 * length,
        "few_letters": _occurrences(text, r"[^\x20\p{L}\p{M}]") > 0.5 * length,
        "copied_lines": let(
            _non_blank_lines(text),
            lambda lines: _count_duplicates(lines) > 0.7 * F.size(lines),
        ),
    }


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics behind the two basic rules, replacing any columns with the same names.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by repeated 5-grams.
    ``base_failed`` flags texts that are too short or repetitive. All counts are zero for null text.
    """
    text = text_or_empty()

    def build_metrics(words: Column, n_repeated: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _occurrences(text, _SYMBOL),
            "n_dup_lines": let(_non_blank_lines(text), _count_duplicates),
            "n_repeat_words": n_repeated,
        }
        failed = (F.size(words) < MIN_WORDS) | _is_repetitive(n_repeated, F.size(words))
        columns = (count.cast("long").alias(name) for name, count in counts.items())
        return F.struct(*columns, failed.alias("base_failed"))

    return with_struct_fields(
        docs,
        let(
            _words(text),
            lambda w: let(_count_repeated_words(w), lambda n: build_metrics(w, n)),
        ),
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))


def _occurrences(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _is_repetitive(n_repeated: Column, n_words: Column) -> Column:
    return 100 * n_repeated.cast("long") > MAX_REPEATED_PERCENT * n_words.cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, skipping the sort for texts that have none."""
    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda start: F.concat_ws(
            " ", *(F.get(words, start + n) for n in range(WINDOW_WORDS))
        ),
    )

    def count_covered(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda x, i: F.struct(x.alias("words"), i.alias("start"))
        )
        duplicates = let(
            F.sort_array(indexed),
            lambda ordered: F.filter(ordered, _has_adjacent_duplicate(ordered)),
        )
        total = let(F.sort_array(duplicates["start"]), _count_covered_words)
        return F.when(_count_duplicates(ngrams) > 0, total).otherwise(0)

    return F.when(F.size(words) > WINDOW_WORDS, let(ngrams, count_covered)).otherwise(0)


def _has_adjacent_duplicate(
    sorted_ngrams: Column,
) -> Callable[[Column, Column], Column]:
    return lambda ngram, i: ngram["words"].isin(
        F.get(sorted_ngrams, i - 1)["words"], F.get(sorted_ngrams, i + 1)["words"]
    )


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(F.lit(WINDOW_WORDS), start - F.get(starts, i - 1)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
