"""Approximate statistics that keep shuffles small regardless of archive size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtone.functions.dates import utc_month
from threadtone.functions.draws import DEFAULT_SEED, in_sample
from threadtone.functions.forum import is_known_author, is_state, has_no_markers
from threadtone.functions.polarity import POLARITIES, explode_polarities
from threadtone.model import SentimentModel
from threadtone.operators.scoring import score
from threadtone.operators.stories import normalize_comments, with_story_row_counts
from threadtone.operators.tallies import tally
from threadtone.operators.text import (
    explode_entries,
    gram_lists,
    with_clean_text,
    with_views,
)
from threadtone.operators.trends import SUBTOTAL_KEY

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# A frequent-items sketch of this size overestimates a count by at most 0.000027 of its input
# size. An n-gram missing from its output accounts for at most _UNLISTED_SHARE of the input.
_TRACKED_GRAMS = 90_000
_LISTED_GRAMS = 30_000
_UNLISTED_SHARE = 0.000065
_SKETCHES_PER_GROUP = 64
_LANES = 64

# Together these bound a quantile's rank error at 0.0012.
_QUANTILE_POINTS = 500
_QUANTILE_ACCURACY = 5_000


def distinct_ngrams(comments: DataFrame) -> DataFrame:
    """Count occurrences and approximate distinct n-grams by size, per month and overall."""
    ngrams = with_views(with_clean_text(comments)).select(
        utc_month().alias("month"), gram_lists()
    )
    monthly_sketches = (
        explode_entries(ngrams, "grams", "gram")
        .groupBy("month", "gram_size")
        .agg(
            F.count("*").alias("occurrences"),
            _distinct_sketch("gram").alias("distinct_grams"),
        )
    )
    return (
        _with_subtotal_rows(monthly_sketches, "month")
        .groupBy("month", "gram_size")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            _estimate_distinct_count("distinct_grams"),
        )
    )


def distinct_authors(tallies: DataFrame) -> DataFrame:
    """Estimate total and per-flag distinct authors by state, per month and overall.

    ``tallies`` is keyed by ``state``, ``month`` and ``author``, and may contain duplicate keys.
    """
    conditions = {f"{p}_authors": F.col(f"n_{p}") > 0 for p in POLARITIES}
    monthly_sketches = (
        tallies.filter(is_state() & is_known_author() & F.col("month").isNotNull())
        .groupBy("state", "month")
        .agg(
            F.sum("n").alias("n"),
            _distinct_sketch("author").alias("authors"),
            *(
                _distinct_sketch("author", cond).alias(name)
                for name, cond in conditions.items()
            ),
        )
    )
    return (
        _with_subtotal_rows(monthly_sketches, "month")
        .groupBy("state", "month")
        .agg(
            F.sum("n").alias("n"),
            *map(_estimate_distinct_count, ["authors", *conditions]),
        )
    )


def frequent_ngrams(
    flagged: DataFrame, submissions: DataFrame, min_share: float = 0.0005
) -> DataFrame:
    """Find n-grams that account for at least ``min_share`` of occurrences in flagged comments.

    Counts are per polarity and n-gram size, with an error of at most 0.0001 of the group's
    ``total``. N-grams below the threshold but within that tolerance may also be returned. Each
    group is sharded across several sketches, whose counts and error bounds are additive.

    Raises ``ValueError`` if ``min_share`` is too small for the sketches to resolve.
    """
    if min_share <= _UNLISTED_SHARE:
        raise ValueError(f"min_share must exceed {_UNLISTED_SHARE}, got {min_share}")
    non_neutral = flagged.filter("pos = 1 OR neg = 1").select(
        "link_id", *POLARITIES, "clean_text"
    )
    ngrams = with_views(with_story_row_counts(non_neutral, submissions)).select(
        *POLARITIES,
        "copies",
        (F.spark_partition_id() % _SKETCHES_PER_GROUP).alias("shard"),
        gram_lists(),
    )
    sketches = (
        explode_entries(ngrams, "grams", "gram")
        .groupBy(*POLARITIES, "gram_size", "copies", "shard")
        .agg(
            F.count("*").alias("entries"),
            F.expr(f"approx_top_k(gram, {_LISTED_GRAMS}, {_TRACKED_GRAMS})").alias(
                "commonest"
            ),
        )
        .select("*", explode_polarities(flag="{}"))
        .filter("flag = 1")
    )
    group_keys = ["polarity", "gram_size"]

    def to_count_row(item: Column) -> Column:
        bucket = F.pmod(F.hash(item["item"]), F.lit(_LANES)).alias("lane")
        return F.struct(
            bucket, item["item"].alias("gram"), item["count"].alias("count")
        )

    def to_total_row(bucket: Column) -> Column:
        null_gram = F.lit(None).cast("string").alias("gram")
        return F.struct(
            bucket.alias("lane"), null_gram, F.col("entries").alias("count")
        )

    # Hash n-grams into buckets (the lane column). Replicate each sketch's input size to every
    # bucket under a null gram, so that each bucket has the group total.
    buckets = F.sequence(F.lit(0), F.lit(_LANES - 1))
    counts = F.concat(
        F.transform("commonest", to_count_row), F.transform(buckets, to_total_row)
    )
    total = F.max(F.when(F.col("gram").isNull(), F.col("est_count")))
    return (
        sketches.select(*group_keys, "copies", F.inline(counts))
        .groupBy(*group_keys, "lane", "gram")
        .agg(F.sum(F.col("count") * F.col("copies")).alias("est_count"))
        .withColumn("total", total.over(Window.partitionBy(*group_keys, "lane")))
        .filter(F.col("gram").isNotNull())
        .filter(F.col("est_count") >= (min_share - _UNLISTED_SHARE) * F.col("total"))
        .select(*group_keys, "gram", "est_count", "total")
    )


def probability_quantiles(
    flagged: DataFrame,
    submissions: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of both probabilities over each month's scored rows.

    Quantile sketches do not support weights, so comments are sketched separately by the number of
    scored rows they represent. Evenly spaced quantiles of each sketch are then merged by weight.
    """
    ranks_sql = ", ".join(
        f"{(i + 0.5) / _QUANTILE_POINTS}D" for i in range(_QUANTILE_POINTS)
    )
    grid = F.expr(f"array({ranks_sql})")
    points = (
        with_story_row_counts(flagged, submissions)
        .groupBy("month", "copies")
        .agg(
            F.sum("copies").alias("weight"),
            *(
                F.percentile_approx(f"p_{p}", grid, _QUANTILE_ACCURACY).alias(p)
                for p in POLARITIES
            ),
        )
        .select("month", "weight", explode_polarities(points="{}"))
        .select("month", "polarity", "weight", F.explode("points").alias("p"))
    )
    month_window = Window.partitionBy("month", "polarity")
    return (
        points.withColumn("reached", F.sum("weight").over(month_window.orderBy("p")))
        .withColumn("whole", F.sum("weight").over(month_window))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter("reached / whole >= pct / 100")
        .groupBy(
            "month",
            "polarity",
            "pct",
            F.expr(f"whole DIV {_QUANTILE_POINTS}").alias("n"),
        )
        .agg(F.min("p").alias("p"))
    )


def sampled_monthly_rates(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return exact monthly scored-row counts, with rates estimated from a sample of comment ids."""
    is_sampled = F.col("drawn")
    population = (
        normalize_comments(comments.filter(has_no_markers()))
        .withColumn("drawn", in_sample("comment_id", fraction, seed))
        .withColumn("body", F.when(is_sampled, F.col("body")))
    )

    def sum_sampled(count_col: str) -> Column:
        return F.sum(F.when(is_sampled, F.col(count_col)).otherwise(0))

    return (
        tally(score(population, model), submissions, "month", "drawn")
        .groupBy("month")
        .agg(
            F.sum("n").alias("n"),
            sum_sampled("n").alias("n_sampled"),
            *(
                F.try_divide(sum_sampled(f"n_{p}"), sum_sampled("n")).alias(p)
                for p in POLARITIES
            ),
        )
    )


def _distinct_sketch(column: str, condition: Column | None = None) -> Column:
    """Build a HyperLogLog sketch of a column, hashed first because sketches skip empty strings."""
    hashed = F.xxhash64(column)
    return F.hll_sketch_agg(
        hashed if condition is None else F.when(condition, hashed), _HLL_BITS
    )


def _estimate_distinct_count(sketch: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(sketch)


def _with_subtotal_rows(sketches: DataFrame, key: str) -> DataFrame:
    """Duplicate each row under the subtotal key, so subtotals merge sketches, not raw values."""
    return sketches.withColumn(key, F.explode(F.array(F.col(key), F.lit(SUBTOTAL_KEY))))
