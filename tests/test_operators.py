"""Edge case tests for the operators, with hand-computed expected results."""

import datetime
import random
from itertools import accumulate

from pyspark.sql import functions as F

from tests.checks import assert_rows, session_settings
from tests.forum import (
    DAY,
    BASE_TIMESTAMP,
    comment,
    make_comments_df,
    make_labels_df,
    make_stories_df,
    story,
    make_toy_model,
)
from threadtone.operators.authors import rates_by_inferred_state
from threadtone.operators.charts import daily_series
from threadtone.operators.labels import with_targets
from threadtone.operators.ranking import with_running_totals
from threadtone.operators.replies import find_roots
from threadtone.operators.scoring import flag_comments
from threadtone.operators.versions import latest_comments


def test_maps_stances_to_targets(spark):
    positive = ["1", "+1", " 01 "]
    negative = ["-1", "-001"]
    neither = ["0", "-99", "11", "1.0", "1\n", "\t1", "+-1", "١", "x", "", None]
    stances = positive + negative + neither
    labels = make_labels_df(spark, *(("c", stance) for stance in stances))
    expected = [("c", s, int(s in positive), int(s in negative)) for s in stances]
    assert_rows(with_targets(labels), expected)


def test_deduplication_keeps_entire_latest_record(spark):
    versions = make_comments_df(
        spark,
        comment("newer", "old", retrieved_on=1, score=9),
        comment("newer", None, retrieved_on=2, score=None),
        comment("undated", "no time", retrieved_on=None),
        comment("undated", "early", retrieved_on=-5),
        comment("tied", "ｚ"),
        comment("tied", "🙂"),
    )
    assert_rows(
        latest_comments(versions).select("id", "body", "score"),
        [("newer", None, None), ("undated", "early", 1), ("tied", "🙂", 1)],
    )


def test_running_totals_span_range_partitions(spark):
    amounts = [random.Random(key).randrange(9) for key in range(500)]
    rows = [("big", key, amount) for key, amount in enumerate(amounts)] + [
        ("small", 0, 4)
    ]
    df = spark.createDataFrame(rows[::-1], "grp string, key int, amount int")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals = with_running_totals(
            df, ["grp"], [F.asc("key")], {"x": F.col("amount")}
        )
    expected = [
        (*row, cumsum, sum(amounts)) for row, cumsum in zip(rows, accumulate(amounts))
    ]
    assert_rows(totals, [*expected, ("small", 0, 4, 4, 4)])


def test_find_roots_resolves_long_chains_and_drops_cycles_and_orphans(spark):
    chain = [("c0", "t3_s"), *((f"c{i}", f"t1_c{i - 1}") for i in range(1, 300))]
    cycle = [(f"k{i}", f"t1_k{(i + 1) % 7}") for i in range(7)] + [
        ("off_cycle", "t1_k0")
    ]
    orphans = [(f"o{i}", f"t1_o{i - 1}") for i in range(20)]
    invalid = [
        ("self", "t1_self"),
        ("none", None),
        ("under_none", "t1_none"),
        ("bare", "c0"),
    ]
    graph = spark.createDataFrame(
        chain + cycle + orphans + invalid, "id string, parent_id string"
    )
    assert_rows(find_roots(graph), [(f"c{i}", "c0", i) for i in range(300)])


def test_state_is_inferred_from_flair_as_of_comment_time(spark):
    def make_comment_at(offset, flair=None, body="good", **fields):
        return comment(
            "c",
            body,
            created_utc=BASE_TIMESTAMP + offset,
            author_flair_text=flair,
            **fields,
        )

    comments = make_comments_df(
        spark,
        make_comment_at(-1),
        make_comment_at(0, "Utah", "&gt; evidence that is not scored"),
        make_comment_at(0, "Ohio", "&gt; the lower name wins the second"),
        make_comment_at(0),
        make_comment_at(40 * DAY),
        make_comment_at(40 * DAY + 5, "Texas", "bad"),
        make_comment_at(90 * DAY, "texas"),
        make_comment_at(1, "Iowa", None, author="[deleted]"),
        make_comment_at(2, author="[deleted]"),
        comment("c", created_utc=None),
    )
    flagged = flag_comments(comments, make_toy_model(spark))
    assert_rows(
        rates_by_inferred_state(flagged, make_stories_df(spark, story("s1")), comments),
        [("Ohio", 2, 2, 1.0, 0.0), ("Texas", 2, 1, 0.5, 0.5)],
    )


def test_daily_series_is_null_for_missing_and_excluded_days(spark):
    days = [datetime.date(2018, 12, 30) + datetime.timedelta(i) for i in range(4)]
    daily = spark.createDataFrame(
        [(days[i], 0.5, 0.25) for i in (3, 1, 0)], ["day", "pos", "neg"]
    )
    assert_rows(
        daily_series(daily).select("day", "pos"), zip(days, [0.5, None, None, 0.5])
    )
    assert_rows(
        daily_series(daily, []).select("day", "pos"), zip(days, [0.5, 0.5, None, 0.5])
    )
