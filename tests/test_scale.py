"""Physical plan properties that matter only on large inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.checks import assert_rows, session_settings, list_intermediate_tables
from tests.forum import BASE_TIMESTAMP, comment, story, write_archive
from threadtone.learning.topics import TopicSettings, _select_topical_words
from threadtone.operators import joins, ngrams
from threadtone.operators.activity import (
    tally_first_day_comments,
    first_day_reactions,
    posting_times,
)
from threadtone.operators.joins import skew_safe_join
from threadtone.operators.sketches import frequent_ngrams
from threadtone.operators.tallies import count_flags
from threadtone.plans import breakdowns, estimates, evaluation, reports, scoring, text
from threadtone.runtime import (
    map_concurrently,
    materialize_table,
    releasing_tables,
    get_shared_folder,
    repartition_small_scan,
    work_folder,
)
from threadtone.sources import schemas
from threadtone.sources.archive import Archive
from threadtone.sources.json_lines import parse_json_lines
from threadtone.sources.screening import accepted

# Simulate a large input with a few megabytes: disable auto-broadcast and lower the skew threshold.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_key_is_split_between_aggregations_on_join_key(spark, plan_of, how):
    key_expr = "if(id % 3 = 0, 'hot', string(id % 5000)) AS key"
    skewed_df = spark.range(0, 120_000, numPartitions=12).selectExpr(
        key_expr, "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(5_000).selectExpr(key_expr).groupBy("key").count()
    with session_settings(spark, LARGE_SCALE_CONF):
        joined_df = skew_safe_join(skewed_df, lookup_df, "key", how)
        result_df = joined_df.groupBy("key").agg(*map(F.max, joined_df.columns))
        result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_many_to_many_joins_multiply_counts_without_row_explosion(spark, tmp_path):
    num_duplicates = 60_000
    folder = write_archive(
        tmp_path,
        forum_comments=[
            comment("c", "good", created_utc=BASE_TIMESTAMP + i)
            for i in range(num_duplicates)
        ],
        submissions=[
            story("s1", created_utc=BASE_TIMESTAMP + i) for i in range(num_duplicates)
        ],
        stance_labels=[{"input_id": "c", "stance": "1"}] * num_duplicates,
    )
    for query in (
        breakdowns.sentiment_by_word,
        breakdowns.sentiment_by_score_decile,
        estimates.approx_probability_quantiles,
        evaluation.classifier_auc,
        reports.reports_from_saved_model,
    ):
        assert {row.n for row in query(spark, folder).collect()} == {num_duplicates**2}

    archive = Archive(spark, folder)
    per_second_df = count_flags(scoring.flagged(archive), "link_id", "created_utc")
    matched_df = tally_first_day_comments(
        per_second_df, posting_times(archive.submissions)
    )
    assert (
        first_day_reactions(matched_df).first().n
        == num_duplicates * (num_duplicates + 1) // 2
    )


@pytest.mark.parametrize(
    "query",
    [
        text.sanitize_comments,
        text.corpus_ngram_counts,
        text.trending_ngrams_by_month,
        scoring.explain_flags,
        breakdowns.sentiment_by_word,
        breakdowns.strongest_comments_by_story,
        breakdowns.sentiment_by_inferred_state,
        estimates.approx_distinct_ngrams,
        estimates.approx_frequent_ngrams,
    ],
)
def test_text_is_cleaned_and_scored_at_most_once(spark, odd_folder, plan_of, query):
    plan = plan_of(query(spark, odd_folder))
    assert plan.count("lower(") == 1
    assert plan.count("sum_weights(") <= 1
    assert not re.search("BatchEvalPython|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("count", [ngrams.trending_ngrams, ngrams.ngram_counts])
def test_ngram_parallelism_scales_with_text_size_before_and_after_shuffle(
    spark, plan_of, monkeypatch, count
):
    comments_df = spark.range(400, numPartitions=1).selectExpr(
        "string(id) AS id",
        "rpad(concat('so it is w', id % 7), 100) AS body",
        f"{BASE_TIMESTAMP} + id * 20000 AS created_utc",
    )
    expected = count(comments_df).collect()
    monkeypatch.setattr(ngrams, "_TEXT_BYTES_PER_TASK", 2_000)
    result_df = count(comments_df)
    plan = plan_of(result_df)
    assert re.search(r"Exchange shufflepartitionidpassthrough\(.*lot#.*, 20\)", plan)
    assert re.findall(r"Exchange hashpartitioning\(.*gram#.*, (\d+)\)", plan) == ["20"]
    assert expected
    assert_rows(result_df, expected)


@pytest.mark.parametrize("megabytes", [40, 400])
def test_text_bytes_per_task_are_stable_across_input_sizes(spark, megabytes):
    comments_df = spark.range(megabytes * 1_000).selectExpr(
        "id", "repeat('a ', 500) AS body"
    )
    _, num_tasks = ngrams._partition_into_batches(comments_df)
    assert 3 < megabytes / num_tasks < 4.2


def test_json_is_parsed_once(spark, odd_folder, plan_of):
    valid_df = accepted(
        parse_json_lines(Archive(spark, odd_folder).comment_lines, schemas.COMMENTS)
    )
    assert plan_of(valid_df).count("from_json(") == 1


def test_state_report_prunes_columns_and_pushes_down_filters(
    spark, odd_folder, plan_of
):
    plan = plan_of(reports.sentiment_by_state(spark, odd_folder))
    assert (
        "ReadSchema: struct<link_id:string,author_flair_text:string,body:string>"
        in plan
    )
    assert "ReadSchema: struct<id:string>" in plan
    assert re.search(r"PushedFilters: \[.*In\(author_flair_text", plan)


@pytest.mark.parametrize(("keys", "limit"), [(5, 1 << 20), (300, 1 << 20), (300, 0)])
def test_lookup_pushes_down_keys_and_shuffles_only_above_broadcast_limit(
    spark, sample_folder, plan_of, monkeypatch, keys, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", limit)
    comments_df = Archive(spark, sample_folder).comment_scan
    keys_df = spark.createDataFrame(comments_df.select("id").distinct().take(keys))
    with session_settings(spark, LARGE_SCALE_CONF):
        matched_df = joins.rows_with_keys(comments_df, keys_df, "id")
        plan = plan_of(matched_df)
    assert re.search(r"PushedFilters: \[.*(In|GreaterThanOrEqual)\(id", plan)
    assert ("SortMergeJoin" in plan) == (limit == 0)
    assert matched_df.count() == comments_df.join(keys_df, "id").count()


def test_lookup_filters_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", 0)
    df = spark.range(-50_000, 50_000).selectExpr("nullif(id, 1) AS id", "id AS page")
    keys_df = spark.range(-50_000, 50_000, 100).selectExpr("int(id) AS id")
    with session_settings(spark, LARGE_SCALE_CONF):
        matched_df = joins.rows_with_keys(df, keys_df.union(keys_df), "id")
        assert re.search(
            "(?s)SortMergeJoin.*Exchange.*BroadcastHashJoin", plan_of(matched_df)
        )
    assert_rows(matched_df, [(n, n) for n in range(-50_000, 50_000, 100)])
    assert joins.split_by_keys(df, keys_df, "id")[0].count() <= 1_010


@pytest.mark.parametrize(
    ("keys", "most_bytes", "most_strangers"),
    [
        (0, 1 << 30, 0),
        (2_000, 1 << 30, 400),
        (400_000, 1 << 30, 400),
        (400_000, 200_000, 17_000),
    ],
)
def test_key_filter_scales_to_bound_false_positives(
    spark, monkeypatch, keys, most_bytes, most_strangers
):
    monkeypatch.setattr(joins, "MAX_FILTER_BYTES", most_bytes)
    candidates_df, unmatched_df = joins.split_by_keys(
        spark.range(keys + 100_000), spark.range(keys), "id"
    )
    assert unmatched_df.filter(F.col("id") < keys).isEmpty()
    assert (
        candidates_df.count() - keys == 100_000 - unmatched_df.count() <= most_strangers
    )


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_sparse_join_matches_standard_join(spark, how):
    large_df = spark.range(300).selectExpr("nullif(id % 100, 7) AS key", "id AS `a.b`")
    small_df = spark.range(20).selectExpr(
        "nullif(id div 2 * 15, 0) AS key", "id AS extra"
    )
    assert_rows(
        joins.sparse_join(large_df, small_df, "key", how),
        large_df.join(small_df, "key", how).collect(),
    )


def test_overall_report_shuffles_each_join_side_once(spark, odd_folder, plan_of):
    with session_settings(spark, LARGE_SCALE_CONF):
        plan = plan_of(reports.sentiment_overall(spark, odd_folder))
    assert plan.count("Exchange hashpartitioning(link_id") == 2


def test_words_used_once_per_story_are_counted_but_excluded_from_join(spark, plan_of):
    rows = [(f"s{n}", word, 1) for n in range(20) for word in ("so", "it")]
    rows += [("s0", "ferry", 10), ("s1", "pier", 9), (None, "pier", 5)]
    term_counts_df = materialize_table(
        spark.createDataFrame(rows, ["link_id", "term", "uses"])
    )
    topical_df = _select_topical_words(term_counts_df, TopicSettings())
    assert "GreaterThan(uses,1)" in plan_of(topical_df)
    assert_rows(topical_df, [("ferry",)])
    assert_rows(
        _select_topical_words(term_counts_df, TopicSettings(min_clumping=0)),
        [("ferry",), ("it",), ("so",)],
    )


def test_sketch_arrays_are_excluded_from_window_input(spark, odd_folder, plan_of):
    plan = plan_of(estimates.approx_frequent_ngrams(spark, odd_folder))
    assert plan.index("Window") < plan.index("HashAggregate") < plan.index("commonest")
    archive = Archive(spark, odd_folder)
    with pytest.raises(ValueError, match="min_share"):
        frequent_ngrams(scoring.flagged(archive), archive.submissions, min_share=1e-6)


def test_top_k_limit_is_applied_before_shuffle(spark, odd_folder, plan_of):
    plan = plan_of(breakdowns.strongest_comments_by_story(spark, odd_folder))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_only_scans_with_too_few_partitions_are_repartitioned(spark):
    partitioned_df = spark.range(0, 100, numPartitions=50)
    assert repartition_small_scan(partitioned_df) is partitioned_df
    assert (
        repartition_small_scan(partitioned_df.coalesce(1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_intermediate_results_use_checkpoint_dir(spark):
    assert work_folder(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/trial"
    )


def test_releasing_tables_cleans_up_only_tables_created_in_scope(spark):
    existing_df = materialize_table(spark.range(3))
    tables_before = list_intermediate_tables(spark)
    with pytest.raises(Exception, match="stopped"), releasing_tables(spark):
        outer_df, _ = map_concurrently(
            spark, materialize_table, [existing_df, existing_df]
        )
        with releasing_tables(spark):
            materialize_table(outer_df)
        assert (
            len(list_intermediate_tables(spark) - tables_before) == 2
            and outer_df.count() == 3
        )
        materialize_table(outer_df.coalesce(1).filter("raise_error('stopped') IS NULL"))
    assert list_intermediate_tables(spark) == tables_before and existing_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
