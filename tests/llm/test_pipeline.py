"""Tests for the pipeline, using a small corpus with one synthetic case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.checks import assert_rows, list_intermediate_tables
from tests.llm.corpus import pack_token_ids, documents, generate_text
from threadtone.llm.frames import materialize

BANNER = generate_text("banner", 15)
QUESTION = generate_text("question", 30)
ARTICLE = generate_text("article", 300)
CONFLICTING_COLUMNS = dict.fromkeys(
    ["kept", "removed_runs", "contaminated", "row", "n_chars", "a.b"], "mine"
)


def write_tables(spark, folder, rows):
    documents(spark, rows, **CONFLICTING_COLUMNS).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark = documents(spark, [(1, QUESTION)]).toDF("item_id", "text")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path, ids_of):
    clean_texts = {
        1: f"{BANNER}\n{ARTICLE}",
        2: generate_text(2, 50),
        3: generate_text(3, 20_000),
        None: generate_text(4, 50),
    }
    rows = clean_texts | {
        2: f"{clean_texts[2]}\n{BANNER}",
        10: None,
        11: "",
        12: "spam " * 50,
        20: clean_texts[1],
        30: f"{ARTICLE} and more",
        40: f"{generate_text(40, 100)} {QUESTION}",
    }
    folder = write_tables(spark, tmp_path, [*rows.items(), (1, clean_texts[1])])
    docs, remaining_ids = spark.read.parquet(f"{folder}/documents.parquet"), set(rows)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12}, {20}, {30}, {40}]
    ):
        dtypes, docs, remaining_ids = (
            docs.dtypes,
            materialize(stage(spark, docs, folder)),
            remaining_ids - removed_ids,
        )
        assert docs.dtypes == dtypes
        assert set(map(tuple, docs["doc_id", "kept"].collect())) == {
            (n, "mine") for n in remaining_ids
        }
    assert_rows(docs.select("n_chars").distinct(), [("mine",)])

    chunks = (
        corpus_pipeline.STAGES[-1][1](spark, docs, folder).orderBy("start").collect()
    )
    for doc_id, text in clean_texts.items():
        assert b"".join(c.ids for c in chunks if c.doc_id == doc_id) == pack_token_ids(
            ids_of(text)
        )


def test_line_dedup_does_not_mask_near_duplicates_or_contamination(
    spark, tmp_path, ids_of
):
    lines = [generate_text(f"line{n}", 15) for n in range(30)]
    # Skip the quality rules so that later stages also process texts they would have filtered out.
    clean_texts = {
        1: "\n".join(lines),
        2: generate_text(2, 40),
        7: None,
        8: "",
        9: generate_text(9, 60_000),
    }
    rows = clean_texts | {
        2: f"{lines[0]}\n{clean_texts[2]}",
        3: "\n".join([*lines[:10], generate_text(3, 15), *lines[11:]]),
        4: f"{lines[1]}\na scrap",
        5: f"{generate_text(5, 50)}\n{QUESTION}",
        6: f"{generate_text(6, 50)}\n{QUESTION}",
    }
    folder = write_tables(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn(
        "n_chars", F.lit(-1)
    )
    remaining_ids = set(rows)
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES[1:], [{4}, {3}, {5, 6}]):
        docs = materialize(stage(spark, docs, folder))
        remaining_ids = remaining_ids - removed_ids
        assert_rows(docs.select("doc_id"), zip(remaining_ids))
    expected = [
        (n, text, len(text) if n == 2 else -1) for n, text in clean_texts.items()
    ]
    assert_rows(docs.select("doc_id", "text", "n_chars"), expected)
    token_counts = (
        corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        .groupBy("doc_id")
        .sum("length")
    )
    assert_rows(
        token_counts, [(n, len(ids_of(text))) for n, text in clean_texts.items()]
    )


def test_different_text_with_same_id_is_evaluated_independently(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {1: ARTICLE, 2: ARTICLE, 3: QUESTION})
    rows = [(n, generate_text(n, 50)) for n in (1, 2, 3)]
    for stage in (
        corpus_pipeline.keep_one_near_copy,
        corpus_pipeline.drop_contaminated,
    ):
        assert_rows(stage(spark, documents(spark, rows), folder), rows)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])), [])


def test_cli_resumes_after_failure_and_cleans_up(
    spark, tmp_path, monkeypatch, capsys, ids_of
):
    def failing_stage(spark, docs, folder):
        return docs.filter("raise_error('stopped') IS NULL")

    def run_with_failing_stages(*names):
        patched = [
            (name, failing_stage if name in names else stage) for name, stage in stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched)
        corpus_pipeline.main(["--input", folder, "--output", f"{folder}/out"])

    stages = corpus_pipeline.STAGES
    folder = write_tables(spark, tmp_path, [(1, ARTICLE), (2, "")])
    tables_before = list_intermediate_tables(spark)
    with pytest.raises(Exception, match="stopped"):
        run_with_failing_stages("decontamination")
    run_with_failing_stages("quality_rules", "line_dedup", "near_dedup")
    assert list_intermediate_tables(spark) == tables_before

    (sequence,) = spark.read.parquet(f"{folder}/out/sequences").collect()
    assert sequence.ids == pack_token_ids(ids_of(ARTICLE)).ljust(4 * 2048, b"\0")
    assert "decontamination: 1 rows" in capsys.readouterr().out

    documents(spark, [(3, "late")]).write.mode("append").parquet(
        f"{folder}/documents.parquet"
    )
    with pytest.raises(ValueError, match="documents_files was"):
        run_with_failing_stages()
