"""Test each corpus query on sample tables against a reference implementation or held-out labels."""

import zlib
from hashlib import sha256

import pyarrow.parquet as pq

from tests.checks import assert_matches_sql, assert_rows
from tests.llm import brute_force
from tests.llm.corpus import pack_token_ids, assert_contiguous
from threadtone.llm import queries


def read_table_rows(folder, name, *columns):
    table = pq.read_table(f"{folder}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def test_quality_rules_match_reference_counts_and_labels(
    spark, sample_folder, sample_texts
):
    rows = {
        row[0]: row[1:] for row in queries.quality_rules(spark, sample_folder).collect()
    }
    expected = {n: brute_force.quality_counts(text) for n, text in sample_texts.items()}
    assert {doc_id: row[:-1] for doc_id, row in rows.items()} == expected
    assert not any(failed and kept for *_, failed, kept in rows.values())
    labels = read_table_rows(sample_folder, "labels", "doc_id", "quality")
    assert sum(rows[doc_id][-1] == label for doc_id, label in labels) > 0.97 * len(
        labels
    )


def test_line_dedup(spark, sample_folder, sample_texts):
    rows = queries.line_dedup(spark, sample_folder).collect()
    actual = {
        row.doc_id: (row.text, list(map(tuple, row.removed_runs))) for row in rows
    }
    assert actual == brute_force.naive_line_dedup(sample_texts, 50)


def test_toxicity_meets_f1_threshold_on_held_out_labels(spark, sample_folder):
    rows = {row.doc_id: row for row in queries.toxicity(spark, sample_folder).collect()}
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_table_rows(sample_folder, "labels", "doc_id", "toxic")
    pairs = [
        (toxic, rows[doc_id].predicted)
        for doc_id, toxic in labels
        if rows[doc_id].held_out
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.75


def test_packing_preserves_all_tokens_with_low_padding(
    spark, sample_folder, sample_texts, ids_of
):
    chunks = sorted(queries.packing(spark, sample_folder).collect())
    ids_by_doc = {doc_id: ids_of(text) for doc_id, text in sample_texts.items()}
    token_counts = dict.fromkeys(ids_by_doc, 0)
    for doc_id, start, length, checksum, doc_tokens, *_ in chunks:
        assert (start, doc_tokens) == (token_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            pack_token_ids(ids_by_doc[doc_id][start : start + length])
        )
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    sequence_lengths = assert_contiguous(chunks, 2048)
    assert sum(sequence_lengths) > 0.99 * 2048 * len(sequence_lengths)


def test_near_dedup(spark, sample_folder, sample_texts):
    groups = brute_force.near_duplicate_groups(sample_texts, 3, 85)
    expected = [
        (doc_id, size, min_id, min_id == doc_id)
        for doc_id, (size, min_id) in groups.items()
    ]
    assert_rows(queries.near_dedup(spark, sample_folder), expected)


def test_secret_scan_keeps_all_pattern_matches(spark, sample_folder, sample_texts):
    rows = queries.secret_scan(spark, sample_folder).collect()
    assert len(rows) == len(sample_texts) and sum(row.n_assign for row in rows) > 5
    for row in rows:
        reference = brute_force.pattern_matches(sample_texts[row.doc_id])
        matches = [":".join(map(str, m)) for m in reference]
        kinds = [m[0] for m in reference]
        assert [
            span for span in row.spans.split(",") if span and "learned" not in span
        ] == matches
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == sha256(",".join(matches).encode()).hexdigest()


def test_secret_scan_assignment_span_starts_at_key_name(spark, tmp_path):
    # A fake credential.
    docs = spark.createDataFrame(
        [(1, f"é😀 Token = '{'f' * 32}'")], "doc_id long, text string"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:3:44,hex:12:44"
    expected = [(1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans)]
    assert_rows(queries.secret_scan(spark, str(tmp_path)), expected)


def test_substring_dedup(spark, sample_folder, sample_texts):
    expected = [
        (doc_id, size, size - len(kept), len(spans), sha256(kept).hexdigest())
        for doc_id, (kept, spans) in brute_force.naive_substring_dedup(
            sample_texts, 50
        ).items()
        for size in [len((sample_texts[doc_id] or "").encode())]
    ]
    assert_rows(queries.substring_dedup(spark, sample_folder), expected)


def test_url_filter(spark, sample_folder):
    pages = read_table_rows(sample_folder, "pages", "page_id", "url")
    expected = [
        (page, *brute_force.url_verdict(url, queries.URL_RULES)) for page, url in pages
    ]
    assert_rows(queries.url_filter(spark, sample_folder), expected)


def test_token_files(spark, sample_folder, sample_texts, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = ids_of(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_rows(queries.token_files(spark, sample_folder), expected)


def test_decontamination(spark, sample_folder, sample_texts):
    items = read_table_rows(sample_folder, "benchmark", "item_id", "text")
    expected = [
        (doc_id, n_words, n_hits, len(ids), digest, 20 * n_hits >= n_words > 0)
        for doc_id, (n_words, n_hits, ids) in brute_force.contamination(
            sample_texts, items
        ).items()
        for digest in [sha256(",".join(ids).encode()).hexdigest()]
    ]
    assert_rows(queries.decontamination(spark, sample_folder), expected)


def test_tokenizer_alignment(spark, sample_folder, sample_texts, plain_tokenizers):
    reference = brute_force.alignments(sample_texts.values(), *plain_tokenizers)
    expected = [
        (
            doc_id,
            n_a,
            n_b,
            links,
            links,
            best,
            total,
            groups and brute_force.compute_digest(groups),
        )
        for doc_id, (n_a, n_b, links, best, total, groups) in zip(
            sample_texts, reference
        )
    ]
    assert_rows(queries.tokenizer_alignment(spark, sample_folder), expected)


def test_exact_dedup(spark, sample_folder):
    actual = queries.exact_dedup(spark, sample_folder)
    assert_matches_sql(actual, sample_folder, queries.EXACT_DEDUP_SQL)
