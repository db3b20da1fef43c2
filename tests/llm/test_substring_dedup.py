from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from threadtone.llm.deep_shallow import sort_suffixes
from threadtone.llm.segments import (
    Layout,
    Segments,
    deduplicate_segment_stream,
    concat_segments,
)
from threadtone.llm.substring_dedup import (
    _estimate_anchor_load,
    _pack,
    _unpack,
    remove_repeated_bytes,
)

PASSAGE = generate_text("passage", 12)
BYTE_FRAGMENTS = st.sampled_from([b"a" * 9, b"ab", b"\xff", b"\0"])


@given(st.lists(BYTE_FRAGMENTS, max_size=60), st.integers(1, 40))
@settings(deadline=None)
def test_deep_shallow_sort_matches_builtin_sort(parts, depth):
    data = b"".join(parts) + b"a" * depth
    starts = np.arange(len(data) - depth + 1)
    order, is_group_start = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts * 0, depth
    )
    prefixes = [data[start : start + depth] for start in order]
    assert prefixes == sorted(data[start : start + depth] for start in starts)
    assert is_group_start.tolist() == [
        a != b for a, b in zip([None, *prefixes], prefixes)
    ]


@pytest.mark.parametrize(("window", "hot_sample"), [(50, 0.0), (50, 1.0), (21, 1.0)])
def test_removed_spans_match_brute_force(spark, monkeypatch, window, hot_sample):
    monkeypatch.setattr("threadtone.llm.substring_dedup._SEGMENTS_PER_LOT", 100)
    rng = Random(window)
    long_text = generate_text("long", 50_000)
    fragments = [
        PASSAGE,
        "é" * 20,
        "ab" * 30,
        "a" * 49,
        " ",
        *(generate_text(n, 5) for n in range(5)),
    ]
    texts = ["".join(rng.choices(fragments, k=n % 9)) for n in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text[:49],
        long_text[100:150],
        long_text,
        long_text[130_000:132_000],
        "xyz" * 50_000,
    ]
    docs = dict(zip(rng.sample(range(-999, 999), len(texts)), texts)) | {
        -1000: "xyz" * 17
    }
    docs_df = documents(spark, docs)
    deduped = remove_repeated_bytes(
        docs_df, window, bucket_suffixes=2000, hot_sample=hot_sample
    )
    rows = deduped.collect()
    actual = {
        row.doc_id: (row.kept_bytes, list(map(tuple, row.removed_spans)))
        for row in rows
    }
    assert actual == brute_force.naive_substring_dedup(docs, window)


def test_hot_anchor_windows_are_distributed_across_buckets():
    layout = Layout(50)
    no_hot_anchors = np.empty(0, np.uint64)
    texts = [
        f"{generate_text(n, 9)} {PASSAGE[:45]} {generate_text(-n - 1000, 9)}"
        for n in range(500)
    ]
    batch = pa.record_batch({"doc_id": range(500), "text": texts})

    def max_route_size(hot_anchors):
        routes = layout.routes(
            concat_segments(list(layout.cut(batch, hot_anchors))), hot_anchors
        )
        return np.unique(routes, return_counts=True)[1].max()

    segments = concat_segments(list(layout.cut(batch, no_hot_anchors)))
    anchors, counts = np.unique(layout.anchors(segments), return_counts=True)
    assert (
        max_route_size(no_hot_anchors) > 400
        and max_route_size(anchors[counts > 20]) <= 20
    )


def test_long_repetitive_logs_do_not_cause_bucket_skew(spark):
    def make_log(seed):
        numbers = Random(seed).sample(range(10**8), 3000)
        return "\n".join(
            f"{number} INFO request handled by worker" for number in numbers
        )

    layout = Layout(50)
    bucket_suffixes = 40_000
    docs = {n: make_log(n) for n in range(10)}
    hot_anchors, load = _estimate_anchor_load(
        documents(spark, docs), layout, 0.01, bucket_suffixes / 4
    )
    batch = pa.record_batch({"doc_id": list(docs), "text": list(docs.values())})

    def max_bucket_size(hot_anchors):
        segments = concat_segments(list(layout.cut(batch, hot_anchors)))
        buckets = layout.routes(segments, hot_anchors) % int(load / bucket_suffixes)
        return np.bincount(buckets.astype(int), segments.counts).max()

    assert (
        max_bucket_size(hot_anchors[:0])
        > 10 * bucket_suffixes
        > 10 * max_bucket_size(hot_anchors)
    )


@pytest.mark.parametrize("buckets", [3, 1 << 24])
def test_segment_packing_round_trips_for_any_bucket_count(buckets):
    layout = Layout(50)
    no_hot_anchors = np.empty(0, np.uint64)
    (segments,) = layout.cut(
        pa.record_batch({"doc_id": [-7], "text": [generate_text(0, 900)]}),
        no_hot_anchors,
    )
    routes = layout.routes(segments, no_hot_anchors) % buckets
    for bucket, blob in zip(*_pack(segments.to_records(), routes)):
        unpacked = Segments.from_records(
            _unpack(pa.chunked_array([[blob]]), 2 + layout.words)
        )
        assert all(
            map(
                np.array_equal,
                unpacked,
                segments.take(np.flatnonzero(routes == bucket)),
            )
        )


def test_repeated_passage_is_emitted_once_per_task():
    layout = Layout(50)
    no_hot_anchors = np.empty(0, np.uint64)
    batches = [
        pa.record_batch({"doc_id": [n], "text": [PASSAGE]}) for n in range(300, 0, -1)
    ]
    chunks = [chunk for batch in batches for chunk in layout.cut(batch, no_hot_anchors)]
    emitted = concat_segments(
        [chunk for chunk, _ in deduplicate_segment_stream(iter(chunks), 20)]
    )
    assert emitted.doc_ids.tolist() == [1] * len(chunks[0].rows)


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    rows = [(None, PASSAGE), (1, PASSAGE), (1, PASSAGE), (2, ""), (2, f"{PASSAGE}!")]
    assert_rows(
        remove_repeated_bytes(
            documents(spark, rows, kept_bytes="old", home="mine")
        ).drop("text"),
        [
            (None, "mine", [], PASSAGE.encode()),
            (1, "mine", [], PASSAGE.encode()),
            (2, "mine", [(0, len(PASSAGE))], b"!"),
        ],
    )


def test_empty_input_produces_no_rows(spark):
    assert_rows(remove_repeated_bytes(documents(spark, [])), [])
