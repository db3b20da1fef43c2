"""Split texts into segments so that identical byte windows land in the same suffix array bucket.

A window's anchor is its minimizer: the 16-byte substring with the smallest hash. Identical windows
therefore have identical anchors. Adjacent windows usually share an anchor and are shuffled as one
segment: a row of bytes centered on the anchor and zero-padded outside its windows.

Matches are returned as marks, rows of ``doc_id``, ``start``, ``count`` and ``source``. A mark flags
``count`` windows beginning at ``start`` as duplicates. If ``source`` is not ``DUPLICATE_MARK``, the
windows instead equal those at ``source`` in the same document and inherit their duplicate status.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from threadtone.llm.buffers import flat_bytes, mix64, concat_ranges, run_start_mask
from threadtone.llm.deep_shallow import sort_suffixes

ANCHOR_BYTES = 16
MAX_WINDOW = ANCHOR_BYTES + 254
DUPLICATE_MARK = -1

_CHUNK_BYTES = 1 << 17
_POSITION_BITS = 18
_NO_WINDOW = np.iinfo(np.uint64).max
_SUFFIXES_PER_SORT = 1 << 17


class Segments(NamedTuple):
    """A columnar batch of segments.

    Each has ``count`` windows, the first at offset ``start`` in its text and ``lead`` in its row.
    """

    doc_ids: np.ndarray
    starts: np.ndarray
    leads: np.ndarray
    counts: np.ndarray
    rows: np.ndarray

    def take(self, indices: np.ndarray) -> "Segments":
        return Segments(*(column.take(indices, axis=0) for column in self))

    def to_records(self) -> np.ndarray:
        """Serialize each segment as 64-bit words: document id, packed position, then bytes."""
        positions = self.starts << 16 | self.leads << 8 | self.counts
        return np.column_stack([self.doc_ids, positions, self.rows.view(np.int64)])

    @classmethod
    def from_records(cls, records: np.ndarray) -> "Segments":
        doc_ids, positions = records[:, :2].T.copy()
        rows = records[:, 2:].astype(np.uint64)
        return cls(
            doc_ids, positions >> 16, positions >> 8 & 255, positions & 255, rows
        )


def concat_segments(batches: Sequence[Segments]) -> Segments:
    return Segments(*map(np.concatenate, zip(*batches)))


class Layout:
    """The segment layout for a given window length."""

    def __init__(self, window: int) -> None:
        if not ANCHOR_BYTES <= window <= MAX_WINDOW:
            raise ValueError(
                f"A window has {ANCHOR_BYTES} to {MAX_WINDOW} bytes, got {window}"
            )
        self.window = window
        self.reach = window - ANCHOR_BYTES
        self.words = -(-(window + self.reach) // 8)
        # Mask n selects the first n bytes of a segment's row.
        prefix_masks = np.tri(8 * self.words + 1, 8 * self.words, -1, np.uint8)
        self._masks = (prefix_masks * 255).view(np.uint64)

    def cut(
        self,
        batch: pa.RecordBatch,
        hot_anchors: np.ndarray,
        pass_id: int = 0,
        passes: int = 1,
    ) -> Iterator[Segments]:
        """Yield the segments for one pass's anchors. Hot anchors get one segment per window."""
        data, offsets = flat_bytes(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        tail_lengths = np.minimum(np.diff(offsets), self.window - 1)
        incomplete = np.zeros(len(data), bool)
        incomplete[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = True
        padded = np.pad(data, (self.reach, 8 * self.words))
        contexts = np.lib.stride_tricks.sliding_window_view(padded, 8 * self.words)

        for base in range(0, len(data), _CHUNK_BYTES):
            size = min(_CHUNK_BYTES, len(data) - base)
            keys = self._anchor_keys(
                padded[self.reach + base :][: size + self.window - 1]
            )
            keys[incomplete[base : base + size]] = _NO_WINDOW
            starts = np.flatnonzero(run_start_mask(keys))
            keys = keys[starts]
            counts = np.diff(starts, append=size)

            anchors = mix64(keys >> _POSITION_BITS)
            selected = (keys != _NO_WINDOW) & (anchors % passes == pass_id)
            n_segments = selected * np.where(
                _isin_sorted(anchors, hot_anchors), counts, 1
            )
            starts = base + concat_ranges(starts, n_segments)
            counts = np.repeat(counts // np.maximum(n_segments, 1), n_segments)
            anchor_pos = base + np.repeat(
                keys % (1 << _POSITION_BITS), n_segments
            ).astype(np.int64)

            leads = starts - anchor_pos + self.reach
            byte_masks = (
                self._masks[leads + counts - 1 + self.window] ^ self._masks[leads]
            )
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            rows = contexts[anchor_pos].view(np.uint64) & byte_masks
            yield Segments(
                doc_ids[doc_indices], starts - offsets[doc_indices], leads, counts, rows
            )

    def anchors(self, segments: Segments) -> np.ndarray:
        words = (
            segments.rows.view(np.uint8)[:, self.reach : self.window]
            .copy()
            .view(np.uint64)
        )
        return mix64(_anchor_hashes(words[:, 0], words[:, 1]) >> _POSITION_BITS)

    def routes(self, segments: Segments, hot_anchors: np.ndarray) -> np.ndarray:
        """Return partition keys: the anchor hash, or the window hash if the anchor is hot.

        Identical windows always get the same key.
        """
        keys = self.anchors(segments)
        hot_indices = np.flatnonzero(_isin_sorted(keys, hot_anchors))
        keys[hot_indices] = _row_hashes(segments.rows[hot_indices])
        return mix64(keys)

    def find_copies(self, segments: Segments) -> Iterator[np.ndarray]:
        """Yield marks for a bucket's windows that also occur in a document with a smaller id."""
        segments, marks = deduplicate_segments(self._with_company(segments))
        yield marks
        segments = self._with_company(segments)
        n_batches = -(-int(segments.counts.sum()) // _SUFFIXES_PER_SORT)
        batch_ids = (self.anchors(segments) >> 32) % max(n_batches, 1)
        for batch_id in np.unique(batch_ids):
            yield self._later_suffixes(
                segments.take(np.flatnonzero(batch_ids == batch_id))
            )

    def _later_suffixes(self, segments: Segments) -> np.ndarray:
        counts = segments.counts.astype(np.int64)
        starts = concat_ranges(
            np.arange(len(counts)) * 8 * self.words + segments.leads, counts
        )
        doc_ids = np.repeat(segments.doc_ids, counts)
        anchors = self.anchors(segments)
        data = segments.rows.view(np.uint8).ravel()
        order, is_run_start = sort_suffixes(
            data, starts, np.repeat(anchors, counts), self.window
        )

        min_doc_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_run_start))
        duplicates = np.sort(
            order[doc_ids[order] > min_doc_ids[np.cumsum(is_run_start) - 1]]
        )
        return _build_marks(
            doc_ids[duplicates],
            concat_ranges(segments.starts, counts)[duplicates],
            1,
            DUPLICATE_MARK,
        )

    def _with_company(self, segments: Segments) -> Segments:
        """Filter out segments that cannot match any other, so they need not be sorted.

        Identical windows match on the anchor and on half their other bytes, to its left or right.
        """
        half = (self.reach + 1) // 2
        left = self._masks[self.window] ^ self._masks[self.reach - half]
        right = self._masks[self.window + half] ^ self._masks[self.reach]
        has_match = [
            _duplicate_mask(_row_hashes(segments.rows & mask)) for mask in (left, right)
        ]
        return segments.take(np.flatnonzero(has_match[0] | has_match[1]))

    def _anchor_keys(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor hash, with the anchor's position in the low bits."""
        words = np.ndarray(len(data) - 7, np.uint64, data, strides=1).copy()
        keys = _anchor_hashes(words[:-8], words[8:])
        keys &= ~np.uint64((1 << _POSITION_BITS) - 1)
        keys |= np.arange(len(keys), dtype=np.uint64)
        covered = 1
        while step := min(covered, self.reach + 1 - covered):
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        return keys


def deduplicate_segments(segments: Segments) -> tuple[Segments, np.ndarray]:
    """Return the earliest occurrence of each segment, and marks for the removed duplicates."""
    hashes = _row_hashes(segments.rows)
    matches = np.flatnonzero(_duplicate_mask(hashes))
    matches = matches[
        np.lexsort(
            (segments.starts[matches], segments.doc_ids[matches], hashes[matches])
        )
    ]
    is_run_start = run_start_mask(hashes[matches])
    originals = np.arange(len(hashes))
    originals[matches] = matches[is_run_start][np.cumsum(is_run_start) - 1]

    candidates = np.sort(matches[~is_run_start])
    dup = segments.take(candidates)
    first = segments.take(originals[candidates])
    equal = (dup.rows == first.rows).all(axis=1)
    equal &= (dup.leads == first.leads) & (dup.counts == first.counts)
    sources = np.where(dup.doc_ids == first.doc_ids, first.starts, DUPLICATE_MARK)
    marks = _build_marks(
        dup.doc_ids[equal], dup.starts[equal], dup.counts[equal], sources[equal]
    )
    return segments.take(np.delete(np.arange(len(hashes)), candidates[equal])), marks


def deduplicate_segment_stream(
    chunks: Iterator[Segments], batch_size: int
) -> Iterator[tuple[Segments, np.ndarray]]:
    """Regroup a task's segments into batches of about ``batch_size`` and deduplicate each batch.

    Repeated segments are carried over to the next batch, so a segment that is frequent across the
    corpus is emitted only once per task.
    """
    pending, n_new = [], 0
    for chunk in chunks:
        pending.append(chunk)
        n_new += len(chunk.rows)
        if n_new >= batch_size:
            batch = concat_segments(pending)
            is_duplicate = _duplicate_mask(_row_hashes(batch.rows))
            carryover, marks = deduplicate_segments(
                batch.take(np.flatnonzero(is_duplicate))
            )
            pending, n_new = [carryover], 0
            yield batch.take(np.flatnonzero(~is_duplicate)), marks
    if pending:
        yield deduplicate_segments(concat_segments(pending))


def find_duplicate_spans(marks: np.ndarray, window: int) -> np.ndarray:
    """Merge one document's duplicate windows into maximal (start, end) byte spans."""
    _, starts, counts, sources = marks.T
    direct = sources == DUPLICATE_MARK
    is_duplicate = np.zeros((starts + counts).max(), bool)
    is_duplicate[concat_ranges(starts[direct], counts[direct])] = True
    if not direct.all():
        repeats, originals = (
            concat_ranges(pos[~direct], counts[~direct]) for pos in (starts, sources)
        )
        # Segments are deduplicated more than once, so source references can form chains.
        while (is_duplicate[repeats] != is_duplicate[originals]).any():
            is_duplicate[repeats] = is_duplicate[originals]
    windows = np.flatnonzero(is_duplicate)
    is_span_start = np.diff(windows, prepend=-window - 1) > window
    return np.column_stack(
        [windows[is_span_start], windows[np.roll(is_span_start, -1)] + window]
    )


def _build_marks(*columns: np.ndarray | int) -> np.ndarray:
    """Build marks from their four columns, merging adjacent duplicate ranges."""
    marks = np.column_stack(np.broadcast_arrays(*columns)).astype(np.int64)
    doc_ids, starts, counts, sources = marks.T
    is_run_start = run_start_mask(doc_ids) | (sources != DUPLICATE_MARK)
    is_run_start[1:] |= (sources[:-1] != DUPLICATE_MARK) | (
        starts[1:] != starts[:-1] + counts[:-1]
    )
    merged = marks[is_run_start]
    merged[:, 2] = np.add.reduceat(counts, np.flatnonzero(is_run_start))
    return merged


def _anchor_hashes(first_words: np.ndarray, second_words: np.ndarray) -> np.ndarray:
    hashes = first_words * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> 32
    hashes += second_words
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    return rows @ (mix64(np.arange(1, rows.shape[1] + 1)) | 1)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return is_duplicate


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_keys, values) != np.searchsorted(
        sorted_keys, values, "right"
    )
