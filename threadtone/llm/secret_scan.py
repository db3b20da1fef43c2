"""Detect credentials with regex patterns, plus a character-level network for those they miss.

The patterns detect three kinds of secret: ``assign``, a value assigned to a password, token or key;
``access``, a cloud access key id; and ``hex``, a long hexadecimal string. Any other long string of
key characters with a digit or an internal capital is a candidate, and is reported as ``learned`` if
the network's calibrated probability reaches the threshold. If pattern matches partially cover a
candidate, each uncovered span is scored separately, regardless of length.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.llm.char_cnn import Example
from threadtone.llm.frames import text_or_empty
from threadtone.llm.secret_model import CHARS_AFTER, CHARS_BEFORE, SecretModel

LEARNED = "learned"

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

_KINDS = [*PATTERNS, LEARNED]
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_][A-Za-z0-9+/_.@-]{10,}[A-Za-z0-9+/_]={0,2}"
_NON_WORD_PATTERN = r"[0-9]|[a-z][A-Z]"
_SEPARATORS = "/._@-="
# A text that fails this prefilter cannot contain a pattern match or a candidate.
_PREFILTER_PATTERN = rf"{_NON_WORD_PATTERN}|[:=]|AKIA|[a-f]{{32}}"
# Numbers, dates, IP addresses, email addresses, and words joined by punctuation.
_BENIGN_PATTERN = (
    r"^([0-9+/._-]+|.+@.+\.[a-z]+|[a-z]+[/._-][a-z/._-]*[0-9]{0,4}[a-z/._-]*)$"
)
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, probability: double>>"
)


def scan_secrets(
    docs: DataFrame, model: SecretModel, whole_matches: bool = False
) -> DataFrame:
    """Add a ``findings`` column with the kind, start, end and probability of each secret.

    Findings are sorted by start, then kind. Offsets are in code points, and the end is exclusive.
    Pattern matches are reported regardless of probability. An ``assign`` span covers only the
    value, which is the part to redact. With ``whole_matches`` it covers the full match, starting at
    the name being assigned.

    Texts of any length are scanned in full, without a shuffle. Null and empty texts have no
    findings. Null and duplicate ids pass through, and empty input produces empty output. Other
    columns are preserved; an existing ``findings`` is replaced.
    """

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for row_idx, spans, examples in _iter_candidates(texts, whole_matches):
            findings[row_idx] = [
                (kind, start, end, probability)
                for (kind, start, end), probability in zip(
                    spans, model.probabilities(examples)
                )
                if kind != LEARNED or probability >= model.threshold
            ]
        fields = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        return pa.array(
            findings, pa.list_(pa.struct(fields | {"probability": pa.float64()}))
        )

    return docs.withColumn("findings", scan(text_or_empty()))


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Generate weakly labelled findings for a corpus without manual labels.

    Pattern matches are labelled as secrets and clearly benign candidates as non-secrets. Ambiguous
    candidates are excluded, since those are the ones the network has to classify.
    """
    columns = ["before", "value", "after"]

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                dict(zip(columns, example), is_secret=kind != LEARNED)
                for _, spans, examples in _iter_candidates(batch["text"])
                for (kind, _, _), example in zip(spans, examples)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    schema = "before string, value string, after string, is_secret boolean"
    findings = docs.select(text_or_empty().alias("text")).mapInArrow(
        label_batches, schema
    )
    return findings.filter(F.col("is_secret") | F.col("value").rlike(_BENIGN_PATTERN))


def _iter_candidates(
    texts: pa.Array, whole_matches: bool = False
) -> Iterator[tuple[int, list[tuple], list[Example]]]:
    """Yield (row index, spans, values with context) for each text with at least one span."""
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row_idx].as_py()
        if spans := _find_spans(text, whole_matches):
            examples = [
                _extract_example(text, value_start, end)
                for _, _, end, value_start in spans
            ]
            yield row_idx, [span[:3] for span in spans], examples


def _extract_example(text: str, start: int, end: int) -> Example:
    before = text[max(start - CHARS_BEFORE, 0) : start]
    after = text[end : end + CHARS_AFTER]
    return before, text[start:end], after


def _find_spans(text: str, whole_matches: bool) -> list[tuple[str, int, int, int]]:
    """Return (kind, start, end, value start) for each pattern match and candidate."""
    spans, covered = [], np.zeros(len(text), bool)
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                spans.append(
                    (kind, match.start() if whole_matches else start, end, start)
                )
                covered[start:end] = True
    for match in re.finditer(_CANDIDATE_PATTERN, text):
        if re.search(_NON_WORD_PATTERN, match[0]):
            uncovered = _uncovered_spans(text, covered, *match.span())
            spans += [(LEARNED, start, end, start) for start, end in uncovered]
    return sorted(spans, key=lambda span: (span[1], _KINDS.index(span[0])))


def _uncovered_spans(
    text: str, covered: np.ndarray, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield the subspans that are not ``covered``, trimming a separator next to a covered span."""
    edges = start + np.flatnonzero(
        np.diff(covered[start:end], prepend=True, append=True)
    )
    for left, right in edges.reshape(-1, 2).tolist():
        if left > start and text[left] in _SEPARATORS:
            left += 1
        if right < end and text[right - 1] in _SEPARATORS:
            right -= 1
        if left < right:
            yield left, right
