"""The sentiment model: two linear classifiers with a shared vocabulary."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.polarity import POLARITIES
from threadtone.functions.term_index import MAX_INDEXED_TERMS, TermIndex
from threadtone.functions.text import DEFAULT_TEXT, TextOptions

# The probability above which a comment is flagged. Both classes are rare, hence the low values.
DEFAULT_THRESHOLDS = {"pos": 0.2, "neg": 0.25}


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """Model parameters and settings needed to score text.

    Attributes:
        weights: One row per ``term``, with the ``pos_weight`` and ``neg_weight`` that each
            occurrence adds to the margins. A fitted model also has each term's ``sd``.
        intercepts: Margins for a text with no known terms. None marks a polarity that could
            not be fitted; it yields null probabilities and flags nothing.
        thresholds: Probabilities that a text must exceed to be flagged.
        text: Options for extracting terms from text.
        validation: Per polarity, the ``reg_param`` chosen by cross-validation and its ``cv_auc``.
        broadcast_limit: Maximum number of terms to broadcast to executors. Larger models are
            applied with a shuffle join.
    """

    weights: DataFrame
    intercepts: Mapping[str, float | None]
    thresholds: Mapping[str, float] = field(default_factory=DEFAULT_THRESHOLDS.copy)
    text: TextOptions = DEFAULT_TEXT
    validation: Mapping[str, Mapping[str, float | None]] = field(default_factory=dict)
    broadcast_limit: int = MAX_INDEXED_TERMS

    @cached_property
    def identity(self) -> dict[str, object]:
        """A fingerprint of everything that affects predictions, as plain Python values.

        It is independent of the row order and partitioning of the weights.
        """
        row_json = F.to_json(
            F.struct("term", *(f"{polarity}_weight" for polarity in POLARITIES))
        )
        (checksum,) = self.weights.agg(
            F.sum(F.xxhash64(row_json).cast("decimal(28, 0)"))
        ).first()
        return {
            "weights_checksum": str(checksum),
            "intercepts": dict(self.intercepts),
            "thresholds": dict(self.thresholds),
            "text": asdict(self.text),
        }

    @cached_property
    def index(self) -> TermIndex | None:
        """The term weight index, broadcast once per model, or None above ``broadcast_limit``."""
        weight_cols = [f"{polarity}_weight" for polarity in POLARITIES]
        table = (
            self.weights.select("term", *weight_cols)
            .limit(self.broadcast_limit + 1)
            .toArrow()
        )
        if table.num_rows > self.broadcast_limit:
            return None
        weights = {
            column: table[column].fill_null(0.0).to_numpy() for column in weight_cols
        }
        return TermIndex(self.weights.sparkSession, table["term"], self.text, weights)
