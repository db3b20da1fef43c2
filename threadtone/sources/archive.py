"""Reader for a forum archive, a folder with one Parquet table per record type."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadtone.model import SentimentModel
from threadtone.runtime import repartition_small_scan
from threadtone.sources import schemas

# Intercepts for the archive's term weights: the margins of a text with no in-vocabulary terms.
ARCHIVE_INTERCEPTS = {"pos": -1.5, "neg": -1.25}


@dataclass(frozen=True)
class Archive:
    """The tables under ``folder``, each loaded lazily on first access."""

    spark: SparkSession
    folder: str

    @cached_property
    def comment_scan(self) -> DataFrame:
        """One row per comment snapshot, with the file scan's original partitioning."""
        return self._table("forum_comments", schemas.COMMENTS)

    @cached_property
    def comments(self) -> DataFrame:
        """``comment_scan``, repartitioned if needed so that text cleaning uses every core."""
        return repartition_small_scan(self.comment_scan)

    @cached_property
    def submissions(self) -> DataFrame:
        """One row per submission snapshot."""
        return self._table("submissions", schemas.SUBMISSIONS)

    @cached_property
    def labels(self) -> DataFrame:
        """One row per manual annotation of a comment."""
        return self._table("stance_labels", schemas.LABELS)

    @cached_property
    def comment_lines(self) -> DataFrame:
        """Raw JSON lines from the comment input files."""
        return repartition_small_scan(self._table("comment_lines", schemas.LINES))

    @cached_property
    def submission_lines(self) -> DataFrame:
        """Raw JSON lines from the submission input files."""
        return self._table("submission_lines", schemas.LINES)

    @cached_property
    def label_lines(self) -> DataFrame:
        """Raw CSV lines from the label input files."""
        return self._table("label_lines", schemas.LINES)

    @cached_property
    def outlines(self) -> DataFrame:
        """One row per vertex of the state boundary polygons."""
        return self._table("state_outlines", schemas.OUTLINES)

    @cached_property
    def model(self) -> SentimentModel:
        """The sentiment model bundled with the archive."""
        return SentimentModel(
            self._table("term_weights", schemas.TERM_WEIGHTS), ARCHIVE_INTERCEPTS
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
