"""Reshape saved reports into one table per chart, ready for any plotting tool."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.operators.charts import daily_series, state_map
from threadtone.runtime import map_concurrently
from threadtone.sources.files import Location
from threadtone.sources.report_csv import read_complete_rows

# Maps each chart to its source report and the key column that identifies a data point.
CHARTS = {
    "time": ("day", "day"),
    "map": ("state", "vertex_id"),
    "story_score": ("story_score", "s_score"),
    "comment_score": ("comment_score", "c_score"),
}
CHARTED_REPORTS = tuple(report for report, _ in CHARTS.values())


def write_chart_tables(
    spark: SparkSession, reports_folder: str, outlines: DataFrame, output_folder: str
) -> dict[str, DataFrame]:
    """Write each chart's data as Parquet to its own subfolder, and return the written tables.

    Report rows with a missing or malformed key or rate are skipped.
    """

    def write_chart_table(chart: str) -> DataFrame:
        report, _ = CHARTS[chart]
        df = read_complete_rows(
            spark, (Location(spark, reports_folder) / report).path, report
        )
        if chart == "time":
            df = daily_series(df)
        elif chart == "map":
            df = state_map(df, outlines)
        target = Location(spark, output_folder) / chart
        with target.staged() as staging:
            df.write.parquet(staging.path)
        return spark.read.schema(df.schema).parquet(target.path)

    return dict(zip(CHARTS, map_concurrently(spark, write_chart_table, CHARTS)))


def union_chart_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the chart tables into ``chart``, ``x`` (the key as a string) and the rate columns."""

    def select_points(chart: str) -> DataFrame:
        _, key = CHARTS[chart]
        measures = [
            c for c in ("pos", "neg", "difference") if c in tables[chart].columns
        ]
        dimensions = F.lit(chart).alias("chart"), F.col(key).cast("string").alias("x")
        return tables[chart].select(*dimensions, *measures)

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(select_points, tables),
    )
