"""Helpers for comparing Spark results with independently computed expected rows."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb


def collect_sorted_rows(frame):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(map(tuple, frame.collect()), key=_sort_key)


def assert_rows(frame, expected):
    """Assert that rows are equal, ignoring order and allowing for floating-point error."""
    actual = collect_sorted_rows(frame)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected), (actual[:20], expected[:20])
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def run_sql(folder, sql):
    """Run a DuckDB query over an archive's tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def sql_rows(folder, sql):
    return run_sql(folder, sql)[1]


def assert_matches_sql(frame, folder, sql):
    columns, expected = run_sql(folder, sql)
    assert frame.columns == columns
    assert_rows(frame, expected)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override session config values, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def rows_read(frame):
    """Run a query and return the number of rows its Parquet scans output after data skipping."""

    def count_scanned_rows(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return count_scanned_rows(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return count_scanned_rows(plan.plan())
        if plan.nodeName().startswith("Scan parquet"):
            return plan.longMetric("numOutputRows").value()
        return sum(
            count_scanned_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    frame.collect()
    return count_scanned_rows(frame._jdf.queryExecution().executedPlan())


def list_intermediate_tables(spark):
    """Return the paths of the intermediate tables in the session's checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("table-*"))


def _sort_key(row):
    def round_if_float(value):
        return float(f"{value:.8f}") if isinstance(value, float) else value

    return [
        (value is not None, 0 if value is None else round_if_float(value))
        for value in row
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
