"""Standard sentiment reports, end-to-end reporting jobs and derived chart data."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.functions.forum import US_STATES, is_state
from threadtone.jobs.charts import (
    CHARTED_REPORTS,
    union_chart_tables,
    write_chart_tables,
)
from threadtone.jobs.reporting import (
    monthly_report_from_files,
    run_from_tables,
    write_reports,
)
from threadtone.operators import charts
from threadtone.operators.reports import top_titles
from threadtone.operators.tallies import rates
from threadtone.plans.scoring import (
    RATES_SQL,
    SCORED_ROWS_SQL,
    aggregate_sentiment_counts,
)
from threadtone.runtime import work_folder
from threadtone.sources.archive import Archive
from threadtone.sources.report_csv import write_report

IS_STATE_SQL = f"state IN {US_STATES}"


def sentiment_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the positive and negative sentiment rates across the whole archive."""
    return _compute_rates(spark, folder)


SENTIMENT_OVERALL_SQL = f"SELECT {RATES_SQL} FROM ({SCORED_ROWS_SQL})"


def sentiment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment rates by UTC day; null timestamps are grouped under a null day."""
    return _compute_rates(spark, folder, "day")


SENTIMENT_BY_DAY_SQL = f"SELECT day, {RATES_SQL} FROM ({SCORED_ROWS_SQL}) GROUP BY day"


def sentiment_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment rates by US state, based on each comment's author flair."""
    return _compute_rates(spark, folder, "state").filter(is_state())


SENTIMENT_BY_STATE_SQL = f"""
SELECT state, {RATES_SQL} FROM ({SCORED_ROWS_SQL}) WHERE {IS_STATE_SQL} GROUP BY state
"""


def sentiment_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment rates by title; stories with the same title are grouped together."""
    return _compute_rates(spark, folder, "title")


SENTIMENT_BY_TITLE_SQL = (
    f"SELECT title, {RATES_SQL} FROM ({SCORED_ROWS_SQL}) GROUP BY title"
)


def sentiment_by_comment_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment rates for each distinct comment vote score."""
    return _compute_rates(spark, folder, "c_score")


SENTIMENT_BY_COMMENT_SCORE_SQL = f"""
SELECT c_score, {RATES_SQL} FROM ({SCORED_ROWS_SQL}) GROUP BY c_score
"""


def sentiment_by_story_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment rates for each distinct story vote score, weighted by comment count."""
    return _compute_rates(spark, folder, "s_score")


SENTIMENT_BY_STORY_SCORE_SQL = f"""
SELECT s_score, {RATES_SQL} FROM ({SCORED_ROWS_SQL}) GROUP BY s_score
"""


def sentiment_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily report, then roll up its rates into unweighted monthly means."""
    reports_dir = work_folder(spark, "reports")
    write_report(sentiment_by_day(spark, folder), reports_dir, "day")
    return monthly_report_from_files(spark, f"{reports_dir}/day")


SENTIMENT_BY_MONTH_SQL = f"""
SELECT month(day) AS month, year(day) AS year, {RATES_SQL}
FROM ({SENTIMENT_BY_DAY_SQL}) WHERE day IS NOT NULL GROUP BY ALL
"""


def top_positive_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 titles with the highest positive sentiment rate."""
    return top_titles(sentiment_by_title(spark, folder), "pos")


TOP_POSITIVE_STORIES_SQL = (
    f"FROM ({SENTIMENT_BY_TITLE_SQL}) ORDER BY pos DESC, title LIMIT 10"
)


def top_negative_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 titles with the highest negative sentiment rate."""
    return top_titles(sentiment_by_title(spark, folder), "neg")


TOP_NEGATIVE_STORIES_SQL = (
    f"FROM ({SENTIMENT_BY_TITLE_SQL}) ORDER BY neg DESC, title LIMIT 10"
)


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily chart series with no date gaps, excluding data from the known bad day."""
    return charts.daily_series(sentiment_by_day(spark, folder))


DAILY_SERIES_SQL = f"""
WITH usable AS (FROM ({SENTIMENT_BY_DAY_SQL}) WHERE day <> DATE '2018-12-31'),
calendar AS (
    SELECT *, unnest(generate_series(start_day, end_day, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT min(day) AS start_day, max(day) AS end_day FROM usable)
)
SELECT day, pos, neg, start_day, end_day FROM calendar LEFT JOIN usable USING (day)
"""


def state_map_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Join positive, negative and net sentiment to every vertex of the state map."""
    return charts.state_map(
        sentiment_by_state(spark, folder), Archive(spark, folder).outlines
    )


STATE_MAP_SENTIMENT_SQL = f"""
SELECT vertex_id, region, ring_id, lon, lat, pos, neg, pos - neg AS difference
FROM state_outlines LEFT JOIN ({SENTIMENT_BY_STATE_SQL}) ON region = lower(state)
"""


def chart_data_from_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the CSV reports and build the time series, map and scatter chart data from them."""
    archive = Archive(spark, folder)
    output_dir = work_folder(spark, "charts")
    reports_dir = f"{output_dir}/reports"
    write_reports(
        archive.comments,
        archive.submissions,
        archive.model,
        reports_dir,
        CHARTED_REPORTS,
    )
    return union_chart_tables(
        write_chart_tables(spark, reports_dir, archive.outlines, f"{output_dir}/charts")
    )


CHART_DATA_FROM_REPORTS_SQL = f"""
SELECT 'time' AS chart, day::VARCHAR AS x, pos, neg, NULL::DOUBLE AS difference
FROM ({DAILY_SERIES_SQL})
UNION ALL SELECT 'map', vertex_id::VARCHAR, pos, neg, difference FROM ({STATE_MAP_SENTIMENT_SQL})
UNION ALL SELECT 'story_score', s_score::VARCHAR, pos, neg, NULL
FROM ({SENTIMENT_BY_STORY_SCORE_SQL}) WHERE s_score IS NOT NULL
UNION ALL SELECT 'comment_score', c_score::VARCHAR, pos, neg, NULL
FROM ({SENTIMENT_BY_COMMENT_SCORE_SQL}) WHERE c_score IS NOT NULL
"""


def reports_from_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Write all nine reports using the archive's model and return their union."""
    archive = Archive(spark, folder)
    reports_dir = work_folder(spark, "reports")
    return write_reports(
        archive.comments, archive.submissions, archive.model, reports_dir
    ).summary()


REPORTS_FROM_SAVED_MODEL_SQL = f"""
WITH scored AS ({SCORED_ROWS_SQL}),
days AS (SELECT day, count(*) AS n, {RATES_SQL} FROM scored GROUP BY day),
titles AS (SELECT title, count(*) AS n, {RATES_SQL} FROM scored GROUP BY title)
SELECT 'overall' AS report, NULL::VARCHAR AS grp, count(*) AS n, {RATES_SQL} FROM scored
UNION ALL SELECT 'day', day::VARCHAR, n, pos, neg FROM days
UNION ALL SELECT 'state', state, count(*), {RATES_SQL} FROM scored WHERE {IS_STATE_SQL} GROUP BY 2
UNION ALL SELECT 'title', * FROM titles
UNION ALL SELECT 'comment_score', c_score::VARCHAR, count(*), {RATES_SQL} FROM scored GROUP BY 2
UNION ALL SELECT 'story_score', s_score::VARCHAR, count(*), {RATES_SQL} FROM scored GROUP BY 2
UNION ALL SELECT 'month', strftime(day, '%Y-%m'), sum(n), {RATES_SQL}
    FROM days WHERE day IS NOT NULL GROUP BY 2
UNION ALL (SELECT 'top_positive', * FROM titles ORDER BY pos DESC, title LIMIT 10)
UNION ALL (SELECT 'top_negative', * FROM titles ORDER BY neg DESC, title LIMIT 10)
"""


def sentiment_job_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the archive's labels and write all nine reports.

    Return the union of the reports, excluding the two top-10 rankings.
    """
    archive = Archive(spark, folder)
    output_dir = work_folder(spark, "job")
    reports = run_from_tables(
        archive.comments, archive.submissions, archive.labels, output_dir
    )
    return reports.summary(ranked=False)


def _compute_rates(spark: SparkSession, folder: str, *keys: str) -> DataFrame:
    return aggregate_sentiment_counts(Archive(spark, folder), *keys).select(
        *keys, *rates()
    )
