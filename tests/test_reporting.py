"""Tests for report files and the end-to-end job, run through the library and the CLI."""

import csv
import datetime
import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.checks import assert_rows, sql_rows
from threadtone.cli import main
from threadtone.jobs.daily_report import daily_table
from threadtone.plans import reports

REPORT_SQL = {
    "overall": reports.SENTIMENT_OVERALL_SQL,
    "day": reports.SENTIMENT_BY_DAY_SQL,
    "state": reports.SENTIMENT_BY_STATE_SQL,
    "title": reports.SENTIMENT_BY_TITLE_SQL,
    "comment_score": reports.SENTIMENT_BY_COMMENT_SCORE_SQL,
    "story_score": reports.SENTIMENT_BY_STORY_SCORE_SQL,
    "month": reports.SENTIMENT_BY_MONTH_SQL,
    "top_positive": reports.TOP_POSITIVE_STORIES_SQL,
    "top_negative": reports.TOP_NEGATIVE_STORIES_SQL,
}


def read_csv_rows(folder):
    (path,) = folder.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def read_json_rows(folder: Path):
    lines = (
        line for path in folder.glob("*.json") for line in path.read_text().splitlines()
    )
    return [json.loads(line) for line in sorted(lines)]


def test_reports_from_trained_model_are_consistent(spark, sample_folder, tmp_path):
    with patch.object(reports, "work_folder", return_value=str(tmp_path)):
        summary = reports.sentiment_job_from_tables(spark, sample_folder)
    metrics = read_json_rows(tmp_path / "metrics")
    auc_scores = [row[metric] for row in metrics for metric in ("cv_auc", "test_auc")]
    assert len(auc_scores) == 4 and min(auc_scores) > 0.6
    groups_sql = f"SELECT report, grp, n FROM ({reports.REPORTS_FROM_SAVED_MODEL_SQL})"
    expected = sql_rows(sample_folder, f"{groups_sql} WHERE report NOT LIKE 'top%'")
    assert_rows(summary.select("report", "grp", "n"), expected)

    rows = summary.collect()
    (overall,) = (row for row in rows if row.report == "overall")
    assert 0.05 < overall.pos < 0.6 and 0.05 < overall.neg < 0.6
    for report in ("day", "title", "comment_score", "story_score"):
        positive_count = sum(row.n * row.pos for row in rows if row.report == report)
        assert positive_count == pytest.approx(overall.n * overall.pos)
