"""The analysis job writes one JSON document whose figures equal the long-form rows."""

from __future__ import annotations

import glob
import json
import os

import pytest

from reelpulse.plans import etl, report
from reelpulse.session import table_path
from reelpulse.sources.csv import write_csv
from reelpulse.sources.store import latest_version


@pytest.fixture(scope="module")
def analysed(spark, sf001, scratch):
    store = os.path.join(scratch, "report-store")
    rows = report.analysis_report(spark, sf001, store=store).collect()
    path = latest_version(spark, table_path(spark, "analysis_report", store)).replace("file:", "")
    files = glob.glob(os.path.join(path, "part-*.json"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as f:
        lines = [json.loads(line) for line in f if line.strip()]
    assert len(lines) == 1
    return rows, lines[0]


def test_sections_and_types(analysed):
    _, doc = analysed
    assert list(doc) == list(report.REPORT_SECTIONS)
    assert set(doc["engagement_stats"]) == {"engagement_distribution", "age_watch_time", "cohort_retention"}
    assert set(doc["content_stats"]) == {"genre_popularity", "genre_completion", "top_content"}
    activity = doc["activity_stats"]
    assert isinstance(activity["peak_hour"], int)
    assert list(activity["daily_pattern"]) == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday",
                                               "Sunday"]
    assert all(isinstance(v, list) for v in doc["genre_country_stats"]["genre_countries"].values())
    assert len(doc["content_stats"]["genre_popularity"]) <= 5


def test_document_matches_rows(analysed):
    rows, doc = analysed
    by_metric = {}
    for r in rows:
        by_metric.setdefault((r["section"], r["metric"]), {})[r["key"]] = r["value_num"] if r["value_text"] is None \
            else r["value_text"]
    assert {k: float(v) for k, v in doc["engagement_stats"]["engagement_distribution"].items()} == \
        by_metric[("engagement_stats", "engagement_distribution")]
    assert doc["activity_stats"]["peak_hour"] == by_metric[("activity_stats", "peak_hour")][None]
    assert doc["activity_stats"]["avg_dau"] == pytest.approx(by_metric[("activity_stats", "avg_dau")][None])
    assert {k: float(v) for k, v in doc["activity_stats"]["daily_pattern"].items()} == \
        by_metric[("activity_stats", "daily_pattern")]
    assert doc["genre_country_stats"]["top_genre_by_country"] == by_metric[("genre_country_stats",
                                                                           "top_genre_by_country")]
    joined = {g: ", ".join(c) for g, c in doc["genre_country_stats"]["genre_countries"].items()}
    assert joined == by_metric[("genre_country_stats", "genre_countries")]
    stickiness = doc["activity_stats"]["stickiness"]
    assert 0 < stickiness <= 1


def test_report_from_csv_without_arrival_times(spark, odd, tmp_path):
    """The day moves tenure, and a file without a needed column is refused."""
    files = []
    for name, columns in (("watch_logs", ["timestamp", "user_id", "device", "movie_id", "watch_time"]), ("movies", None), ("users", None)):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        files.append(str(tmp_path / f"{name}.csv"))
        write_csv(table.select(*columns) if columns else table, files[-1])
    rows = report.csv_refresh_report(spark, *files, store=str(tmp_path / "store"), as_of="2027-02-01 00:00:00")
    assert {r.section for r in rows.select("section").distinct().collect()} == set(report.REPORT_SECTIONS)
    stored = etl.stored_marts(spark, str(tmp_path / "store"))["user_engagement"]
    usual = etl.build_marts(spark, odd, str(tmp_path / "other"))["user_engagement"]
    later = stored.alias("a").join(usual.alias("b"), "user_id").selectExpr("a.days_since_signup - b.days_since_signup AS days").dropna()
    assert [r.days for r in later.distinct().collect()] == [23]
    write_csv(spark.read.parquet(f"{odd}/users.parquet").drop("country"), files[2])
    with pytest.raises(ValueError, match="country"):
        report.csv_refresh_report(spark, *files, store=str(tmp_path / "store"))
