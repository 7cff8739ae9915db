"""Results do not depend on the session time zone or partition count, and plans stay in the JVM."""

from __future__ import annotations

import pytest

from reelpulse.plans import jobs

from .compare import normalised

ZONE_SENSITIVE = ["user_engagement", "late_arrival_audit", "hourly_views", "weekday_views", "daily_active_users",
                  "weekly_active_users", "cohort_retention", "daily_genre_views", "rolling_seven_day_active_users",
                  "orphan_view_audit", "avg_dau_per_week", "weekly_stickiness"]


@pytest.fixture(scope="module")
def utc_results(spark, odd):
    return {name: normalised(getattr(jobs, name)(spark, odd).collect()) for name in ZONE_SENSITIVE}


@pytest.mark.parametrize("zone", ["America/New_York", "Australia/Lord_Howe", "Asia/Kathmandu"])
def test_same_results_in_other_session_zones(spark, odd, utc_results, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for name in ZONE_SENSITIVE:
            assert normalised(getattr(jobs, name)(spark, odd).collect()) == utc_results[name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_same_results_with_other_partition_counts(spark, odd, utc_results):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for name in ZONE_SENSITIVE:
            assert normalised(getattr(jobs, name)(spark, odd).collect()) == utc_results[name], name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
JVM_ONLY = ["watch_summary", "user_engagement", "genre_trends", "daily_active_users", "weekly_active_users",
            "top_genre_by_country", "activity_stats", "content_stats", "engagement_stats", "genre_country_matrix",
            "movie_completion_stats", "duplicate_view_audit", "input_quality_profile", "user_genre_affinity"]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


@pytest.mark.parametrize("name", ZONE_SENSITIVE + ["genre_trends", "clean_movies", "top_genres_with_others",
                                                   "genre_completion_by_country", "engagement_distribution"])
def test_same_results_without_ansi_mode(spark, odd, name):
    want = normalised(getattr(jobs, name)(spark, odd).collect())
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert normalised(getattr(jobs, name)(spark, odd).collect()) == want
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
