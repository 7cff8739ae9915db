"""Laws that hold for any input with unique catalogue and profile keys, checked on the odd tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelpulse.functions import iso_week, iso_year
from reelpulse.operators import activity, regional
from reelpulse.plans.viewing import ViewingData


@pytest.fixture(scope="module")
def data(spark, odd):
    return ViewingData(spark, odd)


def test_one_summary_row_per_view_with_both_ids(data):
    logs = data.inputs.watch_logs
    assert data.summary.count() == logs.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()).count()


def test_user_totals_add_up(data):
    users = data.engagement.agg(F.sum("watch_count"), F.sum("watch_time")).first()
    views = data.summary.agg(F.count(F.lit(1)), F.sum("watch_time")).first()
    assert users[0] == views[0]
    assert math.isclose(users[1], views[1], rel_tol=1e-12)


def test_completion_is_null_or_a_share(data):
    bad = data.summary.filter(F.col("watch_completion").isNotNull()
                              & ((F.col("watch_completion") < 0) | (F.col("watch_completion") > 1)))
    assert bad.count() == 0


def test_country_shares_sum_to_one(data):
    for row in data.trends.groupBy("country").agg(F.sum("popularity_score").alias("s")).collect():
        assert math.isclose(row["s"], 1.0, rel_tol=1e-12), row


def test_daily_never_exceeds_weekly(data):
    days = data.dau.select(iso_year("date").alias("year"), iso_week("date").alias("week"), "daily_active_users")
    joined = days.join(data.wau, ["year", "week"])
    assert joined.filter(F.col("daily_active_users") > F.col("weekly_active_users")).count() == 0
    assert data.stickiness.filter((F.col("stickiness") <= 0) | (F.col("stickiness") > 1)).count() == 0


def test_hour_and_weekday_counts_add_up(data):
    timed = data.summary.filter(F.col("timestamp").isNotNull()).count()
    assert data.hourly.agg(F.sum("views")).first()[0] == timed
    assert activity.weekday_views(data.summary).agg(F.sum("views")).first()[0] == timed


def test_dominance_counts_every_country_once(data):
    countries = data.trends.select("country").distinct().count()
    assert regional.genre_dominance(data.top_genre).agg(F.sum("country_count")).first()[0] == countries
