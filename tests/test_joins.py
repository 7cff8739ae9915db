"""The shuffle-join path taken above the broadcast limit gives the same rows as the broadcast path."""

from __future__ import annotations

import pytest

from reelpulse.operators import marts
from reelpulse.operators.joins import fits_broadcast
from reelpulse.plans import jobs
from reelpulse.plans.viewing import ViewingData

from .compare import normalised


def test_size_check_reads_at_most_the_limit(spark, sf001):
    movies = ViewingData(spark, sf001).inputs.movies
    n = movies.count()
    assert fits_broadcast(movies, n) and not fits_broadcast(movies, n - 1)


def test_summary_without_broadcast(spark, odd):
    data = ViewingData(spark, odd)
    plain = marts.watch_summary(data.views, data.movies, broadcast_movies=False)
    assert normalised(plain.collect()) == normalised(data.summary.collect())


@pytest.mark.parametrize("name", ["watch_summary", "user_engagement", "genre_trends", "top_movies_by_country",
                                  "co_watched_movies", "orphan_view_audit", "country_daily_active_users"])
def test_same_rows_with_shuffle_joins_only(spark, odd, name, monkeypatch):
    want = normalised(getattr(jobs, name)(spark, odd).collect())
    monkeypatch.setattr(ViewingData, "broadcast_movies", property(lambda self: False))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(jobs, name)(spark, odd)
        plan = df._jdf.queryExecution().executedPlan().toString()
        got = normalised(df.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" not in plan
    assert got == want
