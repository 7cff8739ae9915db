"""Estimates stay within their stated error of the exact figures."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelpulse.operators import approx, cleaning, marts
from reelpulse.plans.viewing import ViewingData


def _within(rows_est, rows_exact, key, est, exact, rel=0.05):
    exact_map = {tuple(r[k] for k in key): r[exact] for r in rows_exact}
    est_map = {tuple(r[k] for k in key): r[est] for r in rows_est}
    assert set(est_map) == set(exact_map)
    for k, v in exact_map.items():
        assert abs(est_map[k] - v) <= rel * v, (k, est_map[k], v)


def test_approx_daily_and_weekly_active_users(spark, sf001):
    data = ViewingData(spark, sf001)
    _within(approx.approx_daily_active_users(data.views).collect(), data.dau.collect(), ["date"], "approx_users",
            "daily_active_users")
    _within(approx.approx_weekly_active_users(data.views).collect(), data.wau.collect(), ["year", "week"],
            "approx_users", "weekly_active_users")


def test_approx_distinct_viewers_per_movie(spark, sf001):
    data = ViewingData(spark, sf001)
    exact = (data.summary.filter(F.col("duration").isNotNull()).groupBy("movie_id")
             .agg(F.count_distinct("user_id").alias("viewers")))
    _within(approx.approx_distinct_viewers_per_movie(data.summary).collect(), exact.collect(), ["movie_id"],
            "approx_viewers", "viewers")


def test_approx_top_movies_keeps_every_heavy_hitter(spark, sf001):
    data = ViewingData(spark, sf001)
    listed = data.summary.filter(F.col("duration").isNotNull())
    n = listed.count()
    counts = {r["movie_id"]: r["views"] for r in listed.groupBy("movie_id").agg(F.count(F.lit(1)).alias("views")).collect()}
    got = {r["movie_id"]: r["approx_views"] for r in approx.approx_top_movies(data.summary).collect()}
    assert {m for m, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[m] >= 0.005 * n for m in got)
    assert all(abs(got[m] - counts[m]) <= 0.05 * counts[m] for m in got)


def test_approx_genre_median_rank_error(spark, sf001):
    movies = ViewingData(spark, sf001).inputs.movies
    parsed = cleaning.parsed_movies(movies).filter(F.col("parsed").isNotNull())
    values = {}
    for r in parsed.collect():
        values.setdefault(r["genre"], []).append(r["parsed"])
    est = {r["genre"]: r for r in approx.approx_genre_median_duration(movies).collect()}
    assert set(est) == set(values)
    for genre, xs in values.items():
        xs.sort()
        n = len(xs)
        assert est[genre]["parsed"] == n
        m = est[genre]["approx_median"]
        ranks = [i + 1 for i, x in enumerate(xs) if x == m]
        assert ranks, (genre, m)
        assert min(abs(r - n / 2) for r in ranks) <= max(1, 0.01 * n), (genre, m, ranks, n)


def test_timed_views_drop_missing_times(spark, sf001):
    views = ViewingData(spark, sf001).views
    assert marts.timed_views(views).filter(F.col("timestamp").isNull()).count() == 0
