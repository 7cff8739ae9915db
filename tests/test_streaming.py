"""Streaming jobs: after a stop and restart on the same checkpoint, results equal the batch tables.

The view reports are made up for the test: two arrival waves, with an exact
repeat, a re-sent copy, a very late report and rows missing ids or times.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from reelpulse import schemas
from reelpulse.operators import cleaning, marts
from reelpulse.streaming import views as streams

T = dt.datetime

WAVE_1 = [
    ("U1", "M1", 50.0, "TV", T(2026, 12, 28, 10), T(2026, 12, 28, 10, 1)),
    ("U1", "M1", 50.0, "TV", T(2026, 12, 28, 10), T(2026, 12, 28, 10, 1)),
    ("U2", "M2", None, "Mobile", T(2026, 12, 28, 23, 30), T(2026, 12, 28, 23, 31)),
    ("U3", "M9", 20.0, None, T(2027, 1, 3, 23, 59), T(2027, 1, 4, 0, 5)),
    (None, "M1", 5.0, "TV", T(2027, 1, 4, 1), T(2027, 1, 4, 1, 1)),
]
WAVE_2 = [
    ("U1", "M1", 50.0, "TV", T(2026, 12, 28, 10), T(2026, 12, 30, 8)),
    ("U4", "M2", 30.0, "TV", T(2026, 12, 27, 12), T(2027, 1, 5, 9)),
    ("U2", "M1", 15.5, "TV", None, T(2027, 1, 5, 10)),
    ("U9", None, 1.0, "TV", T(2027, 1, 5, 11), T(2027, 1, 5, 12)),
    ("U2", "M1", float("nan"), "TV", T(2027, 1, 4, 0, 30), T(2027, 1, 5, 12)),
]


@pytest.fixture(scope="module")
def setting(spark):
    movies = spark.createDataFrame([("M1", "One", "Drama", "100", 2001), ("M2", "Two", None, "0", 2002)],
                                   schemas.MOVIES)
    users = spark.createDataFrame([("U1", "Ann", T(2026, 1, 1), "UK", "18-24"), ("U2", "Bob", None, None, None),
                                   ("U2", "Bob", None, None, None), ("U4", "Cy", T(2027, 1, 8), "USA", "55+")],
                                  schemas.USERS)
    return cleaning.clean_movies(movies), cleaning.clean_users(users)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def _run_two_waves(spark, start):
    root = tempfile.mkdtemp(prefix="reelpulse-stream-")
    source = os.path.join(root, "arrivals")
    table, checkpoint = streams.stream_folder(root, "out")
    for wave in (WAVE_1, WAVE_2):
        spark.createDataFrame(wave, schemas.WATCH_LOGS).coalesce(1).write.mode("append").parquet(source)
        query = start(streams.read_view_stream(spark, source, files_per_batch=1), table, checkpoint)
        query.awaitTermination()
    all_rows = spark.createDataFrame(WAVE_1 + WAVE_2, schemas.WATCH_LOGS)
    return table, cleaning.clean_watch_logs(all_rows)


def test_watch_summary_appends_every_row_once(spark, setting):
    movies, _ = setting
    table, views = _run_two_waves(spark, lambda s, t, c: streams.stream_watch_summary(s, movies, t, c))
    got = spark.read.schema(schemas.WATCH_SUMMARY).parquet(table)
    assert _sorted(got.collect()) == _sorted(marts.watch_summary(views, movies).collect())


def test_active_users_by_day_and_week(spark):
    table, views = _run_two_waves(spark, streams.stream_daily_active_users)
    got = spark.read.schema(schemas.DAILY_ACTIVE_USERS).parquet(table)
    assert _sorted(got.collect()) == _sorted(marts.daily_active_users(views).collect())
    table, views = _run_two_waves(spark, streams.stream_weekly_active_users)
    got = spark.read.schema(schemas.WEEKLY_ACTIVE_USERS).parquet(table)
    assert _sorted(got.collect()) == _sorted(marts.weekly_active_users(views).collect())
    assert {(r["year"], r["week"]) for r in got.collect()} == {(2026, 52), (2026, 53), (2027, 1)}


def test_active_users_keep_one_state_and_survive_a_repeated_batch(spark, tmp_path):
    """Only the users seen are kept as state, and a batch that was stopped before its end counts once."""
    source, (table, checkpoint) = str(tmp_path / "arrivals"), streams.stream_folder(str(tmp_path), "weekly")
    for wave in (WAVE_1, WAVE_2):
        spark.createDataFrame(wave, schemas.WATCH_LOGS).coalesce(1).write.mode("append").parquet(source)
        query = streams.stream_weekly_active_users(streams.read_view_stream(spark, source), table, checkpoint)
        query.awaitTermination()
        assert len(query.lastProgress["stateOperators"]) == 1
    want = _sorted(marts.weekly_active_users(cleaning.clean_watch_logs(spark.read.parquet(source))).collect())
    assert _sorted(spark.read.parquet(table).collect()) == want
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    query = streams.stream_weekly_active_users(streams.read_view_stream(spark, source), table, checkpoint)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1
    assert _sorted(spark.read.parquet(table).collect()) == want


def test_hourly_windows_count_late_rows(spark):
    table, views = _run_two_waves(spark, streams.stream_hourly_view_windows)
    got = {r["window_start"]: (r["views"], r["watch_time"]) for r in spark.read.parquet(table).collect()}
    assert got[T(2026, 12, 28, 10)] == (3, 150.0)
    assert got[T(2026, 12, 27, 12)] == (1, 30.0)
    assert sum(v for v, _ in got.values()) == views.filter("timestamp is not null").count()


def test_genre_trends(spark, setting):
    movies, users = setting
    table, views = _run_two_waves(spark, lambda s, t, c: streams.stream_genre_trends(s, movies, users, t, c))
    got = spark.read.schema(schemas.GENRE_TRENDS).parquet(table)
    want = marts.genre_trends(marts.watch_summary(views, movies), users)
    assert _sorted(got.collect()) == _sorted(want.collect())


def test_batches_read_prepared_tables(spark, setting, tmp_path):
    """Cleaning the catalogue and the profiles takes aggregations, which no batch may repeat."""
    movies, users = setting
    source = str(tmp_path / "arrivals")
    spark.createDataFrame(WAVE_1, schemas.WATCH_LOGS).write.parquet(source)
    plans = []
    for name, start in {"summary": lambda v, t, c: streams.stream_watch_summary(v, movies, t, c),
                        "trends": lambda v, t, c: streams.stream_genre_trends(v, movies, users, t, c)}.items():
        query = start(streams.read_view_stream(spark, source), *streams.stream_folder(str(tmp_path), name))
        query.awaitTermination()
        plans.append(query._jsq.explainInternal(False))
    assert all("Join" in plan and "median" not in plan for plan in plans)
    assert "Aggregate" not in plans[0]


def test_user_engagement_upsert(spark, setting):
    _, users = setting
    as_of = T(2027, 1, 9)
    table, views = _run_two_waves(
        spark, lambda s, t, c: streams.stream_user_engagement_upsert(s, users, t, c, as_of))
    got = streams.read_engagement_table(spark, table)
    assert _sorted(got.collect()) == _sorted(marts.user_engagement(views, users, as_of).collect())


def test_profiles_are_joined_where_the_totals_lie(spark, setting, tmp_path):
    """The shuffles of a batch are those of the views and the profiles; the totals are not shuffled again."""
    _, users = setting
    source = str(tmp_path / "arrivals")
    spark.createDataFrame(WAVE_1, schemas.WATCH_LOGS).write.parquet(source)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query = streams.stream_user_engagement_upsert(streams.read_view_stream(spark, source), users,
                                                      *streams.stream_folder(str(tmp_path), "users"))
        query.awaitTermination()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = query._jsq.explainInternal(False)
    assert "Join" in plan and plan.count("Exchange hashpartitioning") == 2
