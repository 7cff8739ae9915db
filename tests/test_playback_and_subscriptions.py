"""Sessions, moments and subscriptions at their limits, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from reelpulse import schemas
from reelpulse.operators import dashboard, experiments, playback, subscriptions

T = dt.datetime
MINUTE = dt.timedelta(minutes=1)


def _events(spark, rows):
    """Reports from (user, movie, time) rows."""
    return spark.createDataFrame([(user, movie, "TV", "progress", 0.0, time) for user, movie, time in rows], schemas.PLAYBACK_EVENTS)


def test_a_gap_of_exactly_the_limit_stays_in_the_session(spark):
    start = T(2027, 1, 1, 9, 50)
    times = [start, start + 30 * MINUTE, start + 60 * MINUTE, start + 90 * MINUTE + dt.timedelta(microseconds=1)]
    rows = [("U1", m, t) for m, t in zip(["M2", None, "M1", None], times, strict=True)] + [("U1", "M2", times[2])]
    found = sorted(tuple(r) for r in playback.playback_sessions(_events(spark, rows)).collect())
    assert found == [("U1", times[0], times[2], 4, 2, "M1"), ("U1", times[3], times[3], 1, 0, None)]
    shorter = playback.playback_sessions(_events(spark, rows), gap=29 * MINUTE)
    assert shorter.count() == 4


def test_one_busy_user_is_spread_over_slices(spark):
    """A user who reports all the time has one session; no window holds more than an hour of reports or one row per run."""
    start = T(2027, 1, 1)
    rows = [("bot", f"M{i % 7}", start + i * MINUTE) for i in range(3 * 1440)] + [("U1", "M1", start)]
    sessions = {r.user_id: r for r in playback.playback_sessions(_events(spark, rows)).collect()}
    assert (sessions["bot"].reports, sessions["bot"].movies, sessions["bot"].session_end) == (4320, 7, start + 4319 * MINUTE)
    hours = playback.peak_concurrent_viewers(spark.createDataFrame(list(sessions.values())).withColumns(
        {c: F.col(c).cast("timestamp_ntz") for c in ("session_start", "session_end")})).orderBy("hour_start").collect()
    assert [(r.viewers, r.peak_viewers) for r in hours] == [(2, 2)] + [(1, 1)] * 71


def test_viewers_at_the_same_moment_match_a_plain_count(spark):
    draw = random.Random(3)
    day, sessions = T(2027, 1, 1), []
    for user in range(60):
        at = day
        for _ in range(6):
            at += draw.randint(31, 200) * MINUTE
            end = at + draw.choice([0, 5, 60, 200]) * MINUTE
            sessions.append((f"U{user}", at, end))
            at = end
    table = spark.createDataFrame(sessions, "user_id string, session_start timestamp_ntz, session_end timestamp_ntz")
    found = {r.hour_start: tuple(r)[1:] for r in playback.peak_concurrent_viewers(table).collect()}
    hour = day
    while hour < max(s[2] for s in sessions) + 60 * MINUTE:
        inside = [s for s in sessions if s[1] < hour + 60 * MINUTE and s[2] >= hour]
        counts = {m: sum(a <= m <= b for _, a, b in inside) for m in (max(s[1], hour) for s in inside)}
        expected = (len({s[0] for s in inside}), max(counts.values()), min(m for m in counts if counts[m] == max(counts.values()))) if inside else None
        assert found.get(hour) == expected
        hour += 60 * MINUTE


def test_users_who_come_back_count_again(spark):
    first = T(2026, 1, 31)
    days = dt.timedelta(days=1)
    rows = [("S1", "U1", "Basic", first, None, first + 30 * days), ("S2", "U1", "Basic", first + 60 * days, None, None),
            ("S2", "U1", "Basic", first + 60 * days, None, None), ("S3", "U2", None, first, None, first - days),
            ("S4", None, None, first, None, None), ("S5", "U3", None, None, None, None)]
    table = spark.createDataFrame(rows, schemas.SUBSCRIPTIONS)
    found = sorted(tuple(r) for r in subscriptions.subscriber_retention(table, as_of=first + 90 * days).collect())
    assert found == [("2026-01", 0, 2, 1, 0.5), ("2026-01", 1, 2, 0, 0.0), ("2026-01", 2, 2, 1, 0.5), ("2026-01", 3, 2, 1, 0.5)]


def test_views_that_arrive_after_the_cutoff_change_nothing(spark):
    cutoff, hour = subscriptions.DEFAULT_CUTOFF, dt.timedelta(hours=1)
    subscribed = spark.createDataFrame([("S1", "U1", "Basic", cutoff - 49 * hour, None, cutoff + hour), ("S2", "U2", "Basic", cutoff, None, None)],
                                       schemas.SUBSCRIPTIONS)
    known = [("U1", "M1", 10.0, "TV", cutoff - 25 * hour, cutoff - hour), ("U1", "M1", None, "TV", cutoff - 26 * hour, cutoff - hour)]
    late = [("U1", "M1", 99.0, "TV", cutoff - hour, cutoff), ("U2", "M1", 99.0, "TV", cutoff, cutoff + hour)]
    snapshots = [sorted(tuple(r) for r in subscriptions.subscriber_churn_snapshot(subscribed, spark.createDataFrame(rows, schemas.WATCH_LOGS)).collect())
                 for rows in (known, known + late)]
    assert snapshots[0] == snapshots[1] == [("U1", 2, 2, 10.0, 1 if (cutoff - 25 * hour).date() == (cutoff - 26 * hour).date() else 2, 1, True),
                                            ("U2", 0, 0, 0.0, 0, None, False)]


def test_readout_of_a_worked_example(spark):
    start = T(2027, 1, 1)
    users = [("a1", "A"), ("a2", "A"), ("a3", "A"), ("b1", "B"), ("b2", "B")]
    views = [("a1", 1), ("a1", 2), ("b1", 1), ("b1", 1), ("b1", 3), ("b2", 4), ("a2", 30), ("other", 1)]  # a2's view is too late
    table = spark.createDataFrame([(u, "M1", 10.0, "TV", start + day * dt.timedelta(days=1)) for u, day in views], schemas.CLEAN_VIEWS)
    assigned = spark.createDataFrame(users, "user_id string, variant string")
    found = {r.metric: r for r in experiments.ab_test_readout(assigned, table, start, start + dt.timedelta(days=14)).collect()}
    row = found["views"]  # A: 2, 0, 0 and B: 3, 1
    error = math.sqrt((4 / 3) / 3 + 2 / 2)
    assert (row.users_a, row.users_b, row.mean_b, row.significant) == (3, 2, 2.0, False)
    assert (row.mean_a, row.difference, row.standard_error) == pytest.approx((2 / 3, 4 / 3, error))
    assert (row.ci_low, row.ci_high) == pytest.approx((4 / 3 - 1.96 * error, 4 / 3 + 1.96 * error))
    assert found["active_days"].mean_b == 1.5 and found["watch_time"].mean_b == 20.0
    alone = experiments.ab_test_readout(assigned.where("user_id <> 'b2'"), table, start, T(2028, 1, 1)).first()
    assert alone.users_b == 1 and alone.standard_error is None and alone.significant is None


def test_cube_of_repeated_viewers(spark):
    day = T(2027, 1, 1)
    rows = [("U1", "Drama", day), ("U1", "Drama", day), ("U1", "Comedy", day), ("U1", "Drama", day + dt.timedelta(days=1)), ("U2", "Drama", day)]
    summary = spark.createDataFrame([(u, "M", "t", g, 1.0, 9.0, 0.1, "TV", t) for u, g, t in rows], schemas.WATCH_SUMMARY)
    users = spark.createDataFrame([("U1", "n", day, "UK", "55+"), ("U2", "n", day, "UK", "18-24")], schemas.USERS)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in dashboard.dashboard_cube(summary, users).collect()}
    assert found[None, None, None, None] == (5, 2, 5.0)
    assert found[None, "UK", None, "Drama"] == (4, 2, 4.0)
    assert found[day.date(), None, "55+", None] == (3, 1, 3.0)
    assert dashboard.dashboard_cube(summary.where("false"), users).count() == 0
