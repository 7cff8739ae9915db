"""Segments, churn risk, recommendations and the subscriber balance, on rows made up for the tests and on later views."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelpulse import schemas
from reelpulse.operators import churn, segments, subscriptions
from reelpulse.plans.viewing import ViewingData

T = dt.datetime
AS_OF = T(2027, 1, 9)
WEEK = dt.timedelta(days=7)


def _summary(spark, rows):
    """Views from (user, movie, genre, minutes, device, time) rows of titles that run 90 minutes."""
    return spark.createDataFrame([(u, m, m, g, w, 90.0, None, d, t) for u, m, g, w, d, t in rows], schemas.WATCH_SUMMARY)


def test_each_segment_at_its_limit(spark):
    def views(user, n, minutes=10.0, genres=("a", "b", "c"), devices=("Laptop",), time=T(2027, 1, 8)):
        return [(user, "M1", genres[i % len(genres)], minutes, devices[i % len(devices)], time) for i in range(n)]

    rows = (views("casual", 4) + views("allround", 5) + views("fan", 6, genres=("a", "a", "b", "a", None, "c"))
            + views("mobile", 5, devices=("Tablet", "mobile ", "TV", "MOBILE", None)) + views("heavy", 19, 5000.0) + views("nearly", 18, 5000.0)
            + views("new", 50, 90.0) + views("before", 9, time=T(2026, 12, 11, 23, 59)) + views("later", 9, time=AS_OF) + views("timeless", 9, time=None))
    signups = [("new", T(2026, 12, 10, 0, 0, 1)), ("heavy", T(2026, 12, 10)), ("idle", T(2027, 1, 8)), ("allround", None)]
    users = spark.createDataFrame([(u, None, t, "UK", "55+") for u, t in signups], schemas.CLEAN_USERS)
    found = {r.user_id: r for r in segments.user_segments(_summary(spark, rows), users).collect()}
    assert {u: r.segment for u, r in found.items()} == {
        "casual": "Casual", "allround": "All-round", "fan": "Genre fan", "mobile": "On the move", "heavy": "Heavy", "nearly": "All-round",
        "new": "New", "before": "Inactive", "later": "Inactive", "timeless": "Inactive", "idle": "Inactive"}
    assert (found["heavy"].minutes, found["fan"].top_genre, found["fan"].top_genre_share, found["mobile"].mobile_share) == (1710.0, "a", 0.6, 0.6)


def _better_ranked(scores):
    """Chance that a viewer who stopped scores higher than one who didn't, from (score, stopped) rows; ties count half."""
    import pandas as pd
    frame = pd.DataFrame(scores, columns=["score", "stopped"])
    stopped = frame["stopped"].sum()
    return (frame["score"].rank()[frame["stopped"]].sum() - stopped * (stopped + 1) / 2) / (stopped * (len(frame) - stopped))


@pytest.fixture(scope="module")
def log_and_users(spark, sf001):
    data = ViewingData(spark, sf001)
    return data.inputs.watch_logs, data.users


def test_churn_model_ranks_later_viewers_better_than_their_last_view(spark, log_and_users):
    log, users = log_and_users
    known = log.where(F.col("received_at") < F.lit(AS_OF - WEEK))
    model = churn.fit_churn_model(churn.viewer_traits(known, users, AS_OF - 2 * WEEK))
    later = churn.viewer_traits(log, users, AS_OF - WEEK)
    rows = churn.churn_risk(later, model).join(later.select("user_id", "stopped"), "user_id").collect()
    assert all(0 < r.churn_risk < 1 for r in rows)
    by_model = _better_ranked([(r.churn_risk, r.stopped) for r in rows])
    assert by_model > 0.7 and by_model > 0.05 + _better_ranked([(r.days_since_last_view, r.stopped) for r in rows])
    share, mean = sum(r.stopped for r in rows) / len(rows), sum(r.churn_risk for r in rows) / len(rows)
    assert abs(share - mean) < 0.05


def test_traits_ignore_what_arrives_later(spark, log_and_users):
    log, users = log_and_users
    moment = AS_OF - WEEK
    late = log.where(F.col("timestamp") < F.lit(moment)).withColumn("received_at", F.lit(moment))
    rows = churn.viewer_traits(log, users, moment).drop("stopped")
    assert rows.exceptAll(churn.viewer_traits(log.unionByName(late), users, moment).drop("stopped")).isEmpty()


def test_churn_without_viewers_or_with_one_outcome(spark, log_and_users):
    _, users = log_and_users
    assert churn.churn_prediction(spark.createDataFrame([], schemas.WATCH_LOGS), users).count() == 0
    everybody_returns = [(u, "M1", 5.0, None, t, t) for u in "ab" for t in (T(2027, 1, 1), T(2027, 1, 5))]
    risks = churn.churn_prediction(spark.createDataFrame(everybody_returns, schemas.WATCH_LOGS), users).collect()
    assert len(risks) == 2 and all(r.churn_risk < 0.01 for r in risks)
    only_new = [("a", "M1", 5.0, None, T(2027, 1, 8), T(2027, 1, 8))]
    assert [r.churn_risk for r in churn.churn_prediction(spark.createDataFrame(only_new, schemas.WATCH_LOGS), users).collect()] == [None]


def test_subscriber_balance_over_month_ends(spark):
    def row(user, start, end):
        return (f"{user}{start}", user, "basic", start, None, end)

    rows = [row("stays", T(2026, 10, 1), None), row("gone", T(2026, 10, 5), T(2026, 12, 1)), row("back", T(2026, 10, 5), T(2026, 10, 9)),
            row("back", T(2027, 1, 9), None), row("brief", T(2026, 12, 2), T(2026, 12, 3)), row("future", T(2027, 1, 9, 1), None),
            row("odd", T(2026, 12, 5), T(2026, 12, 4)), row(None, T(2026, 1, 1), None), row("never", None, None)]
    frame = spark.createDataFrame(rows + rows[:3], schemas.SUBSCRIPTIONS)
    found = sorted(tuple(r) for r in subscriptions.subscriber_movement(frame).collect())
    assert found == [("2026-10", 1, 1, 0, 0, 2, 0.0), ("2026-11", 2, 0, 0, 1, 1, 0.5), ("2026-12", 1, 0, 0, 0, 1, 0.0), ("2027-01", 1, 0, 1, 0, 2, 0.0)]
    assert subscriptions.subscriber_movement(frame.limit(0)).count() == 0
    assert subscriptions.subscriber_movement(frame, T(2025, 1, 1)).count() == 0
