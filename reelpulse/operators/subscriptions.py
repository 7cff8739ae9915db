"""Paid subscriptions: how long subscribers stay, and what was known about them before they left.

A subscription runs at a moment if it has started by then and has no end or a
later one. Each row is compared with the moments it is asked about, so neither
a re-sent copy nor a user with many subscriptions needs a gathered list.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF
from ..functions import calendar_date
from .cleaning import CLEAN_VIEWS_CTE, clean_watch_logs
from .sqltext import with_ctes

DEFAULT_CUTOFF = _dt.datetime(2026, 12, 26)
DEFAULT_HORIZON = _dt.timedelta(days=14)
PERIOD_DAYS = 30


def runs_at(moment: Column) -> Column:
    """Whether a subscription row runs at ``moment``."""
    return F.coalesce((F.col("started_at") <= moment) & (F.col("ended_at").isNull() | (F.col("ended_at") > moment)), F.lit(False))


def whole_days(interval: Column) -> Column:
    """Whole days of an interval that isn't negative."""
    return F.extract(F.lit("DAY"), interval).cast("long")


def subscriber_retention(subscriptions: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per month of first start and period of 30 days: users who have reached it by ``as_of``, and how many then subscribe.

    Users who left and came back count again from then on. Rows without user or
    start are left out.
    """
    known = subscriptions.where("user_id IS NOT NULL AND started_at IS NOT NULL")
    since = F.lit(as_of) - F.col("first_start")
    users = known.groupBy("user_id").agg(F.min("started_at").alias("first_start")).where(F.col("first_start") <= F.lit(as_of)).withColumns(
        {"start_month": F.date_format("first_start", "yyyy-MM"), "periods": F.floor(whole_days(since) / PERIOD_DAYS).cast("int")})
    every = F.sequence(F.lit(0), F.col("periods"))
    reached = (users.groupBy("start_month", "periods").agg(F.count(F.lit(1)).alias("users"))
               .select("start_month", F.explode(every).alias("period"), "users")
               .groupBy("start_month", "period").agg(F.sum("users").alias("subscribers")))
    running = F.filter(every, lambda n: runs_at(F.col("first_start") + n * F.lit(_dt.timedelta(days=PERIOD_DAYS))))
    retained = (known.select("user_id", "started_at", "ended_at").join(users, "user_id")
                .select("user_id", "start_month", F.explode(running).alias("period")).distinct()
                .groupBy("start_month", "period").agg(F.count(F.lit(1)).alias("retained")))
    kept = F.coalesce("retained", F.lit(0).cast("long"))
    return reached.join(retained, ["start_month", "period"], "left").select(
        "start_month", "period", "subscribers", kept.alias("retained"), (kept / F.col("subscribers")).alias("retention_rate"))


def subscriber_churn_snapshot(subscriptions: DataFrame, watch_logs: DataFrame, cutoff: _dt.datetime = DEFAULT_CUTOFF,
                              horizon: _dt.timedelta = DEFAULT_HORIZON) -> DataFrame:
    """Per subscriber at ``cutoff``: tenure and viewing known by then, and whether they have left ``horizon`` later.

    Views that happened or arrived at ``cutoff`` or later don't count, so the
    columns hold only what a prediction made on that day could use.
    """
    subscribers = (subscriptions.where("user_id IS NOT NULL").groupBy("user_id")
                   .agg(F.min("started_at").alias("first_start"), F.bool_or(runs_at(F.lit(cutoff))).alias("subscribed"),
                        F.bool_or(runs_at(F.lit(cutoff + horizon))).alias("stays")).where("subscribed"))
    known = clean_watch_logs(watch_logs.where((F.col("timestamp") < F.lit(cutoff)) & (F.col("received_at") < F.lit(cutoff))))
    days = known.groupBy("user_id", calendar_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("views"), F.sum("watch_time").alias("watch_time"), F.max("timestamp").alias("last_view"))
    viewing = days.groupBy("user_id").agg(F.sum("views").alias("views"), F.sum("watch_time").alias("watch_time"),
                                          F.count(F.lit(1)).alias("active_days"), F.max("last_view").alias("last_view"))
    none = F.lit(0).cast("long")
    return subscribers.join(viewing, "user_id", "left").select(
        "user_id", whole_days(F.lit(cutoff) - F.col("first_start")).alias("days_subscribed"), F.coalesce("views", none).alias("views"),
        F.coalesce("watch_time", F.lit(0.0)).alias("watch_time"), F.coalesce("active_days", none).alias("active_days"),
        whole_days(F.lit(cutoff) - F.col("last_view")).alias("days_since_last_view"), (~F.col("stays")).alias("churned"))


def subscriber_movement(subscriptions: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per month up to ``as_of``: subscribers it opens with, gains, wins back, loses and closes with.

    Someone who leaves and returns within a month is no loss. Each
    subscription is laid out over the months it touches, then folded per user
    and month. Rows without user or start are left out.
    """
    known = subscriptions.where("user_id IS NOT NULL AND started_at IS NOT NULL")
    moment, month = _dt.timedelta(microseconds=1), F.expr("INTERVAL 1 MONTH")
    last = F.trunc(F.lit(as_of - moment).cast("date"), "month")

    def months(first: Column, final: Column) -> Column:
        return F.explode(F.when(first <= final, F.sequence(first, F.greatest(first, final), month)))

    # A start on the first moment of a month also counts for the close of the month before.
    begins = F.trunc((F.col("started_at") - F.lit(moment)).cast("date"), "month")
    ends = F.least(F.trunc(F.col("ended_at").cast("date"), "month"), last)
    opening = F.col("month").cast("timestamp_ntz")
    closing = F.least(F.add_months("month", 1).cast("timestamp_ntz"), F.lit(as_of))
    held = (known.select("user_id", "started_at", "ended_at", months(begins, ends).alias("month"))
            .groupBy("user_id", "month").agg(F.bool_or(runs_at(opening)).alias("opens"), F.bool_or(runs_at(closing)).alias("closes"))
            .where("opens OR closes"))
    first_starts = known.groupBy("user_id").agg(F.min("started_at").alias("first_start"))
    gained, before = F.col("closes") & ~F.col("opens"), F.col("first_start") < opening
    counts = held.join(first_starts, "user_id").groupBy("month").agg(
        F.count_if("opens").alias("opening"), F.count_if(gained & ~before).alias("joined"), F.count_if(gained & before).alias("returned"),
        F.count_if(F.col("opens") & ~F.col("closes")).alias("lost"), F.count_if("closes").alias("closing"))
    every = known.agg(F.trunc(F.min("started_at").cast("date"), "month").alias("first")).select(months(F.col("first"), last).alias("month"))
    none = F.lit(0).cast("long")
    return every.join(counts, "month", "left").select(
        F.date_format("month", "yyyy-MM").alias("month"), *[F.coalesce(c, none).alias(c) for c in ("opening", "joined", "returned", "lost", "closing")],
        F.try_divide("lost", "opening").alias("churn_rate"))


SUBSCRIBER_RETENTION_SQL = r"""
WITH known AS (SELECT * FROM subscriptions WHERE user_id IS NOT NULL AND started_at IS NOT NULL),
first_starts AS (SELECT user_id, min(started_at) AS first_start FROM known GROUP BY user_id),
reached AS (
  SELECT user_id, first_start, n::INT AS period, first_start + n * INTERVAL 30 DAY AS moment
  FROM first_starts, range(0, 200) AS numbers(n) WHERE first_start + n * INTERVAL 30 DAY <= TIMESTAMP '2027-01-09'),
checked AS (
  SELECT r.*, EXISTS (SELECT 1 FROM known k WHERE k.user_id = r.user_id AND k.started_at <= r.moment
                      AND (k.ended_at IS NULL OR k.ended_at > r.moment)) AS running
  FROM reached r)
SELECT strftime(first_start, '%Y-%m') AS start_month, period, count(*) AS subscribers,
       count(*) FILTER (running) AS retained, retained / subscribers AS retention_rate
FROM checked GROUP BY start_month, period
"""

SUBSCRIBER_CHURN_SNAPSHOT_SQL = with_ctes(r"""
subscribers AS (
  SELECT user_id, min(started_at) AS first_start,
         bool_or(coalesce(started_at <= TIMESTAMP '2026-12-26' AND (ended_at IS NULL OR ended_at > TIMESTAMP '2026-12-26'), false)) AS subscribed,
         bool_or(coalesce(started_at <= TIMESTAMP '2027-01-09' AND (ended_at IS NULL OR ended_at > TIMESTAMP '2027-01-09'), false)) AS stays
  FROM subscriptions WHERE user_id IS NOT NULL GROUP BY user_id)
""", CLEAN_VIEWS_CTE.replace("FROM watch_logs\n  WHERE", "FROM watch_logs\n  WHERE received_at < TIMESTAMP '2026-12-26' AND"), r"""
viewing AS (
  SELECT user_id, count(*) AS views, sum(watch_time) AS watch_time, count(DISTINCT "timestamp"::DATE) AS active_days, max("timestamp") AS last_view
  FROM clean_views WHERE "timestamp" < TIMESTAMP '2026-12-26' GROUP BY user_id)
""", r"""
SELECT user_id, date_sub('day', first_start, TIMESTAMP '2026-12-26') AS days_subscribed, coalesce(views, 0) AS views,
       coalesce(watch_time, 0.0) AS watch_time, coalesce(active_days, 0) AS active_days,
       date_sub('day', last_view, TIMESTAMP '2026-12-26') AS days_since_last_view, NOT stays AS churned
FROM subscribers LEFT JOIN viewing USING (user_id) WHERE subscribed
""")

SUBSCRIBER_MOVEMENT_SQL = r"""
WITH known AS (SELECT DISTINCT user_id, started_at, ended_at FROM subscriptions WHERE user_id IS NOT NULL AND started_at IS NOT NULL),
months AS (
  SELECT month_start, least(month_start + INTERVAL 1 MONTH, TIMESTAMP '2027-01-09') AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(started_at))::TIMESTAMP, TIMESTAMP '2027-01-08 23:59:59.999999', INTERVAL 1 MONTH)) AS month_start
        FROM known)),
users_by_month AS (
  SELECT month_start, user_id, min(started_at) < month_start AS known_before,
         bool_or(started_at <= month_start AND (ended_at IS NULL OR ended_at > month_start)) AS opens,
         bool_or(started_at <= month_end AND (ended_at IS NULL OR ended_at > month_end)) AS closes
  FROM months, known GROUP BY month_start, user_id)
SELECT strftime(month_start, '%Y-%m') AS month, count(*) FILTER (opens) AS opening,
       count(*) FILTER (closes AND NOT opens AND NOT known_before) AS joined, count(*) FILTER (closes AND NOT opens AND known_before) AS returned,
       count(*) FILTER (opens AND NOT closes) AS lost, count(*) FILTER (closes) AS closing, lost / nullif(opening, 0) AS churn_rate
FROM users_by_month GROUP BY month_start
"""
