"""The five reporting tables and the enriched view rows they share.

``watch_summary`` joins each cleaned view to its movie. The catalogue is
bounded (it does not grow with views or users), so it is broadcast once its
size is checked; otherwise the join is a shuffle join, where adaptive
execution splits the partitions of hot movies. Profiles grow with the data
and are never broadcast by hint: per-user and per-(user, genre) aggregates
are built first, so hot users collapse to one row before any shuffle on
user_id.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF
from ..functions import (avg_daily_watch, calendar_date, days_since_signup, engagement_level, iso_week, iso_year,
                         watch_completion)
from .cleaning import CLEAN_MOVIES_CTE, CLEAN_USERS_CTE, CLEAN_VIEWS_CTE, PARSED_MOVIES_CTE
from .joins import fits_broadcast, maybe_broadcast
from .sqltext import with_ctes

WATCH_SUMMARY_COLUMNS = ("user_id", "movie_id", "title", "genre", "watch_time", "duration", "watch_completion",
                         "device", "timestamp")
USER_ENGAGEMENT_COLUMNS = ("user_id", "watch_time", "watch_count", "name", "country", "age_group", "signup_date",
                           "days_since_signup", "avg_daily_watch", "engagement_level")


def watch_summary(views: DataFrame, movies: DataFrame, broadcast_movies: bool | None = None) -> DataFrame:
    """One row per cleaned view with title, genre, running time and completion share.

    A view of an unlisted movie keeps null title, genre and duration.
    ``broadcast_movies`` None checks the catalogue's size first.
    """
    if broadcast_movies is None:
        broadcast_movies = fits_broadcast(movies)
    catalogue = maybe_broadcast(movies.select("movie_id", "title", "genre", "duration"), broadcast_movies)
    return views.join(catalogue, "movie_id", "left").select(
        *[watch_completion("watch_time", "duration").alias(c) if c == "watch_completion" else c
          for c in WATCH_SUMMARY_COLUMNS])


def per_user_totals(views: DataFrame) -> DataFrame:
    """Minutes and views per user_id, repeats included."""
    return views.groupBy("user_id").agg(F.sum("watch_time").alias("watch_time"),
                                        F.count(F.lit(1)).alias("watch_count"))


def user_engagement(views: DataFrame, users: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF,
                    include_inactive: bool = False) -> DataFrame:
    """Per-user minutes, views, tenure, average daily minutes and tier.

    Users come from the views, so an id no profile lists still gets a row
    (with null profile columns). ``include_inactive`` adds every profiled
    user without a view, with 0 minutes and 0 views.
    """
    return engagement_of_totals(per_user_totals(views), users, as_of, include_inactive)


def engagement_of_totals(totals: DataFrame, users: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF,
                         include_inactive: bool = False) -> DataFrame:
    """``user_engagement`` from rows (user_id, watch_time, watch_count), one per user."""
    profile = users.select("user_id", "name", "country", "age_group", "signup_date")
    if include_inactive:
        joined = (totals.join(profile, "user_id", "full")
                  .withColumns({"watch_time": F.coalesce(F.col("watch_time"), F.lit(0.0)),
                                "watch_count": F.coalesce(F.col("watch_count"), F.lit(0).cast("long"))}))
    else:
        joined = totals.join(profile, "user_id", "left")
    return joined.select(*engagement_columns(as_of))


def engagement_columns(as_of: _dt.datetime | str) -> list:
    """The per-user output columns, from user_id, watch_time, watch_count and the profile columns."""
    days = days_since_signup("signup_date", as_of)
    avg = avg_daily_watch("watch_time", days)
    return ["user_id", "watch_time", "watch_count", "name", "country", "age_group", "signup_date",
            days.alias("days_since_signup"), avg.alias("avg_daily_watch"),
            engagement_level(avg).alias("engagement_level")]


def genre_trends(summary: DataFrame, users: DataFrame) -> DataFrame:
    """Views per (country, genre) and each genre's share of its country's views.

    Views of unlisted movies (null genre) and of unprofiled users (no
    country) are left out. Views are first counted per (user_id, genre), so
    the shuffle toward the profiles carries one row per pair, not per view;
    the share is a window over the tiny (country, genre) aggregate.
    """
    return trends_of_viewers(viewer_genres(summary), users)


def viewer_genres(summary: DataFrame) -> DataFrame:
    """Minutes and views per user and genre, null genres included: what the per-user and per-country tables start from."""
    return summary.groupBy("user_id", "genre").agg(F.sum("watch_time").alias("watch_time"), F.count(F.lit(1)).alias("watch_count"))


def trends_of_viewers(viewers: DataFrame, users: DataFrame) -> DataFrame:
    """``genre_trends`` from the rows of ``viewer_genres``."""
    counts = (viewers.filter(F.col("genre").isNotNull()).select("user_id", "genre", "watch_count").join(users.select("user_id", "country"), "user_id")
              .filter(F.col("country").isNotNull())
              .groupBy("country", "genre").agg(F.sum("watch_count").alias("watch_count")))
    total = F.sum("watch_count").over(Window.partitionBy("country"))
    return counts.select("country", "genre", "watch_count",
                         (F.col("watch_count") / total).alias("popularity_score"))


def timed_views(views: DataFrame) -> DataFrame:
    """Cleaned views that have an event time."""
    return views.filter(F.col("timestamp").isNotNull())


def daily_active_users(views: DataFrame) -> DataFrame:
    """Distinct user_id per calendar date of the event time; idle days have no row."""
    return (timed_views(views).groupBy(calendar_date("timestamp").alias("date"))
            .agg(F.count_distinct("user_id").alias("daily_active_users")))


def weekly_active_users(views: DataFrame) -> DataFrame:
    """Distinct user_id per ISO week (ISO week-numbering year and week)."""
    return (timed_views(views)
            .groupBy(iso_year("timestamp").alias("year"), iso_week("timestamp").alias("week"))
            .agg(F.count_distinct("user_id").alias("weekly_active_users")))


WATCH_SUMMARY_CTE = r"""
watch_summary AS (
  SELECT v.user_id, v.movie_id, m.title, m.genre, v.watch_time, m.duration,
         CASE WHEN m.duration IS NULL THEN NULL
              WHEN m.duration = 0 THEN CASE WHEN v.watch_time > 0 THEN 1.0 WHEN v.watch_time < 0 THEN 0.0 END
              ELSE least(greatest(v.watch_time / m.duration, 0.0), 1.0) END AS watch_completion,
         v.device, v."timestamp"
  FROM clean_views v LEFT JOIN clean_movies m ON v.movie_id = m.movie_id)
"""

USER_ENGAGEMENT_CTE = r"""
per_user AS (
  SELECT user_id, sum(watch_time) AS watch_time, count(*) AS watch_count FROM clean_views GROUP BY user_id),
engaged AS (
  SELECT p.user_id, p.watch_time, p.watch_count, u.name, u.country, u.age_group, u.signup_date,
         CAST(floor(date_diff('microsecond', u.signup_date, TIMESTAMP '2027-01-09 00:00:00')
                    / CAST(86400000000 AS DOUBLE)) AS BIGINT) AS days_since_signup
  FROM per_user p LEFT JOIN clean_users u ON p.user_id = u.user_id),
averaged AS (
  SELECT *, CASE WHEN days_since_signup IS NULL OR watch_time = 0 THEN 0.0
                 WHEN days_since_signup = 0 THEN CASE WHEN watch_time > 0 THEN CAST('inf' AS DOUBLE)
                                                      WHEN watch_time < 0 THEN CAST('-inf' AS DOUBLE) ELSE 0.0 END
                 ELSE watch_time / days_since_signup END AS avg_daily_watch
  FROM engaged),
user_engagement AS (
  SELECT user_id, watch_time, watch_count, name, country, age_group, signup_date, days_since_signup,
         avg_daily_watch,
         CASE WHEN avg_daily_watch > 120 THEN 'Heavy' WHEN avg_daily_watch > 30 THEN 'Medium'
              WHEN avg_daily_watch > 0 THEN 'Light' END AS engagement_level
  FROM averaged)
"""

USER_ENGAGEMENT_WITH_INACTIVE_CTE = r"""
inactive AS (
  SELECT u.user_id, 0.0 AS watch_time, CAST(0 AS BIGINT) AS watch_count, u.name, u.country, u.age_group,
         u.signup_date,
         CAST(floor(date_diff('microsecond', u.signup_date, TIMESTAMP '2027-01-09 00:00:00')
                    / CAST(86400000000 AS DOUBLE)) AS BIGINT) AS days_since_signup,
         0.0 AS avg_daily_watch, CAST(NULL AS VARCHAR) AS engagement_level
  FROM clean_users u WHERE u.user_id NOT IN (SELECT user_id FROM clean_views)),
user_engagement_all AS (SELECT * FROM user_engagement UNION ALL SELECT * FROM inactive)
"""

GENRE_TRENDS_CTE = r"""
genre_trends AS (
  SELECT u.country, w.genre, count(*) AS watch_count,
         count(*) / sum(count(*)) OVER (PARTITION BY u.country) AS popularity_score
  FROM watch_summary w JOIN clean_users u ON w.user_id = u.user_id
  WHERE w.genre IS NOT NULL
  GROUP BY u.country, w.genre)
"""

DAILY_ACTIVE_USERS_CTE = r"""
daily_active_users AS (
  SELECT CAST("timestamp" AS DATE) AS date, count(DISTINCT user_id) AS daily_active_users
  FROM clean_views WHERE "timestamp" IS NOT NULL GROUP BY 1)
"""

WEEKLY_ACTIVE_USERS_CTE = r"""
weekly_active_users AS (
  SELECT CAST(isoyear("timestamp") AS INTEGER) AS year, CAST(week("timestamp") AS INTEGER) AS week,
         count(DISTINCT user_id) AS weekly_active_users
  FROM clean_views WHERE "timestamp" IS NOT NULL GROUP BY 1, 2)
"""

SUMMARY_CTES = (CLEAN_VIEWS_CTE, PARSED_MOVIES_CTE, CLEAN_MOVIES_CTE, WATCH_SUMMARY_CTE)
ENGAGEMENT_CTES = (CLEAN_VIEWS_CTE, CLEAN_USERS_CTE, USER_ENGAGEMENT_CTE)
TRENDS_CTES = SUMMARY_CTES + (CLEAN_USERS_CTE, GENRE_TRENDS_CTE)

WATCH_SUMMARY_SQL = with_ctes(*SUMMARY_CTES, "SELECT * FROM watch_summary")
USER_ENGAGEMENT_SQL = with_ctes(*ENGAGEMENT_CTES, "SELECT * FROM user_engagement")
USER_ENGAGEMENT_WITH_INACTIVE_SQL = with_ctes(*ENGAGEMENT_CTES, USER_ENGAGEMENT_WITH_INACTIVE_CTE,
                                              "SELECT * FROM user_engagement_all")
GENRE_TRENDS_SQL = with_ctes(*TRENDS_CTES, "SELECT * FROM genre_trends")
DAILY_ACTIVE_USERS_SQL = with_ctes(CLEAN_VIEWS_CTE, DAILY_ACTIVE_USERS_CTE, "SELECT * FROM daily_active_users")
WEEKLY_ACTIVE_USERS_SQL = with_ctes(CLEAN_VIEWS_CTE, WEEKLY_ACTIVE_USERS_CTE, "SELECT * FROM weekly_active_users")
