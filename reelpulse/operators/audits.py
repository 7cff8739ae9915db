"""Data-quality audits of the raw inputs and of the batch job's tables.

Each audit is one or two aggregation passes. Checks of view keys against the
catalogue and profiles first fold the views per key, so a hot user or movie
reaches the lookup join as one row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF
from ..functions import as_of_literal, calendar_date
from .cleaning import CLEAN_MOVIES_CTE, CLEAN_USERS_CTE, CLEAN_VIEWS_CTE, PARSED_MOVIES_CTE
from .marts import (DAILY_ACTIVE_USERS_CTE, GENRE_TRENDS_CTE, USER_ENGAGEMENT_CTE, WATCH_SUMMARY_CTE,
                    WEEKLY_ACTIVE_USERS_CTE)
from .sqltext import with_ctes


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def row_counts(tables: Mapping[str, DataFrame], role: str) -> DataFrame:
    """(table_name, role, row_count) for each named table."""
    return _union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), F.lit(role).alias("role"), "row_count")
                       for name, df in tables.items()])


def row_count_audit(inputs: Mapping[str, DataFrame], outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of every input read (role ``input``) and every table written (role ``output``)."""
    return row_counts(inputs, "input").unionByName(row_counts(outputs, "output"))


def _null_profile(df: DataFrame, table: str, nan_columns: tuple[str, ...] = ()) -> DataFrame:
    """Rows and null values per column of ``df`` in one pass, as (table_name, column_name, rows, nulls)."""
    def is_missing(name: str):
        c = F.col(name)
        return (c.isNull() | F.isnan(c)) if name in nan_columns else c.isNull()

    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(is_missing(name)).alias(f"_n{i}") for i, name in enumerate(df.columns)])
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                      for i, name in enumerate(df.columns)])
    return wide.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"), F.inline(cells))


def input_quality_profile(raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column) of the raw inputs: rows and nulls before and after cleaning.

    A NaN watch time counts as missing in the raw log. Columns the cleaned
    table drops get null clean figures.
    """
    before = _union_all([_null_profile(df, name, ("watch_time",) if name == "watch_logs" else ())
                         for name, df in raw.items()])
    after = _union_all([_null_profile(clean[name], name) for name in raw])
    before = before.withColumnsRenamed({"rows": "rows_raw", "nulls": "nulls_raw"})
    after = after.withColumnsRenamed({"rows": "rows_clean", "nulls": "nulls_clean"})
    rows_clean = after.select("table_name", "rows_clean").distinct()
    return (before.join(after.drop("rows_clean"), ["table_name", "column_name"], "left")
            .join(rows_clean, "table_name", "left")
            .select("table_name", "column_name", "rows_raw", "nulls_raw", "rows_clean", "nulls_clean"))


def orphan_view_audit(watch_logs: DataFrame, movies: DataFrame, users: DataFrame,
                      as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Views per reason: missing ids, ids no table lists, missing and future timestamps.

    Always six rows; a view can count under several reasons.
    """
    ts = F.col("timestamp")
    views = F.count(F.lit(1)).alias("views")
    per_user = watch_logs.groupBy("user_id").agg(
        views, F.count_if(F.col("movie_id").isNull()).alias("missing_movie_id"),
        F.count_if(ts.isNull()).alias("missing_timestamp"), F.count_if(ts > as_of_literal(as_of)).alias("future_timestamp"))
    per_movie = watch_logs.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(views)

    def total(rows: Column, name: str) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).alias(name)

    listed = users.select("user_id").distinct().withColumn("listed", F.lit(True))
    unlisted_user = F.col("user_id").isNotNull() & F.col("listed").isNull()
    by_user = per_user.join(listed, "user_id", "left").agg(
        total(F.when(F.col("user_id").isNull(), F.col("views")), "missing_user_id"),
        total(F.when(unlisted_user, F.col("views")), "unlisted_user"),
        *[total(F.col(c), c) for c in ("missing_movie_id", "missing_timestamp", "future_timestamp")])
    unlisted_movie = per_movie.join(movies.select("movie_id").distinct(), "movie_id", "left_anti").agg(
        total(F.col("views"), "unlisted_movie")).scalar()

    order = ["missing_user_id", "missing_movie_id", "unlisted_user", "unlisted_movie", "missing_timestamp",
             "future_timestamp"]
    cells = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).cast("long").alias("views")) for r in order])
    return by_user.withColumn("unlisted_movie", unlisted_movie).select(F.inline(cells))


def late_arrival_audit(watch_logs: DataFrame, lateness: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Per event date: views, views received more than ``lateness`` after the event, longest delay."""
    delay = F.col("received_at") - F.col("timestamp")
    seconds = sum(F.date_part(F.lit(part), F.col("_max")) * size
                  for part, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    return (watch_logs.filter(F.col("timestamp").isNotNull())
            .groupBy(calendar_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("views"), F.count_if(delay > F.lit(lateness)).alias("late_views"),
                 F.max(delay).alias("_max"))
            .select("date", "views", "late_views",
                    F.floor(seconds).cast("long").alias("max_delay_seconds")))


def duplicate_view_audit(watch_logs: DataFrame) -> DataFrame:
    """Per event date (null for untimed rows): rows, exact repeats, and repeats differing only in arrival.

    Rows are counted per full row, then per content (all columns but
    received_at), then per date. Every level folds its rows inside each task
    before shuffling, so a row repeated millions of times, or re-sent with
    millions of arrival times, reaches each shuffle as one row per task.
    """
    content = ["user_id", "movie_id", "watch_time", "device", "timestamp"]
    per_row = watch_logs.groupBy(*content, "received_at").agg(F.count(F.lit(1)).alias("n"))
    per_content = per_row.groupBy(*content).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return (per_content.groupBy(calendar_date("timestamp").alias("date"))
            .agg(F.sum("rows").cast("long").alias("rows"),
                 (F.sum("rows") - F.sum("versions")).cast("long").alias("exact_repeats"),
                 (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("resent_repeats")))


_RAW_COLUMNS = {
    "watch_logs": ("user_id", "movie_id", "watch_time", "device", "timestamp", "received_at"),
    "movies": ("movie_id", "title", "genre", "duration", "release_year"),
    "users": ("user_id", "name", "signup_date", "country", "age_group"),
}
_CLEAN_NAMES = {"watch_logs": "clean_views", "movies": "clean_movies", "users": "clean_users"}


def _profile_select(table: str, column: str) -> str:
    ident = f'"{column}"'
    missing = f"{ident} IS NULL OR isnan({ident})" if column == "watch_time" else f"{ident} IS NULL"
    clean = _CLEAN_NAMES[table]
    nulls_clean = ("CAST(NULL AS BIGINT)" if column == "received_at"
                   else f"(SELECT count(*) FILTER (WHERE {ident} IS NULL) FROM {clean})")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_raw, "
            f"count(*) FILTER (WHERE {missing}) AS nulls_raw, (SELECT count(*) FROM {clean}) AS rows_clean, "
            f"{nulls_clean} AS nulls_clean FROM {table}")


INPUT_QUALITY_PROFILE_SQL = with_ctes(CLEAN_VIEWS_CTE, PARSED_MOVIES_CTE, CLEAN_MOVIES_CTE, CLEAN_USERS_CTE,
                                      "\nUNION ALL\n".join(_profile_select(t, c) for t, cols in _RAW_COLUMNS.items()
                                                            for c in cols))

ROW_COUNT_AUDIT_SQL = with_ctes(CLEAN_VIEWS_CTE, PARSED_MOVIES_CTE, CLEAN_MOVIES_CTE, WATCH_SUMMARY_CTE,
                                CLEAN_USERS_CTE, USER_ENGAGEMENT_CTE, GENRE_TRENDS_CTE, DAILY_ACTIVE_USERS_CTE,
                                WEEKLY_ACTIVE_USERS_CTE, """
SELECT 'watch_logs' AS table_name, 'input' AS role, count(*) AS row_count FROM watch_logs
UNION ALL SELECT 'movies', 'input', count(*) FROM movies
UNION ALL SELECT 'users', 'input', count(*) FROM users
UNION ALL SELECT 'watch_summary', 'output', count(*) FROM watch_summary
UNION ALL SELECT 'user_engagement', 'output', count(*) FROM user_engagement
UNION ALL SELECT 'genre_trends', 'output', count(*) FROM genre_trends
UNION ALL SELECT 'daily_active_users', 'output', count(*) FROM daily_active_users
UNION ALL SELECT 'weekly_active_users', 'output', count(*) FROM weekly_active_users
""")

ORPHAN_VIEW_AUDIT_SQL = r"""
SELECT reason, views FROM (
  SELECT 1 AS o, 'missing_user_id' AS reason, count(*) FILTER (WHERE user_id IS NULL) AS views FROM watch_logs
  UNION ALL SELECT 2, 'missing_movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM watch_logs
  UNION ALL SELECT 3, 'unlisted_user', count(*) FROM watch_logs
            WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 4, 'unlisted_movie', count(*) FROM watch_logs
            WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
  UNION ALL SELECT 5, 'missing_timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM watch_logs
  UNION ALL SELECT 6, 'future_timestamp', count(*) FILTER (WHERE "timestamp" > TIMESTAMP '2027-01-09 00:00:00')
            FROM watch_logs)
"""

LATE_ARRIVAL_AUDIT_SQL = r"""
SELECT CAST("timestamp" AS DATE) AS date, count(*) AS views,
       count(*) FILTER (WHERE date_diff('microsecond', "timestamp", received_at) > 3600000000) AS late_views,
       CAST(floor(max(date_diff('microsecond', "timestamp", received_at)) / 1000000.0) AS BIGINT)
         AS max_delay_seconds
FROM watch_logs WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

DUPLICATE_VIEW_AUDIT_SQL = r"""
SELECT d AS date, sum(n) AS rows, sum(n) - sum(versions) AS exact_repeats, sum(n) - count(*) AS resent_repeats
FROM (
  SELECT CAST("timestamp" AS DATE) AS d, sum(n) AS n, count(*) AS versions FROM (
    SELECT user_id, movie_id, watch_time, device, "timestamp", received_at, count(*) AS n
    FROM watch_logs GROUP BY ALL)
  GROUP BY user_id, movie_id, watch_time, device, "timestamp")
GROUP BY d
"""
