"""Declared schemas of the raw inputs and of every stored table."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


WATCH_LOGS = _schema(("user_id", StringType()), ("movie_id", StringType()), ("watch_time", DoubleType()),
                     ("device", StringType()), ("timestamp", TimestampNTZType()), ("received_at", TimestampNTZType()))

MOVIES = _schema(("movie_id", StringType()), ("title", StringType()), ("genre", StringType()),
                 ("duration", StringType()), ("release_year", IntegerType()))

USERS = _schema(("user_id", StringType()), ("name", StringType()), ("signup_date", TimestampNTZType()),
                ("country", StringType()), ("age_group", StringType()))

PLAYBACK_EVENTS = _schema(("user_id", StringType()), ("movie_id", StringType()), ("device", StringType()), ("event", StringType()),
                          ("position", DoubleType()), ("timestamp", TimestampNTZType()))

SUBSCRIPTIONS = _schema(("subscription_id", StringType()), ("user_id", StringType()), ("plan", StringType()),
                        ("started_at", TimestampNTZType()), ("cancelled_at", TimestampNTZType()), ("ended_at", TimestampNTZType()))

INPUTS = {"watch_logs": WATCH_LOGS, "movies": MOVIES, "users": USERS, "playback_events": PLAYBACK_EVENTS, "subscriptions": SUBSCRIPTIONS}

CLEAN_VIEWS = _schema(("user_id", StringType()), ("movie_id", StringType()), ("watch_time", DoubleType()),
                      ("device", StringType()), ("timestamp", TimestampNTZType()))

CLEAN_MOVIES = _schema(("movie_id", StringType()), ("title", StringType()), ("genre", StringType()),
                       ("duration", DoubleType()), ("release_year", IntegerType()))

CLEAN_USERS = USERS

WATCH_SUMMARY = _schema(("user_id", StringType()), ("movie_id", StringType()), ("title", StringType()),
                        ("genre", StringType()), ("watch_time", DoubleType()), ("duration", DoubleType()),
                        ("watch_completion", DoubleType()), ("device", StringType()),
                        ("timestamp", TimestampNTZType()))

USER_ENGAGEMENT = _schema(("user_id", StringType()), ("watch_time", DoubleType()), ("watch_count", LongType()),
                          ("name", StringType()), ("country", StringType()), ("age_group", StringType()),
                          ("signup_date", TimestampNTZType()), ("days_since_signup", LongType()),
                          ("avg_daily_watch", DoubleType()), ("engagement_level", StringType()))

GENRE_TRENDS = _schema(("country", StringType()), ("genre", StringType()), ("watch_count", LongType()),
                       ("popularity_score", DoubleType()))

DAILY_ACTIVE_USERS = _schema(("date", DateType()), ("daily_active_users", LongType()))

WEEKLY_ACTIVE_USERS = _schema(("year", IntegerType()), ("week", IntegerType()), ("weekly_active_users", LongType()))

# The five reporting tables, in the order the batch job builds them.
MARTS = {
    "watch_summary": WATCH_SUMMARY,
    "user_engagement": USER_ENGAGEMENT,
    "genre_trends": GENRE_TRENDS,
    "daily_active_users": DAILY_ACTIVE_USERS,
    "weekly_active_users": WEEKLY_ACTIVE_USERS,
}

REPORT_ROWS = _schema(("section", StringType()), ("metric", StringType()), ("key", StringType()),
                      ("value_num", DoubleType()), ("value_text", StringType()))

SUMMARY_ROWS = _schema(("section", StringType()), ("position", IntegerType()), ("label", StringType()),
                       ("value", StringType()), ("detail", StringType()))

EXPORT_CHECK = _schema(("table_name", StringType()), ("row_count", LongType()), ("same", BooleanType()))
