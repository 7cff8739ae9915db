"""Column expressions shared by the operators; all are Spark built-ins."""

from .columns import (as_of_literal, avg_daily_watch, calendar_date, day_name, days_since_signup, engagement_level,
                      iso_week, iso_year, month_label, parse_duration, percent_text, short_title, watch_completion,
                      week_label)

__all__ = [
    "as_of_literal", "avg_daily_watch", "calendar_date", "day_name", "days_since_signup", "engagement_level",
    "iso_week", "iso_year", "month_label", "parse_duration", "percent_text", "short_title", "watch_completion",
    "week_label",
]
