"""Activity metrics: active users by day and week, stickiness, viewing times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import WEEKDAY_NAMES
from ..functions import calendar_date, iso_week, iso_year, week_label
from .cleaning import CLEAN_USERS_CTE, CLEAN_VIEWS_CTE
from .marts import DAILY_ACTIVE_USERS_CTE, SUMMARY_CTES, WEEKLY_ACTIVE_USERS_CTE, timed_views
from .sqltext import with_ctes


def avg_dau_per_week(dau: DataFrame) -> DataFrame:
    """Mean daily active users over the dates of each ISO week that have a row."""
    return (dau.groupBy(iso_year("date").alias("year"), iso_week("date").alias("week"))
            .agg(F.avg("daily_active_users").alias("avg_dau"), F.count(F.lit(1)).alias("days")))


def weekly_ratio(weeks: DataFrame) -> DataFrame:
    """Stickiness of rows (year, week, avg_dau, weekly_active_users): mean DAU divided by WAU."""
    return weeks.select("year", "week", week_label("year", "week").alias("week_label"), "avg_dau", "weekly_active_users",
                        (F.col("avg_dau") / F.col("weekly_active_users")).alias("stickiness"))


def weekly_stickiness(avg_dau: DataFrame, wau: DataFrame) -> DataFrame:
    """Per ISO week present on both sides: mean DAU divided by WAU."""
    return weekly_ratio(avg_dau.join(wau, ["year", "week"], "inner"))


def daily_viewers(views: DataFrame) -> DataFrame:
    """Per date: its distinct viewers (``users``), and those of them not yet seen in its ISO week (``new_users``).

    A viewer counts for a week on the first active date in it, so the weekly
    count is a sum over dates, like the daily one.
    """
    by_user = Window.partitionBy("user_id").orderBy("date")
    first_in_week = F.coalesce(F.trunc(F.lag("date").over(by_user), "week") < F.trunc("date", "week"), F.lit(True))
    return (timed_views(views).select("user_id", calendar_date("timestamp").alias("date")).distinct()
            .withColumn("first_in_week", first_in_week)
            .groupBy("date").agg(F.count(F.lit(1)).alias("users"), F.count_if("first_in_week").alias("new_users")))


def active_users(days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tables of daily and weekly active users, from ``daily_viewers``."""
    weeks = days.groupBy(iso_year("date").alias("year"), iso_week("date").alias("week")).agg(F.sum("new_users").alias("weekly_active_users"))
    return days.select("date", F.col("users").alias("daily_active_users")), weeks


def weekly_activity(views: DataFrame) -> DataFrame:
    """Daily and weekly active users per ISO week, from one pass over the views."""
    return (daily_viewers(views)
            .groupBy(iso_year("date").alias("year"), iso_week("date").alias("week"))
            .agg(F.avg("users").alias("avg_dau"), F.sum("users").alias("user_days"), F.count(F.lit(1)).alias("days"),
                 F.sum("new_users").alias("weekly_active_users")))


def averages_of_weeks(weeks: DataFrame) -> DataFrame:
    """The row of ``activity_averages``, from ``weekly_activity``."""
    return weeks.agg((F.sum("user_days") / F.sum("days")).alias("avg_dau"), F.avg("weekly_active_users").alias("avg_wau"),
                     F.avg(F.col("avg_dau") / F.col("weekly_active_users")).alias("stickiness"))


def activity_averages(dau: DataFrame, wau: DataFrame, stickiness: DataFrame) -> DataFrame:
    """One row: mean DAU, mean WAU, and the unweighted mean of the weekly ratios.

    The two extra means are scalar subqueries over the small daily and
    weekly tables, so no join is needed to put them side by side.
    """
    return dau.agg(F.avg("daily_active_users").alias("avg_dau")).select(
        "avg_dau",
        wau.select(F.avg("weekly_active_users")).scalar().alias("avg_wau"),
        stickiness.select(F.avg("stickiness")).scalar().alias("stickiness"))


def views_by_weekday_and_hour(views: DataFrame) -> DataFrame:
    """Views per (weekday, hour) of the zoneless event time: at most 168 rows, Monday is 0.

    ``views`` is the per-view table or the cleaned log: both have one row per view.
    The hourly and weekday tables both start from this count.
    """
    return (timed_views(views)
            .groupBy(F.weekday(calendar_date("timestamp")).alias("weekday"), F.hour("timestamp").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("views")))


def hourly_views(views: DataFrame) -> DataFrame:
    """Views per hour of day; idle hours have no row."""
    return hourly_of_times(views_by_weekday_and_hour(views))


def hourly_of_times(times: DataFrame) -> DataFrame:
    """``hourly_views`` from the rows of ``views_by_weekday_and_hour``."""
    return times.groupBy("hour").agg(F.sum("views").alias("views"))


def weekday_views(views: DataFrame) -> DataFrame:
    """Always seven rows: weekday 0 (Monday) to 6, its full name, and its views (0 when none)."""
    return weekdays_of_times(views_by_weekday_and_hour(views))


def weekdays_of_times(times: DataFrame) -> DataFrame:
    """``weekday_views`` from the rows of ``views_by_weekday_and_hour``."""
    counts = times.agg(*[
        F.coalesce(F.sum(F.when(F.col("weekday") == i, F.col("views"))), F.lit(0).cast("long")).alias(f"d{i}") for i in range(7)])

    rows = F.array(*[F.struct(F.lit(i).alias("weekday"), F.lit(name).alias("day_name"), F.col(f"d{i}").alias("views"))
                     for i, name in enumerate(WEEKDAY_NAMES)])
    return counts.select(F.inline(rows))


def peak_hour(hourly: DataFrame) -> DataFrame:
    """The hour with the most views; the earliest hour wins a tie. No row without timed views."""
    return hourly.orderBy(F.desc("views"), F.asc("hour")).limit(1)


def peak_weekday(weekdays: DataFrame) -> DataFrame:
    """The weekday with the most views; ties go to the earliest day from Monday."""
    return weekdays.orderBy(F.desc("views"), F.asc("weekday")).limit(1)


def activity_stats(averages: DataFrame, times: DataFrame) -> DataFrame:
    """Activity report section as one row, with the weekday pattern as a name-to-views map.

    ``times`` are the rows of ``views_by_weekday_and_hour``.
    """
    hours = times.groupBy("hour").agg(
        F.sum("views").alias("views"), *[F.sum(F.when(F.col("weekday") == i, F.col("views"))).alias(f"d{i}") for i in range(7)])
    pattern = F.create_map(*[c for i, name in enumerate(WEEKDAY_NAMES)
                             for c in (F.lit(name), F.coalesce(F.sum(f"d{i}"), F.lit(0).cast("long")))])
    peak = F.max_by("hour", F.struct("views", -F.col("hour")))
    times = hours.agg(peak.alias("peak_hour"), pattern.alias("daily_pattern")).select(F.struct("peak_hour", "daily_pattern"))
    return averages.withColumn("times", times.scalar()).select(
        "avg_dau", "avg_wau", "stickiness", "times.peak_hour", "times.daily_pattern")


def rolling_seven_day_active_users(views: DataFrame) -> DataFrame:
    """Distinct viewers over each date with a view and the six dates before it.

    A viewer counts from each active date until six dates after it. Stretches
    that touch are one: the viewer adds 1 on its first date and takes 1 away
    on the date after its last. The running total of these changes, a few rows
    per date, is the result.
    """
    day = F.col("day")
    by_user = Window.partitionBy("user_id").orderBy("day")
    user_days = (timed_views(views).select("user_id", calendar_date("timestamp").alias("day")).distinct()
                 .select("day", F.lag("day").over(by_user).alias("before"), F.lead("day").over(by_user).alias("after")))
    starts = F.col("before").isNull() | (F.date_add("before", 7) < day)
    ends = F.col("after").isNull() | (F.date_add(day, 7) < F.col("after"))
    active = F.struct(day.alias("date"), F.when(starts, 1).otherwise(0).alias("change"), F.lit(True).alias("active"))
    gone = F.struct(F.date_add(day, 7).alias("date"), F.lit(-1).alias("change"), F.lit(False).alias("active"))
    changes = (user_days.select(F.inline(F.when(ends, F.array(active, gone)).otherwise(F.array(active))))
               .groupBy("date").agg(F.sum("change").alias("change"), F.max("active").alias("active")))
    return (changes.select("date", "active", F.sum("change").over(Window.orderBy("date")).alias("active_users_7d"))
            .filter("active").drop("active"))


def country_daily_active_users(views: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct profiled viewers per (country, calendar date)."""
    user_days = timed_views(views).select("user_id", calendar_date("timestamp").alias("date")).distinct()
    return (user_days.join(users.select("user_id", "country"), "user_id")
            .groupBy("country", "date").agg(F.count(F.lit(1)).alias("daily_active_users")))


AVG_DAU_PER_WEEK_CTE = r"""
avg_dau_per_week AS (
  SELECT CAST(isoyear(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week,
         avg(daily_active_users) AS avg_dau, count(*) AS days
  FROM daily_active_users GROUP BY 1, 2)
"""

WEEKLY_STICKINESS_CTE = r"""
weekly_stickiness AS (
  SELECT a.year, a.week, printf('%d-W%02d', a.year, a.week) AS week_label, a.avg_dau, w.weekly_active_users,
         a.avg_dau / w.weekly_active_users AS stickiness
  FROM avg_dau_per_week a JOIN weekly_active_users w ON a.year = w.year AND a.week = w.week)
"""

ACTIVITY_AVERAGES_CTE = r"""
activity_averages AS (
  SELECT (SELECT avg(daily_active_users) FROM daily_active_users) AS avg_dau,
         (SELECT avg(weekly_active_users) FROM weekly_active_users) AS avg_wau,
         (SELECT avg(stickiness) FROM weekly_stickiness) AS stickiness)
"""

HOURLY_VIEWS_CTE = r"""
hourly_views AS (
  SELECT CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS views
  FROM watch_summary WHERE "timestamp" IS NOT NULL GROUP BY 1)
"""

WEEKDAY_VIEWS_CTE = r"""
weekday_views AS (
  SELECT d.weekday, d.day_name, count(w."timestamp") AS views
  FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
               (5, 'Saturday'), (6, 'Sunday')) d(weekday, day_name)
  LEFT JOIN watch_summary w ON w."timestamp" IS NOT NULL AND isodow(w."timestamp") - 1 = d.weekday
  GROUP BY d.weekday, d.day_name)
"""

_ACTIVITY_CTES = (CLEAN_VIEWS_CTE, DAILY_ACTIVE_USERS_CTE, WEEKLY_ACTIVE_USERS_CTE, AVG_DAU_PER_WEEK_CTE,
                  WEEKLY_STICKINESS_CTE, ACTIVITY_AVERAGES_CTE)

AVG_DAU_PER_WEEK_SQL = with_ctes(*_ACTIVITY_CTES, "SELECT * FROM avg_dau_per_week")
WEEKLY_STICKINESS_SQL = with_ctes(*_ACTIVITY_CTES, "SELECT * FROM weekly_stickiness")
ACTIVITY_AVERAGES_SQL = with_ctes(*_ACTIVITY_CTES, "SELECT * FROM activity_averages")
HOURLY_VIEWS_SQL = with_ctes(*SUMMARY_CTES, HOURLY_VIEWS_CTE, "SELECT * FROM hourly_views")
WEEKDAY_VIEWS_SQL = with_ctes(*SUMMARY_CTES, WEEKDAY_VIEWS_CTE, "SELECT * FROM weekday_views")
PEAK_HOUR_SQL = with_ctes(*SUMMARY_CTES, HOURLY_VIEWS_CTE,
                          "SELECT hour, views FROM hourly_views ORDER BY views DESC, hour ASC LIMIT 1")
PEAK_WEEKDAY_SQL = with_ctes(*SUMMARY_CTES, WEEKDAY_VIEWS_CTE,
                             "SELECT * FROM weekday_views ORDER BY views DESC, weekday ASC LIMIT 1")
ROLLING_SEVEN_DAY_ACTIVE_USERS_SQL = with_ctes(CLEAN_VIEWS_CTE, DAILY_ACTIVE_USERS_CTE, """
SELECT d.date, count(DISTINCT v.user_id) AS active_users_7d
FROM daily_active_users d JOIN clean_views v
  ON v."timestamp" IS NOT NULL AND CAST(v."timestamp" AS DATE) BETWEEN d.date - 6 AND d.date
GROUP BY d.date
""")
COUNTRY_DAILY_ACTIVE_USERS_SQL = with_ctes(CLEAN_VIEWS_CTE, CLEAN_USERS_CTE, """
SELECT u.country, CAST(v."timestamp" AS DATE) AS date, count(DISTINCT v.user_id) AS daily_active_users
FROM clean_views v JOIN clean_users u ON v.user_id = u.user_id
WHERE v."timestamp" IS NOT NULL GROUP BY 1, 2
""")

ACTIVITY_STATS_SQL = with_ctes(*_ACTIVITY_CTES, *SUMMARY_CTES, HOURLY_VIEWS_CTE, WEEKDAY_VIEWS_CTE, """
SELECT a.avg_dau, a.avg_wau, a.stickiness,
       (SELECT hour FROM hourly_views ORDER BY views DESC, hour ASC LIMIT 1) AS peak_hour,
       (SELECT map_from_entries(list({'k': day_name, 'v': views} ORDER BY weekday)) FROM weekday_views)
         AS daily_pattern
FROM activity_averages a
""")
