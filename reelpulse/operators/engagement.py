"""Engagement metrics over the per-user table ``user_engagement``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import month_label
from .marts import ENGAGEMENT_CTES, USER_ENGAGEMENT_WITH_INACTIVE_CTE
from .sqltext import with_ctes


def engagement_distribution(engagement: DataFrame) -> DataFrame:
    """Users per non-null tier and their percentage of all rows, untiered rows included."""
    counts = engagement.groupBy("engagement_level").agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy())
    return (counts.withColumn("pct", 100.0 * F.col("users") / total)
            .filter(F.col("engagement_level").isNotNull()))


def watch_time_by_age(engagement: DataFrame) -> DataFrame:
    """Mean of per-user total minutes, and users, per non-null age group."""
    return (engagement.filter(F.col("age_group").isNotNull()).groupBy("age_group")
            .agg(F.avg("watch_time").alias("watch_time"), F.count(F.lit(1)).alias("users")))


def cohort_retention(engagement: DataFrame) -> DataFrame:
    """Per signup month: users, users with a view, and their ratio."""
    return (engagement.filter(F.col("signup_date").isNotNull())
            .groupBy(month_label("signup_date").alias("signup_month"))
            .agg(F.count(F.lit(1)).alias("total_users"), F.count_if(F.col("watch_count") > 0).alias("active_users"))
            .withColumn("retention_rate", F.col("active_users") / F.col("total_users")))


def country_engagement_distribution(engagement: DataFrame) -> DataFrame:
    """Users per tier within each country, and their share of the country's tiered users."""
    counts = (engagement.filter(F.col("country").isNotNull() & F.col("engagement_level").isNotNull())
              .groupBy("country", "engagement_level").agg(F.count(F.lit(1)).alias("users")))
    return counts.withColumn("share", F.col("users") / F.sum("users").over(Window.partitionBy("country")))


def engagement_stats(engagement: DataFrame) -> DataFrame:
    """Engagement report section in long form: (metric, key, value)."""
    parts = [
        engagement_distribution(engagement).select(F.lit("engagement_distribution").alias("metric"),
                                                   F.col("engagement_level").alias("key"),
                                                   F.col("users").cast("double").alias("value")),
        watch_time_by_age(engagement).select(F.lit("age_watch_time").alias("metric"), F.col("age_group").alias("key"),
                                             F.col("watch_time").alias("value")),
        cohort_retention(engagement).select(F.lit("cohort_retention").alias("metric"),
                                            F.col("signup_month").alias("key"),
                                            F.col("retention_rate").alias("value")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


ENGAGEMENT_DISTRIBUTION_CTE = r"""
engagement_distribution AS (
  SELECT engagement_level, users, 100.0 * users / total AS pct FROM (
    SELECT engagement_level, count(*) AS users, sum(count(*)) OVER () AS total
    FROM user_engagement GROUP BY engagement_level) WHERE engagement_level IS NOT NULL)
"""

WATCH_TIME_BY_AGE_CTE = r"""
watch_time_by_age AS (
  SELECT age_group, avg(watch_time) AS watch_time, count(*) AS users
  FROM user_engagement WHERE age_group IS NOT NULL GROUP BY age_group)
"""

COHORT_RETENTION_CTE = r"""
cohort_retention AS (
  SELECT strftime(CAST(signup_date AS DATE), '%Y-%m') AS signup_month, count(*) AS total_users,
         count(*) FILTER (WHERE watch_count > 0) AS active_users,
         count(*) FILTER (WHERE watch_count > 0) / count(*) AS retention_rate
  FROM user_engagement WHERE signup_date IS NOT NULL GROUP BY 1)
"""

ENGAGEMENT_DISTRIBUTION_SQL = with_ctes(*ENGAGEMENT_CTES, ENGAGEMENT_DISTRIBUTION_CTE,
                                        "SELECT * FROM engagement_distribution")
WATCH_TIME_BY_AGE_SQL = with_ctes(*ENGAGEMENT_CTES, WATCH_TIME_BY_AGE_CTE, "SELECT * FROM watch_time_by_age")
COHORT_RETENTION_SQL = with_ctes(*ENGAGEMENT_CTES, COHORT_RETENTION_CTE, "SELECT * FROM cohort_retention")
COHORT_RETENTION_WITH_INACTIVE_SQL = with_ctes(*ENGAGEMENT_CTES, USER_ENGAGEMENT_WITH_INACTIVE_CTE, """
SELECT strftime(CAST(signup_date AS DATE), '%Y-%m') AS signup_month, count(*) AS total_users,
       count(*) FILTER (WHERE watch_count > 0) AS active_users,
       count(*) FILTER (WHERE watch_count > 0) / count(*) AS retention_rate
FROM user_engagement_all WHERE signup_date IS NOT NULL GROUP BY 1
""")
COUNTRY_ENGAGEMENT_DISTRIBUTION_SQL = with_ctes(*ENGAGEMENT_CTES, """
SELECT country, engagement_level, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM user_engagement WHERE country IS NOT NULL AND engagement_level IS NOT NULL
GROUP BY country, engagement_level
""")
ENGAGEMENT_STATS_CTES = ENGAGEMENT_CTES + (ENGAGEMENT_DISTRIBUTION_CTE, WATCH_TIME_BY_AGE_CTE, COHORT_RETENTION_CTE, r"""
engagement_stats AS (
  SELECT 'engagement_distribution' AS metric, engagement_level AS key, CAST(users AS DOUBLE) AS value
  FROM engagement_distribution
  UNION ALL SELECT 'age_watch_time', age_group, watch_time FROM watch_time_by_age
  UNION ALL SELECT 'cohort_retention', signup_month, retention_rate FROM cohort_retention)
""")
ENGAGEMENT_STATS_SQL = with_ctes(*ENGAGEMENT_STATS_CTES, "SELECT * FROM engagement_stats")
