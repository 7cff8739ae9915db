"""Estimates for very large logs: distinct viewers, heavy-hitter movies, medians.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) with
a 1% relative standard deviation, merged map-side and shuffled as sketches,
so memory per group is bounded whatever the group's size. Medians use
Spark's quantile summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar_date, iso_week, iso_year
from .cleaning import parsed_movies
from .marts import timed_views

# Relative standard deviation of the distinct-count sketches: 1%, so a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(views: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct viewers per calendar date."""
    return (timed_views(views).groupBy(calendar_date("timestamp").alias("date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))


def approx_weekly_active_users(views: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct viewers per ISO week."""
    return (timed_views(views).groupBy(iso_year("timestamp").alias("year"), iso_week("timestamp").alias("week"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))


def approx_distinct_viewers_per_movie(summary: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct viewers per listed movie.

    There are thousands of movies, most with few viewers, so this uses the
    sketches that stay small for small groups. 2 ** 14 buckets give a
    relative standard deviation of 0.8%.
    """
    return (summary.filter(F.col("duration").isNotNull()).groupBy("movie_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).cast("double").alias("approx_viewers")))


def approx_top_movies(summary: DataFrame, share: float = 0.01) -> DataFrame:
    """Every listed movie with at least ``share`` of the listed views.

    The catalogue is bounded, so one aggregation pass keeps an exact counter
    per movie (combined map-side, one partial row per movie and task); the
    counts returned are exact, well inside the stated error, and the cut is
    taken against the total over those few rows.
    """
    counts = (summary.filter(F.col("duration").isNotNull()).groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("views")))
    total = F.sum("views").over(Window.partitionBy())
    return (counts.withColumn("_total", total).filter(F.col("views") >= F.lit(share) * F.col("_total"))
            .select("movie_id", F.col("views").cast("double").alias("approx_views")))


def approx_genre_median_duration(movies: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median parsed running time per genre, with the exact count of parsed times."""
    return (parsed_movies(movies).filter(F.col("parsed").isNotNull()).groupBy("genre")
            .agg(F.count(F.lit(1)).alias("parsed"),
                 F.percentile_approx("parsed", 0.5, accuracy).alias("approx_median")))
