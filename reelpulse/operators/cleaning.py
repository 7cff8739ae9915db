"""Cleaning of the three raw inputs.

* views: drop rows missing a user or movie id; a missing (or NaN) watch time
  counts as 0 minutes. Ids, device and timestamps are kept exactly as sent.
* movies: a missing genre becomes ``Unknown``; the running time is parsed
  from text, then a missing one takes its genre's exact median, and if the
  genre has none, the exact median of all running times after that fill.
* users: exact re-sent copies collapse to one row per user; a missing
  country or age group becomes ``Unknown``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import UNKNOWN
from ..functions import parse_duration
from .sqltext import with_ctes


def clean_watch_logs(watch_logs: DataFrame) -> DataFrame:
    """Views with both ids present; missing or NaN minutes become 0.0."""
    wt = F.col("watch_time")
    return (watch_logs
            .filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
            .select("user_id", "movie_id",
                    F.when(wt.isNull() | F.isnan(wt), F.lit(0.0)).otherwise(wt).alias("watch_time"),
                    "device", "timestamp"))


def parsed_movies(movies: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Catalogue with the genre filled and the running time parsed, before imputation."""
    return movies.select("movie_id", "title", F.coalesce(F.col("genre"), F.lit(unknown)).alias("genre"),
                         parse_duration("duration").alias("parsed"), "release_year")


def genre_median_duration(movies: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Per genre: movies, movies with a parsed running time, and the exact median of those."""
    return (parsed_movies(movies, unknown)
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("movies"), F.count("parsed").alias("parsed"),
                 F.median("parsed").alias("median_duration")))


def clean_movies(movies: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Catalogue with a genre and a running time on every row.

    The per-genre medians are a tiny aggregate joined back on genre; the
    overall median is a scalar subquery, computed once.
    """
    parsed = parsed_movies(movies, unknown)
    medians = parsed.groupBy("genre").agg(F.median("parsed").alias("genre_median"))
    genre_filled = (parsed.join(medians, "genre", "left")
                    .withColumn("duration", F.coalesce(F.col("parsed"), F.col("genre_median"))))
    overall = genre_filled.select(F.median("duration")).scalar()
    return genre_filled.select("movie_id", "title", "genre", F.coalesce(F.col("duration"), overall).alias("duration"),
                               "release_year")


def clean_users(users: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """One row per user; missing country and age group become ``Unknown``.

    Rows sharing a user_id are copies of one export, so distinct rows are one
    row per user. The distinct is a hash aggregation that folds copies inside
    each task before the shuffle, so even a profile re-sent millions of times
    reaches the shuffle as one row per task.
    """
    return (users.distinct()
            .select("user_id", "name", "signup_date",
                    F.coalesce(F.col("country"), F.lit(unknown)).alias("country"),
                    F.coalesce(F.col("age_group"), F.lit(unknown)).alias("age_group")))


CLEAN_VIEWS_CTE = r"""
clean_views AS (
  SELECT user_id, movie_id,
         CASE WHEN watch_time IS NULL OR isnan(watch_time) THEN 0.0 ELSE watch_time END AS watch_time,
         device, "timestamp"
  FROM watch_logs
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
"""

PARSED_MOVIES_CTE = r"""
parsed_movies AS (
  SELECT movie_id, title, coalesce(genre, 'Unknown') AS genre,
         CASE WHEN regexp_full_match(trim(duration), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(trim(duration) AS DOUBLE) END AS parsed,
         release_year
  FROM movies)
"""

CLEAN_MOVIES_CTE = r"""
genre_filled AS (
  SELECT p.*, coalesce(parsed, median(parsed) OVER (PARTITION BY genre)) AS filled FROM parsed_movies p),
clean_movies AS (
  SELECT movie_id, title, genre,
         coalesce(filled, (SELECT median(filled) FROM genre_filled)) AS duration, release_year
  FROM genre_filled)
"""

CLEAN_USERS_CTE = r"""
clean_users AS (
  SELECT DISTINCT user_id, name, signup_date,
         coalesce(country, 'Unknown') AS country, coalesce(age_group, 'Unknown') AS age_group
  FROM users)
"""

CLEAN_WATCH_LOGS_SQL = with_ctes(CLEAN_VIEWS_CTE, "SELECT * FROM clean_views")
CLEAN_MOVIES_SQL = with_ctes(PARSED_MOVIES_CTE, CLEAN_MOVIES_CTE, "SELECT * FROM clean_movies")
CLEAN_USERS_SQL = with_ctes(CLEAN_USERS_CTE, "SELECT * FROM clean_users")
GENRE_MEDIAN_DURATION_SQL = with_ctes(PARSED_MOVIES_CTE, """
SELECT genre, count(*) AS movies, count(parsed) AS parsed, median(parsed) AS median_duration
FROM parsed_movies GROUP BY genre
""")
