"""Views as they were meant: mistyped ids and odd spellings mended, each view once.

An id that isn't listed stands for the one listed id that it equals apart from
spaces around it, zeros after its first character and the case of A-Z. A label
takes its column's standard spelling if it equals it in letters and digits.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import watch_completion
from .cleaning import CLEAN_MOVIES_CTE, CLEAN_USERS_CTE, CLEAN_VIEWS_CTE, PARSED_MOVIES_CTE
from .joins import maybe_broadcast
from .sqltext import with_ctes

DEVICES = ("Mobile", "Tablet", "Smart TV", "Desktop", "Laptop", "Console")
GENRES = ("Action", "Comedy", "Drama", "Sci-Fi", "Horror", "Documentary", "Animation")
COUNTRIES = ("USA", "UK", "Canada", "Australia", "Germany", "France", "Japan", "Brazil", "India")
AGE_GROUPS = ("13-17", "18-24", "25-34", "35-44", "45-54", "55+")


def id_key(column: str) -> Column:
    """What an id has in common with its mistyped forms."""
    plain = F.regexp_replace(F.trim(F.col(column)), r"(?s)\A(.)0+", "$1")
    return F.translate(plain, string.ascii_uppercase, string.ascii_lowercase)


def _letters(text: str) -> str:
    return "".join(c for c in text if c.isalnum()).lower()


def standard_label(column: str, labels: tuple[str, ...]) -> Column:
    """The standard spelling of a label, or the label itself if it has none."""
    spellings = F.create_map(*[F.lit(part) for label in labels for part in (_letters(label), label)])
    return F.coalesce(F.try_element_at(spellings, F.lower(F.regexp_replace(column, "[^A-Za-z0-9]", ""))), F.col(column))


def standard_movies(movies: DataFrame) -> DataFrame:
    """Cleaned catalogue with standard genres."""
    return movies.withColumn("genre", standard_label("genre", (*GENRES, "Unknown")))


def _unambiguous(listed: DataFrame, name: str) -> DataFrame:
    """The listed rows that no other one shares its key with, as (key, listed)."""
    rows = listed.groupBy(id_key(name).alias("key")).agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*listed.columns)).alias("listed"))
    return rows.where("n = 1").select("key", "listed")


def _with_profiles(views: DataFrame, users: DataFrame) -> DataFrame:
    """Views with mended user_id, country and age group.

    Only the distinct unlisted ids are compared by key; the views themselves
    are joined once.
    """
    profiles = users.select("user_id", standard_label("country", (*COUNTRIES, "Unknown")).alias("country"),
                            standard_label("age_group", (*AGE_GROUPS, "Unknown")).alias("age_group"))
    unlisted = views.select("user_id").distinct().join(users.select("user_id"), "user_id", "left_anti")
    mended = unlisted.withColumn("key", id_key("user_id")).join(_unambiguous(profiles, "user_id"), "key")
    known = profiles.select("user_id", F.struct(*profiles.columns).alias("profile")).unionByName(
        mended.select("user_id", F.col("listed").alias("profile")))
    return views.join(known, "user_id", "left").withColumns(
        {"user_id": F.coalesce("profile.user_id", "user_id"), "country": F.col("profile.country"), "age_group": F.col("profile.age_group")}
    ).drop("profile")


def _with_titles(views: DataFrame, movies: DataFrame, broadcast_movies: bool) -> DataFrame:
    """Views with mended movie_id, title, genre and running time."""
    titles = standard_movies(movies).select("movie_id", "title", "genre", "duration")
    exact = maybe_broadcast(titles.select("movie_id", F.struct(*titles.columns).alias("exact")), broadcast_movies)
    by_key = maybe_broadcast(_unambiguous(titles, "movie_id"), broadcast_movies)
    found = views.join(exact, "movie_id", "left").withColumn("key", F.when(F.col("exact").isNull(), id_key("movie_id"))).join(by_key, "key", "left")
    title = F.coalesce("exact", "listed")
    return found.withColumn("found", title).withColumns(
        {"movie_id": F.coalesce("found.movie_id", "movie_id"), **{c: F.col(f"found.{c}") for c in ("title", "genre", "duration")}})


def standardised_views(views: DataFrame, movies: DataFrame, users: DataFrame, broadcast_movies: bool = False) -> DataFrame:
    """One row per different view, from cleaned inputs; what an unlisted id would name stays null.

    ``broadcast_movies`` says that the catalogue is small enough for every task.
    """
    return _with_titles(_with_profiles(views, users), movies, broadcast_movies).select(
        "user_id", "movie_id", "title", "genre", "watch_time", "duration", watch_completion("watch_time", "duration").alias("watch_completion"),
        standard_label("device", DEVICES).alias("device"), "timestamp", "country", "age_group").distinct()


def _standard_sql(column: str, labels: tuple[str, ...]) -> str:
    known = " ".join(f"WHEN '{_letters(label)}' THEN '{label}'" for label in labels)
    return f"CASE lower(regexp_replace({column}, '[^A-Za-z0-9]', '', 'g')) {known} ELSE {column} END"


def _key_sql(column: str) -> str:
    return rf"translate(regexp_replace(trim({column}), '(?s)^(.)0+', '\1'), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


STANDARDISED_VIEWS_CTES = (CLEAN_VIEWS_CTE, PARSED_MOVIES_CTE, CLEAN_MOVIES_CTE, CLEAN_USERS_CTE, f"""
user_keys AS (SELECT {_key_sql('user_id')} AS key, min(user_id) AS listed FROM clean_users GROUP BY key HAVING count(*) = 1)
""", f"""
movie_keys AS (SELECT {_key_sql('movie_id')} AS key, min(movie_id) AS listed FROM clean_movies GROUP BY key HAVING count(*) = 1)
""", f"""
mended_views AS (
  SELECT CASE WHEN user_id IN (SELECT user_id FROM clean_users) THEN user_id ELSE coalesce(u.listed, user_id) END AS user_id,
         CASE WHEN movie_id IN (SELECT movie_id FROM clean_movies) THEN movie_id ELSE coalesce(m.listed, movie_id) END AS movie_id,
         watch_time, device, "timestamp"
  FROM clean_views LEFT JOIN user_keys u ON u.key = {_key_sql('user_id')} LEFT JOIN movie_keys m ON m.key = {_key_sql('movie_id')})
""", f"""
standardised_views AS (
  SELECT DISTINCT user_id, movie_id, title, {_standard_sql('genre', (*GENRES, 'Unknown'))} AS genre, watch_time, duration,
         CASE WHEN duration = 0 THEN CASE WHEN watch_time > 0 THEN 1.0 WHEN watch_time < 0 THEN 0.0 END
              ELSE least(greatest(watch_time / duration, 0.0), 1.0) + 0 * duration END AS watch_completion,
         {_standard_sql('device', DEVICES)} AS device, "timestamp",
         {_standard_sql('country', (*COUNTRIES, 'Unknown'))} AS country, {_standard_sql('age_group', (*AGE_GROUPS, 'Unknown'))} AS age_group
  FROM mended_views LEFT JOIN clean_movies USING (movie_id) LEFT JOIN clean_users USING (user_id))
""")

STANDARDISED_VIEWS_SQL = with_ctes(*STANDARDISED_VIEWS_CTES, "SELECT * FROM standardised_views")
