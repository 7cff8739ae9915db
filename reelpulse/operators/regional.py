"""Regional metrics over ``genre_trends`` and the per-view rows with profiles.

Every window here is partitioned by country or age group and runs on an
aggregate of (country, genre) or (country, movie) rows, never on raw views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .cleaning import CLEAN_USERS_CTE
from .marts import SUMMARY_CTES, TRENDS_CTES
from .sqltext import with_ctes


def top_genre_by_country(trends: DataFrame) -> DataFrame:
    """One row per country: its most viewed genre; a tie goes to the first genre in binary order."""
    order = Window.partitionBy("country").orderBy(F.desc("watch_count"), F.asc("genre"))
    return (trends.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == 1)
            .select("country", "genre", "watch_count", "popularity_score"))


def countries_by_top_genre(top: DataFrame) -> DataFrame:
    """Per genre leading at least one country: those countries, sorted, no repeats."""
    return top.groupBy("genre").agg(F.array_sort(F.collect_set("country")).alias("countries"))


def genre_dominance(top: DataFrame) -> DataFrame:
    """Number of countries each leading genre leads."""
    return top.groupBy("genre").agg(F.count(F.lit(1)).alias("country_count"))


def countries_for_genre(top: DataFrame, genre: str = "Drama") -> DataFrame:
    """Countries whose top genre equals ``genre`` exactly."""
    return top.filter(F.col("genre") == F.lit(genre)).select("country")


def first_top_genre_countries(top: DataFrame, n: int = 4) -> DataFrame:
    """The first ``n`` countries by name with their top genre, numbered from 1."""
    first = top.orderBy("country").limit(n)
    return first.select(F.row_number().over(Window.orderBy("country")).cast("int").alias("position"),
                        "country", "genre")


def genre_country_matrix(trends: DataFrame) -> DataFrame:
    """Every (country, genre) pair of the table, with 0.0 where the pair has no views.

    The set of genres is one small array (a scalar subquery) exploded next to
    each country, then the scores are joined back on both keys.
    """
    genres = trends.select(F.array_sort(F.collect_set("genre"))).scalar()
    grid = trends.select("country").distinct().select("country", F.explode(genres).alias("genre"))
    scores = trends.select("country", "genre", "popularity_score")
    return (grid.join(scores, ["country", "genre"], "left")
            .select("country", "genre", F.coalesce(F.col("popularity_score"), F.lit(0.0)).alias("popularity_score")))


def genre_country_stats(top: DataFrame) -> DataFrame:
    """Regional report section in long form: (metric, key, value)."""
    by_country = top.select(F.lit("top_genre_by_country").alias("metric"), F.col("country").alias("key"),
                            F.col("genre").alias("value"))
    by_genre = countries_by_top_genre(top).select(F.lit("genre_countries").alias("metric"),
                                                  F.col("genre").alias("key"),
                                                  F.array_join("countries", ", ").alias("value"))
    return by_country.unionByName(by_genre)


def _per_user(summary: DataFrame, keys: list[str], **aggs) -> DataFrame:
    return summary.groupBy("user_id", *keys).agg(*[agg.alias(name) for name, agg in aggs.items()])


def top_movies_by_country(summary: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Per country, the ``k`` listed movies with the most views; ties by movie_id."""
    per_user = _per_user(summary.filter(F.col("duration").isNotNull()), ["movie_id"], views=F.count(F.lit(1)))
    counts = (per_user.join(users.select("user_id", "country"), "user_id")
              .groupBy("country", "movie_id").agg(F.sum("views").alias("views")))
    order = Window.partitionBy("country").orderBy(F.desc("views"), F.asc("movie_id"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
            .select("country", "rank", "movie_id", "views"))


def genre_completion_by_country(summary: DataFrame, users: DataFrame) -> DataFrame:
    """Per (country, genre): views and the mean of the non-null completion shares."""
    per_user = _per_user(summary.filter(F.col("genre").isNotNull()), ["genre"], views=F.count(F.lit(1)),
                         done=F.sum("watch_completion"), rated=F.count("watch_completion"))
    sums = (per_user.join(users.select("user_id", "country"), "user_id")
            .groupBy("country", "genre")
            .agg(F.sum("views").alias("views"), F.sum("done").alias("done"), F.sum("rated").alias("rated")))
    return sums.select("country", "genre", "views",
                       F.when(F.col("rated") > 0, F.col("done") / F.col("rated")).alias("avg_completion"))


def age_group_genre_views(summary: DataFrame, users: DataFrame) -> DataFrame:
    """Views per (age group, genre) and each genre's share of the age group's views."""
    per_user = _per_user(summary.filter(F.col("genre").isNotNull()), ["genre"], views=F.count(F.lit(1)))
    counts = (per_user.join(users.select("user_id", "age_group"), "user_id")
              .groupBy("age_group", "genre").agg(F.sum("views").alias("watch_count")))
    total = F.sum("watch_count").over(Window.partitionBy("age_group"))
    return counts.select("age_group", "genre", "watch_count", (F.col("watch_count") / total).alias("share"))


TOP_GENRE_BY_COUNTRY_CTE = r"""
top_genre_by_country AS (
  SELECT country, genre, watch_count, popularity_score FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY watch_count DESC, genre ASC) AS rn
    FROM genre_trends) WHERE rn = 1)
"""

REGIONAL_CTES = TRENDS_CTES + (TOP_GENRE_BY_COUNTRY_CTE,)

TOP_GENRE_BY_COUNTRY_SQL = with_ctes(*REGIONAL_CTES, "SELECT * FROM top_genre_by_country")
COUNTRIES_BY_TOP_GENRE_SQL = with_ctes(*REGIONAL_CTES, """
SELECT genre, list_sort(list(DISTINCT country)) AS countries FROM top_genre_by_country GROUP BY genre
""")
GENRE_DOMINANCE_SQL = with_ctes(*REGIONAL_CTES, """
SELECT genre, count(*) AS country_count FROM top_genre_by_country GROUP BY genre
""")
COUNTRIES_FOR_GENRE_SQL = with_ctes(*REGIONAL_CTES, """
SELECT country FROM top_genre_by_country WHERE genre = 'Drama'
""")
FIRST_TOP_GENRE_COUNTRIES_CTE = r"""
first_top_genre_countries AS (
  SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS position, country, genre
  FROM (SELECT * FROM top_genre_by_country ORDER BY country LIMIT 4))
"""
FIRST_TOP_GENRE_COUNTRIES_SQL = with_ctes(*REGIONAL_CTES, FIRST_TOP_GENRE_COUNTRIES_CTE,
                                          "SELECT * FROM first_top_genre_countries")
GENRE_COUNTRY_MATRIX_SQL = with_ctes(*TRENDS_CTES, """
SELECT c.country, g.genre, coalesce(t.popularity_score, 0.0) AS popularity_score
FROM (SELECT DISTINCT country FROM genre_trends) c
CROSS JOIN (SELECT DISTINCT genre FROM genre_trends) g
LEFT JOIN genre_trends t ON t.country = c.country AND t.genre = g.genre
""")
GENRE_COUNTRY_STATS_CTE = r"""
genre_country_stats AS (
  SELECT 'top_genre_by_country' AS metric, country AS key, genre AS value FROM top_genre_by_country
  UNION ALL
  SELECT 'genre_countries', genre, array_to_string(list_sort(list(DISTINCT country)), ', ')
  FROM top_genre_by_country GROUP BY genre)
"""
GENRE_COUNTRY_STATS_SQL = with_ctes(*REGIONAL_CTES, GENRE_COUNTRY_STATS_CTE, "SELECT * FROM genre_country_stats")

PROFILED_VIEWS_CTE = r"""
profiled_views AS (
  SELECT w.*, u.country, u.age_group FROM watch_summary w LEFT JOIN clean_users u ON w.user_id = u.user_id)
"""

_PROFILED = SUMMARY_CTES + (CLEAN_USERS_CTE, PROFILED_VIEWS_CTE)

TOP_MOVIES_BY_COUNTRY_SQL = with_ctes(*_PROFILED, """
SELECT country, CAST(rk AS INTEGER) AS rank, movie_id, views FROM (
  SELECT country, movie_id, count(*) AS views,
         row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, movie_id ASC) AS rk
  FROM profiled_views WHERE country IS NOT NULL AND duration IS NOT NULL GROUP BY country, movie_id)
WHERE rk <= 10
""")
GENRE_COMPLETION_BY_COUNTRY_SQL = with_ctes(*_PROFILED, """
SELECT country, genre, count(*) AS views, avg(watch_completion) AS avg_completion
FROM profiled_views WHERE country IS NOT NULL AND genre IS NOT NULL GROUP BY country, genre
""")
AGE_GROUP_GENRE_VIEWS_SQL = with_ctes(*_PROFILED, """
SELECT age_group, genre, count(*) AS watch_count,
       count(*) / sum(count(*)) OVER (PARTITION BY age_group) AS share
FROM profiled_views WHERE age_group IS NOT NULL AND genre IS NOT NULL GROUP BY age_group, genre
""")
