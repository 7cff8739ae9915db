"""What the viewing data advises: genres to buy and make, times to plan for, and genres to feature per audience.

All of it comes from one fold of the views by genre, country, age group,
weekday and hour, which has a bounded number of rows once labels outside the
standard ones are set to null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import WEEKDAY_NAMES
from .sqltext import with_ctes
from .standard import AGE_GROUPS, COUNTRIES, GENRES, STANDARDISED_VIEWS_CTES, standard_movies

DELIVERY_HOURS = 3


def viewing_totals(views: DataFrame) -> DataFrame:
    """Views, minutes and completion of standardised views per genre, country, age group, weekday (0 is Monday) and hour."""
    standard = {c: F.when(F.col(c).isin(*labels), F.col(c)) for c, labels in
                (("genre", GENRES), ("country", COUNTRIES), ("age_group", AGE_GROUPS))}
    return views.select(*[label.alias(c) for c, label in standard.items()], F.weekday("timestamp").alias("weekday"), F.hour("timestamp").alias("hour"),
                        "watch_time", "watch_completion").groupBy(*standard, "weekday", "hour").agg(
        F.count(F.lit(1)).alias("views"), F.sum("watch_time").alias("minutes"), F.sum("watch_completion").alias("completion"),
        F.count("watch_completion").alias("completed"))


def _best(rows: DataFrame, recommendation: str, advice: Column, value: Column, tie: str, audience: str | None = None) -> DataFrame:
    """The row of the highest value per audience; of equal ones the first by ``tie``."""
    who = F.col(audience) if audience else F.lit("all")
    return (rows.select(who.alias("audience"), advice.alias("advice"), value.cast("double").alias("value"), F.col(tie).alias("tie"))
            .where("audience IS NOT NULL AND value IS NOT NULL").groupBy("audience")
            .agg(F.min_by(F.struct("advice", "value"), F.struct(-F.col("value"), "tie")).alias("best"))
            .select(F.lit(recommendation).alias("recommendation"), "audience", "best.advice", "best.value"))


def business_recommendations(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per recommendation and audience, with the advice and the figure behind it.

    ``totals`` are those of ``viewing_totals``, ``movies`` the cleaned
    catalogue. Nothing is advised where nobody watched.
    """
    genre = F.col("genre")
    genres = totals.where(genre.isNotNull()).groupBy("genre").agg(*[F.sum(c).alias(c) for c in ("minutes", "completion", "completed")])
    titles = standard_movies(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("titles"))
    times = totals.where("hour IS NOT NULL")
    hours = times.groupBy("hour").agg(F.sum("views").alias("views"))
    # Each hour counts for every stretch of the day that holds it.
    starts = F.sequence(F.greatest(F.col("hour") - (DELIVERY_HOURS - 1), F.lit(0)), F.least("hour", F.lit(24 - DELIVERY_HOURS)))
    stretches = hours.select(F.explode(starts).alias("first"), "views").groupBy("first").agg(F.sum("views").alias("views"))
    days = times.groupBy("weekday").agg(F.sum("views").alias("views"))
    day_name = F.element_at(F.array(*[F.lit(name) for name in WEEKDAY_NAMES]), F.col("weekday") + 1)

    def featured(audience: str) -> DataFrame:
        counts = totals.where(genre.isNotNull()).groupBy(audience, "genre").agg(F.sum("views").alias("views"))
        share = F.col("views") / F.sum("views").over(Window.partitionBy(audience))
        return _best(counts.withColumn("share", share), "feature_genre", genre, F.col("share"), "genre", audience)

    return reduce(DataFrame.unionByName, [
        _best(genres, "acquire_genre", genre, F.try_divide("completion", "completed"), "genre"),
        _best(genres.join(titles, "genre"), "produce_genre", genre, F.col("minutes") / F.col("titles"), "genre"),
        _best(stretches, "deliver_hours", F.format_string("%d-%d", "first", F.col("first") + DELIVERY_HOURS), F.col("views"), "first"),
        _best(days, "promote_day", day_name, F.col("views"), "weekday"), featured("country"), featured("age_group")])


def _names(labels: tuple[str, ...]) -> str:
    return ", ".join(f"'{label}'" for label in labels)


BUSINESS_RECOMMENDATIONS_SQL = with_ctes(*STANDARDISED_VIEWS_CTES, f"""
by_genre AS (SELECT * FROM standardised_views WHERE genre IN ({_names(GENRES)}))
""", """
titles AS (
  SELECT CASE lower(regexp_replace(genre, '[^A-Za-z0-9]', '', 'g')) WHEN 'scifi' THEN 'Sci-Fi' ELSE
         upper(regexp_replace(genre, '[^A-Za-z0-9]', '', 'g')[1]) || lower(regexp_replace(genre, '[^A-Za-z0-9]', '', 'g')[2:]) END AS genre, count(*) AS titles
  FROM clean_movies GROUP BY 1)
""", """
hours AS (SELECT h AS hour, count(v."timestamp") AS views FROM range(24) t(h) LEFT JOIN standardised_views v ON hour(v."timestamp") = h GROUP BY h)
""", f"""
audiences AS (SELECT country AS audience, genre FROM by_genre WHERE country IN ({_names(COUNTRIES)})
              UNION ALL SELECT age_group, genre FROM by_genre WHERE age_group IN ({_names(AGE_GROUPS)}))
""", """
(SELECT 'acquire_genre' AS recommendation, 'all' AS audience, genre AS advice, avg(watch_completion) AS value
 FROM by_genre GROUP BY genre HAVING value IS NOT NULL ORDER BY value DESC, genre LIMIT 1)
UNION ALL
(SELECT 'produce_genre', 'all', genre, sum(watch_time) / any_value(titles) AS value FROM by_genre JOIN titles USING (genre)
 GROUP BY genre ORDER BY value DESC, genre LIMIT 1)
UNION ALL
(SELECT 'deliver_hours', 'all', a.hour || '-' || (a.hour + 3), (a.views + b.views + c.views)::DOUBLE AS value
 FROM hours a JOIN hours b ON b.hour = a.hour + 1 JOIN hours c ON c.hour = a.hour + 2 WHERE value > 0 ORDER BY value DESC, a.hour LIMIT 1)
UNION ALL
(SELECT 'promote_day', 'all', dayname("timestamp"), count(*)::DOUBLE AS value FROM standardised_views WHERE "timestamp" IS NOT NULL
 GROUP BY dayname("timestamp"), isodow("timestamp") ORDER BY value DESC, isodow("timestamp") LIMIT 1)
UNION ALL
(SELECT 'feature_genre', audience, genre, count(*) / sum(count(*)) OVER (PARTITION BY audience) FROM audiences GROUP BY audience, genre
 QUALIFY row_number() OVER (PARTITION BY audience ORDER BY count(*) DESC, genre) = 1)
""")
