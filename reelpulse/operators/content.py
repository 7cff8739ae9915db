"""Content metrics over the per-view table ``watch_summary``.

Rankings sort a per-genre or per-movie aggregate, never raw views; the
top-k cuts run as Spark's take-ordered operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar_date, iso_week, iso_year, short_title
from .marts import SUMMARY_CTES, TRENDS_CTES
from .sqltext import with_ctes


def genre_popularity(summary: DataFrame) -> DataFrame:
    """Views per non-null genre and their percentage of all per-view rows (null genres included)."""
    counts = summary.groupBy("genre").agg(F.count(F.lit(1)).alias("watch_count"))
    total = F.sum("watch_count").over(Window.partitionBy())
    return (counts.withColumn("pct", 100.0 * F.col("watch_count") / total)
            .filter(F.col("genre").isNotNull()))


def genre_completion(summary: DataFrame) -> DataFrame:
    """Unweighted mean of the non-null completion shares, and views, per non-null genre."""
    return (summary.filter(F.col("genre").isNotNull()).groupBy("genre")
            .agg(F.avg("watch_completion").alias("watch_completion"), F.count(F.lit(1)).alias("views")))


def movie_watch_time(summary: DataFrame) -> DataFrame:
    """Uncapped minutes and views per listed movie with a title."""
    return (summary.filter(F.col("movie_id").isNotNull() & F.col("title").isNotNull())
            .groupBy("movie_id", "title")
            .agg(F.sum("watch_time").alias("watch_time"), F.count(F.lit(1)).alias("views")))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_genres(popularity: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` genres with the most views; ties by genre."""
    return _ranked(popularity, [F.desc("watch_count"), F.asc("genre")], k).select("rank", "genre", "watch_count")


def top_genres_by_completion(completion: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` genres with the highest mean completion, nulls last; ties by genre."""
    return (_ranked(completion, [F.desc_nulls_last("watch_completion"), F.asc("genre")], k)
            .select("rank", "genre", "watch_completion"))


def top_movies(minutes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` movies with the most minutes; ties by movie_id; with a display title."""
    return (_ranked(minutes, [F.desc("watch_time"), F.asc("movie_id")], k)
            .select("rank", "movie_id", "title", short_title("title").alias("short_title"), "watch_time"))


def top_genres_with_others(popularity: DataFrame, k: int = 5, others: str = "Others") -> DataFrame:
    """The first ``k`` genres by views plus one ``others`` row summing the rest; shares of these rows."""
    order = Window.orderBy(F.desc("watch_count"), F.asc("genre"))
    ranked = popularity.withColumn("_rank", F.row_number().over(order))
    keep = F.col("_rank") <= k
    grouped = (ranked.groupBy(F.when(keep, F.col("_rank")).otherwise(F.lit(k + 1)).cast("int").alias("position"),
                              F.when(keep, F.col("genre")).otherwise(F.lit(others)).alias("label"))
               .agg(F.sum("watch_count").alias("watch_count"))
               .filter(F.col("watch_count") > 0))
    return grouped.withColumn("share", F.col("watch_count") / F.sum("watch_count").over(Window.partitionBy()))


def genre_scorecard(popularity: DataFrame, completion: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most viewed genres with their mean completion (0.0 when it has none)."""
    top = top_genres(popularity, k)
    return (top.join(completion.select("genre", "watch_completion"), "genre", "left")
            .select("rank", "genre", "watch_count",
                    F.coalesce(F.col("watch_completion"), F.lit(0.0)).alias("watch_completion")))


def content_stats(popularity: DataFrame, completion: DataFrame, minutes: DataFrame, k: int = 5) -> DataFrame:
    """Content report section in long form: (metric, rank, key, label, value)."""
    by_views = top_genres(popularity, k).select(
        F.lit("genre_popularity").alias("metric"), "rank", F.col("genre").alias("key"), F.col("genre").alias("label"),
        F.col("watch_count").cast("double").alias("value"))
    by_completion = top_genres_by_completion(completion, k).select(
        F.lit("genre_completion").alias("metric"), "rank", F.col("genre").alias("key"), F.col("genre").alias("label"),
        F.col("watch_completion").alias("value"))
    by_minutes = top_movies(minutes, k).select(
        F.lit("top_content").alias("metric"), "rank", F.col("movie_id").alias("key"), F.col("title").alias("label"),
        F.col("watch_time").alias("value"))
    return by_views.unionByName(by_completion).unionByName(by_minutes)


def _title_totals() -> list[Column]:
    return [F.count(F.lit(1)).alias("views"), F.sum("watch_time").alias("minutes"),
            F.sum("watch_completion").alias("completion"), F.count("watch_completion").alias("completed")]


def totals_by_title_and_time(summary: DataFrame) -> DataFrame:
    """One pass over the views for all that the report says of titles and of viewing times.

    Rows with ``of_title`` hold a title's views, minutes and summed completion;
    the others hold the views of a weekday (Monday is 0) and hour.
    """
    rows = summary.select("movie_id", "title", "genre", F.weekday(calendar_date("timestamp")).alias("weekday"),
                          F.hour("timestamp").cast("int").alias("hour"), "watch_time", "watch_completion")
    title, time = ["movie_id", "title", "genre"], ["weekday", "hour"]
    return rows.groupingSets([title, time], *title, *time).agg((F.grouping("hour") == 1).alias("of_title"), *_title_totals())


def metrics_of_titles(titles: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``genre_popularity``, ``genre_completion`` and ``movie_watch_time`` from totals per title."""
    genres = titles.groupBy("genre").agg(*(F.sum(c).alias(c) for c in ("views", "completion", "completed")))
    share = 100.0 * F.col("views") / F.sum("views").over(Window.partitionBy())
    popularity = genres.select("genre", F.col("views").alias("watch_count"), share.alias("pct")).filter("genre IS NOT NULL")
    completion = genres.filter("genre IS NOT NULL").select("genre", F.try_divide("completion", "completed").alias("watch_completion"), "views")
    minutes = titles.filter("movie_id IS NOT NULL AND title IS NOT NULL").select("movie_id", "title", F.col("minutes").alias("watch_time"), "views")
    return popularity, completion, minutes


def content_stats_of_views(summary: DataFrame, k: int = 5) -> DataFrame:
    """The rows of ``content_stats``, from one pass over the per-view table.

    Views are folded per title; these few rows are then added up per genre and
    per movie, and each metric ranks its own rows: highest value first, nulls
    last, ties by key.
    """
    titles = summary.groupBy("movie_id", "title", "genre").agg(*_title_totals())
    totals = ["views", "minutes", "completion", "completed"]
    genre = F.struct(F.lit(True).alias("is_genre"), F.col("genre").alias("key"), F.col("genre").alias("label"), *totals)
    movie = F.struct(F.lit(False).alias("is_genre"), F.col("movie_id").alias("key"), F.col("title").alias("label"), *totals)
    levels = (titles.select(F.inline(F.array(genre, movie))).filter("key IS NOT NULL AND label IS NOT NULL")
              .groupBy("is_genre", "key", "label").agg(*[F.sum(c).alias(c) for c in totals]))

    def metric(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("metric"), value.alias("value"))

    of_genre = F.array(metric("genre_popularity", F.col("views").cast("double")),
                       metric("genre_completion", F.try_divide("completion", "completed")))
    of_movie = F.array(metric("top_content", F.col("minutes")))
    rows = levels.select("key", "label", F.inline(F.when(F.col("is_genre"), of_genre).otherwise(of_movie)))
    order = Window.partitionBy("metric").orderBy(F.desc_nulls_last("value"), F.asc("key"))
    return (rows.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
            .select("metric", "rank", "key", "label", "value"))


def distinct_genres(trends: DataFrame) -> DataFrame:
    """Distinct genre values of the country-genre table."""
    return trends.select("genre").distinct()


def movie_completion_stats(summary: DataFrame) -> DataFrame:
    """Per listed movie: views, distinct viewers, minutes and mean completion.

    Views are first folded per (movie, viewer), so distinct viewers is a plain
    count at the second level and a hot movie reaches the final shuffle as
    one partial row per task.
    """
    per_viewer = (summary.filter(F.col("duration").isNotNull())
                  .groupBy("movie_id", "genre", "user_id")
                  .agg(F.count(F.lit(1)).alias("views"), F.sum("watch_time").alias("watch_time"),
                       F.sum("watch_completion").alias("done"), F.count("watch_completion").alias("rated")))
    totals = (per_viewer.groupBy("movie_id", "genre")
              .agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("viewers"),
                   F.sum("watch_time").alias("watch_time"), F.sum("done").alias("done"),
                   F.sum("rated").alias("rated")))
    return totals.select("movie_id", "genre", "views", "viewers", "watch_time",
                         F.when(F.col("rated") > 0, F.col("done") / F.col("rated")).alias("avg_completion"))


def daily_genre_views(summary: DataFrame) -> DataFrame:
    """Views and minutes per (calendar date, genre)."""
    return (summary.filter(F.col("timestamp").isNotNull() & F.col("genre").isNotNull())
            .groupBy(calendar_date("timestamp").alias("date"), "genre")
            .agg(F.count(F.lit(1)).alias("views"), F.sum("watch_time").alias("watch_time")))


def device_views(summary: DataFrame) -> DataFrame:
    """Per device value as sent (non-null): views, distinct viewers, minutes and mean completion.

    Folded per (device, viewer) first, so the dominant device classes reach
    the final shuffle as one partial row per task.
    """
    per_viewer = (summary.filter(F.col("device").isNotNull()).groupBy("device", "user_id")
                  .agg(F.count(F.lit(1)).alias("views"), F.sum("watch_time").alias("watch_time"),
                       F.sum("watch_completion").alias("done"), F.count("watch_completion").alias("rated")))
    totals = (per_viewer.groupBy("device")
              .agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("viewers"),
                   F.sum("watch_time").alias("watch_time"), F.sum("done").alias("done"),
                   F.sum("rated").alias("rated")))
    return totals.select("device", "views", "viewers", "watch_time",
                         F.when(F.col("rated") > 0, F.col("done") / F.col("rated")).alias("avg_completion"))


def weekly_genre_views(summary: DataFrame) -> DataFrame:
    """Views and minutes per (ISO week-numbering year, ISO week, genre)."""
    return (summary.filter(F.col("timestamp").isNotNull() & F.col("genre").isNotNull())
            .groupBy(iso_year("timestamp").alias("year"), iso_week("timestamp").alias("week"), "genre")
            .agg(F.count(F.lit(1)).alias("views"), F.sum("watch_time").alias("watch_time")))


GENRE_POPULARITY_CTE = r"""
genre_popularity AS (
  SELECT genre, watch_count, 100.0 * watch_count / total AS pct FROM (
    SELECT genre, count(*) AS watch_count, sum(count(*)) OVER () AS total FROM watch_summary GROUP BY genre)
  WHERE genre IS NOT NULL)
"""

GENRE_COMPLETION_CTE = r"""
genre_completion AS (
  SELECT genre, avg(watch_completion) AS watch_completion, count(*) AS views
  FROM watch_summary WHERE genre IS NOT NULL GROUP BY genre)
"""

MOVIE_WATCH_TIME_CTE = r"""
movie_watch_time AS (
  SELECT movie_id, title, sum(watch_time) AS watch_time, count(*) AS views
  FROM watch_summary WHERE movie_id IS NOT NULL AND title IS NOT NULL GROUP BY movie_id, title)
"""

TOP_GENRES_CTE = r"""
top_genres AS (
  SELECT CAST(row_number() OVER (ORDER BY watch_count DESC, genre ASC) AS INTEGER) AS rank, genre, watch_count
  FROM genre_popularity ORDER BY rank LIMIT 5)
"""

TOP_GENRES_BY_COMPLETION_CTE = r"""
top_genres_by_completion AS (
  SELECT CAST(row_number() OVER (ORDER BY watch_completion DESC NULLS LAST, genre ASC) AS INTEGER) AS rank,
         genre, watch_completion
  FROM genre_completion ORDER BY rank LIMIT 5)
"""

TOP_MOVIES_CTE = r"""
top_movies AS (
  SELECT CAST(row_number() OVER (ORDER BY watch_time DESC, movie_id ASC) AS INTEGER) AS rank, movie_id, title,
         CASE WHEN length(title) < 15 THEN title ELSE substring(title, 1, 12) || '...' END AS short_title, watch_time
  FROM movie_watch_time ORDER BY rank LIMIT 5)
"""

CONTENT_CTES = SUMMARY_CTES + (GENRE_POPULARITY_CTE, GENRE_COMPLETION_CTE, MOVIE_WATCH_TIME_CTE)

GENRE_POPULARITY_SQL = with_ctes(*CONTENT_CTES, "SELECT * FROM genre_popularity")
GENRE_COMPLETION_SQL = with_ctes(*CONTENT_CTES, "SELECT * FROM genre_completion")
MOVIE_WATCH_TIME_SQL = with_ctes(*CONTENT_CTES, "SELECT * FROM movie_watch_time")
TOP_GENRES_SQL = with_ctes(*CONTENT_CTES, TOP_GENRES_CTE, "SELECT * FROM top_genres")
TOP_GENRES_BY_COMPLETION_SQL = with_ctes(*CONTENT_CTES, TOP_GENRES_BY_COMPLETION_CTE,
                                         "SELECT * FROM top_genres_by_completion")
TOP_MOVIES_SQL = with_ctes(*CONTENT_CTES, TOP_MOVIES_CTE, "SELECT * FROM top_movies")
TOP_GENRES_WITH_OTHERS_SQL = with_ctes(*CONTENT_CTES, """
SELECT position, label, watch_count, watch_count / sum(watch_count) OVER () AS share FROM (
  SELECT CAST(CASE WHEN rk <= 5 THEN rk ELSE 6 END AS INTEGER) AS position,
         CASE WHEN rk <= 5 THEN genre ELSE 'Others' END AS label, sum(watch_count) AS watch_count
  FROM (SELECT *, row_number() OVER (ORDER BY watch_count DESC, genre ASC) AS rk FROM genre_popularity)
  GROUP BY 1, 2) WHERE watch_count > 0
""")
GENRE_SCORECARD_CTE = r"""
genre_scorecard AS (
  SELECT CAST(t.rk AS INTEGER) AS rank, t.genre, t.watch_count, coalesce(c.watch_completion, 0.0) AS watch_completion
  FROM (SELECT genre, watch_count, row_number() OVER (ORDER BY watch_count DESC, genre ASC) AS rk
        FROM genre_popularity) t
  LEFT JOIN genre_completion c ON c.genre = t.genre WHERE t.rk <= 3)
"""
GENRE_SCORECARD_SQL = with_ctes(*CONTENT_CTES, GENRE_SCORECARD_CTE, "SELECT * FROM genre_scorecard")
CONTENT_STATS_CTES = CONTENT_CTES + (TOP_GENRES_CTE, TOP_GENRES_BY_COMPLETION_CTE, TOP_MOVIES_CTE, r"""
content_stats AS (
  SELECT 'genre_popularity' AS metric, rank, genre AS key, genre AS label, CAST(watch_count AS DOUBLE) AS value
  FROM top_genres
  UNION ALL SELECT 'genre_completion', rank, genre, genre, watch_completion FROM top_genres_by_completion
  UNION ALL SELECT 'top_content', rank, movie_id, title, watch_time FROM top_movies)
""")
CONTENT_STATS_SQL = with_ctes(*CONTENT_STATS_CTES, "SELECT * FROM content_stats")
DISTINCT_GENRES_SQL = with_ctes(*TRENDS_CTES, "SELECT DISTINCT genre FROM genre_trends")
MOVIE_COMPLETION_STATS_SQL = with_ctes(*SUMMARY_CTES, """
SELECT movie_id, genre, count(*) AS views, count(DISTINCT user_id) AS viewers, sum(watch_time) AS watch_time,
       avg(watch_completion) AS avg_completion
FROM watch_summary WHERE duration IS NOT NULL GROUP BY movie_id, genre
""")
DAILY_GENRE_VIEWS_SQL = with_ctes(*SUMMARY_CTES, """
SELECT CAST("timestamp" AS DATE) AS date, genre, count(*) AS views, sum(watch_time) AS watch_time
FROM watch_summary WHERE "timestamp" IS NOT NULL AND genre IS NOT NULL GROUP BY 1, 2
""")
DEVICE_VIEWS_SQL = with_ctes(*SUMMARY_CTES, """
SELECT device, count(*) AS views, count(DISTINCT user_id) AS viewers, sum(watch_time) AS watch_time,
       avg(watch_completion) AS avg_completion
FROM watch_summary WHERE device IS NOT NULL GROUP BY device
""")
WEEKLY_GENRE_VIEWS_SQL = with_ctes(*SUMMARY_CTES, """
SELECT CAST(isoyear("timestamp") AS INTEGER) AS year, CAST(week("timestamp") AS INTEGER) AS week, genre,
       count(*) AS views, sum(watch_time) AS watch_time
FROM watch_summary WHERE "timestamp" IS NOT NULL AND genre IS NOT NULL GROUP BY 1, 2, 3
""")
