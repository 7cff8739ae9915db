"""The analysis job and the executive summary.

The analysis reads the five stored reporting tables, computes the four
report sections and writes them as one JSON document; it returns the same
figures in long form, one row per entry. Every section is a small aggregate,
so the nested report is assembled from scalar subqueries over those
aggregates and written as a single row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..config import DEFAULT_AS_OF
from ..functions import percent_text
from ..operators import activity, business, content, engagement, marts, regional
from ..operators.sqltext import with_ctes
from ..session import table_path
from ..sources.store import new_version, read_version, store_table, write_table
from ..sources.tables import load_csv_inputs
from .etl import build_marts, stored_marts
from .viewing import ViewingData

REPORT_SECTIONS = ("engagement_stats", "content_stats", "activity_stats", "genre_country_stats")


class ReportInputs:
    """The metric frames the report needs, built over the reporting tables."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.engagement = tables["user_engagement"]
        self.summary = tables["watch_summary"]
        self.trends = tables["genre_trends"]
        self.dau = tables["daily_active_users"]
        self.wau = tables["weekly_active_users"]
        self.totals = content.totals_by_title_and_time(self.summary)
        self.popularity, self.completion, self.minutes = content.metrics_of_titles(self.totals.filter("of_title"))
        self.times = self.totals.filter("NOT of_title AND hour IS NOT NULL").select("weekday", "hour", "views")
        self.stickiness = activity.weekly_stickiness(activity.avg_dau_per_week(self.dau), self.wau)
        self.averages = activity.activity_averages(self.dau, self.wau, self.stickiness)
        self.hourly = activity.hourly_of_times(self.times)
        self.top_genre = regional.top_genre_by_country(self.trends)

    @contextmanager
    def kept(self) -> Iterator[None]:
        """Keep the totals that several metrics start from (a row per title and per hour of the week) while writing."""
        frames = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in (self.totals, self.stickiness, self.top_genre)]
        try:
            yield
        finally:
            for df in frames:
                df.unpersist()


def _long(section: str, df: DataFrame, metric: Column, key: Column, num: Column | None, text: Column | None):
    return df.select(F.lit(section).alias("section"), metric.alias("metric"), key.cast("string").alias("key"),
                     (num if num is not None else F.lit(None)).cast("double").alias("value_num"),
                     (text if text is not None else F.lit(None)).cast("string").alias("value_text"))


def report_rows(r: ReportInputs) -> DataFrame:
    """The four sections in long form: (section, metric, key, value_num, value_text)."""
    eng = _long("engagement_stats", engagement.engagement_stats(r.engagement), F.col("metric"), F.col("key"),
                F.col("value"), None)
    con = _long("content_stats", content.content_stats(r.popularity, r.completion, r.minutes), F.col("metric"),
                F.col("key"), F.col("value"),
                F.when(F.col("metric") == "top_content", F.col("label")))
    stats = activity.activity_stats(r.averages, r.times)
    scalars = stats.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("avg_dau", "avg_wau", "stickiness", "peak_hour")])))
    act = _long("activity_stats", scalars, F.col("metric"), F.lit(None), F.col("value"), None)
    pattern = activity.weekdays_of_times(r.times)
    act_days = _long("activity_stats", pattern, F.lit("daily_pattern"), F.col("day_name"), F.col("views"), None)
    reg = _long("genre_country_stats", regional.genre_country_stats(r.top_genre), F.col("metric"), F.col("key"),
                None, F.col("value"))
    return eng.unionByName(con).unionByName(act).unionByName(act_days).unionByName(reg)


def _as_map(df: DataFrame, key: Column, value: Column) -> Column:
    """A map column, in key order, from a small aggregate (one scalar subquery)."""
    entries = F.array_sort(F.collect_list(F.struct(key.alias("k"), value.alias("v"))))
    return df.select(F.map_from_entries(entries)).scalar()


def report_document(r: ReportInputs) -> DataFrame:
    """The report as one nested row with the four sections as structs."""
    dist = engagement.engagement_distribution(r.engagement)
    by_age = engagement.watch_time_by_age(r.engagement)
    cohorts = engagement.cohort_retention(r.engagement)
    top5 = content.top_genres(r.popularity, 5)
    best5 = content.top_genres_by_completion(r.completion, 5)
    movies5 = content.top_movies(r.minutes, 5)
    # Two top movies may share a title; such titles get their movie_id appended.
    shared = F.count(F.lit(1)).over(Window.partitionBy("title")) > 1
    movies5 = movies5.withColumn("label", F.when(shared, F.concat("title", F.lit(" ("), "movie_id", F.lit(")")))
                                 .otherwise(F.col("title")))
    stats = activity.activity_stats(r.averages, r.times)
    by_genre = regional.countries_by_top_genre(r.top_genre)
    return stats.select(
        F.struct(_as_map(dist, F.col("engagement_level"), F.col("users")).alias("engagement_distribution"),
                 _as_map(by_age, F.col("age_group"), F.col("watch_time")).alias("age_watch_time"),
                 _as_map(cohorts, F.col("signup_month"), F.col("retention_rate")).alias("cohort_retention"))
        .alias("engagement_stats"),
        F.struct(_as_map(top5, F.col("genre"), F.col("watch_count")).alias("genre_popularity"),
                 _as_map(best5, F.col("genre"), F.col("watch_completion")).alias("genre_completion"),
                 _as_map(movies5, F.col("label"), F.col("watch_time")).alias("top_content"))
        .alias("content_stats"),
        F.struct("avg_dau", "avg_wau", "stickiness", "peak_hour", "daily_pattern").alias("activity_stats"),
        F.struct(_as_map(r.top_genre, F.col("country"), F.col("genre")).alias("top_genre_by_country"),
                 _as_map(by_genre, F.col("genre"), F.col("countries")).alias("genre_countries"))
        .alias("genre_country_stats"))


def write_report(document: DataFrame, path: str) -> None:
    """Write the JSON report to ``path`` (one document, nulls kept)."""
    document.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def run_analysis(spark: SparkSession, store: str | None = None, tables: dict[str, DataFrame] | None = None,
                 recommendations: DataFrame | None = None) -> DataFrame:
    """Write the JSON report and its long-form rows from the stored reporting tables; return the rows.

    ``tables`` are the tables to read; by default those of the latest reporting day.
    ``recommendations``, where given, become a further section of the JSON report.
    """
    inputs = ReportInputs(tables or stored_marts(spark, store))
    with inputs.kept():
        document = report_document(inputs)
        if recommendations is not None:
            entries = F.array_sort(F.collect_list(F.struct(*recommendations.columns)))
            document = document.withColumn("recommendations", recommendations.select(entries).scalar())
        write_report(document, new_version(table_path(spark, "analysis_report", store)))
        rows = write_table(report_rows(inputs), table_path(spark, "analysis_report_rows", store), "analysis_report_rows")
    return read_version(spark, rows, schemas.REPORT_ROWS)


def analysis_report(spark: SparkSession, data_dir: str, store: str | None = None,
                    as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the reporting tables from ``data_dir``, then run the analysis over them."""
    return run_analysis(spark, store, build_marts(spark, data_dir, store, as_of))


def business_recommendations(spark: SparkSession, data_dir: str, store: str | None = None,
                             as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Draw recommendations from the standardised views, store them, and report them along with the other sections.

    The totals they rest on are stored first, so the view log is standardised once.
    """
    data = ViewingData(spark, data_dir, as_of)
    totals = store_table(spark, business.viewing_totals(data.standardised), "viewing_totals", store)
    advice = store_table(spark, business.business_recommendations(totals, data.movies), "business_recommendations", store)
    run_analysis(spark, store, build_marts(spark, data_dir, store, as_of), advice)
    return advice


def csv_refresh_report(spark: SparkSession, watch_logs: str, movies: str, users: str, store: str | None = None,
                       as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the reporting tables from three CSV files for the day ``as_of``, then run the analysis over them."""
    inputs = load_csv_inputs(spark, watch_logs, movies, users)
    return run_analysis(spark, store, build_marts(spark, None, store, as_of, inputs))


ACTIVITY_LABELS = ("Average Daily Active Users", "Average Weekly Active Users", "Platform Stickiness (DAU/WAU)",
                   "Peak Viewing Hour")


def _fixed(x: Column, decimals: int) -> Column:
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f", x))


def summary_rows(r: ReportInputs) -> DataFrame:
    """Executive summary rows: (section, position, label, value, detail), all values as text."""
    dist = engagement.engagement_distribution(r.engagement)
    levels = dist.select("engagement_level", "users").withColumn(
        "share", F.col("users") / F.sum("users").over(Window.partitionBy()))
    by_users = Window.orderBy(F.desc("users"), F.asc("engagement_level"))
    eng = levels.select(F.lit("engagement").alias("section"),
                        F.row_number().over(by_users).cast("int").alias("position"),
                        F.col("engagement_level").alias("label"), F.col("users").cast("string").alias("value"),
                        percent_text("share").alias("detail"))
    top3 = content.genre_scorecard(r.popularity, r.completion, 3)
    con = top3.select(F.lit("content").alias("section"), F.col("rank").alias("position"),
                      F.col("genre").alias("label"), F.col("watch_count").cast("string").alias("value"),
                      percent_text("watch_completion").alias("detail"))
    peak = activity.peak_hour(r.hourly).select("hour").scalar()
    values = [_fixed(F.col("avg_dau"), 1), _fixed(F.col("avg_wau"), 1), _fixed(F.col("stickiness"), 2),
              F.when(peak.isNotNull(), F.format_string("%d:00", peak))]
    act = r.averages.select(F.inline(F.array(*[
        F.struct(F.lit("activity").alias("section"), F.lit(i + 1).alias("position"), F.lit(label).alias("label"),
                 value.alias("value"), F.lit(None).cast("string").alias("detail"))
        for i, (label, value) in enumerate(zip(ACTIVITY_LABELS, values))])))
    first = regional.first_top_genre_countries(r.top_genre, 4)
    reg = first.select(F.lit("regional").alias("section"), "position", F.col("country").alias("label"),
                       F.col("genre").alias("value"), F.lit(None).cast("string").alias("detail"))
    return eng.unionByName(con).unionByName(act).unionByName(reg)


def executive_summary(spark: SparkSession, data_dir: str, store: str | None = None,
                      as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the reporting tables, store the executive summary of them and return it."""
    inputs = ReportInputs(build_marts(spark, data_dir, store, as_of))
    with inputs.kept():
        return store_table(spark, summary_rows(inputs), "executive_summary", store)


_ACTIVITY_SECTION_CTES = (activity.AVG_DAU_PER_WEEK_CTE, activity.WEEKLY_STICKINESS_CTE, activity.ACTIVITY_AVERAGES_CTE,
                          activity.HOURLY_VIEWS_CTE, activity.WEEKDAY_VIEWS_CTE)
_ALL_CTES = (engagement.ENGAGEMENT_STATS_CTES + content.CONTENT_STATS_CTES + regional.REGIONAL_CTES
             + (marts.DAILY_ACTIVE_USERS_CTE, marts.WEEKLY_ACTIVE_USERS_CTE) + _ACTIVITY_SECTION_CTES
             + (regional.GENRE_COUNTRY_STATS_CTE,))

ANALYSIS_REPORT_SQL = with_ctes(*_ALL_CTES, r"""
SELECT 'engagement_stats' AS section, metric, key, value AS value_num, CAST(NULL AS VARCHAR) AS value_text
FROM engagement_stats
UNION ALL SELECT 'content_stats', metric, key, value, CASE WHEN metric = 'top_content' THEN label END
FROM content_stats
UNION ALL SELECT 'activity_stats', 'avg_dau', NULL, avg_dau, NULL FROM activity_averages
UNION ALL SELECT 'activity_stats', 'avg_wau', NULL, avg_wau, NULL FROM activity_averages
UNION ALL SELECT 'activity_stats', 'stickiness', NULL, stickiness, NULL FROM activity_averages
UNION ALL SELECT 'activity_stats', 'peak_hour', NULL,
                 (SELECT hour FROM hourly_views ORDER BY views DESC, hour ASC LIMIT 1), NULL
UNION ALL SELECT 'activity_stats', 'daily_pattern', day_name, views, NULL FROM weekday_views
UNION ALL SELECT 'genre_country_stats', metric, key, NULL, value FROM genre_country_stats
""")

EXECUTIVE_SUMMARY_SQL = with_ctes(*_ALL_CTES, engagement.ENGAGEMENT_DISTRIBUTION_CTE, content.GENRE_SCORECARD_CTE,
                                  regional.FIRST_TOP_GENRE_COUNTRIES_CTE, r"""
SELECT 'engagement' AS section,
       CAST(row_number() OVER (ORDER BY users DESC, engagement_level ASC) AS INTEGER) AS position,
       engagement_level AS label, CAST(users AS VARCHAR) AS value,
       printf('%.1f%%', 100.0 * users / sum(users) OVER ()) AS detail
FROM engagement_distribution
UNION ALL SELECT 'content', rank, genre, CAST(watch_count AS VARCHAR), printf('%.1f%%', 100.0 * watch_completion)
FROM genre_scorecard
UNION ALL SELECT 'activity', 1, 'Average Daily Active Users', printf('%.1f', avg_dau), NULL FROM activity_averages
UNION ALL SELECT 'activity', 2, 'Average Weekly Active Users', printf('%.1f', avg_wau), NULL FROM activity_averages
UNION ALL SELECT 'activity', 3, 'Platform Stickiness (DAU/WAU)', printf('%.2f', stickiness), NULL
FROM activity_averages
UNION ALL SELECT 'activity', 4, 'Peak Viewing Hour',
                 (SELECT printf('%d:00', hour) FROM hourly_views ORDER BY views DESC, hour ASC LIMIT 1), NULL
UNION ALL SELECT 'regional', position, country, genre, NULL FROM first_top_genre_countries
""")
