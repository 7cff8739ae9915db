"""One function per query: ``job(spark, data_dir) -> DataFrame``.

Each reads the raw inputs under ``data_dir``. The five reporting tables are
stored and returned as stored; other results are lazy. Nothing is collected. Parameters keep their documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity, affinity, approx, audits, churn, cleaning, content, dashboard, engagement, playback, regional, segments, subscriptions
from ..sources.store import store_table
from ..sources.tables import read_input
from . import etl, report
from .viewing import ViewingData


def clean_watch_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """View reports with both ids, missing or NaN minutes counted as 0; ids and times kept as sent."""
    return ViewingData(spark, data_dir).views


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue with genre filled as Unknown and running time parsed, then imputed by genre and overall median."""
    return ViewingData(spark, data_dir).movies


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per profile (re-sent copies folded), missing country and age group set to Unknown."""
    return ViewingData(spark, data_dir).users


def genre_median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: titles, titles with a parsed running time, and the exact median used for imputation."""
    return cleaning.genre_median_duration(ViewingData(spark, data_dir).inputs.movies)


def standardised_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each different view once, with mistyped ids and odd spellings mended."""
    return ViewingData(spark, data_dir).standardised


def watch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-view reporting table: each cleaned view with title, genre, running time and completion share."""
    return store_table(spark, ViewingData(spark, data_dir).summary, "watch_summary")


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user reporting table: minutes, views, tenure, average daily minutes and tier, for viewers."""
    return store_table(spark, ViewingData(spark, data_dir).engagement, "user_engagement")


def user_engagement_with_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user table plus every profiled user without a view (0 minutes, no tier)."""
    return ViewingData(spark, data_dir).engagement_with_inactive


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per (country, genre) and each genre's share of its country's views."""
    return store_table(spark, ViewingData(spark, data_dir).trends, "genre_trends")


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers per calendar day of the event time."""
    return store_table(spark, ViewingData(spark, data_dir).dau, "daily_active_users")


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers per ISO week of the event time."""
    return store_table(spark, ViewingData(spark, data_dir).wau, "weekly_active_users")


# Engagement
def engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per engagement tier, with their percentage of all per-user rows."""
    return engagement.engagement_distribution(ViewingData(spark, data_dir).engagement)


def watch_time_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of per-user total minutes, and users, per age group."""
    return engagement.watch_time_by_age(ViewingData(spark, data_dir).engagement)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup month: users in the per-user table, how many are active, and the ratio."""
    return engagement.cohort_retention(ViewingData(spark, data_dir).engagement)


def cohort_retention_with_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup month over every profiled user: users, users with a view, and the ratio."""
    return engagement.cohort_retention(ViewingData(spark, data_dir).engagement_with_inactive)


def country_engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per engagement tier within each country, with their share of the country."""
    return engagement.country_engagement_distribution(ViewingData(spark, data_dir).engagement)


def engagement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engagement section of the report in long form: tiers, minutes by age, retention by cohort."""
    return engagement.engagement_stats(ViewingData(spark, data_dir).engagement)


# Content
def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per genre and their percentage of all per-view rows."""
    return ViewingData(spark, data_dir).popularity


def genre_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean completion share and views per genre."""
    return ViewingData(spark, data_dir).completion


def movie_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total minutes, uncapped, and views per listed movie with a title."""
    return ViewingData(spark, data_dir).movie_minutes


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most viewed genres."""
    return content.top_genres(ViewingData(spark, data_dir).popularity)


def top_genres_by_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five genres with the highest mean completion."""
    return content.top_genres_by_completion(ViewingData(spark, data_dir).completion)


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five movies with the most minutes, with a shortened display title."""
    return content.top_movies(ViewingData(spark, data_dir).movie_minutes)


def top_genres_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre shares for a donut chart: the top five genres plus one Others slice."""
    return content.top_genres_with_others(ViewingData(spark, data_dir).popularity)


def genre_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most viewed genres with their mean completion."""
    data = ViewingData(spark, data_dir)
    return content.genre_scorecard(data.popularity, data.completion)


def content_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content section of the report in long form: top genres by views and completion, top movies."""
    data = ViewingData(spark, data_dir)
    return content.content_stats_of_views(data.summary)


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre values present in the country-genre table."""
    return content.distinct_genres(ViewingData(spark, data_dir).trends)


def movie_completion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed movie: views, distinct viewers, minutes and mean completion."""
    return content.movie_completion_stats(ViewingData(spark, data_dir).summary)


def device_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device value as sent: views, distinct viewers, minutes and mean completion."""
    return content.device_views(ViewingData(spark, data_dir).summary)


def weekly_genre_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and minutes per ISO week and genre."""
    return content.weekly_genre_views(ViewingData(spark, data_dir).summary)


def daily_genre_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and minutes per calendar day and genre."""
    return content.daily_genre_views(ViewingData(spark, data_dir).summary)


# Activity
def avg_dau_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily active users over the active days of each ISO week."""
    return activity.avg_dau_per_week(ViewingData(spark, data_dir).dau)


def weekly_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week: mean daily active users divided by weekly active users."""
    return ViewingData(spark, data_dir).stickiness


def activity_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall mean DAU, mean WAU and the unweighted mean of the weekly stickiness ratios."""
    return ViewingData(spark, data_dir).averages


def hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per hour of day."""
    return ViewingData(spark, data_dir).hourly


def weekday_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per weekday, all seven days, Monday first."""
    return activity.weekday_views(ViewingData(spark, data_dir).views)


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour of the day (earliest on a tie)."""
    return activity.peak_hour(ViewingData(spark, data_dir).hourly)


def peak_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest weekday (earliest from Monday on a tie)."""
    return activity.peak_weekday(activity.weekday_views(ViewingData(spark, data_dir).views))


def activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity section of the report as one row, with the weekday pattern as a map."""
    data = ViewingData(spark, data_dir)
    return activity.activity_stats(data.averages, activity.views_by_weekday_and_hour(data.views))


def rolling_seven_day_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers over the seven days ending on each active day."""
    data = ViewingData(spark, data_dir)
    return activity.rolling_seven_day_active_users(data.views)


def country_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct profiled viewers per country and calendar day."""
    data = ViewingData(spark, data_dir)
    return activity.country_daily_active_users(data.views, data.users)


# Regional
def top_genre_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's most viewed genre and its share of the country's views."""
    return ViewingData(spark, data_dir).top_genre


def countries_by_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each genre leading a country, the sorted list of countries it leads."""
    return regional.countries_by_top_genre(ViewingData(spark, data_dir).top_genre)


def genre_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of countries each leading genre leads."""
    return regional.genre_dominance(ViewingData(spark, data_dir).top_genre)


def genre_country_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense country x genre popularity matrix in long form, 0.0 for pairs without views."""
    return regional.genre_country_matrix(ViewingData(spark, data_dir).trends)


def countries_for_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries whose most viewed genre is Drama."""
    return regional.countries_for_genre(ViewingData(spark, data_dir).top_genre)


def first_top_genre_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four countries by name with their top genre."""
    return regional.first_top_genre_countries(ViewingData(spark, data_dir).top_genre)


def genre_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional section of the report in long form."""
    return regional.genre_country_stats(ViewingData(spark, data_dir).top_genre)


def top_movies_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country, the ten most viewed listed movies."""
    data = ViewingData(spark, data_dir)
    return regional.top_movies_by_country(data.summary, data.users)


def genre_completion_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean completion share and views per country and genre."""
    data = ViewingData(spark, data_dir)
    return regional.genre_completion_by_country(data.summary, data.users)


def age_group_genre_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per age group and genre, with each genre's share of the age group."""
    data = ViewingData(spark, data_dir)
    return regional.age_group_genre_views(data.summary, data.users)


# Audits
def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job, then count the rows of its three inputs and of the five tables as stored."""
    data = ViewingData(spark, data_dir)
    raw = {"watch_logs": data.inputs.watch_logs, "movies": data.inputs.movies, "users": data.inputs.users}
    return audits.row_count_audit(raw, etl.build_marts(spark, data_dir))


def input_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and nulls per input column, before and after cleaning."""
    data = ViewingData(spark, data_dir)
    raw = {"watch_logs": data.inputs.watch_logs, "movies": data.inputs.movies, "users": data.inputs.users}
    clean = {"watch_logs": data.views, "movies": data.movies, "users": data.users}
    return audits.input_quality_profile(raw, clean)


def orphan_view_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views with missing ids, ids no table lists, and missing or future event times."""
    data = ViewingData(spark, data_dir)
    return audits.orphan_view_audit(data.inputs.watch_logs, data.inputs.movies, data.inputs.users, data.as_of)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: views, views received over an hour late, and the longest delay."""
    return audits.late_arrival_audit(ViewingData(spark, data_dir).inputs.watch_logs)


def duplicate_view_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: exact repeats and repeats that differ only in arrival time."""
    return audits.duplicate_view_audit(ViewingData(spark, data_dir).inputs.watch_logs)


# Estimates
def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct viewers per day (HyperLogLog++, 1% RSD)."""
    return approx.approx_daily_active_users(ViewingData(spark, data_dir).views)


def approx_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct viewers per ISO week."""
    return approx.approx_weekly_active_users(ViewingData(spark, data_dir).views)


def approx_distinct_viewers_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct viewers per listed movie."""
    return approx.approx_distinct_viewers_per_movie(ViewingData(spark, data_dir).summary)


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed movie with at least one percent of the listed views."""
    return approx.approx_top_movies(ViewingData(spark, data_dir).summary)


def approx_genre_median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median parsed running time per genre, from quantile summaries."""
    return approx.approx_genre_median_duration(ViewingData(spark, data_dir).inputs.movies)


# Batch job, analysis and storage
def etl_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job: clean the inputs, replace the five stored tables, return their row counts."""
    return etl.etl_marts_refresh(spark, data_dir)


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis job: refresh the tables, write the JSON report, return its entries in long form."""
    return report.analysis_report(spark, data_dir)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The executive summary table (tiers, top genres, activity figures, first countries), stored."""
    return report.executive_summary(spark, data_dir)


def business_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres to acquire, produce and feature, and times to plan for; also a section of the JSON report."""
    return report.business_recommendations(spark, data_dir)


def export_marts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five tables as headered CSV folders and check that they read back unchanged."""
    return etl.export_marts_csv(spark, data_dir)


def daily_partition_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-view table partitioned by event date, so single days can be reprocessed."""
    return etl.daily_partition_append(spark, data_dir)


# Discovery
def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: views per genre, their share of the user's views, and the genre's rank."""
    return affinity.user_genre_affinity(ViewingData(spark, data_dir).summary)


def co_watched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listed movie, the ten other movies with the most viewers in common."""
    return affinity.co_watched_movies(ViewingData(spark, data_dir).summary)


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies per viewer that they haven't watched, by what their fellow viewers watch."""
    data = ViewingData(spark, data_dir)
    return affinity.movie_recommendations(data.summary, broadcast_movies=data.broadcast_movies)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour segment of every user, with the figures it rests on."""
    data = ViewingData(spark, data_dir)
    return segments.user_segments(data.summary, data.users)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recent viewer: the risk that they watch nothing in the coming week."""
    data = ViewingData(spark, data_dir)
    return churn.churn_prediction(data.inputs.watch_logs, data.users)


# Players and subscriptions
def playback_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewing sessions per user: runs of player reports no more than 30 minutes apart."""
    return playback.playback_sessions(read_input(spark, data_dir, "playback_events"))


def peak_concurrent_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour: users watching, the most at the same moment, and when that was."""
    return playback.peak_concurrent_viewers(playback_sessions(spark, data_dir))


def title_drop_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and tenth of its running time: how many viewers got that far."""
    data = ViewingData(spark, data_dir)
    return playback.title_drop_off(read_input(spark, data_dir, "playback_events"), data.movies, data.broadcast_movies)


def subscriber_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first start: the share of subscribers who still subscribe 0, 30, 60 and more days later."""
    return subscriptions.subscriber_retention(read_input(spark, data_dir, "subscriptions"))


def subscriber_churn_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber at the cut-off: viewing known by then and whether they have left two weeks later."""
    return subscriptions.subscriber_churn_snapshot(*(read_input(spark, data_dir, name) for name in ("subscriptions", "watch_logs")))


def subscriber_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly balance of subscribers: opening, joined, returned, lost, closing and churn rate."""
    return subscriptions.subscriber_movement(read_input(spark, data_dir, "subscriptions"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, viewers and minutes for every filter by date, country, age group and genre."""
    data = ViewingData(spark, data_dir)
    return dashboard.dashboard_cube(data.summary, data.users)
