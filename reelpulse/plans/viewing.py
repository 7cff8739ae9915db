"""The shared lazy plans of one data folder: cleaned inputs, reporting tables, metrics.

``ViewingData`` builds each DataFrame once and hands the same lazy plan to
every metric that needs it. Nothing here runs an action except the one
size check that decides whether the catalogue may be broadcast.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_AS_OF
from ..operators import activity, cleaning, content, marts, regional, standard
from ..operators.joins import fits_broadcast
from ..sources.tables import Inputs, load_inputs


class ViewingData:
    """Lazy plans over the three raw inputs of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, as_of: _dt.datetime | str = DEFAULT_AS_OF,
                 inputs: Inputs | None = None):
        self.spark = spark
        self.as_of = as_of
        self.inputs = inputs if inputs is not None else load_inputs(spark, data_dir)

    @cached_property
    def views(self) -> DataFrame:
        return cleaning.clean_watch_logs(self.inputs.watch_logs)

    @cached_property
    def movies(self) -> DataFrame:
        return cleaning.clean_movies(self.inputs.movies)

    @cached_property
    def users(self) -> DataFrame:
        return cleaning.clean_users(self.inputs.users)

    @cached_property
    def broadcast_movies(self) -> bool:
        # The raw catalogue has one row per cleaned movie, and counting it
        # needs no column of the files.
        return fits_broadcast(self.inputs.movies)

    @cached_property
    def summary(self) -> DataFrame:
        return marts.watch_summary(self.views, self.movies, self.broadcast_movies)

    @cached_property
    def standardised(self) -> DataFrame:
        return standard.standardised_views(self.views, self.movies, self.users, self.broadcast_movies)

    @cached_property
    def engagement(self) -> DataFrame:
        return marts.user_engagement(self.views, self.users, self.as_of)

    @cached_property
    def engagement_with_inactive(self) -> DataFrame:
        return marts.user_engagement(self.views, self.users, self.as_of, include_inactive=True)

    @cached_property
    def trends(self) -> DataFrame:
        return marts.genre_trends(self.summary, self.users)

    @cached_property
    def dau(self) -> DataFrame:
        return marts.daily_active_users(self.views)

    @cached_property
    def wau(self) -> DataFrame:
        return marts.weekly_active_users(self.views)

    @cached_property
    def top_genre(self) -> DataFrame:
        return regional.top_genre_by_country(self.trends)

    @cached_property
    def popularity(self) -> DataFrame:
        return content.genre_popularity(self.summary)

    @cached_property
    def completion(self) -> DataFrame:
        return content.genre_completion(self.summary)

    @cached_property
    def movie_minutes(self) -> DataFrame:
        return content.movie_watch_time(self.summary)

    @cached_property
    def weekly_activity(self) -> DataFrame:
        return activity.weekly_activity(self.views)

    @cached_property
    def stickiness(self) -> DataFrame:
        return activity.weekly_ratio(self.weekly_activity)

    @cached_property
    def averages(self) -> DataFrame:
        return activity.averages_of_weeks(self.weekly_activity)

    @cached_property
    def hourly(self) -> DataFrame:
        # Movie ids are unique, so the per-view table has exactly the cleaned
        # views' rows; counts by time need no catalogue join.
        return activity.hourly_views(self.views)
