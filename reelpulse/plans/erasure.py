"""Erasing users who asked for it, from the stored inputs and from every table that counted them.

The four inputs with user ids are stored and released together with the five
reporting tables. An erasure reads the newest release, leaves out the rows of
the users, builds the reporting tables anew from what is left, releases all
nine at once and then removes the former release. Until then readers see the
old tables, never a mixture, and a run that stops part-way can be repeated.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import DEFAULT_AS_OF
from ..operators.standard import id_key
from ..session import table_path
from ..sources.releases import ReleaseWriter, read_release
from ..sources.store import read_version, store_table, write_table
from ..sources.tables import Inputs
from .etl import build_marts

USER_INPUTS = ("watch_logs", "users", "playback_events", "subscriptions")
TABLES = {name: schemas.INPUTS[name] for name in USER_INPUTS} | schemas.MARTS
# The column of each table whose sum shows what the table counts.
COUNTED = {"user_engagement": "watch_count", "genre_trends": "watch_count", "daily_active_users": "daily_active_users",
           "weekly_active_users": "weekly_active_users"}


def release_with_inputs(writer: ReleaseWriter, inputs: dict[str, DataFrame], movies: DataFrame,
                        as_of: _dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Store the four inputs and the five tables built from them, release them together and return them as stored."""
    spark = writer.spark
    written = {name: write_table(inputs[name], table_path(spark, name, writer.store), name) for name in USER_INPUTS}
    stored = {name: read_version(spark, folder, TABLES[name]) for name, folder in written.items()}
    source = Inputs(stored["watch_logs"], movies, stored["users"])
    return stored | build_marts(spark, None, writer.store, as_of, source, writer, written)


def without_users(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows of everybody but the users in ``requests``, whose ids also match mistyped; rows without an id stay."""
    asked = requests.select(id_key("user_id").alias("_key")).distinct()
    return rows.withColumn("_key", id_key("user_id")).join(asked, "_key", "left_anti").select(*rows.columns)


def _figures(tables: dict[str, DataFrame], when: str) -> DataFrame:
    """Rows of each table and the sum of what it counts."""
    none = F.lit(0).cast("long")
    return reduce(DataFrame.unionByName, [table.agg(
        F.count(F.lit(1)).alias(f"rows_{when}"),
        (F.coalesce(F.sum(COUNTED[name]), none) if name in COUNTED else F.lit(None).cast("long")).alias(f"total_{when}"),
    ).withColumn("table_name", F.lit(name)) for name, table in tables.items()])


def erase_users(writer: ReleaseWriter, requests: DataFrame, movies: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Erase the users in ``requests`` (user_id) from the newest release; return each table's rows and totals before and after.

    Removes all that ``writer`` has released before, for every reporting day.
    Releases of other writers are left for their owners to remove.
    ``requests`` must not be read from the tables that go.
    """
    spark, store = writer.spark, writer.store
    former = read_release(spark, TABLES, store)
    before = store_table(spark, _figures(former, "before"), "erasure_figures", store)
    left = {name: without_users(former[name], requests) for name in USER_INPUTS}
    after = _figures(release_with_inputs(writer, left, movies, as_of), "after")
    writer.keep_newest()
    return before.join(after, "table_name").select("table_name", "rows_before", "rows_after", "total_before", "total_after")
