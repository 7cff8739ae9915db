"""The batch job: read the raw inputs, clean them, build and replace the five reporting tables.

``watch_summary`` is built from the raw inputs and stored first, so the raw log
is scanned once. Two passes over the stored summary give the other four tables:
minutes and views per user and genre, from which the per-user and the
per-country table follow, and viewers per date, which give the daily and weekly
active users. The five tables are then released together.
"""

from __future__ import annotations

import datetime as _dt
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from .. import schemas
from ..config import DEFAULT_AS_OF
from ..functions import calendar_date
from ..operators import activity, marts
from ..operators.cleaning import CLEAN_USERS_CTE
from ..operators.sqltext import with_ctes
from ..session import table_path
from ..sources.csv import read_csv_table, write_csv
from ..sources.releases import ReleaseWriter, read_release, releases
from ..sources.store import read_version, store_table, write_folder, write_table
from ..sources.tables import Inputs, load_inputs
from .viewing import ViewingData

log = logging.getLogger("reelpulse")

MART_NAMES = tuple(schemas.MARTS)


def build_marts(spark: SparkSession, data_dir: str | None, store: str | None = None,
                as_of: _dt.datetime | str = DEFAULT_AS_OF, inputs: Inputs | None = None,
                writer: ReleaseWriter | None = None, along: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Store the five reporting tables under ``store`` and release them together; return them as stored.

    ``inputs`` takes the place of the Parquet tables in ``data_dir``. ``along``
    names further stored versions to release with them (table name: folder).
    """
    try:
        source = inputs or load_inputs(spark, data_dir)
        read = Observation("watch_logs")
        data = ViewingData(spark, None, as_of, replace(source, watch_logs=source.watch_logs.observe(read, F.count(F.lit(1)).alias("rows"))))
        written = {"watch_summary": write_table(data.summary, table_path(spark, "watch_summary", store), "watch_summary")}
        log.info("read watch_logs: %d rows", read.get["rows"])
        summary = read_version(spark, written["watch_summary"], schemas.WATCH_SUMMARY)
        # Not released: what the next two tables start from.
        viewer_rows = marts.viewer_genres(summary)
        part = write_table(viewer_rows, table_path(spark, "viewer_genres", store), "viewer_genres")
        viewers = read_version(spark, part, viewer_rows.schema)
        totals = viewers.groupBy("user_id").agg(*(F.sum(c).alias(c) for c in ("watch_time", "watch_count")))
        days = activity.daily_viewers(summary).persist(StorageLevel.MEMORY_AND_DISK)
        # Two tables join the deduplicated profiles: build them once, before the concurrent writes.
        users = data.users.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, rows in _concurrently({"movies": source.movies.count, "users": source.users.count, "profiles": users.count, "days": days.count}).items():
                log.info("read %s: %d rows", name, rows)
            dau, wau = activity.active_users(days)
            derived = {
                "user_engagement": marts.engagement_of_totals(totals, users, as_of),
                "genre_trends": marts.trends_of_viewers(viewers, users),
                "daily_active_users": dau,
                "weekly_active_users": wau,
            }
            written.update(_concurrently({name: partial(write_table, df, table_path(spark, name, store), name)
                                          for name, df in derived.items()}))
        finally:
            users.unpersist()
            days.unpersist()
        (writer or ReleaseWriter(spark, store)).publish({**(along or {}), **written}, as_of, [part])
        return {name: read_version(spark, written[name], schema) for name, schema in schemas.MARTS.items()}
    except Exception:
        log.exception("reporting tables refresh failed")
        raise


def _concurrently(actions: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions as concurrent jobs; return their results by name.

    Each action runs in its own thread, so its job is scheduled alongside the
    others and small stages do not leave the cluster idle. The first failure
    is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        return {name: future.result() for name, future in futures.items()}


def stored_marts(spark: SparkSession, store: str | None = None, as_of: _dt.datetime | str | None = None) -> dict[str, DataFrame]:
    """The five reporting tables released for ``as_of``, by default the latest reporting day."""
    return read_release(spark, schemas.MARTS, store, as_of)


def refresh_days(spark: SparkSession, inputs: Mapping[_dt.datetime, Inputs], keep: int = 2, store: str | None = None) -> DataFrame:
    """Refresh and release the reporting tables for each day, earliest first, and keep the latest ``keep`` of these days.

    Returns (as_of, table_name, row_count, latest) of every table that can still be read; ``latest`` marks the
    release that readers get unless they name a day.
    """
    writer = ReleaseWriter(spark, store)
    for day in sorted(inputs):
        build_marts(spark, None, store, day, inputs[day], writer)
    writer.keep_latest(keep)
    days = list(releases(spark, store))
    parts = [mart_row_counts(stored_marts(spark, store, day)).select(
        F.lit(day).alias("as_of"), "table_name", "row_count", F.lit(day == days[-1]).alias("latest")) for day in days]
    return reduce(DataFrame.unionByName, parts)


def mart_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of each table."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def etl_marts_refresh(spark: SparkSession, data_dir: str, store: str | None = None,
                      as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Run the batch job and return the row count of each stored table, read back."""
    return mart_row_counts(build_marts(spark, data_dir, store, as_of))


def export_marts_csv(spark: SparkSession, data_dir: str, store: str | None = None,
                     as_of: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the reporting tables, export each as a headered CSV folder and check the read-back.

    Returns (table_name, row_count, same): rows read back, and whether the
    read-back rows equal the stored rows as a multiset.
    """
    tables = build_marts(spark, data_dir, store, as_of)
    run = uuid.uuid4().hex
    paths = {name: table_path(spark, f"csv/{run}/{name}", store) for name in tables}
    _concurrently({name: partial(write_csv, df, paths[name]) for name, df in tables.items()})
    out = None
    for name, stored in tables.items():
        back = read_csv_table(spark, paths[name], schemas.MARTS[name])
        sides = stored.withColumn("_side", F.lit(1)).unionByName(back.withColumn("_side", F.lit(-1)))
        differ = sides.groupBy(*stored.columns).agg(F.sum("_side").alias("_more")).filter("_more <> 0")
        part = back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            differ.select((F.count(F.lit(1)) == 0).alias("same")).scalar().alias("same"))
        out = part if out is None else out.unionByName(part)
    return out


DATED_SUMMARY = "watch_summary_by_date"


def daily_partition_append(spark: SparkSession, data_dir: str, dates: Iterable[_dt.date | None] | None = None,
                           store: str | None = None) -> DataFrame:
    """Store the per-view table partitioned by event date, replacing only the dates given.

    ``dates`` None rebuilds the whole table. Otherwise each listed date (``None``
    names the partition of views without a timestamp) has its partition
    folder overwritten with that date's rows, possibly none, so a date whose
    views have gone is emptied while every other stored date stays as it was.
    Returns the whole stored table.
    """
    summary = ViewingData(spark, data_dir).summary.withColumn("date", calendar_date("timestamp"))
    path = table_path(spark, DATED_SUMMARY, store)
    if dates is None:
        # Rebalancing puts a date's rows together, and splits dates too large for one task.
        write_folder(summary.hint("rebalance", "date"), path, DATED_SUMMARY, partition_by=["date"])
    else:
        for day in dict.fromkeys(dates):
            keep = F.col("date").isNull() if day is None else F.col("date") == F.lit(day)
            write_folder(summary.filter(keep).drop("date"), posixpath.join(path, _partition_folder(day)),
                         f"{DATED_SUMMARY} {day}")
    return read_dated_summary(spark, store)


def _partition_folder(day: _dt.date | None) -> str:
    """The folder of one date partition, in Spark's ``column=value`` layout."""
    return "date=" + ("__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat())


def read_dated_summary(spark: SparkSession, store: str | None = None) -> DataFrame:
    """The date-partitioned per-view table, with its date column."""
    schema = StructType(list(schemas.WATCH_SUMMARY.fields) + [StructField("date", DateType(), True)])
    return spark.read.schema(schema).parquet(table_path(spark, DATED_SUMMARY, store))


_MART_CTES = (marts.SUMMARY_CTES + marts.ENGAGEMENT_CTES + (CLEAN_USERS_CTE, marts.GENRE_TRENDS_CTE,
                                                            marts.DAILY_ACTIVE_USERS_CTE, marts.WEEKLY_ACTIVE_USERS_CTE))

ETL_MARTS_REFRESH_SQL = with_ctes(*_MART_CTES, """
SELECT 'watch_summary' AS table_name, count(*) AS row_count FROM watch_summary
UNION ALL SELECT 'user_engagement', count(*) FROM user_engagement
UNION ALL SELECT 'genre_trends', count(*) FROM genre_trends
UNION ALL SELECT 'daily_active_users', count(*) FROM daily_active_users
UNION ALL SELECT 'weekly_active_users', count(*) FROM weekly_active_users
""")

EXPORT_MARTS_CSV_SQL = with_ctes(*_MART_CTES, """
SELECT 'watch_summary' AS table_name, count(*) AS row_count, true AS same FROM watch_summary
UNION ALL SELECT 'user_engagement', count(*), true FROM user_engagement
UNION ALL SELECT 'genre_trends', count(*), true FROM genre_trends
UNION ALL SELECT 'daily_active_users', count(*), true FROM daily_active_users
UNION ALL SELECT 'weekly_active_users', count(*), true FROM weekly_active_users
""")

DAILY_PARTITION_APPEND_SQL = with_ctes(*marts.SUMMARY_CTES, """
SELECT *, CAST("timestamp" AS DATE) AS date FROM watch_summary
""")
