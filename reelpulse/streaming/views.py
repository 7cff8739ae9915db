"""Streaming jobs over view reports as they arrive.

Every job reads the view log as a stream of Parquet files, cleans each row
as the batch job does, keeps its progress in a checkpoint folder (so a stop
and restart neither loses nor repeats a report) and maintains a stored table:

* ``watch_summary``: enriched views appended through the exactly-once file sink.
* Daily and weekly active users: each (period, user) pair is kept once in
  streaming state, however late it arrives, and every batch adds its new pairs
  to the counts per period. No watermark drops state, since a
  report counts however late it comes; the state holds one entry per active
  user and period, the same as an exact distinct count needs.
* Hourly windows and country-genre counts: running aggregates, rewritten
  after every batch (their size is bounded by hours and genre pairs).
* ``user_engagement``: running per-user totals upserted by user_id into a
  table hash-partitioned on user_id, so a batch rewrites only the buckets it
  touches.

Rewrites inside ``foreachBatch`` depend only on the state after the batch,
so replaying a batch after a failure writes the same table again. Each job
takes ``every``: None processes the files that have arrived and stops (a
scheduled run); an interval such as ``"1 minute"`` keeps the query running.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from .. import schemas
from ..config import DEFAULT_AS_OF
from ..functions import calendar_date, iso_week, iso_year
from ..operators import marts
from ..operators.cleaning import clean_watch_logs
from ..operators.joins import fits_broadcast
from ..session import checkpoint_root


def read_view_stream(spark: SparkSession, source: str, files_per_batch: int = 4) -> DataFrame:
    """The raw view log as a stream over the Parquet files arriving in ``source``."""
    return spark.readStream.schema(schemas.WATCH_LOGS).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _start(stream: DataFrame, checkpoint: str, mode: str, sink, every: str | None) -> StreamingQuery:
    """Start ``stream``: with ``every`` None, process what has arrived and stop; else run every interval."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    if callable(sink):
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(sink)


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _prepared(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared folder as a stream starts, so that no batch has to clean it again."""
    path = posixpath.join(checkpoint_root(table.sparkSession), f"{name}-{uuid.uuid4().hex}")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def stream_watch_summary(views: DataFrame, movies: DataFrame, table: str, checkpoint: str,
                         every: str | None = None) -> StreamingQuery:
    """Append every arriving view, cleaned and enriched, to the Parquet table at ``table``.

    ``movies`` is the cleaned catalogue, read whole when the stream starts; it
    is joined to each batch (broadcast when its size allows).
    """
    movies = _prepared(movies, "catalogue")
    summary = marts.watch_summary(clean_watch_logs(views), movies, fits_broadcast(movies))
    return _start(summary, checkpoint, "append", table, every)


def _count_active_users(views: DataFrame, start: Column, columns: list[Column], table: str, checkpoint: str,
                        every: str | None) -> StreamingQuery:
    """Keep a table of distinct users per period current; ``start`` is the first day of a view's period.

    Streaming state holds the (period, user) pairs seen so far and passes on new ones only, so a batch adds
    their number to the counts that the batch before it left. ``columns`` are the table's, from ``start``
    and ``users``.
    """
    pairs = (marts.timed_views(clean_watch_logs(views)).select(start.alias("start"), "user_id")
             .dropDuplicates(["start", "user_id"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy("start").agg(F.count(F.lit(1)).alias("users"))
        if batch_id:
            counts = counts.union(spark.read.schema(_COUNTS).parquet(_counts_folder(table, batch_id - 1)))
        # A few rows: one task adds them up.
        counts.coalesce(1).groupBy("start").agg(F.sum("users").alias("users")) \
            .write.mode("overwrite").parquet(_counts_folder(table, batch_id))
        spark.read.schema(_COUNTS).parquet(_counts_folder(table, batch_id)).select(*columns) \
            .write.mode("overwrite").parquet(table)

    return _start(pairs, checkpoint, "append", write, every)


_COUNTS = "start date, users long"


def _counts_folder(table: str, batch_id: int) -> str:
    """Where a batch leaves its counts: beside the table, and never rewritten by another batch."""
    return posixpath.join(f"{table}-counts", f"batch={batch_id}")


def stream_daily_active_users(views: DataFrame, table: str, checkpoint: str,
                              every: str | None = None) -> StreamingQuery:
    """Keep ``daily_active_users`` current as reports arrive, by event date."""
    columns = [F.col("start").alias("date"), F.col("users").alias("daily_active_users")]
    return _count_active_users(views, calendar_date("timestamp"), columns, table, checkpoint, every)


def stream_weekly_active_users(views: DataFrame, table: str, checkpoint: str,
                               every: str | None = None) -> StreamingQuery:
    """Keep ``weekly_active_users`` current as reports arrive, by ISO week of the event."""
    day = calendar_date("timestamp")
    columns = [iso_year("start").alias("year"), iso_week("start").alias("week"),
               F.col("users").alias("weekly_active_users")]
    return _count_active_users(views, F.date_sub(day, F.weekday(day)), columns, table, checkpoint, every)


def stream_hourly_view_windows(views: DataFrame, table: str, checkpoint: str,
                               every: str | None = None) -> StreamingQuery:
    """Views and minutes per one-hour event-time window, counting every report however late."""
    timed = marts.timed_views(clean_watch_logs(views))
    windows = (timed.groupBy(F.window("timestamp", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("views"), F.sum("watch_time").alias("watch_time"))
               .select(F.col("w.start").alias("window_start"), "views", "watch_time"))
    return _start(windows, checkpoint, "complete", _overwrite(table), every)


def stream_genre_trends(views: DataFrame, movies: DataFrame, users: DataFrame, table: str, checkpoint: str,
                        every: str | None = None) -> StreamingQuery:
    """Running views per (country, genre); shares are recomputed over the counts after each batch.

    The catalogue and the profiles are prepared once, when the stream starts.
    """
    movies, countries = _prepared(movies, "catalogue"), _prepared(users.select("user_id", "country"), "countries")
    summary = marts.watch_summary(clean_watch_logs(views), movies, fits_broadcast(movies))
    counts = (summary.filter(F.col("genre").isNotNull())
              .join(countries, "user_id")
              .groupBy("country", "genre").agg(F.count(F.lit(1)).alias("watch_count")))

    def write(batch: DataFrame, batch_id: int) -> None:
        share = F.col("watch_count") / F.sum("watch_count").over(Window.partitionBy("country"))
        batch.select("country", "genre", "watch_count", share.alias("popularity_score")) \
            .write.mode("overwrite").parquet(table)

    return _start(counts, checkpoint, "complete", write, every)


_CHANGES = StructType([*schemas.USER_ENGAGEMENT.fields, StructField("batch", LongType(), True)])


def stream_user_engagement_upsert(views: DataFrame, users: DataFrame, table: str, checkpoint: str,
                                  as_of: _dt.datetime | str = DEFAULT_AS_OF, every: str | None = None) -> StreamingQuery:
    """Keep ``user_engagement`` current with each batch's users.

    Streaming state holds every user's running minutes and views. A batch
    writes the rows of the users it changed to a folder of its own, and readers
    take each user's newest row. No folder is rewritten by another batch: one
    that was stopped part-way is written again from its start after a restart.
    The profiles are prepared once, when the stream starts, and joined where the
    state lies, so that the totals are not shuffled a second time.
    """
    profile = _prepared(users.select("user_id", "name", "country", "age_group", "signup_date"), "profiles")
    totals = marts.per_user_totals(clean_watch_logs(views)).join(profile, "user_id", "left")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*marts.engagement_columns(as_of))
        changed.write.mode("overwrite").parquet(posixpath.join(table, f"batch={batch_id}"))

    return _start(totals, checkpoint, "update", upsert, every)


def read_engagement_table(spark: SparkSession, table: str) -> DataFrame:
    """The per-user table: the newest row of every user."""
    changes = spark.read.schema(_CHANGES).parquet(table)
    row = F.struct(*(c for c in marts.USER_ENGAGEMENT_COLUMNS if c != "user_id"))
    newest = changes.groupBy("user_id").agg(F.max_by(row, "batch").alias("row"))
    return newest.select("user_id", "row.*").select(*marts.USER_ENGAGEMENT_COLUMNS)


def stream_folder(root: str, name: str) -> tuple[str, str]:
    """(table, checkpoint) folders for stream ``name`` under ``root``."""
    return posixpath.join(root, name, "table"), posixpath.join(root, name, "checkpoint")
