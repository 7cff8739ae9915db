"""Stored tables: reruns replace whole tables, date partitions are replaced one date at a time.

The inputs are made up for the test and written to a fresh folder.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reelpulse import schemas
from reelpulse.functions.columns import parse_duration
from reelpulse.operators import audits
from reelpulse.plans import etl, jobs, report
from reelpulse.session import table_path
from reelpulse.sources import releases
from reelpulse.sources.store import latest_version, read_table, read_version, write_table
from reelpulse.sources.tables import load_inputs

T = dt.datetime


def _write_inputs(spark, folder, logs):
    movies = [("M1", "One", "Drama", "100", 2001), ("M2", "Two", "Comedy", "n/a", 2002)]
    users = [("U1", "Ann", T(2026, 1, 1), "UK", "18-24"), ("U2", "Bob", T(2026, 6, 1), "USA", "55+")]
    spark.createDataFrame(logs, schemas.WATCH_LOGS).write.mode("overwrite").parquet(os.path.join(folder, "watch_logs.parquet"))
    spark.createDataFrame(movies, schemas.MOVIES).write.mode("overwrite").parquet(os.path.join(folder, "movies.parquet"))
    spark.createDataFrame(users, schemas.USERS).write.mode("overwrite").parquet(os.path.join(folder, "users.parquet"))


LOGS = [("U1", "M1", 10.0, "TV", T(2027, 1, 1, 10), T(2027, 1, 1, 10, 5)),
        ("U2", "M2", 20.0, "TV", T(2027, 1, 2, 11), T(2027, 1, 2, 11, 5)),
        ("U1", "M2", 30.0, "TV", None, T(2027, 1, 3, 0))]


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="reelpulse-storage-")
    return os.path.join(root, "data"), os.path.join(root, "store")


def test_rerun_leaves_the_same_tables(spark, folders):
    data, store = folders
    _write_inputs(spark, data, LOGS)
    first = sorted(tuple(r) for r in etl.etl_marts_refresh(spark, data, store).collect())
    second = sorted(tuple(r) for r in etl.etl_marts_refresh(spark, data, store).collect())
    assert first == second
    assert dict(first)["watch_summary"] == 3


def test_one_date_is_replaced_alone(spark, folders):
    data, store = folders
    _write_inputs(spark, data, LOGS)
    etl.daily_partition_append(spark, data, store=store)
    changed = [("U1", "M1", 99.0, "TV", T(2027, 1, 1, 10), T(2027, 1, 1, 10, 5)),
               ("U2", "M2", 77.0, "TV", T(2027, 1, 2, 11), T(2027, 1, 2, 11, 5))]
    _write_inputs(spark, data, changed)
    table = etl.daily_partition_append(spark, data, dates=[dt.date(2027, 1, 1)], store=store)
    got = {(r["date"], r["watch_time"]) for r in table.collect()}
    assert got == {(dt.date(2027, 1, 1), 99.0), (dt.date(2027, 1, 2), 20.0), (None, 30.0)}
    table = etl.daily_partition_append(spark, data, dates=[None, None], store=store)
    assert {(r["date"], r["watch_time"]) for r in table.collect()} == {(dt.date(2027, 1, 1), 99.0),
                                                                       (dt.date(2027, 1, 2), 20.0)}
    _write_inputs(spark, data, LOGS)
    table = etl.daily_partition_append(spark, data, dates=[dt.date(2027, 1, 2), None], store=store)
    table = etl.daily_partition_append(spark, data, dates=[dt.date(2027, 1, 1)], store=store)
    assert sorted(r["watch_time"] for r in table.collect()) == [10.0, 20.0, 30.0]
    table = etl.daily_partition_append(spark, data, store=store)
    assert sorted(r["watch_time"] for r in table.collect()) == [10.0, 20.0, 30.0]


def test_late_and_repeated_reports(spark):
    rows = [("U1", "M1", 1.0, "TV", T(2027, 1, 1, 10), T(2027, 1, 1, 10, 30)),
            ("U1", "M1", 1.0, "TV", T(2027, 1, 1, 10), T(2027, 1, 1, 10, 30)),
            ("U1", "M1", 1.0, "TV", T(2027, 1, 1, 10), T(2027, 1, 3, 10, 0, 0, 900000)),
            ("U2", "M1", float("nan"), None, T(2027, 1, 1, 12), T(2027, 1, 1, 13, 0, 1)),
            ("U2", "M1", float("nan"), None, T(2027, 1, 1, 12), T(2027, 1, 1, 13, 0, 1)),
            (None, None, None, None, None, T(2027, 1, 2)),
            (None, None, None, None, None, T(2027, 1, 2))]
    logs = spark.createDataFrame(rows, schemas.WATCH_LOGS)
    late = {r["date"]: tuple(r)[1:] for r in audits.late_arrival_audit(logs).collect()}
    assert late == {dt.date(2027, 1, 1): (5, 3, 2 * 86400)}
    dupes = {r["date"]: tuple(r)[1:] for r in audits.duplicate_view_audit(logs).collect()}
    assert dupes == {dt.date(2027, 1, 1): (5, 2, 3), None: (2, 1, 1)}
    assert audits.duplicate_view_audit(logs).filter(F.col("exact_repeats") > F.col("resent_repeats")).count() == 0


def test_overlapping_refreshes_and_open_results(spark, sf001, tmp_path):
    store = str(tmp_path)
    opened = etl.build_marts(spark, sf001, store)
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(etl.etl_marts_refresh, spark, sf001, store), pool.submit(report.analysis_report, spark, sf001, store)]
        counts, rows = (run.result() for run in runs)
    expected = {name: df.count() for name, df in opened.items()}  # the first versions are still there
    assert {r.table_name: r.row_count for r in counts.collect()} == expected
    assert rows.count() > 0


def test_readers_see_one_release_at_a_time(spark, folders, monkeypatch):
    data, store = folders
    _write_inputs(spark, data, LOGS)
    first, second, third = (T(2027, 1, day) for day in (7, 8, 9))
    whole = load_inputs(spark, data)
    days = {day: replace(whole, watch_logs=whole.watch_logs.limit(n)) for n, day in enumerate((first, second, third), 1)}
    rows = etl.refresh_days(spark, days, keep=2, store=store).collect()
    assert {(r.as_of, r.row_count, r.latest) for r in rows if r.table_name == "watch_summary"} == {(second, 2, False), (third, 3, True)}
    with pytest.raises(FileNotFoundError, match="2027-01-07"):
        etl.stored_marts(spark, store, first)
    assert etl.stored_marts(spark, store, second)["watch_summary"].count() == 2

    etl.build_marts(spark, data, store, second)  # again, now with all views: replaces the day's release
    assert [etl.stored_marts(spark, store, day)["watch_summary"].count() for day in (second, None)] == [3, 3]
    assert list(releases.releases(spark, store)) == [second, third]

    def stopped(*args):
        raise OSError("stopped")

    monkeypatch.setattr(releases, "publish", stopped)
    with pytest.raises(OSError, match="stopped"):
        etl.build_marts(spark, data, store, third, replace(whole, watch_logs=whole.watch_logs.limit(1)))
    assert etl.stored_marts(spark, store)["watch_summary"].count() == 3


def test_a_stopped_write_leaves_the_stored_table(spark, tmp_path):
    path = str(tmp_path / "numbers")
    write_table(spark.range(5), path)
    failing = spark.range(9).select(F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_table(failing, path)
    assert read_table(spark, path).count() == 5


def test_reporting_queries_store_their_tables_and_the_audit_counts_them(spark, sf001, monkeypatch):
    stored = jobs.daily_active_users(spark, sf001)
    latest = latest_version(spark, table_path(spark, "daily_active_users"))
    assert read_version(spark, latest).exceptAll(stored).isEmpty() and stored.count() > 0
    build = etl.build_marts

    def damaged(*args):
        tables = build(*args)
        return tables | {"daily_active_users": tables["daily_active_users"].limit(3)}

    monkeypatch.setattr(etl, "build_marts", damaged)
    assert {r.table_name: r.row_count for r in jobs.row_count_audit(spark, sf001).collect()}["daily_active_users"] == 3


def test_running_time_with_a_line_break_is_no_number(spark):
    texts = spark.createDataFrame([("95\n",), (" 95 ",), ("1e2",)], "t string")
    assert [r[0] for r in texts.select(parse_duration("t")).collect()] == [None, 95.0, 100.0]
