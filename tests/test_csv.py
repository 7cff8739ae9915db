"""CSV ingestion by header and lossless export round trips."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from reelpulse import schemas
from reelpulse.sources import csv
from reelpulse.sources.csv import read_csv_by_header, read_csv_table, write_csv


def _file(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="reelpulse-csv-")
    path = os.path.join(folder, "input.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    return path


def test_reads_by_header_name_with_tokens_as_null(spark):
    # Made-up rows; columns are deliberately out of order.
    path = _file(
        'received_at,device,timestamp,watch_time,movie_id,user_id\n'
        '2027-01-01 10:00:00.123456,Smart TV,2027-01-01 09:00:00.000001,12.5,M000001,U000000001\n'
        '2027-01-01 10:00:00.000000,NA,,NaN,n/a, U000000002 \n'
        '2027-01-01 10:00:00.000000,"Mozilla/5.0 (X11, Linux) ""quoted""",,None,M000003,null\n'
        '2027-01-01 10:00:00.000000,"",,1e2,M000004,U4\n')
    rows = read_csv_by_header(spark, path, schemas.WATCH_LOGS).collect()
    assert [r["user_id"] for r in rows] == ["U000000001", " U000000002 ", None, "U4"]
    assert [r["movie_id"] for r in rows] == ["M000001", None, "M000003", "M000004"]
    assert [r["watch_time"] for r in rows] == [12.5, None, None, 100.0]
    assert [r["device"] for r in rows] == ["Smart TV", None, 'Mozilla/5.0 (X11, Linux) "quoted"', None]
    assert rows[0]["timestamp"] == dt.datetime(2027, 1, 1, 9, 0, 0, 1)
    assert rows[0]["received_at"] == dt.datetime(2027, 1, 1, 10, 0, 0, 123456)
    assert rows[1]["timestamp"] is None


def test_movies_keep_running_time_as_text(spark):
    path = _file('duration,release_year,genre,title,movie_id\n 95 ,2001,Drama\t,"Title, with comma",M1\n'
                 '1h35m,,NaN,NULL,M2\n')
    rows = read_csv_by_header(spark, path, schemas.MOVIES).collect()
    assert [tuple(r) for r in rows] == [("M1", "Title, with comma", "Drama\t", " 95 ", 2001),
                                        ("M2", None, None, "1h35m", None)]


def test_missing_column_fails(spark):
    path = _file("user_id,name,signup_date,country\nU1,Ann,2027-01-01 00:00:00.000000,UK\n")
    with pytest.raises(ValueError, match="age_group"):
        read_csv_by_header(spark, path, schemas.USERS)


def test_missing_file_fails(spark):
    with pytest.raises(AnalysisException):
        read_csv_by_header(spark, "/nonexistent/reelpulse/users.csv", schemas.USERS)


def test_unparseable_timestamp_fails(spark):
    path = _file("user_id,name,signup_date,country,age_group\nU1,Ann,yesterday,UK,18-24\n")
    with pytest.raises(Exception, match="signup_date"):
        read_csv_by_header(spark, path, schemas.USERS).collect()


def test_export_round_trip_keeps_infinities_nulls_and_text(spark, scratch):
    rows = [("U1", 10.0, 1, "Ann", "UK", "18-24", dt.datetime(2027, 1, 1, 0, 0, 0, 7), 0, math.inf, "Heavy"),
            ("U2", -5.0, 1, "", " UK", None, None, None, 0.0, None),
            ("U3", 0.1 + 0.2, 2, 'Quote "q", comma', "usa", "55+", dt.datetime(2026, 1, 1), -1, -math.inf, None)]
    df = spark.createDataFrame(rows, schemas.USER_ENGAGEMENT)
    path = os.path.join(scratch, "export-test")
    write_csv(df, path)
    back = read_csv_table(spark, path, schemas.USER_ENGAGEMENT)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, rows), key=lambda r: r[0])


def test_files_are_split_unless_a_field_spans_lines(spark, tmp_path):
    path = str(tmp_path / "users.csv")
    rows = [(f"U{i}", 'a "quoted", name', None, "UK", "55+") for i in range(20_000)]
    write_csv(spark.createDataFrame(rows, schemas.USERS).coalesce(1), path)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        split = read_csv_by_header(spark, path, schemas.USERS)
        assert split.rdd.getNumPartitions() > 4 and {r.name for r in split.select("name").distinct().collect()} == {'a "quoted", name'}
        write_csv(spark.createDataFrame([*rows, ("U", "two\nlines", None, "UK", "55+")], schemas.USERS).coalesce(1), path)
        whole = read_csv_by_header(spark, path, schemas.USERS)
        assert whole.count() == 20_001 and whole.where("name = 'two\\nlines'").count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_large_tables_are_exported_as_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    rows = spark.range(35).selectExpr("id", "concat('line', chr(10), id) AS text").coalesce(1)
    write_csv(rows, str(tmp_path / "out"))
    back = read_csv_table(spark, str(tmp_path / "out"), rows.schema)
    assert len(back.inputFiles()) == 4
    assert sorted(back.collect()) == sorted(rows.collect())
