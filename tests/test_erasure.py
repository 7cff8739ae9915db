"""After an erasure no stored file knows the user, and everybody else's rows are as they were."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from reelpulse import schemas
from reelpulse.operators.standard import id_key
from reelpulse.plans import erasure, etl
from reelpulse.sources.releases import ReleaseWriter, read_release, releases
from reelpulse.sources.tables import read_input


def _stored_ids(folder):
    """Every user id in any Parquet file below ``folder``."""
    files = [f for f in glob.glob(f"{folder}/**/*.parquet", recursive=True) if "user_id" in pq.read_schema(f).names]
    return {user for f in files for user in pq.ParquetFile(f).read(["user_id"])["user_id"].to_pylist()}


def _meant(user):
    """The id that a mistyped one stands for, in lower case."""
    bare = user.strip(" ").lower()
    return bare[:1] + bare[1:].lstrip("0")


def test_no_file_keeps_an_erased_user(spark, odd, tmp_path):
    store = str(tmp_path)
    writer, movies = ReleaseWriter(spark, store), read_input(spark, odd, "movies")
    given = {name: read_input(spark, odd, name) for name in erasure.USER_INPUTS}
    busiest = given["watch_logs"].where("user_id IS NOT NULL").groupBy("user_id").count().orderBy("count", ascending=False).first().user_id
    mistyped = f" {busiest.lower()}  "
    given["watch_logs"] = given["watch_logs"].unionByName(
        spark.createDataFrame([(mistyped, "M000001", 5.0, None, None, None)], schemas.WATCH_LOGS))  # made up for the test
    erasure.release_with_inputs(writer, given, movies)
    spellings = {user for user in _stored_ids(store) if user is not None and _meant(user) == _meant(busiest)}
    assert {busiest, mistyped} < spellings
    viewers = {r.user_id for r in given["watch_logs"].where("movie_id IS NOT NULL").select("user_id").distinct().collect()}

    requests = spark.createDataFrame([(busiest,), (busiest,), ("nobody",)], "user_id string")
    found = {r.table_name: r for r in erasure.erase_users(writer, requests, movies).collect()}
    assert list(sorted(found)) == sorted(erasure.TABLES)
    assert found["user_engagement"].rows_after == found["user_engagement"].rows_before - len(spellings & viewers)
    assert not spellings & _stored_ids(store) and None in _stored_ids(store)
    assert len(releases(spark, store)) == 1

    after = read_release(spark, erasure.TABLES, store)
    key = requests.select(id_key("user_id")).first()[0]
    for name, table in given.items():
        rest = table.where(table.user_id.isNull() | (id_key("user_id") != key))
        assert rest.exceptAll(after[name]).isEmpty() and after[name].exceptAll(rest).isEmpty()
    assert etl.stored_marts(spark, store)["watch_summary"].count() == found["watch_summary"].rows_after

    again = erasure.erase_users(writer, requests, movies).collect()
    assert all((r.rows_before, r.total_before) == (r.rows_after, r.total_after) for r in again)
