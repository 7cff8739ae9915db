"""Mended ids, labels and repeats, and what they advise, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest

from reelpulse import schemas
from reelpulse.operators import business, standard
from reelpulse.plans import report
from reelpulse.session import table_path
from reelpulse.sources.store import latest_version

T = dt.datetime
NOON = T(2027, 1, 4, 12)


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame([("M000001", "One", "sci-fi ", 100.0, 2000), ("M000002", "Two", "Shorts", 50.0, 2001),
                                  ("M03", "Three", "Drama", 0.0, 2002), ("m3", "Third", "drama", 10.0, 2003)], schemas.CLEAN_MOVIES)


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([("U000000010", None, None, "u.s.a.", "55 +"), ("U20", None, None, "Deutschland", "18–24"),
                                  (" U020", None, None, "UK", "Unknown")], schemas.CLEAN_USERS)


@pytest.mark.parametrize("broadcast", [True, False])
def test_mistyped_ids_and_labels(spark, movies, users, broadcast):
    views = [(user, movie, 50.0, device, NOON) for user, movie, device in [
        ("U000000010", "M000001", "smart-tv"), (" u10 ", "m1", "Smart TV"), ("U0010", "M01", "SMARTTV"),  # one view, spelt three ways
        ("u20", "M000002", " mobile"),  # two listed users look like this one
        ("U20", "M3", "Watch"),  # two listed movies look like this one
        (" U020", "M03", None), ("U\t10", "M10", ""), ("0", "000", "x")]]
    found = standard.standardised_views(spark.createDataFrame(views, schemas.CLEAN_VIEWS), movies, users, broadcast)
    assert sorted((r.user_id, r.movie_id, r.title, r.genre, r.watch_completion, r.device, r.country, r.age_group) for r in found.collect()) == [
        (" U020", "M03", "Three", "Drama", 1.0, None, "UK", "Unknown"), ("0", "000", None, None, None, "x", None, None),
        ("U\t10", "M10", None, None, None, "", None, None), ("U000000010", "M000001", "One", "Sci-Fi", 0.5, "Smart TV", "USA", "55+"),
        ("U20", "M3", None, None, None, "Watch", "Deutschland", "18-24"), ("u20", "M000002", "Two", "Shorts", 1.0, "Mobile", None, None)]


def test_advice_at_ties_and_at_the_ends_of_the_day(spark, movies):
    def view(hour, genre, day=4, completion=0.5, country="UK"):
        return ("U", "M", "T", genre, 10.0, 20.0, completion, None, None if hour is None else T(2027, 1, day, hour), country, "Unknown")

    columns = ("user_id string, movie_id string, title string, genre string, watch_time double, duration double, watch_completion double, "
               "device string, timestamp timestamp_ntz, country string, age_group string")
    rows = [view(23, "Drama"), view(23, "Sci-Fi"), view(0, "Shorts", 5), view(0, None, 5), view(None, "Drama", country="Atlantis")]
    totals = business.viewing_totals(spark.createDataFrame(rows, columns))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in business.business_recommendations(totals, movies).collect()}
    assert found == {("acquire_genre", "all"): ("Drama", 0.5), ("produce_genre", "all"): ("Drama", 10.0), ("deliver_hours", "all"): ("0-3", 2.0),
                     ("promote_day", "all"): ("Monday", 2.0), ("feature_genre", "UK"): ("Drama", 0.5)}
    assert business.business_recommendations(totals.limit(0), movies).count() == 0


def test_report_holds_the_recommendations(spark, odd, tmp_path):
    rows = report.business_recommendations(spark, odd, str(tmp_path)).collect()
    folder = latest_version(spark, table_path(spark, "analysis_report", str(tmp_path))).replace("file:", "")
    with open(*glob.glob(f"{folder}/part-*.json"), encoding="utf-8") as file:
        document = json.load(file)
    assert list(document) == [*report.REPORT_SECTIONS, "recommendations"]
    assert document["recommendations"] == sorted((r.asDict() for r in rows), key=lambda r: tuple(r.values()))
