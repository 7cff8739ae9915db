"""Hand-built edge cases with values fixed in advance from the semantics of each operator.

The rows are made up for the test. The reporting instant is 2025-01-10, and
the views straddle the ISO year boundary (2024-W52 to 2025-W01).
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from reelpulse import schemas
from reelpulse.functions import short_title
from reelpulse.operators import activity, content, engagement, marts, regional
from reelpulse.plans.report import summary_rows
from reelpulse.plans.viewing import ViewingData
from reelpulse.sources.tables import Inputs

AS_OF = dt.datetime(2025, 1, 10)
T = dt.datetime


@pytest.fixture(scope="module")
def data(spark):
    movies = spark.createDataFrame([
        ("M1", "Short", "Drama", "100", 2001),
        ("M2", "Fourteen chars", "Drama", "121", 2002),
        ("M3", "Fifteen letters", "Drama", "abc", 2003),
        ("M4", "Zero", "Action", "0", 2004),
        ("M5", "No genre", None, "60", 2005),
        ("M6", "Lonely", "Horror", None, 2006),
    ], schemas.MOVIES)
    users = spark.createDataFrame([
        ("U1", "Ann", T(2025, 1, 5, 18), "UK", "18-24"),
        ("U2", "Bob", T(2025, 1, 9, 12), "UK", None),
        ("U3", "Cy", T(2024, 12, 31), None, "25-34"),
        ("U4", "Di", T(2025, 1, 10, 6), "USA", "18-24"),
        ("U5", "Ed", T(2025, 1, 9), "USA", "55+"),
        ("U6", "Flo", T(2024, 12, 1), "USA", "55+"),
        ("U6", "Flo", T(2024, 12, 1), "USA", "55+"),
    ], schemas.USERS)
    received = T(2025, 1, 3)
    logs = spark.createDataFrame([
        ("U1", "M1", 50.0, "TV", T(2024, 12, 29, 10), received),
        ("U1", "M4", 70.0, "TV", T(2024, 12, 30, 10, 30), received),
        ("U2", "M5", 90.0, "TV", T(2024, 12, 30, 21), received),
        ("U3", "M4", None, "TV", T(2024, 12, 31, 21, 15), received),
        ("U4", "M9", 40.0, "TV", T(2025, 1, 1, 8), received),
        ("U5", "M6", 120.0, "TV", None, received),
        ("U9", "M2", 60.5, "TV", T(2025, 1, 1, 9), received),
        (None, "M1", 10.0, "TV", T(2025, 1, 2, 9), received),
        ("U1", None, 10.0, "TV", T(2025, 1, 2, 9), received),
    ], schemas.WATCH_LOGS)
    return ViewingData(spark, as_of=AS_OF, inputs=Inputs(logs, movies, users))


def test_cleaned_durations(data):
    got = {r["movie_id"]: (r["genre"], r["duration"]) for r in data.movies.collect()}
    assert got == {"M1": ("Drama", 100.0), "M2": ("Drama", 121.0), "M3": ("Drama", 110.5), "M4": ("Action", 0.0),
                   "M5": ("Unknown", 60.0), "M6": ("Horror", 100.0)}


def test_completion_shares(data):
    got = sorted((r["user_id"], r["movie_id"], r["watch_completion"]) for r in data.summary.collect())
    assert got == [("U1", "M1", 0.5), ("U1", "M4", 1.0), ("U2", "M5", 1.0), ("U3", "M4", None),
                   ("U4", "M9", None), ("U5", "M6", 1.0), ("U9", "M2", 0.5)]


def test_user_engagement(data):
    got = {r["user_id"]: (r["watch_time"], r["watch_count"], r["days_since_signup"], r["avg_daily_watch"],
                          r["engagement_level"]) for r in data.engagement.collect()}
    assert got == {"U1": (120.0, 2, 4, 30.0, "Light"), "U2": (90.0, 1, 0, math.inf, "Heavy"),
                   "U3": (0.0, 1, 10, 0.0, None), "U4": (40.0, 1, -1, -40.0, None),
                   "U5": (120.0, 1, 1, 120.0, "Medium"), "U9": (60.5, 1, None, 0.0, None)}


def test_inactive_users_are_added_once(data):
    got = {r["user_id"]: (r["watch_count"], r["avg_daily_watch"], r["engagement_level"])
           for r in data.engagement_with_inactive.collect()}
    assert got["U6"] == (0, 0.0, None)
    assert len(got) == 7


def test_genre_trends_and_ties(data):
    trends = {(r["country"], r["genre"]): r["popularity_score"] for r in data.trends.collect()}
    assert trends == {("UK", "Action"): pytest.approx(1 / 3), ("UK", "Drama"): pytest.approx(1 / 3),
                      ("UK", "Unknown"): pytest.approx(1 / 3), ("USA", "Horror"): 1.0, ("Unknown", "Action"): 1.0}
    top = {r["country"]: r["genre"] for r in data.top_genre.collect()}
    assert top == {"UK": "Action", "USA": "Horror", "Unknown": "Action"}
    dominance = {r["genre"]: r["country_count"] for r in regional.genre_dominance(data.top_genre).collect()}
    assert dominance == {"Action": 2, "Horror": 1}


def test_active_users_across_the_iso_year(data):
    dau = {r["date"]: r["daily_active_users"] for r in data.dau.collect()}
    assert dau == {dt.date(2024, 12, 29): 1, dt.date(2024, 12, 30): 2, dt.date(2024, 12, 31): 1,
                   dt.date(2025, 1, 1): 2}
    wau = {(r["year"], r["week"]): r["weekly_active_users"] for r in data.wau.collect()}
    assert wau == {(2024, 52): 1, (2025, 1): 5}
    avg = data.averages.collect()[0]
    assert avg["avg_dau"] == 1.5 and avg["avg_wau"] == 3.0 and avg["stickiness"] == pytest.approx(2 / 3)
    labels = {r["week_label"] for r in data.stickiness.collect()}
    assert labels == {"2024-W52", "2025-W01"}


def test_rolling_window_counts_each_viewer_once(data):
    got = {r["date"]: r["active_users_7d"] for r in activity.rolling_seven_day_active_users(data.views).collect()}
    assert got == {dt.date(2024, 12, 29): 1, dt.date(2024, 12, 30): 2, dt.date(2024, 12, 31): 3,
                   dt.date(2025, 1, 1): 5}


def test_peaks_take_the_earliest_tie(data):
    assert [tuple(r) for r in activity.peak_hour(data.hourly).collect()] == [(10, 2)]
    week = activity.weekday_views(data.summary).collect()
    assert [r["views"] for r in week] == [2, 1, 2, 0, 0, 0, 1]
    assert [r["day_name"] for r in week][0] == "Monday"
    assert [tuple(r) for r in activity.peak_weekday(activity.weekday_views(data.summary)).collect()] == [(0, "Monday", 2)]


def test_level_shares_have_two_denominators(data):
    dist = {r["engagement_level"]: round(r["pct"], 1) for r in engagement.engagement_distribution(data.engagement).collect()}
    assert dist == {"Light": 16.7, "Medium": 16.7, "Heavy": 16.7}
    rows = [r for r in summary_rows(data).collect() if r["section"] == "engagement"]
    assert {r["detail"] for r in rows} == {"33.3%"}


def test_cohorts(data):
    got = {r["signup_month"]: (r["active_users"], r["total_users"]) for r in engagement.cohort_retention(data.engagement).collect()}
    assert got == {"2024-12": (1, 1), "2025-01": (4, 4)}
    got = {r["signup_month"]: (r["active_users"], r["total_users"])
           for r in engagement.cohort_retention(data.engagement_with_inactive).collect()}
    assert got["2024-12"] == (1, 2)


def test_short_titles(spark):
    df = spark.createDataFrame([("Fourteen chars",), ("Fifteen letters",), ("夜明け夜明け夜明け夜明け夜明け",)], "title string")
    assert [r[0] for r in df.select(short_title("title")).collect()] == ["Fourteen chars", "Fifteen lett...",
                                                                        "夜明け夜明け夜明け夜明け..."]


def test_others_slice_and_shares(data):
    rows = content.top_genres_with_others(data.popularity, k=2).collect()
    assert [(r["position"], r["label"], r["watch_count"]) for r in rows] == [(1, "Action", 2), (2, "Drama", 2),
                                                                          (3, "Others", 2)]
    assert sum(r["share"] for r in rows) == pytest.approx(1.0)


def test_views_without_profile_or_movie_stay_in_user_totals(data):
    totals = {r["user_id"]: r["watch_count"] for r in marts.per_user_totals(data.views).collect()}
    assert totals["U4"] == 1 and totals["U9"] == 1
