"""Behaviour segments: each user in one group, by what, how much and on what they watched lately.

A view counts if it happened in the ``days`` before ``as_of``; its minutes are
at least 0 and at most the title's running time, so a player left running
makes nobody a heavy viewer. The first segment that fits is the user's:

* ``Inactive``: no view in that time.
* ``New``: signed up less than 30 days ago.
* ``Casual``: fewer than 5 views.
* ``Heavy``: an hour or more a day.
* ``Genre fan``: half or more of the views with a genre are of the same genre.
* ``On the move``: 60 % or more of the views on a phone or tablet.
* ``All-round``: everybody else.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF
from ..functions import days_since_signup
from .cleaning import CLEAN_USERS_CTE
from .marts import SUMMARY_CTES
from .sqltext import with_ctes

SEGMENT_DAYS = 28
NEW_DAYS = 30
CASUAL_VIEWS = 5
HEAVY_DAILY_MINUTES = 60
FAN_SHARE = 0.5
MOBILE_SHARE = 0.6
MOBILE_DEVICES = ("mobile", "tablet")


def user_segments(summary: DataFrame, users: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = SEGMENT_DAYS) -> DataFrame:
    """One row per profiled user or viewer: recent minutes and views, tenure, favourite genre, mobile share and segment.

    Of genres with equally many views the first by name is the favourite.
    Views are folded per user and genre, then per user, before they meet the
    profiles, so a busy user is a few rows by then.
    """
    recent = summary.where((F.col("timestamp") >= F.lit(as_of - _dt.timedelta(days=days))) & (F.col("timestamp") < F.lit(as_of)))
    mobile = F.lower(F.regexp_replace("device", "[^A-Za-z]", "")).isin(*MOBILE_DEVICES)
    genres = recent.groupBy("user_id", "genre").agg(
        F.sum(F.greatest(F.least("watch_time", "duration"), F.lit(0.0))).alias("minutes"), F.count(F.lit(1)).alias("views"),
        F.count_if(mobile).alias("mobile_views"))
    named = F.when(F.col("genre").isNotNull(), F.col("views"))
    viewers = genres.groupBy("user_id").agg(
        F.sum("minutes").alias("minutes"), F.sum("views").alias("views"), F.sum("mobile_views").alias("mobile_views"),
        F.min_by("genre", F.when(named.isNotNull(), F.struct(-named, "genre"))).alias("top_genre"),
        (F.max(named) / F.sum(named)).alias("top_genre_share"))
    found = viewers.join(summary.select("user_id").distinct(), "user_id", "full").join(users.select("user_id", "signup_date"), "user_id", "full")
    tenure, views = F.col("days_since_signup"), F.col("views")
    segment = (F.when(views == 0, "Inactive").when(tenure < NEW_DAYS, "New").when(views < CASUAL_VIEWS, "Casual")
               .when(F.col("minutes") >= HEAVY_DAILY_MINUTES * days, "Heavy").when(F.col("top_genre_share") >= FAN_SHARE, "Genre fan")
               .when(F.col("mobile_share") >= MOBILE_SHARE, "On the move").otherwise("All-round"))
    return found.select(
        "user_id", F.coalesce("minutes", F.lit(0.0)).alias("minutes"), F.coalesce("views", F.lit(0).cast("long")).alias("views"),
        days_since_signup("signup_date", as_of).alias("days_since_signup"), "top_genre", "top_genre_share",
        (F.col("mobile_views") / F.col("views")).alias("mobile_share")).withColumn("segment", segment)


USER_SEGMENTS_SQL = with_ctes(*SUMMARY_CTES, CLEAN_USERS_CTE, r"""
recent AS (
  SELECT user_id, genre, greatest(least(watch_time, duration), 0.0) AS minutes,
         coalesce(lower(regexp_replace(device, '[^A-Za-z]', '', 'g')) IN ('mobile', 'tablet'), false) AS mobile
  FROM watch_summary WHERE "timestamp" >= TIMESTAMP '2026-12-12' AND "timestamp" < TIMESTAMP '2027-01-09')
""", r"""
viewers AS (SELECT user_id, sum(minutes) AS minutes, count(*) AS views, count(*) FILTER (mobile) / count(*) AS mobile_share FROM recent GROUP BY user_id)
""", r"""
favourites AS (
  SELECT user_id, genre AS top_genre, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS top_genre_share
  FROM recent WHERE genre IS NOT NULL GROUP BY user_id, genre
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1)
""", r"""
everybody AS (SELECT user_id FROM watch_summary UNION SELECT user_id FROM clean_users)
""", r"""
SELECT user_id, coalesce(minutes, 0.0) AS minutes, coalesce(views, 0) AS views,
       CAST(floor(epoch_us(TIMESTAMP '2027-01-09' - signup_date) / 86400000000) AS BIGINT) AS days_since_signup,
       top_genre, top_genre_share, mobile_share,
       CASE WHEN views IS NULL THEN 'Inactive' WHEN floor(epoch_us(TIMESTAMP '2027-01-09' - signup_date) / 86400000000) < 30 THEN 'New'
            WHEN views < 5 THEN 'Casual' WHEN minutes >= 60 * 28 THEN 'Heavy' WHEN top_genre_share >= 0.5 THEN 'Genre fan'
            WHEN mobile_share >= 0.6 THEN 'On the move' ELSE 'All-round' END AS segment
FROM everybody LEFT JOIN viewers USING (user_id) LEFT JOIN favourites USING (user_id) LEFT JOIN clean_users USING (user_id)
""")
