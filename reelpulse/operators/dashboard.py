"""One table behind a dashboard that filters by date, country, age group and genre.

Distinct viewers can't be added up over dates or genres, and counting them anew
for each of the 16 combinations of filters would read the log 16 times. But
country and age group belong to the user, so a viewer has to be told apart over
dates and genres only. Views are folded to one row per user, date and genre,
and marked where they are the user's first of that date, of that genre, or at
all. Sums of these marks are distinct counts, and they do add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar_date
from .cleaning import CLEAN_USERS_CTE
from .marts import SUMMARY_CTES
from .sqltext import with_ctes

FILTERS = ("date", "country", "age_group", "genre")


def dashboard_cube(summary: DataFrame, users: DataFrame) -> DataFrame:
    """Views, viewers and minutes for every subset of the four filters; null means all values of that filter.

    ``summary`` is the per-view table. Views without date or genre, or of users
    without a profile, are left out.
    """
    viewed = (summary.where("timestamp IS NOT NULL AND genre IS NOT NULL").groupBy("user_id", calendar_date("timestamp").alias("date"), "genre")
              .agg(F.count(F.lit(1)).alias("views"), F.sum("watch_time").alias("watch_time")))

    def first(by: list[str], order: list[str]):
        return (F.row_number().over(Window.partitionBy("user_id", *by).orderBy(*order)) == 1).cast("long")

    marked = viewed.withColumns({"of_date": first(["date"], ["genre"]), "of_genre": first(["genre"], ["date"]), "at_all": first([], ["date", "genre"])})
    cells = (marked.join(users.select("user_id", "country", "age_group").where("country IS NOT NULL AND age_group IS NOT NULL"), "user_id")
             .groupBy(*FILTERS).agg(F.count(F.lit(1)).alias("of_both"), *(F.sum(c).alias(c) for c in ("views", "watch_time", "of_date", "of_genre", "at_all"))))
    all_dates, all_genres = F.grouping("date") == 1, F.grouping("genre") == 1
    viewers = (F.when(all_dates & all_genres, F.sum("at_all")).when(all_dates, F.sum("of_genre"))
               .when(all_genres, F.sum("of_date")).otherwise(F.sum("of_both")))
    return cells.cube(*FILTERS).agg(F.sum("views").alias("views"), viewers.alias("viewers"), F.sum("watch_time").alias("watch_time"))


DASHBOARD_CUBE_SQL = with_ctes(*SUMMARY_CTES, CLEAN_USERS_CTE, r"""
viewed AS (
  SELECT "timestamp"::DATE AS date, country, age_group, genre, user_id, watch_time
  FROM watch_summary JOIN clean_users USING (user_id) WHERE "timestamp" IS NOT NULL AND genre IS NOT NULL)
""", r"""
SELECT date, country, age_group, genre, count(*) AS views, count(DISTINCT user_id) AS viewers, sum(watch_time) AS watch_time
FROM viewed GROUP BY CUBE (date, country, age_group, genre) HAVING count(*) > 0
""")
