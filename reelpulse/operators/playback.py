"""What the players report: viewing sessions, viewers at the same moment, and where viewers leave a title.

Time is cut into slices, so a user or an hour with a large share of all reports
is spread over many tasks. Each slice is worked out by itself, and only small
totals are carried from one slice to the next.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .cleaning import CLEAN_MOVIES_CTE, PARSED_MOVIES_CTE
from .joins import fits_broadcast, maybe_broadcast
from .sqltext import with_ctes

DEFAULT_GAP = _dt.timedelta(minutes=30)
_HOUR = _dt.timedelta(hours=1)


def playback_sessions(events: DataFrame, gap: _dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """Sessions of each user: longest runs of reports none of which comes more than ``gap`` after the one before.

    Repeated reports count once; reports without user or time are left out. A
    user's reports are first joined to runs within each clock hour. A run begins
    a session if the user's last run ended more than ``gap`` before it. Movies
    stay one row per run until they are counted, so no list of them is gathered.
    """
    reports = events.where("user_id IS NOT NULL AND timestamp IS NOT NULL").distinct().withColumn("slice", F.date_trunc("hour", "timestamp"))
    in_slice = Window.partitionBy("user_id", "slice").orderBy("timestamp")
    starts = F.coalesce(F.col("timestamp") - F.lag("timestamp").over(in_slice) > gap, F.lit(True))
    run = F.last(F.when(F.col("starts"), F.col("timestamp")), ignorenulls=True).over(in_slice)
    watched = (reports.withColumn("starts", starts).withColumn("run", run)
               .groupBy("user_id", "run", "movie_id").agg(F.count(F.lit(1)).alias("reports"), F.max("timestamp").alias("last")))

    by_user = Window.partitionBy("user_id").orderBy("run")
    runs = watched.groupBy("user_id", "run").agg(F.max("last").alias("end"))
    begins = F.coalesce(F.col("run") - F.lag("end").over(by_user) > gap, F.lit(True))
    session = F.last(F.when(F.col("begins"), F.col("run")), ignorenulls=True).over(by_user)
    runs = runs.withColumn("begins", begins).select("user_id", "run", session.alias("session_start"))

    movies = watched.join(runs, ["user_id", "run"]).groupBy("user_id", "session_start", "movie_id").agg(
        F.sum("reports").alias("reports"), F.max("last").alias("last"))
    latest_first = F.struct(F.lit(_dt.datetime(9999, 1, 1)) - F.col("last"), "movie_id")
    return movies.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("reports").alias("reports"), F.count("movie_id").alias("movies"),
        F.min(F.when(F.col("movie_id").isNotNull(), latest_first))["movie_id"].alias("last_movie_id"))


def peak_concurrent_viewers(sessions: DataFrame) -> DataFrame:
    """Per clock hour: users watching in it, the most at one moment, and the first such moment.

    A session counts from its start to its end, both included, in every hour it
    touches. Starts and ends are first added up by moment. Each minute is then
    walked by itself from the number of viewers that the minutes before it leave.
    """
    by_user = Window.partitionBy("user_id").orderBy("session_start")
    hours = F.sequence(F.date_trunc("hour", "session_start"), F.date_trunc("hour", "session_end"), F.lit(_HOUR))
    parts = (sessions.withColumn("before", F.lag("session_end").over(by_user))
             .select("session_start", "session_end", "before", F.explode(hours).alias("hour_start")))
    # Only the session before can have brought the same user into the same hour.
    new = F.coalesce(F.col("before") < F.col("hour_start"), F.lit(True)).cast("long")
    zero, one = (F.lit(n).cast("long") for n in (0, 1))

    def change(moment, begins, ends, viewers):
        return F.struct(moment.alias("moment"), begins.alias("begins"), ends.alias("ends"), viewers.alias("viewers"))

    begin = change(F.greatest("session_start", "hour_start"), one, zero, new)
    end = change(F.col("session_end"), zero, one, zero)
    within = F.col("session_end") < F.col("hour_start") + F.lit(_HOUR)
    changes = parts.select("hour_start", F.inline(F.when(within, F.array(begin, end)).otherwise(F.array(begin))))
    moments = changes.groupBy("hour_start", "moment").agg(*(F.sum(c).alias(c) for c in ("begins", "ends", "viewers"))).withColumn(
        "minute", F.date_trunc("minute", "moment"))

    earlier = Window.partitionBy("hour_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("hour_start", "minute").agg(F.sum(F.col("begins") - F.col("ends")).alias("left")).select(
        "hour_start", "minute", F.coalesce(F.sum("left").over(earlier), zero).alias("carried"))
    in_minute = Window.partitionBy("hour_start", "minute").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    watching = F.col("carried") + F.sum(F.col("begins") - F.col("ends")).over(in_minute) + F.col("ends")
    return (moments.join(minutes, ["hour_start", "minute"]).withColumn("watching", watching).groupBy("hour_start")
            .agg(F.sum("viewers").alias("viewers"), F.max("watching").alias("peak_viewers"),
                 F.min_by("moment", F.struct(-F.col("watching"), "moment")).alias("peak_at")))


def title_drop_off(events: DataFrame, movies: DataFrame, broadcast_movies: bool | None = None) -> DataFrame:
    """Per movie and tenth of its running time: how many viewers got at least that far, and their share.

    Only the furthest position of each viewer in each movie matters, so reports
    are folded to it before they meet the catalogue.
    """
    if broadcast_movies is None:
        broadcast_movies = fits_broadcast(movies)
    position = F.col("position")
    furthest = (events.where("user_id IS NOT NULL AND movie_id IS NOT NULL").where((position >= 0) & ~F.isnan(position))
                .groupBy("user_id", "movie_id").agg(F.max("position").alias("position")))
    catalogue = maybe_broadcast(movies.where("duration > 0").select("movie_id", "duration"), broadcast_movies)
    reached = [F.count_if(10 * position >= tenth * 60 * F.col("duration")).alias(f"t{tenth}") for tenth in range(11)]
    rows = F.array(*[F.struct(F.lit(tenth).alias("tenth"), F.col(f"t{tenth}").alias("viewers"), (F.col(f"t{tenth}") / F.col("t0")).alias("share"))
                     for tenth in range(11)])
    return furthest.join(catalogue, "movie_id").groupBy("movie_id").agg(*reached).select("movie_id", F.inline(rows))


PLAYBACK_SESSIONS_CTE = r"""
reports AS (
  SELECT DISTINCT * FROM playback_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
marked AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM reports WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp")),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS session FROM marked),
playback_sessions AS (
  SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS reports,
         count(DISTINCT movie_id) AS movies,
         first(movie_id ORDER BY "timestamp" DESC, movie_id) FILTER (movie_id IS NOT NULL) AS last_movie_id
  FROM numbered GROUP BY user_id, session)
"""

PLAYBACK_SESSIONS_SQL = with_ctes(PLAYBACK_SESSIONS_CTE, "SELECT * FROM playback_sessions")

PEAK_CONCURRENT_VIEWERS_SQL = with_ctes(PLAYBACK_SESSIONS_CTE, r"""
parts AS (
  SELECT user_id, unnest(generate_series(date_trunc('hour', session_start), date_trunc('hour', session_end), INTERVAL 1 HOUR)) AS hour_start,
         session_start, session_end
  FROM playback_sessions)
""", r"""
moments AS (SELECT DISTINCT hour_start, greatest(session_start, hour_start) AS moment FROM parts)
""", r"""
watching AS (
  SELECT m.hour_start, m.moment, count(*) AS n
  FROM moments m JOIN parts p ON p.hour_start = m.hour_start AND p.session_start <= m.moment AND p.session_end >= m.moment
  GROUP BY ALL)
""", r"""
SELECT hour_start, (SELECT count(DISTINCT user_id) FROM parts p WHERE p.hour_start = w.hour_start) AS viewers,
       max(n) AS peak_viewers, first(moment ORDER BY n DESC, moment) AS peak_at
FROM watching w GROUP BY hour_start
""")

TITLE_DROP_OFF_SQL = with_ctes(PARSED_MOVIES_CTE, CLEAN_MOVIES_CTE, r"""
furthest AS (
  SELECT user_id, movie_id, duration, max(position) AS position
  FROM playback_events JOIN clean_movies USING (movie_id)
  WHERE user_id IS NOT NULL AND position >= 0 AND NOT isnan(position) AND duration > 0
  GROUP BY ALL)
""", r"""
SELECT movie_id, tenth, count(*) FILTER (10 * position >= tenth * 60 * duration) AS viewers, viewers / count(*) AS share
FROM furthest, (SELECT unnest(range(11))::INT AS tenth) GROUP BY movie_id, tenth
""")
