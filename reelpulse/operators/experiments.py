"""Reading A/B tests: viewing per user in both variants and how sure their difference is."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar_date

METRICS = ("views", "watch_time", "active_days")
#: Standard errors on each side of the difference that hold 95 % of a normal distribution.
INTERVAL_ERRORS = 1.96


def ab_test_readout(assignments: DataFrame, views: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """One row per metric: users and mean of variants A and B, the difference B - A and its 95 % interval.

    ``assignments`` has a row (user_id, variant) per user of the test. Views with
    start <= timestamp < end count, and users without any count as 0. Counts,
    means and variances are merged from partial ones, so a variant of any size
    needs one pass. The interval is null if a variant has fewer than two users.
    """
    in_test = views.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    days = in_test.groupBy("user_id", calendar_date("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("views"), F.sum("watch_time").alias("watch_time"))
    per_user = days.groupBy("user_id").agg(F.sum("views").alias("views"), F.sum("watch_time").alias("watch_time"), F.count(F.lit(1)).alias("active_days"))
    values = assignments.select("user_id", "variant").join(per_user, "user_id", "left").select(
        "variant", *(F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in METRICS))

    def of(variant: str, metric: str):
        return F.when(F.col("variant") == variant, F.col(metric))

    sides = {"a": "A", "b": "B"}
    totals = values.agg(*(f(of(variant, m)).alias(f"{name}_{side}_{m}") for m in METRICS for side, variant in sides.items()
                          for name, f in (("users", F.count), ("mean", F.avg), ("variance", F.var_samp))))
    names = [f"{name}_{side}" for name in ("users", "mean", "variance") for side in sides]
    rows = totals.select(F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), *(F.col(f"{n}_{m}").alias(n) for n in names)) for m in METRICS))))
    enough = (F.col("users_a") > 1) & (F.col("users_b") > 1)
    error = F.when(enough, F.sqrt(F.try_divide("variance_a", "users_a") + F.try_divide("variance_b", "users_b")))
    rows = rows.withColumn("difference", F.col("mean_b") - F.col("mean_a")).withColumn("standard_error", error).withColumns(
        {"ci_low": F.col("difference") - INTERVAL_ERRORS * F.col("standard_error"), "ci_high": F.col("difference") + INTERVAL_ERRORS * F.col("standard_error")})
    return rows.select("metric", "users_a", "users_b", "mean_a", "mean_b", "difference", "standard_error", "ci_low", "ci_high",
                       ((F.col("ci_low") > 0) | (F.col("ci_high") < 0)).alias("significant"))
