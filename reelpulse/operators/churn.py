"""Risk that a viewer stops watching, from a model fitted to what earlier viewers did next.

The model learns from a week ago: what was known then about each viewer, and
whether they watched anything since. It is applied to
what is known now. Each trait is a level (days and counts in powers of two),
so all viewers fall into a bounded number of groups, and a fit to weighted groups
equals a fit to every single viewer, however many there are.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF
from ..functions import calendar_date, days_since_signup

DEFAULT_HORIZON = _dt.timedelta(days=7)
# How far back a viewer's traits reach, so that they mean the same on every day, however old the log is.
HISTORY = _dt.timedelta(days=14)
# Highest level of each trait; everything above it counts as that level.
LEVELS = {"recency": 4, "activity": 7, "recent_activity": 6, "active_days": 4, "tenure": 6}


def viewer_traits(watch_logs: DataFrame, users: DataFrame, moment: _dt.datetime, horizon: _dt.timedelta = DEFAULT_HORIZON) -> DataFrame:
    """Per user who watched in the two weeks before ``moment``: traits known then, and whether no view follows within ``horizon``.

    Whoever watched nothing for two weeks has stopped already and is left out.
    Reports that happened or arrived at ``moment`` or later are used only for
    ``stopped``. It means nothing if ``horizon`` hasn't passed yet.
    """
    time = F.col("timestamp")
    known = (time >= F.lit(moment - HISTORY)) & (time < F.lit(moment)) & (F.col("received_at") < F.lit(moment))
    after = (time >= F.lit(moment)) & (time < F.lit(moment + horizon))
    days = (watch_logs.where("user_id IS NOT NULL AND movie_id IS NOT NULL").where(known | after)
            .groupBy("user_id", calendar_date("timestamp").alias("date"))
            .agg(F.count_if(known).alias("views"), F.count_if(known & (time >= F.lit(moment - HISTORY / 2))).alias("recent_views"),
                 F.max(F.when(known, time)).alias("last_view"), F.bool_or(after).alias("returned")))
    viewers = days.groupBy("user_id").agg(
        F.sum("views").alias("views"), F.sum("recent_views").alias("recent_views"), F.count_if(F.col("views") > 0).alias("active_days"),
        F.max("last_view").alias("last_view"), F.bool_or("returned").alias("returned")).where("views > 0")
    since = F.extract(F.lit("DAY"), F.lit(moment) - F.col("last_view")).cast("long")
    return viewers.join(users.select("user_id", "signup_date"), "user_id", "left").select(
        "user_id", "views", "recent_views", "active_days", since.alias("days_since_last_view"),
        days_since_signup("signup_date", moment).alias("days_since_signup"), (~F.col("returned")).alias("stopped"))


def _level(amount: str, highest: int) -> Column:
    """0 for nothing, then one level per doubling; a missing or negative amount is level 0."""
    bits = F.length(F.bin(F.greatest(F.col(amount), F.lit(0)))) - F.when(F.col(amount) > 0, 0).otherwise(1)
    return F.least(F.coalesce(bits, F.lit(0)), F.lit(highest))


def _levels() -> dict[str, Column]:
    amounts = {"recency": "days_since_last_view", "activity": "views", "recent_activity": "recent_views", "active_days": "active_days",
               "tenure": "days_since_signup"}
    return {f"{name}_level": _level(amounts[name], highest) for name, highest in LEVELS.items()}


def _flags() -> dict[str, Column]:
    """One 0/1 feature per trait and level above 0: whether the trait reaches that level."""
    return {f"{name}_{n}": (F.col(f"{name}_level") >= n).cast("double") for name, highest in LEVELS.items() for n in range(1, highest + 1)}


@dataclass(frozen=True)
class ChurnModel:
    """Log odds of stopping: a base and what each level adds."""

    base: float
    weights: dict[str, float]


def fit_churn_model(traits: DataFrame, strength: float = 1e-4) -> ChurnModel | None:
    """Logistic regression over all rows of ``viewer_traits``; None if there are no viewers to learn from.

    ``strength`` is the weight of the penalty on large coefficients.
    """
    groups = (traits.withColumns(_levels()).groupBy(*_levels().keys(), "stopped").agg(F.count(F.lit(1)).cast("double").alias("viewers"))
              .withColumn("label", F.col("stopped").cast("double")).withColumns(_flags()))
    if groups.isEmpty():
        return None
    features = VectorAssembler(inputCols=list(_flags()), outputCol="features").transform(groups)
    fitted = LogisticRegression(weightCol="viewers", regParam=strength, standardization=False).fit(features)
    return ChurnModel(float(fitted.intercept), dict(zip(_flags(), map(float, fitted.coefficients), strict=True)))


def churn_risk(traits: DataFrame, model: ChurnModel | None) -> DataFrame:
    """The traits of each viewer and the risk, 0 to 1, that no view follows; null without a model."""
    columns = [c for c in traits.columns if c != "stopped"]
    if model is None:
        return traits.select(*columns, F.lit(None).cast("double").alias("churn_risk"))
    odds = sum((flag * F.lit(model.weights[name]) for name, flag in _flags().items()), F.lit(model.base))
    return traits.withColumns(_levels()).select(*columns, (1 / (1 + F.exp(-odds))).alias("churn_risk"))


def churn_prediction(watch_logs: DataFrame, users: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF,
                     horizon: _dt.timedelta = DEFAULT_HORIZON) -> DataFrame:
    """Per viewer of the two weeks before ``as_of``: the risk of no view within ``horizon`` after it, with the traits behind it."""
    arrived = watch_logs.where(F.col("received_at") < F.lit(as_of))
    model = fit_churn_model(viewer_traits(arrived, users, as_of - horizon, horizon))
    return churn_risk(viewer_traits(arrived, users, as_of, horizon), model)
