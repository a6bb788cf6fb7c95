"""Predict from their first day which new users come back.

Users are described by how many events, likes and log-ins their first day held. Few such descriptions exist, however many
users there are, so the model is fitted on one weighted row for each description, not on one row per user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import day_start, ts_literal
from eventlens.operators.clickstream import FIRST_INSTALL, LIKE_ARTICLE, LOG_IN, distinct_events, utc_day

SIGNALS = ["events", "likes", "logins"]
LEVELS = 10  # counts from this one on are one level


def first_days(clicks: DataFrame, last: dt.date, days: int = 7) -> DataFrame:
    """``(user_id, install_day, returned, events, likes, logins)`` for users whose first install falls on a day up to ``last``.

    ``returned`` tells of a row on one of the ``days`` days after the install; the counts cover the user's distinct rows up to the end
    of the install day and stop at ``LEVELS``. A user is reduced to one row per day before their days meet in one group.
    """
    end = ts_literal(day_start(last + dt.timedelta(days=days + 1)))
    events = distinct_events(clicks.where(F.col("user_id").isNotNull() & (F.col("ts") < end)))
    per_day = events.groupBy("user_id", utc_day(F.col("ts")).alias("day")).agg(
        F.count_if(F.col("action") == FIRST_INSTALL).alias("installs"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("action") == LIKE_ARTICLE).alias("likes"),
        F.count_if(F.col("action") == LOG_IN).alias("logins"),
    )
    install_day = F.min(F.when(F.col("installs") > 0, F.col("day"))).over(Window.partitionBy("user_id"))
    age = F.datediff("day", "install_day")
    counts = [F.least(F.sum(F.when(age <= 0, F.col(name)).otherwise(0)), F.lit(LEVELS)).alias(name) for name in SIGNALS]
    users = per_day.withColumn("install_day", install_day).where(F.col("install_day") <= F.lit(last))
    return users.groupBy("user_id", "install_day").agg(F.max(age.between(1, days)).alias("returned"), *counts)


def features() -> Column:
    """One indicator for every level of every signal."""
    return array_to_vector(F.array(*[(F.col(name) == level).cast("double") for name in SIGNALS for level in range(LEVELS + 1)]))


def return_prediction(clicks: DataFrame, first: dt.date, last: dt.date, days: int = 7) -> DataFrame:
    """``(user_id, install_day, returned, score)`` for users who installed from ``first`` to ``last``; ``score`` is the chance that they return.

    The model learns from users whose ``days`` days were over before ``first``. Two made-up users without signals, one of whom returned,
    join them, so that without any earlier user every score is 0.5.
    """
    users = first_days(clicks, last, days)
    known = users.where(F.col("install_day") < F.lit(first - dt.timedelta(days=days)))
    cells = known.groupBy("returned", *SIGNALS).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    prior = clicks.sparkSession.range(2).select((F.col("id") == 1).alias("returned"), *[F.lit(-1).cast("long").alias(name) for name in SIGNALS], F.lit(1.0).alias("weight"))
    examples = cells.unionByName(prior).select(F.col("returned").cast("double").alias("label"), features().alias("features"), "weight")
    few = examples.repartition(1)  # at most two rows for every combination of levels, read once per step of the fit
    model = LogisticRegression(weightCol="weight", regParam=0.001, standardization=False, maxIter=25).fit(few)

    scored = model.transform(users.where(F.col("install_day") >= F.lit(first)).withColumn("features", features()))
    return scored.select("user_id", "install_day", "returned", vector_to_array("probability")[1].alias("score"))
