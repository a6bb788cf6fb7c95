"""Predicted returns of new users: told apart on later users, and blind to what happens after the first day."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from eventlens.operators.returns import return_prediction
from eventlens.plans import clickstream_jobs
from tests.conftest import data_root

FIRST, LAST = dt.date(2017, 4, 16), dt.date(2017, 4, 22)


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2017, 4, day, hour, tzinfo=dt.timezone.utc)


def scores(clicks) -> dict:
    return {row.user_id: (row.install_day.day, row.returned, round(row.score, 6)) for row in return_prediction(clicks, FIRST, LAST).collect()}


def test_returning_users_outscore_the_others(spark):
    users = clickstream_jobs.return_prediction(spark, os.path.join(data_root(), "sf0.1")).collect()
    back, gone = [u.score for u in users if u.returned], [u.score for u in users if not u.returned]
    won = sum((b > g) + (b == g) / 2 for b in back for g in gone)
    assert won / (len(back) * len(gone)) >= 0.85
    assert abs(sum(back + gone) / len(users) - len(back) / len(users)) <= 0.1


def test_scores_know_only_the_first_day(spark):
    """Made-up users: those who like something on their first day come back."""
    rows = []
    for n in range(40):
        rows.append((f"old{n}", at(1 + n % 8), "FIRST_INSTALL", None))
        if n % 2:
            rows += [(f"old{n}", at(1 + n % 8, 13), "LIKE_ARTICLE", "a"), (f"old{n}", at(3 + n % 8), "LOG_IN", None)]
    rows += [("keen", at(16), "FIRST_INSTALL", None), ("keen", at(16, 13), "LIKE_ARTICLE", "a"), ("idle", at(22), "FIRST_INSTALL", None)]
    rows += [("again", at(2), "FIRST_INSTALL", None), ("again", at(17), "FIRST_INSTALL", None), ("late", at(23), "FIRST_INSTALL", None)]
    rows += [(None, at(17), "FIRST_INSTALL", None), ("none", at(17), "LOG_IN", None)]
    schema = "user_id string, ts timestamp, action string, object_id string"
    clicks = spark.createDataFrame(rows, schema)
    before = scores(clicks.union(clicks))
    assert set(before) == {"keen", "idle"} and before["keen"][2] > 0.8 and before["idle"][2] < 0.2

    later = spark.createDataFrame([("idle", at(29, 23), "LOG_IN", None), ("keen", at(24), "LOG_IN", None), ("old0", at(16), "LOG_IN", None)], schema)
    assert scores(clicks.union(later)) == {"keen": (16, False, before["keen"][2]), "idle": (22, True, before["idle"][2])}


def test_without_earlier_users_every_score_is_even(spark):
    clicks = spark.createDataFrame([("u", at(16), "FIRST_INSTALL", None)], "user_id string, ts timestamp, action string, object_id string")
    assert scores(clicks) == {"u": (16, False, 0.5)}
    assert scores(clicks.where(F.lit(False))) == {}
