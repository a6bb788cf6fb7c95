"""Constraint checks and the load gate, the distributed cumulative rank, and plan properties."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from eventlens.operators import quality as q
from eventlens.operators.ranking import by_count_then_key, cumulative_rank
from eventlens.plans import access_log_jobs, clickstream_jobs, vote_jobs
from eventlens.sources.schemas import ARTICLES, CLICKSTREAM

UTC = dt.timezone.utc
T0 = dt.datetime(2017, 4, 1, 12, tzinfo=UTC)


def _articles(spark):
    return spark.createDataFrame([("a1", "Title", T0, None)], ARTICLES)


def test_each_rule_finds_its_row(spark):
    # Clickstream rows made up for the test, each breaking one rule.
    rows = [
        ("u1", T0, "LOG_IN", None),
        (None, T0, "LOG_IN", None),                                   # not_null
        ("u2", T0, "LIKE_ARTICLE", "x" * 33),                         # max_length and foreign_key
        ("u3", T0, "SHARE", None),                                    # enum
        ("u4", T0, "LOG_IN", None), ("u4", T0, "LIKE_ARTICLE", "a1"),  # unique (two rows)
        ("u5" + " " * 40, T0, "LOG_IN", None),                        # trailing spaces only: allowed
    ]
    clicks = spark.createDataFrame(rows, CLICKSTREAM)
    got = {r.rule: r.violations for r in clickstream_jobs.clickstream_rules(clicks, _articles(spark)).collect()}
    assert got == {"not_null": 1, "max_length": 1, "enum": 1, "unique": 2, "foreign_key": 1}
    conflicts = q.key_conflicts(clicks, ["user_id", "ts"]).collect()
    assert [(r.user_id, r.rows, r.versions) for r in conflicts] == [("u4", 2, 2)]


def test_load_writes_nothing_when_a_rule_fails_and_everything_when_clean(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="load-"), "clicks")
    bad = spark.createDataFrame([("u1", T0, "SHARE", None)], CLICKSTREAM)
    rules = clickstream_jobs.clickstream_rules(bad, _articles(spark))
    assert q.load_if_clean(bad, rules, target) is False
    assert not os.path.exists(target)
    good = spark.createDataFrame([("u1", T0, "LIKE_ARTICLE", "a1"), ("u2", T0, "LOG_IN", None)], CLICKSTREAM)
    rules = clickstream_jobs.clickstream_rules(good, _articles(spark))
    assert q.load_if_clean(good.withColumn("event_date", F.to_date("ts")), rules, target, ["event_date"]) is True
    assert spark.read.parquet(target).count() == 2


def test_article_rules_cut_only_trailing_spaces(spark):
    ok = spark.createDataFrame([("a1", "T" * 32 + "   ", T0, None)], ARTICLES)
    assert {r.rule: r.violations for r in clickstream_jobs.article_rules(ok).collect()} == {
        "not_null": 0, "max_length": 0, "unique": 0}
    long = spark.createDataFrame([("a1", "T" * 33, T0, None), ("a1", "T", T0, None)], ARTICLES)
    assert {r.rule: r.violations for r in clickstream_jobs.article_rules(long).collect()} == {
        "not_null": 0, "max_length": 1, "unique": 2}


def test_cumulative_rank_matches_a_sequential_scan(spark):
    rnd = random.Random(7)
    data = [(f"h{i:04d}", rnd.choice([1, 1, 1, 2, 3, 5, 8, 40])) for i in range(600)]
    df = spark.createDataFrame(data, "host string, requests bigint")
    got = sorted(
        (r.rank, r.host, r.requests, r.cum, r.total)
        for r in cumulative_rank(df, by_count_then_key("requests", "host"), "requests", cumulative_col="cum",
                                 total_col="total", partitions=7).collect()
    )
    ordered = sorted(data, key=lambda kv: (-kv[1], kv[0]))
    running, want = 0, []
    for i, (h, n) in enumerate(ordered):
        running += n
        want.append((i + 1, h, n, running, sum(n for _, n in data)))
    assert got == want


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filters_reach_the_scan(spark, sf001):
    plan = _plan(clickstream_jobs.like_counts(spark, sf001))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(ts" in plan
    plan = _plan(vote_jobs.votes_recent(spark, sf001))
    assert "GreaterThanOrEqual(vote_time" in plan


def test_log_parsing_stays_in_the_jvm(spark, sf001):
    plan = _plan(access_log_jobs.host_counts(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("regexp_replace") == 1
