"""Jobs give the same rows when joins must run as sort-merge joins (as on large tables)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.operators import access_log
from eventlens.plans import access_log_jobs, clickstream_jobs, vote_jobs
from tests.conftest import rows_of

JOBS = [
    clickstream_jobs.top_liked_articles,
    clickstream_jobs.retention_pairs,
    clickstream_jobs.cohort_activity_pairs,
    clickstream_jobs.daily_retention,
    clickstream_jobs.clickstream_article_check,
    vote_jobs.new_votes,
    vote_jobs.labelled_vote_totals,
    access_log_jobs.access_log_report,
    access_log_jobs.host_coverage_curve,
]
KEYS = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_without_broadcast_joins(spark, sf0001, job):
    expected = rows_of(job(spark, sf0001))
    saved = {k: spark.conf.get(k, None) for k in KEYS}
    try:
        for k in KEYS:
            spark.conf.set(k, "-1")
        got = rows_of(job(spark, sf0001))
    finally:
        for k, value in saved.items():
            if value is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, value)
    assert got == expected


def test_report_and_coverage_parse_the_log_once(spark, sf0001):
    for job in (access_log_jobs.access_log_report, access_log_jobs.top_host_coverage):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "regexp_replace" not in plan  # all branches read the checkpointed counts


def test_clock_skew_reads_the_messages_once(spark, sf0001):
    plan = vote_jobs.kiosk_clock_skew(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("FileScan") == 1


def test_pairs_of_articles_stay_in_the_task_that_counts_them(spark, sf0001):
    plan = clickstream_jobs.related_articles(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan  # no row per pair, so none is shuffled


def test_suggestions_shuffle_a_row_per_like(spark, sf0001):
    plan = clickstream_jobs.user_suggestions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" not in plan  # candidates are counted where a user's likes meet


@pytest.mark.parametrize("job", [access_log_jobs.log_repair_utf8, access_log_jobs.log_rejects, access_log_jobs.request_count])
def test_log_lines_are_not_held_while_they_are_read(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("hashpartitioning(source_file") :]
    assert "REPARTITION_BY_NUM" in below.splitlines()[0] and "Aggregate" not in below


def test_a_longer_log_is_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(access_log, "LINES_PER_TASK", 100, raising=False)
    lines = spark.range(1500).selectExpr("'www/a.gz' AS source_file", "id AS line_no", "encode(concat('made up line ', id), 'UTF-8') AS raw")
    lines = lines.unionByName(lines)  # a file shipped twice
    rejected = access_log.rejected_lines(lines)
    assert rejected.count() == 1500
    held = rejected.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert held <= 100


def test_vote_messages_are_parsed_once(spark, sf0001):
    plan = vote_jobs.vote_decode(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
