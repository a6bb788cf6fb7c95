"""Sketch-based jobs within their error bounds, and the timed snapshot against the batch snapshot."""

from __future__ import annotations

import pytest

from eventlens.plans import clickstream_jobs, vote_jobs
from eventlens.streaming import snapshot_stream
from tests.conftest import norm


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_active_users_within_three_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {r.day: r.users for r in clickstream_jobs.daily_active_users(spark, data_dir).collect()}
    approx = {r.day: r.users for r in clickstream_jobs.approx_daily_active_users(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for day, users in exact.items():
        assert abs(approx[day] - users) <= 0.03 * users


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_retained_users_within_five_percent_of_installers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = clickstream_jobs.retained_users(spark, data_dir).collect()[0][0]
    installers = clickstream_jobs.daily_retention(spark, data_dir).where(
        f"install_day = date'{clickstream_jobs.REPORT_DAY.isoformat()}'"
    ).collect()
    n = installers[0].installers if installers else 0
    estimate = clickstream_jobs.approx_retained_users(spark, data_dir).collect()[0][0]
    assert estimate >= 0 and abs(estimate - exact) <= 0.05 * n


def test_timed_snapshot_equals_the_batch_snapshot(spark, sf001):
    snap = snapshot_stream.vote_snapshot_refresh(spark, sf001).collect()
    assert len(snap) == 1
    batch = vote_jobs.vote_distribution(spark, sf001).collect()[0]
    assert norm(snap[0].last_10_minute) == norm(batch.last_10_minute)
    assert norm(snap[0].total_vote_count) == norm(batch.total_vote_count)
