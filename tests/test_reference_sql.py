"""Each job against an independent SQL statement of the same result, run by DuckDB."""

from __future__ import annotations

import pytest

from eventlens.plans import access_log_jobs as logs
from eventlens.plans import clickstream_jobs as clicks
from eventlens.plans import vote_jobs as votes
from eventlens.streaming import click_stream, vote_stream
from tests.conftest import rows_of, sql_rows

CASES = [
    (logs.ip_geolocate, logs.IP_GEOLOCATE_SQL),
    (clicks.like_counts, clicks.LIKE_COUNTS_SQL),
    (clicks.top_liked_articles, clicks.TOP_LIKED_ARTICLES_SQL),
    (clicks.retention_pairs, clicks.RETENTION_PAIRS_SQL),
    (clicks.retained_users, clicks.RETAINED_USERS_SQL),
    (clicks.cohort_activity_pairs, clicks.COHORT_ACTIVITY_PAIRS_SQL),
    (clicks.daily_retention, clicks.DAILY_RETENTION_SQL),
    (clicks.retention_curve, clicks.RETENTION_CURVE_SQL),
    (clicks.daily_top_articles, clicks.DAILY_TOP_ARTICLES_SQL),
    (clicks.daily_active_users, clicks.DAILY_ACTIVE_USERS_SQL),
    (clicks.hourly_active_users, clicks.HOURLY_ACTIVE_USERS_SQL),
    (clicks.clickstream_null_check, clicks.CLICKSTREAM_NULL_CHECK_SQL),
    (clicks.clickstream_length_check, clicks.CLICKSTREAM_LENGTH_CHECK_SQL),
    (clicks.clickstream_action_check, clicks.CLICKSTREAM_ACTION_CHECK_SQL),
    (clicks.clickstream_key_check, clicks.CLICKSTREAM_KEY_CHECK_SQL),
    (clicks.clickstream_article_check, clicks.CLICKSTREAM_ARTICLE_CHECK_SQL),
    (clicks.articles_key_check, clicks.ARTICLES_KEY_CHECK_SQL),
    (clicks.clickstream_load, clicks.CLICKSTREAM_LOAD_SQL),
    (clicks.articles_load, clicks.ARTICLES_LOAD_SQL),
    (votes.vote_decode, votes.VOTE_DECODE_SQL),
    (votes.vote_message_rejects, votes.VOTE_MESSAGE_REJECTS_SQL),
    (votes.vote_dedup, votes.VOTE_DEDUP_SQL),
    (votes.new_votes, votes.NEW_VOTES_SQL),
    (votes.vote_totals, votes.VOTE_TOTALS_SQL),
    (votes.votes_recent, votes.VOTES_RECENT_SQL),
    (votes.vote_leaderboard, votes.VOTE_LEADERBOARD_SQL),
    (votes.labelled_vote_totals, votes.LABELLED_VOTE_TOTALS_SQL),
    (votes.vote_buckets, votes.VOTE_BUCKETS_SQL),
    (votes.vote_key_conflicts, votes.VOTE_KEY_CONFLICTS_SQL),
    (votes.votes_check, votes.VOTES_CHECK_SQL),
    (votes.vote_redeliveries, votes.VOTE_REDELIVERIES_SQL),
    (votes.peak_vote_rate, votes.PEAK_VOTE_RATE_SQL),
    (votes.kiosk_vote_bias, votes.KIOSK_VOTE_BIAS_SQL),
    (votes.vote_reconciliation, votes.VOTE_RECONCILIATION_SQL),
    (clicks.install_to_like, clicks.INSTALL_TO_LIKE_SQL),
    (clicks.user_growth, clicks.USER_GROWTH_SQL),
    (clicks.related_articles, clicks.RELATED_ARTICLES_SQL),
    (clicks.user_suggestions, clicks.USER_SUGGESTIONS_SQL),
    (clicks.clickstream_append, clicks.CLICKSTREAM_APPEND_SQL),
    (clicks.articles_merge, clicks.ARTICLES_MERGE_SQL),
]

STREAM_CASES = [
    (click_stream.stream_like_counts, click_stream.STREAM_LIKE_COUNTS_SQL),
    (vote_stream.stream_vote_dedup, vote_stream.STREAM_VOTE_DEDUP_SQL),
    (vote_stream.stream_vote_totals, vote_stream.STREAM_VOTE_TOTALS_SQL),
    (vote_stream.stream_votes_recent, vote_stream.STREAM_VOTES_RECENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert rows_of(job(spark, sf001)) == sql_rows(sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, odd, job, sql):
    assert rows_of(job(spark, odd)) == sql_rows(odd, sql)


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_final_state_matches_sql(spark, sf001, job, sql):
    assert rows_of(job(spark, sf001)) == sql_rows(sf001, sql)
