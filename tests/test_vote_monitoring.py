"""Kiosk clock skew against an exact computation."""

from __future__ import annotations

import statistics

from eventlens.plans import vote_jobs
from eventlens.operators import votes as v
from eventlens.sources.tables import read_table


def test_clock_skew_median_and_max(spark, sf001):
    messages = read_table(spark, sf001, "vote_messages")
    decoded = v.decoded_votes(messages).join(messages.select("seq", "enqueued_at"), "seq").collect()
    lags: dict[int, list[float]] = {}
    for r in decoded:
        lags.setdefault(r.kiosk_id, []).append((r.enqueued_at - r.vote_time).total_seconds())
    got = {r.kiosk_id: r for r in vote_jobs.kiosk_clock_skew(spark, sf001).collect()}
    assert set(got) == set(lags)
    for kiosk, values in lags.items():
        row = got[kiosk]
        assert row.messages == len(values)
        assert abs(row.max_lag_seconds - max(values)) < 1e-6
        assert abs(row.min_lag_seconds - min(values)) < 1e-6
        assert row.ahead_messages == sum(1 for x in values if x < -60)
        ordered = sorted(values)
        # the sketch returns an element whose rank is within 1/10,000 of the middle
        low = ordered[max(0, int(len(ordered) * 0.4999) - 1)]
        high = ordered[min(len(ordered) - 1, int(len(ordered) * 0.5001) + 1)]
        assert low <= row.median_lag_seconds <= high or abs(row.median_lag_seconds - statistics.median(values)) < 1e-3
        assert row.clock_ahead == (row.ahead_messages > 0)
    assert any(r.clock_ahead for r in got.values())
