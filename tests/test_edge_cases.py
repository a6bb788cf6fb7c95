"""Small hand-built inputs for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventlens.functions.timecols import ts_literal, utc_day_expr
from eventlens.operators import access_log as al
from eventlens.operators import clickstream as cs
from eventlens.operators import geo
from eventlens.operators import votes as v
from eventlens.plans.access_log_jobs import budget_hosts
from eventlens.sources.schemas import ACCESS_LINES, ARTICLES, CLICKSTREAM, HOST_IP, IP_COUNTRY, VOTE_MESSAGES, VOTES

UTC = dt.timezone.utc
START = "1995-08-18T00:00:01-04:00"
END = "1995-08-21T00:00:01-04:00"


def lines_df(spark, raws):
    return spark.createDataFrame([("f.log", i + 1, r) for i, r in enumerate(raws)], ACCESS_LINES)


# ------------------------------------------------------------------ decoding and parsing

def test_invalid_bytes_are_dropped_and_rows_kept(spark):
    # Log lines made up for the test, with deliberately invalid UTF-8 bytes.
    raws = [
        b'h - - [18/Aug/1995:09:30:00 -0400] "GET /a\xe9b HTTP/1.0" 200 1',
        b"x\xef\xbf\xbd\xe9y",  # a genuine U+FFFD next to an invalid byte
        b"",
    ]
    got = [r.line for r in al.decode_lines(lines_df(spark, raws)).orderBy("line_no").collect()]
    assert got == [r.decode("utf-8", "ignore") for r in raws]
    assert got[0].endswith('"GET /ab HTTP/1.0" 200 1')
    assert got[1] == "x�y"


def test_quotes_cr_and_dash_size_parse_intact(spark):
    # Made-up log lines with quotes, a lone CR, a missing size and trailing text.
    raws = [
        b'a.example.com - - [18/Aug/1995:09:30:00 -0400] "GET /q?x="y" HTTP/1.0" 200 -',
        b'b.example.com - - [18/Aug/1995:09:30:00 -0400] "GET /a\rb HTTP/1.0" 404 -',
        b'c.example.com - - [18/aug/1995:09:30:00 +0000] "GET / HTTP/1.0" 200 12 trailing',
    ]
    rows = al.parse_access_log(lines_df(spark, raws)).orderBy("line_no").collect()
    assert [r.reason for r in rows] == [None, None, None]
    assert rows[0].request == 'GET /q?x="y" HTTP/1.0' and rows[0].bytes == "-"
    assert rows[1].request == "GET /a\rb HTTP/1.0"
    assert rows[2].ts == dt.datetime(1995, 8, 18, 9, 30)


def test_reject_reasons(spark):
    # Made-up broken lines: blank, a user name, an impossible date, a missing field.
    raws = [
        b"",
        b'a.example.com - user [18/Aug/1995:09:30:00 -0400] "GET / HTTP/1.0" 200 1',
        b'a.example.com - - [31/Feb/1995:09:30:00 -0400] "GET / HTTP/1.0" 200 1',
        b'a.example.com - - [18/Aug/1995:09:30:00 -0400] "GET / HTTP/1.0"',
    ]
    rows = al.rejected_lines(lines_df(spark, raws)).orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in rows] == [(1, "pattern"), (2, "pattern"), (3, "time"), (4, "pattern")]


def test_range_bounds_use_the_offset(spark):
    times = ["18/Aug/1995:00:00:00", "18/Aug/1995:00:00:01", "21/Aug/1995:00:00:00", "21/Aug/1995:00:00:01"]
    raws = [f'h{i} - - [{t} -0400] "GET / HTTP/1.0" 200 1'.encode() for i, t in enumerate(times)]
    got = {r.host for r in al.host_counts(lines_df(spark, raws), START, END).collect()}
    assert got == {"h1", "h2"}


def test_copies_count_once(spark):
    raw = b'h - - [18/Aug/1995:09:30:00 -0400] "GET / HTTP/1.0" 200 1'
    df = spark.createDataFrame([("f.log", 1, raw), ("f.log", 1, raw), ("f.log", 2, raw)], ACCESS_LINES)
    assert [(r.host, r.requests) for r in al.host_counts(df, START, END).collect()] == [("h", 2)]
    assert al.request_count(df).collect()[0].total_requests == 2


# ------------------------------------------------------------------ ranking and countries

def _counts(spark, pairs):
    return spark.createDataFrame(pairs, "host string, requests bigint")


def _lookups(spark):
    host_ip = spark.createDataFrame([("b", "10.0.0.1"), ("c", "10.1.0.1"), ("d", "10.1.0.2")], HOST_IP)
    ip_country = spark.createDataFrame([(167772160, 167772415, "CA"), (167837696, 167837951, "US")], IP_COUNTRY)
    return host_ip, ip_country


def test_first_known_and_top_country_differ(spark):
    host_ip, ip_country = _lookups(spark)
    counts = _counts(spark, [("a", 5), ("b", 4), ("c", 3), ("d", 2)])
    kept = geo.geolocate(geo.resolve_hosts(budget_hosts(counts, 50), host_ip), ip_country)
    assert [r.country for r in geo.first_known_country(kept).collect()] == ["CA"]
    assert [(r.country, r.requests) for r in geo.top_country(kept).collect()] == [("US", 5)]


@pytest.mark.parametrize("budget,hosts,first,top", [(0, 1, "XX", ("XX", 5)), (1, 2, "CA", ("CA", 4))])
def test_budget_counts_hosts_after_the_first(spark, budget, hosts, first, top):
    host_ip, ip_country = _lookups(spark)
    counts = _counts(spark, [("a", 5), ("b", 4), ("c", 3), ("d", 2)])
    kept = geo.geolocate(geo.resolve_hosts(budget_hosts(counts, budget), host_ip), ip_country)
    assert kept.count() == hosts
    assert [r.country for r in geo.first_known_country(kept).collect()] == [first]
    assert [(r.country, r.requests) for r in geo.top_country(kept).collect()] == [top]


def test_empty_range_gives_no_country_rows(spark):
    host_ip, ip_country = _lookups(spark)
    kept = geo.geolocate(geo.resolve_hosts(budget_hosts(_counts(spark, []), 50), host_ip), ip_country)
    assert geo.first_known_country(kept).collect() == []
    assert geo.top_country(kept).collect() == []


def test_ties_break_by_host_text(spark):
    counts = _counts(spark, [(f"h{i:02d}", 1) for i in range(11)])
    from eventlens.operators.ranking import by_count_then_key, top_k

    top = top_k(counts, by_count_then_key("requests", "host"), 10).orderBy("rank").collect()
    assert [r.host for r in top] == [f"h{i:02d}" for i in range(10)]


def test_geolocation_edges(spark):
    ranges = spark.createDataFrame([(167772160, 167772415, "CA")], IP_COUNTRY)  # 10.0.0.0 - 10.0.0.255
    hosts = spark.createDataFrame(
        [("lo", "10.0.0.0"), ("hi", "10.0.0.255"), ("out", "10.0.1.0"), ("none", None)], HOST_IP
    )
    got = {r.host: r.country for r in geo.geolocate(hosts, ranges).collect()}
    assert got == {"lo": "CA", "hi": "CA", "out": "XX", "none": "XX"}


def test_resolution_ignores_ascii_case_and_keeps_literals(spark):
    names = spark.createDataFrame([("a.example.com", "10.0.0.7")], HOST_IP)
    hosts = spark.createDataFrame([("A.Example.COM",), ("10.2.3.4",), ("unknown.example",), ("999.1.1.1",)], "host string")
    got = {r.host: r.ip for r in geo.resolve_hosts(hosts, names).collect()}
    assert got == {"A.Example.COM": "10.0.0.7", "10.2.3.4": "10.2.3.4", "unknown.example": None, "999.1.1.1": None}


def test_range_join_is_an_equi_join(spark):
    host_ip, ip_country = _lookups(spark)
    plan = geo.geolocate(host_ip, ip_country)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


# ------------------------------------------------------------------ clickstream: installs and what follows

INSTALL_DAY = dt.date(2017, 4, 1)


def _april(day, *time):
    return dt.datetime(2017, 4, day, *time, tzinfo=UTC)


def _clicks(spark, *extra):
    """Six users, made up for the test, who install on one day; four of them come back within a week."""
    users = ["amber", "birch", "cedar", "dune", "elm", "fern"]
    later = [
        ("amber", _april(1, 20), "LIKE_ARTICLE", "a-10"), ("amber", _april(4, 6), "LOG_IN", None),
        ("birch", _april(1, 21), "LIKE_ARTICLE", "a-20"),
        ("cedar", _april(1, 22), "LIKE_ARTICLE", "a-10"), ("cedar", _april(3, 9), "LIKE_ARTICLE", "a-20"), ("cedar", _april(6, 9), "LOG_IN", None),
        ("dune", _april(8, 7), "LOG_IN", None),
        ("elm", _april(9, 7), "LOG_IN", None),
        ("fern", _april(5, 23), "LIKE_ARTICLE", "a-30"),
    ]
    installs = [(user, _april(1, 12, k), "FIRST_INSTALL", None) for k, user in enumerate(users)]
    return spark.createDataFrame([*installs, *later, *extra], CLICKSTREAM)


def test_top_articles_and_retention(spark):
    titles = {"a-10": "Harbour lights", "a-20": "Slow trains", "a-30": "Paper boats"}
    articles = spark.createDataFrame([(key, title, _april(1), None) for key, title in titles.items()], ARTICLES)
    clicks = _clicks(spark)
    got = sorted(tuple(r) for r in cs.top_liked_articles(clicks, articles, INSTALL_DAY).collect())
    assert got == [("Harbour lights", "a-10", 2), ("Slow trains", "a-20", 1)]
    assert cs.retention_pairs(clicks, INSTALL_DAY).collect()[0][0] == 5
    assert cs.retained_users(clicks, INSTALL_DAY).collect()[0][0] == 4


def test_pairs_and_users_differ_for_returning_users(spark):
    clicks = _clicks(spark, ("birch", _april(7, 1), "LOG_IN", None), ("birch", _april(7, 2), "LOG_IN", None))
    assert cs.retention_pairs(clicks, INSTALL_DAY).collect()[0][0] == 7
    assert cs.retained_users(clicks, INSTALL_DAY).collect()[0][0] == 5
    assert cs.cohort_activity_pairs(clicks, INSTALL_DAY).count() == 7


def test_activity_window_ends_at_midnight(spark):
    clicks = _clicks(spark, ("birch", _april(8, 23, 59, 59, 999999), "LOG_IN", None), ("birch", _april(9), "LOG_IN", None))
    assert cs.cohort_activity_pairs(clicks, INSTALL_DAY).where(F.col("user_id") == "birch").count() == 1


def test_null_article_group_can_take_a_top_slot(spark):
    t = dt.datetime(2017, 4, 1, 12, tzinfo=UTC)
    rows = [(f"u{i}", t + dt.timedelta(seconds=i), "LIKE_ARTICLE", None) for i in range(3)]
    rows += [(f"v{i}", t + dt.timedelta(minutes=i), "LIKE_ARTICLE", f"a{i:02d}") for i in range(10)]
    clicks = spark.createDataFrame(rows, CLICKSTREAM)
    articles = spark.createDataFrame([(f"a{i:02d}", f"T{i}", t, None) for i in range(10)], ARTICLES)
    assert cs.top_liked_articles(clicks, articles, dt.date(2017, 4, 1)).count() == 9


# ------------------------------------------------------------------ votes

def _messages(spark, bodies):
    t = dt.datetime(2020, 2, 1, 12, tzinfo=UTC)
    return spark.createDataFrame([(i + 1, f"m{i}", b, t, 1) for i, b in enumerate(bodies)], VOTE_MESSAGES)


def test_first_arrival_wins_and_keys_are_exact(spark):
    # Vote messages made up for the test.
    bodies = [
        '{"candidate": "2", "vote_time": "2020-02-01 12:00:00.000001", "kiosk_id": 7}',
        '{"candidate": "1", "vote_time": "2020-02-01 12:00:00.000001", "kiosk_id": 7}',
        '{"candidate": "1", "vote_time": "2020-02-01 12:00:00.000002", "kiosk_id": 7}',
        '{"candidate": "3", "vote_time": "2020-02-01 12:00:00.000001", "kiosk_id": 8}',
    ]
    got = sorted((r.kiosk_id, r.vote_time.microsecond, r.candidate, r.seq) for r in v.first_arrivals(v.decoded_votes(_messages(spark, bodies))).collect())
    assert got == [(7, 1, "2", 1), (7, 2, "1", 3), (8, 1, "3", 4)]


def test_decode_rules(spark):
    # Bodies made up for the test: valid, borderline and broken messages.
    bodies = [
        '{"candidate": "9", "vote_time": "2020-02-01 12:00:00", "kiosk_id": 1}',
        '{"candidate": 1, "vote_time": "2020-02-01 12:00:00.5", "kiosk_id": "7", "extra": true}',
        '{"candidate": "2 ", "kiosk_id": 3, "vote_time": "2020-02-01 12:00:01"}',
        '{"candidate": "12", "vote_time": "2020-02-01 12:00:00", "kiosk_id": 1}',
        '{"candidate": null, "vote_time": "2020-02-01 12:00:00", "kiosk_id": 1}',
        '{"vote_time": "2020-02-01 12:00:00", "kiosk_id": 1}',
        '{"candidate": "1", "vote_time": "2020-02-01 12:00:00", "kiosk_id": 1',
        '{"candidate": "1", "vote_time": "2020-02-30 12:00:00", "kiosk_id": 1}',
        '{"candidate": "1", "vote_time": "2020-02-01 12:00:00.1234567", "kiosk_id": 1}',
        '{"candidate": "1", "vote_time": "2020-02-01 12:00:00", "kiosk_id": 1.5}',
        '{"candidate": "1", "vote_time": "2020-02-01 12:00:00", "kiosk_id": 3000000000}',
        '{"candidate": "２", "vote_time": "2020-02-01 12:00:00", "kiosk_id": 2}',
    ]
    msgs = _messages(spark, bodies)
    ok = {r.seq: (r.candidate, r.kiosk_id) for r in v.decoded_votes(msgs).collect()}
    assert ok == {1: ("9", 1), 2: ("1", 7), 3: ("2", 3), 12: ("２", 2)}
    assert sorted(r.seq for r in v.message_rejects(msgs).collect()) == [4, 5, 6, 7, 8, 9, 10, 11]


def test_recent_window_has_a_lower_bound_only(spark):
    rows = [(1, "1", dt.datetime(2020, 2, 1, 11, 59, 59, 999999, tzinfo=UTC), 1),
            (2, "1", dt.datetime(2020, 2, 1, 12, 0, tzinfo=UTC), 1),
            (3, "2", dt.datetime(2020, 2, 1, 12, 11, tzinfo=UTC), 1)]
    votes = spark.createDataFrame(rows, VOTES)
    got = {r.candidate: r.votes for r in v.tally(v.recent_votes(votes, dt.datetime(2020, 2, 1, 12, 10, tzinfo=UTC))).collect()}
    assert got == {"1": 1, "2": 1}


def test_distribution_with_no_recent_votes(spark):
    votes = spark.createDataFrame([(1, "1", dt.datetime(2020, 2, 1, 8, tzinfo=UTC), 1),
                                   (2, "9", dt.datetime(2020, 2, 1, 8, 1, tzinfo=UTC), 2)], VOTES)
    names = spark.createDataFrame([("1", "north")], "candidate string, name string")
    as_of = dt.datetime(2020, 2, 1, 20, tzinfo=UTC)
    row = v.distribution(v.tally(v.recent_votes(votes, as_of)), v.tally(votes), names, as_of).collect()[0]
    assert row.last_10_minute.distribution["count"] == {}
    assert row.total_vote_count.distribution["count"] == {"north": 1, "9": 1}
    assert row.last_10_minute.last_update_time == "2020-02-01 20:00:00.000000"


def test_encode_then_decode_returns_the_votes(spark, sf001):
    from eventlens.sources.tables import read_table

    votes = read_table(spark, sf001, "votes")
    messages = v.encode_messages(votes).select(
        F.col("vote_id").alias("seq"), F.lit("m").alias("message_id"), "body",
        F.current_timestamp().alias("enqueued_at"), F.lit(1).alias("attempt"),
    )
    back = v.decoded_votes(messages).select(F.col("seq").alias("vote_id"), "candidate", "vote_time", "kiosk_id")
    assert back.exceptAll(votes).count() == 0 and votes.exceptAll(back).count() == 0


def test_report_with_no_request_in_range(spark):
    from eventlens.plans.access_log_jobs import log_report

    host_ip, ip_country = _lookups(spark)
    raws = [b'h - - [01/Aug/1995:09:30:00 -0400] "GET / HTTP/1.0" 200 1', b"broken"]
    row = log_report(lines_df(spark, raws), host_ip, ip_country, START, END).collect()
    assert [tuple(r) for r in row] == [(1, [], None, None)]


def test_report_budget_and_top_list(spark):
    from eventlens.plans.access_log_jobs import log_report

    host_ip, ip_country = _lookups(spark)
    raws = []
    for host, n in [("a", 5), ("b", 4), ("c", 3), ("d", 2)]:
        raws += [f'{host} - - [19/Aug/1995:09:30:00 -0400] "GET / HTTP/1.0" 200 1'.encode()] * n
    df = spark.createDataFrame([("f.log", i + 1, r) for i, r in enumerate(raws)], ACCESS_LINES)
    row = log_report(df, host_ip, ip_country, START, END, budget=50, k=3).collect()[0]
    assert (row.total_requests, row.top_hosts, row.first_known_country, row.top_country) == (14, ["a", "b", "c"], "CA", "US")


def test_geo_joins_agree_without_broadcasts(spark, sf0001):
    from eventlens.plans import access_log_jobs

    with_broadcast = sorted(tuple(r) for r in access_log_jobs.host_countries(spark, sf0001).collect())
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = access_log_jobs.host_countries(spark, sf0001)
        without = sorted(tuple(r) for r in df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, value in saved.items():
            if value is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, value)
    assert "SortMergeJoin" in plan and "NestedLoopJoin" not in plan
    assert without == with_broadcast


def test_decoding_takes_the_body_as_written(spark):
    """Bodies made up for the test, each with whether it decodes."""
    vote = '{"candidate": "1", "vote_time": "2020-02-01 12:00:00", "kiosk_id": 5}'
    bodies = {
        vote: True,
        vote + " \n": True,
        vote + "xyz": False,
        vote + " " + vote: False,
        vote + ", " + vote: False,
        vote + "], [" + vote: False,
        vote.replace(":00\"", ":00\\n\""): False,
        vote.replace("5}", '"12\\n"}'): False,
        vote.replace('"1"', "-0"): False,
        vote.replace('"1"', "0"): True,
        vote.replace("}", ', "extra": 1, "extra": {"a": 2}}'): True,
        vote.replace("2020-", "0000-"): False,
        "": False,
    }
    decoded = {row.seq for row in v.decoded_votes(_messages(spark, list(bodies))).collect()}
    assert decoded == {k + 1 for k, valid in enumerate(bodies.values()) if valid}


def test_days_of_distant_instants(spark):
    late = dt.datetime(2340, 1, 1, 23, 59, 59, 999999, tzinfo=UTC)
    early = dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
    days = spark.range(1).select(utc_day_expr(ts_literal(late)).alias("a"), utc_day_expr(ts_literal(early)).alias("b")).first()
    assert tuple(days) == (dt.date(2340, 1, 1), dt.date(1969, 12, 31))


def test_no_budget_keeps_all_hosts(spark):
    ranked = budget_hosts(_counts(spark, [(f"h{k}", k % 7) for k in range(80)]), None).orderBy("rank").collect()
    assert [row["rank"] for row in ranked] == list(range(1, 81))
    assert [row.requests for row in ranked] == sorted((k % 7 for k in range(80)), reverse=True)


def test_visits_split_at_thirty_idle_minutes(spark):
    """Made-up lines of two hosts at random times, some exactly 30 minutes apart, out of order and repeated."""
    pick, start = random.Random(6), dt.datetime(1995, 8, 18, 3, 50, tzinfo=UTC)
    times = {"a": [start], "A": [start]}
    for own in times.values():
        for _ in range(60):
            own.append(own[-1] + dt.timedelta(seconds=pick.choice((0, 1, 700, 1799, 1800, 1801, 5000))))
    stamp = lambda time: time.strftime("%d/Aug/%Y:%H:%M:%S +0000")
    raws = [f'{host} - - [{stamp(time)}] "GET / HTTP/1.0" 200 1'.encode() for host, own in times.items() for time in own]
    pick.shuffle(raws)
    lines = lines_df(spark, raws)
    expected = []
    for host, own in times.items():
        visit = [own[0]]
        for time in own[1:]:
            if (time - visit[-1]).total_seconds() >= 1800:
                expected.append((host, visit))
                visit = []
            visit.append(time)
        expected.append((host, visit))
    expected = sorted((host, int(v[0].timestamp()), int(v[-1].timestamp()), len(v), int((v[-1] - v[0]).total_seconds())) for host, v in expected)
    found = al.host_sessions(lines.union(lines)).withColumn("started_at", F.unix_seconds("started_at")).withColumn("ended_at", F.unix_seconds("ended_at"))
    assert sorted(tuple(row) for row in found.collect()) == expected
