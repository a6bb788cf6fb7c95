"""Access-log jobs against a plain-Python model, on a scale folder and on the odd-row tables."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pytest

from eventlens.plans import access_log_jobs as J
from tests.conftest import norm, rows_of
from tests.log_model import SERVER, WHITE_SPACE, LogModel

ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

_REFS: dict[str, LogModel] = {}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    if data_dir not in _REFS:
        _REFS[data_dir] = LogModel(data_dir)
    return spark, data_dir, _REFS[data_dir]


def test_ingest_parses_every_line_like_the_python_model(case):
    spark, d, ref = case
    got = {(r.source_file, r.line_no): (r.host, r.time_text, r.request, r.response, r.bytes, norm(r.ts))
           for r in J.access_log_ingest(spark, d).collect()}
    want = {k: v[:5] + (norm(v[5]),) for k, v in ref.parsed.items()}
    assert got == want


def test_rejects_and_reasons(case):
    spark, d, ref = case
    got = {(r.source_file, r.line_no): (r.line, r.reason) for r in J.log_rejects(spark, d).collect()}
    assert got == ref.rejects
    assert not set(got) & set(ref.parsed)


def test_repair_keeps_every_line(case):
    spark, d, ref = case
    got = {(r.source_file, r.line_no): r.line for r in J.log_repair_utf8(spark, d).collect()}
    assert got == ref.lines


def test_request_count(case):
    spark, d, ref = case
    assert J.request_count(spark, d).collect()[0].total_requests == len(ref.parsed)


def test_host_counts_and_top_hosts(case):
    spark, d, ref = case
    counts = ref.in_range_counts()
    assert dict((r.host, r.requests) for r in J.host_counts(spark, d).collect()) == dict(counts)
    top = [(r.rank, r.host, r.requests) for r in J.top_hosts(spark, d).orderBy("rank").collect()]
    assert top == [(i + 1, h, n) for i, (h, n) in enumerate(ref.order(counts)[:10])]


def test_host_addresses(case):
    spark, d, ref = case
    hosts = {v[0] for v in ref.parsed.values()}
    got = {r.host: r.ip for r in J.host_addresses(spark, d).collect()}
    assert got == {h: ref.address(h) for h in hosts}


def test_host_countries_and_country_requests(case):
    spark, d, ref = case
    counts = ref.in_range_counts()
    want = {h: (n, ref.address(h), ref.country(ref.address(h))) for h, n in counts.items()}
    got = {r.host: (r.requests, r.ip, r.country) for r in J.host_countries(spark, d).collect()}
    assert got == want
    per_country = collections.defaultdict(lambda: [0, 0])
    for n, _, c in want.values():
        per_country[c][0] += n
        per_country[c][1] += 1
    got_c = {r.country: [r.requests, r.hosts] for r in J.country_requests(spark, d).collect()}
    assert got_c == dict(per_country)


def test_budget_and_country_answers(case):
    spark, d, ref = case
    kept = ref.kept()
    got = [(r.rank, r.host, r.requests, r.country) for r in J.host_budget(spark, d).orderBy("rank").collect()]
    assert got == [(i + 1, h, n, ref.country(ref.address(h))) for i, (h, n) in enumerate(kept)]
    assert [r.country for r in J.first_known_country(spark, d).collect()] == [ref.first_known()]
    assert [(r.country, r.requests) for r in J.top_country(spark, d).collect()] == [ref.top_country()]


def test_report_row(case):
    spark, d, ref = case
    row = J.access_log_report(spark, d).collect()
    assert len(row) == 1
    r = row[0]
    assert r.total_requests == len(ref.parsed)
    assert r.top_hosts == [h for h, _ in ref.order(ref.in_range_counts())[:10]]
    assert r.first_known_country == ref.first_known()
    assert r.top_country == ref.top_country()[0]


def test_coverage(case):
    spark, d, ref = case
    covered = sum(n for _, n in ref.kept())
    r = J.top_host_coverage(spark, d).collect()[0]
    assert (r.covered, r.total) == (covered, len(ref.parsed))
    assert r.share == pytest.approx(covered / len(ref.parsed))


def test_coverage_curve(case):
    spark, d, ref = case
    ordered = ref.order(ref.in_range_counts())
    total = sum(n for _, n in ordered)
    want, running = [], 0
    for i, (h, n) in enumerate(ordered):
        running += n
        want.append((i + 1, h, n, running, round(running / total, 9)))
    got = rows_of(J.host_coverage_curve(spark, d))
    assert sorted(got) == want
    assert want[-1][4] == 1.0


def test_daily_requests_and_top_hosts_by_day(case):
    spark, d, ref = case
    per_day = collections.defaultdict(collections.Counter)
    for v in ref.parsed.values():
        per_day[v[5].astimezone(SERVER).date()][v[0]] += 1
    got = {r.day: (r.requests, r.hosts) for r in J.daily_requests(spark, d).collect()}
    assert got == {day: (sum(c.values()), len(c)) for day, c in per_day.items()}
    got_top = sorted((r.day, r.rank, r.host, r.requests) for r in J.top_hosts_by_day(spark, d).collect())
    want_top = sorted(
        (day, i + 1, h, n) for day, c in per_day.items() for i, (h, n) in enumerate(LogModel.order(c)[:10])
    )
    assert got_top == want_top


def test_approximate_answers_within_their_bounds(case):
    spark, d, ref = case
    counts = ref.in_range_counts()
    total = sum(counts.values())
    got = {r.host: r.requests for r in J.approx_top_hosts(spark, d).collect()}
    for host, n in counts.items():
        if n >= 0.01 * total:
            assert host in got
        if n < 0.009 * total:
            assert host not in got
    for host, estimate in got.items():
        assert abs(estimate - counts[host]) <= 0.001 * total
    distinct = len({v[0] for v in ref.parsed.values()})
    assert abs(J.approx_distinct_hosts(spark, d).collect()[0].hosts - distinct) <= 0.05 * distinct


def test_dates_are_server_clock_days(case):
    spark, d, _ = case
    days = [r.day for r in J.daily_requests(spark, d).collect()]
    assert all(isinstance(day, dt.date) for day in days)


def test_status_day_counts(case):
    spark, d, ref = case
    want = collections.defaultdict(lambda: [0, 0])
    for host, time_text, request, response, size, ts in ref.parsed.values():
        klass = response[0] + "xx" if len(response) == 3 and response[0] in "2345" and response.isdigit() and response.isascii() else "other"
        key = (ts.astimezone(SERVER).date(), klass)
        want[key][0] += 1
        want[key][1] += int(size) if size.isdigit() and size.isascii() else 0
    got = {(r.day, r.status_class): [r.requests, r.bytes] for r in J.status_day_counts(spark, d).collect()}
    assert got == dict(want)


def test_counts_from_the_ingested_table_prune_partitions(spark, sf001, tmp_path):
    parsed_path, _ = J.ingest_access_log(J._lines(spark, sf001), str(tmp_path / "log"))
    table = J.read_parsed_log(spark, parsed_path, with_date=True)
    from eventlens.operators import access_log as al

    counts = al.host_counts_ingested(table, J.REPORT_START, J.REPORT_END)
    assert rows_of(counts) == rows_of(J.host_counts(spark, sf001))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(request_date" in plan and "1995-08-18" in plan and "1995-08-21" in plan


def test_top_paths_by_day(case):
    spark, d, ref = case
    not_space = "[^" + re.escape(WHITE_SPACE) + "]"
    first_two = re.compile(f"^{not_space}+ ({not_space}+)")
    per_day = collections.defaultdict(collections.Counter)
    for host, time_text, request, response, size, ts in ref.parsed.values():
        m = first_two.match(request)
        if m:
            per_day[ts.astimezone(SERVER).date()][m.group(1).split("?")[0]] += 1
    want = sorted((day, i + 1, p, n) for day, c in per_day.items() for i, (p, n) in enumerate(LogModel.order(c)[:10]))
    got = sorted((r.day, r.rank, r.path, r.requests) for r in J.top_paths_by_day(spark, d).collect())
    assert got == want


def test_page_flows_follow_every_visit(case):
    spark, d, ref = case
    lines = collections.defaultdict(list)
    for (source, number), (host, _, request, _, _, ts) in ref.parsed.items():
        lines[host].append((ts, source.encode(), number, request))
    moves, hosts = collections.Counter(), collections.defaultdict(set)
    for host, own in lines.items():
        last_ts, page = None, ""
        for ts, _, _, request in [*sorted(own), (None, None, None, "")]:
            if page and (ts is None or ts - last_ts >= dt.timedelta(minutes=30)):
                moves[page, ""] += 1
                hosts[page, ""].add(host)
                page = ""
            last_ts = ts
            path = request.split(" ")[1].split("?")[0] if " " in request else ""
            if path.translate(ASCII_LOWER).endswith(("/", ".html", ".htm")):
                moves[page, path] += 1
                hosts[page, path].add(host)
                page = path
    assert rows_of(J.page_flows(spark, d)) == sorted(((*pair, n, len(hosts[pair])) for pair, n in moves.items()), key=repr)
