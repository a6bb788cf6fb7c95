"""Plain-Python model of the access-log jobs, used only by the tests.

It reads the Parquet tables with pyarrow and works line by line, so it shares no code with the Spark
jobs: UTF-8 is decoded with ``errors='ignore'``, the line grammar is matched with Python's ``re`` and
times are parsed with ``strptime``.
"""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import os
import re

import pyarrow.parquet as pq

# Unicode White_Space characters (the class Java's \s uses with UNICODE_CHARACTER_CLASS).
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0                　"
_NS = "[^" + re.escape(WHITE_SPACE) + "]"
LINE = re.compile(rf'({_NS}+) - - \[(.*)\] "(.*)" ({_NS}+) ({_NS}+)', re.S)
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
TIME = re.compile(r"(\d{1,2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})")

START = dt.datetime.fromisoformat("1995-08-18T00:00:01-04:00")
END = dt.datetime.fromisoformat("1995-08-21T00:00:01-04:00")
SERVER = dt.timezone(dt.timedelta(hours=-4))


def parse_time(text: str):
    m = TIME.fullmatch(text)
    if not m or m.group(2).lower() not in MONTHS:
        return None
    day, mon, year, hh, mm, ss, sign, oh, om = m.groups()
    try:
        offset = dt.timedelta(hours=int(oh), minutes=int(om))
        tz = dt.timezone(offset if sign == "+" else -offset)
        return dt.datetime(int(year), MONTHS.index(mon.lower()) + 1, int(day), int(hh), int(mm), int(ss), tzinfo=tz)
    except ValueError:
        return None


class LogModel:
    def __init__(self, data_dir: str):
        rows = pq.read_table(os.path.join(data_dir, "access_lines.parquet")).to_pylist()
        self.lines: dict[tuple, str] = {}
        for r in rows:
            self.lines.setdefault((r["source_file"], r["line_no"]), r["raw"].decode("utf-8", "ignore"))
        self.parsed: dict[tuple, tuple] = {}
        self.rejects: dict[tuple, tuple] = {}
        for key, line in self.lines.items():
            m = LINE.search(line)
            if not m:
                self.rejects[key] = (line, "pattern")
                continue
            ts = parse_time(m.group(2))
            if ts is None:
                self.rejects[key] = (line, "time")
                continue
            self.parsed[key] = m.groups() + (ts,)
        self.host_ip = {r["host"]: r["ip"] for r in pq.read_table(os.path.join(data_dir, "host_ip.parquet")).to_pylist()}
        ranges = sorted((r["ip_lo"], r["ip_hi"], r["country"]) for r in pq.read_table(os.path.join(data_dir, "ip_country.parquet")).to_pylist())
        self.range_starts = [r[0] for r in ranges]
        self.ranges = ranges

    def in_range_counts(self, start=START, end=END) -> collections.Counter:
        return collections.Counter(v[0] for v in self.parsed.values() if start <= v[5] < end)

    @staticmethod
    def order(counts) -> list[tuple[str, int]]:
        return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))

    def address(self, host: str):
        parts = host.split(".")
        if len(parts) == 4 and all(re.fullmatch(r"25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]", p) for p in parts):
            return host
        return self.host_ip.get(host.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))

    def country(self, ip):
        if ip is None:
            return "XX"
        a, b, c, d = (int(x) for x in ip.split("."))
        num = (a << 24) | (b << 16) | (c << 8) | d
        i = bisect.bisect_right(self.range_starts, num) - 1
        if i >= 0 and self.ranges[i][0] <= num <= self.ranges[i][1]:
            return self.ranges[i][2]
        return "XX"

    def kept(self, budget: int = 50):
        return self.order(self.in_range_counts())[: max(budget + 1, 1)]

    def first_known(self, budget: int = 50):
        kept = self.kept(budget)
        if not kept:
            return None
        for host, _ in kept:
            c = self.country(self.address(host))
            if c != "XX":
                return c
        return "XX"

    def top_country(self, budget: int = 50):
        sums = collections.Counter()
        for host, n in self.kept(budget):
            sums[self.country(self.address(host))] += n
        if not sums:
            return None
        if len(sums) > 1:
            sums.pop("XX", None)
        return sorted(sums.items(), key=lambda kv: (-kv[1], kv[0]))[0]
