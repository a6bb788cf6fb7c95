"""Randomised properties: UTF-8 repair, the one-pass line captures, and the vote JSON round trip."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventlens.functions.logline import FIELDS, capture, line_captures
from eventlens.functions.text import repair_utf8
from eventlens.functions.vote_json import decode_vote, encode_vote
from tests.log_model import LINE

UTC = dt.timezone.utc
# Byte pieces made up for the test: ASCII, separators, valid and invalid UTF-8 sequences.
PIECES = [b"a", b"Z", b"0", b" ", b"\r", b"\t", b"-", b"[", b"]", b'"', b"\x01", b"\x02", b"\x03", b"\x04",
          b"\xe9", b"\xc3\xa9", b"\xef\xbf\xbd", b"\xe2\x82\xac", b"\xf0\x9f\x98\x80", b"\xed\xa0\x80",
          b"\xc0\x80", b"\xf4\x90\x80\x80", b"\xe2\x82", b"\x80", b"\xff", b"\xc2\xa0", b"\xe3\x80\x80"]


def random_bytes(rnd: random.Random) -> bytes:
    return b"".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 30)))


def test_repair_matches_python_ignore(spark):
    rnd = random.Random(11)
    samples = [random_bytes(rnd) for _ in range(4000)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, raw binary")
    got = dict(df.select("i", repair_utf8(F.col("raw")).alias("t")).collect())
    assert all(got[i] == s.decode("utf-8", "ignore") for i, s in enumerate(samples))


def mutated_line(rnd: random.Random) -> str:
    host = rnd.choice(["a.example.com", "b\x01c", "10.0.0.1", "x\x01\x03y", "h\xa0h"])
    parts = [host, " - - [", rnd.choice(["18/Aug/1995:00:00:01 -0400", "x] \"y", "1\x01\x02"]), '] "',
             rnd.choice(["GET / HTTP/1.0", 'GET /"q" H', "a\x01\x04b", "\r"]), '" ',
             rnd.choice(["200", "4\x010", ""]), " ", rnd.choice(["-", "12", "1\x03"]),
             rnd.choice(["", " tail", '" 1 2', "\x01"])]
    text = "".join(parts)
    for _ in range(rnd.randint(0, 3)):
        pos = rnd.randint(0, len(text))
        text = text[:pos] + rnd.choice([" ", "]", '"', "\x01", "\x01\x02", "\x01\x03", "-", "　"]) + text[pos:]
    return text


def test_one_pass_captures_match_a_regex_search(spark):
    rnd = random.Random(5)
    lines = [mutated_line(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    caps = df.select("i", line_captures(F.col("line")).alias("c"))
    got = {r["i"]: tuple(r[n] for n in FIELDS) for r in caps.select("i", *[capture(F.col("c"), n).alias(n) for n in FIELDS]).collect()}
    for i, line in enumerate(lines):
        m = LINE.search(line)
        assert got[i] == (m.groups() if m else (None,) * 5), line


def test_encode_then_decode_is_identity(spark):
    rnd = random.Random(3)
    base = dt.datetime(2020, 2, 1, tzinfo=UTC)
    code_points = [c for c in range(0x21, 0x3000) if not 0xD800 <= c <= 0xDFFF and chr(c) not in '"\\']
    rows = [(chr(rnd.choice(code_points)), base + dt.timedelta(microseconds=rnd.randint(0, 86_400_000_000)),
             rnd.randint(-2**31, 2**31 - 1)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "candidate string, vote_time timestamp, kiosk_id int")
    back = df.select(decode_vote(encode_vote(F.col("candidate"), F.col("vote_time"), F.col("kiosk_id"))).alias("v")).select("v.*")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
