"""Reading raw gzip log files into the line table and parsing them."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from eventlens.operators import access_log as al
from eventlens.plans import access_log_jobs
from eventlens.sources.tables import read_log_files


def test_gzip_logs_keep_bytes_order_and_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    # Lines made up for the test: an invalid byte, a lone CR inside a request, a blank line.
    first = [
        b'a.example.com - - [18/Aug/1995:09:30:00 -0400] "GET /a\xe9b HTTP/1.0" 200 12',
        b'b.example.com - - [18/Aug/1995:09:31:00 -0400] "GET /x\ry HTTP/1.0" 404 -',
        b"",
        b'c.example.com - - [18/Aug/1995:09:32:00 -0400] "GET / HTTP/1.0" 200 5',
    ]
    second = [f'h{i}.example.org - - [19/Aug/1995:10:00:{i:02d} -0400] "GET /{i} HTTP/1.0" 200 {i}'.encode() for i in range(50)]
    for name, lines in [("access_0818.log.gz", first), ("access_0819.log.gz", second)]:
        with gzip.open(os.path.join(folder, name), "wb") as f:
            f.write(b"\n".join(lines) + b"\n")
    df = read_log_files(spark, folder)
    got = {(os.path.basename(r.source_file), r.line_no): bytes(r.raw) for r in df.collect()}
    want = {("access_0818.log.gz", i + 1): line for i, line in enumerate(first)}
    want.update({("access_0819.log.gz", i + 1): line for i, line in enumerate(second)})
    assert got == want
    parsed = {r.line_no: r.request for r in al.parse_access_log(df).where("reason is null and source_file like '%0818%'").collect()}
    assert parsed == {1: "GET /ab HTTP/1.0", 2: "GET /x\ry HTTP/1.0", 4: "GET / HTTP/1.0"}


def test_report_from_raw_files(spark):
    """Lines made up for the test: equal ones are separate requests; a blank one and one without a date do not parse."""
    line = b'{} - - [18/Aug/1995:09:30:00 -0400] "GET / HTTP/1.0" 200 12'
    good = [line.replace(b"{}", host) for host in (b"a.example", b"b.example", b"b.example", b"10.0.0.1")]
    late = line.replace(b"{}", b"c.example").replace(b"18/Aug", b"28/Aug")
    names = spark.createDataFrame([("b.example", "10.0.0.9")], "host string, ip string")
    ranges = spark.createDataFrame([(167772160, 167772170, "SE")], "ip_lo long, ip_hi long, country string")

    def report(lines, strict=False):
        folder = tempfile.mkdtemp(prefix="raw-logs-")
        with gzip.open(os.path.join(folder, "access.log.gz"), "wb") as file:
            file.write(b"".join(text + b"\n" for text in lines))
        return tuple(access_log_jobs.log_file_report(folder, names, ranges, strict).first())

    hosts = ["b.example", "10.0.0.1", "a.example"]
    assert report([*good, late, b"", b"junk"]) == (5, 2, hosts, "SE", "SE")
    assert report([*good, late], strict=True) == (5, 0, hosts, "SE", "SE")
    assert report([b""]) == (0, 1, [], None, None)
    with pytest.raises(Exception, match="does not parse"):
        report([*good, b"junk"], strict=True)


def test_lines_of_plain_files_are_not_numbered(spark):
    folder = tempfile.mkdtemp(prefix="plain-logs-")
    with open(os.path.join(folder, "access.log"), "wb") as file:
        file.write(b"a\nb\n")
    with pytest.raises(Exception, match="not a gzip file"):
        read_log_files(spark, folder).collect()
