"""Access-log parsing and request counting.

A log line is identified by ``(source_file, line_no)``; a file shipped twice yields copies that are
equal in every column, so copies count once. Because copies are identical, filters and projections
may run before the de-duplication, which then shuffles only the narrow columns a job needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.logline import FIELDS, capture, line_captures, log_time
from eventlens.functions.text import repair_utf8
from eventlens.functions.timecols import bucket_start, day_at_offset, instant, ts_literal
from eventlens.operators.common import evaluate_once
from eventlens.session import shared_root

LINE_KEY = ["source_file", "line_no"]
#: About as many lines are held by a task that looks for copies.
LINES_PER_TASK = 250_000
PARSED_COLUMNS = ["source_file", "line_no", "host", "time_text", "ts", "request", "response", "bytes"]

# The server's clock runs at -04:00; days of the log are calendar dates at that offset.
SERVER_OFFSET_MINUTES = -240


def decode_lines(access_lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, line)``: raw bytes decoded as UTF-8, invalid bytes dropped, every row kept."""
    return access_lines.select("source_file", "line_no", repair_utf8(F.col("raw")).alias("line"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the five log fields, ``ts`` and ``reason`` (NULL when the line parses, else 'pattern'/'time').

    The regex runs once per line; fields a job does not use are pruned by the optimizer.
    """
    captured = evaluate_once(lines, line_captures(F.col("line")), "_captures")
    fields = captured.select(
        *lines.columns,
        *[capture(F.col("_captures"), name).alias(name) for name in FIELDS],
    )
    timed = evaluate_once(fields, log_time(F.col("time_text")), "ts")
    return timed.withColumn(
        "reason",
        F.when(F.col("host").isNull(), F.lit("pattern")).when(F.col("ts").isNull(), F.lit("time")),
    )


def parse_access_log(access_lines: DataFrame) -> DataFrame:
    """Decoded and parsed lines (copies not yet removed), with ``line`` and ``reason`` columns."""
    return parse_lines(decode_lines(access_lines))


def one_per_line(df: DataFrame, access_lines: DataFrame) -> DataFrame:
    """Keep one row per ``(source_file, line_no)`` of ``df``, which was made from ``access_lines``.

    Copies of a line are equal in every column, so distinct rows are distinct lines. Copies are few, so
    lines are first brought together by their key: a task that looks for copies while it reads would
    gain nothing and hold all lines of its part of the file. A task holds the lines dealt to it, so their
    partitions grow in number with the log, not in size. For that the raw lines are counted, without reading their text.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(least, -(-access_lines.count() // LINES_PER_TASK))
    return df.repartition(partitions, *LINE_KEY).distinct()


def parsed_requests(access_lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct parsed line, restricted to ``columns`` before de-duplicating."""
    cols = columns or PARSED_COLUMNS
    keep = list(dict.fromkeys(LINE_KEY + cols))
    parsed = parse_access_log(access_lines).where(F.col("reason").isNull()).select(*keep)
    return one_per_line(parsed, access_lines).select(*cols)


def rejected_lines(access_lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, line, reason)`` for every distinct line that does not parse."""
    rejected = parse_access_log(access_lines).where(F.col("reason").isNotNull())
    return one_per_line(rejected.select("source_file", "line_no", "line", "reason"), access_lines)


def in_range(ts: Column, start: dt.datetime | str, end: dt.datetime | str) -> Column:
    """``start <= ts < end`` with offset-aware bounds."""
    return (ts >= ts_literal(start)) & (ts < ts_literal(end))


def request_count(access_lines: DataFrame) -> DataFrame:
    """``total_requests``: number of distinct parsed lines over the whole log."""
    return parsed_requests(access_lines, LINE_KEY).agg(F.count(F.lit(1)).alias("total_requests"))


def host_counts(access_lines: DataFrame, start, end) -> DataFrame:
    """``(host, requests)`` over distinct parsed lines with ``start <= ts < end``; host text exact.

    Plan: range filter on the parsed time, de-duplicate on the line key (narrow shuffle, evenly spread
    because the key is per line), then a partial-and-final count by host, which absorbs hot hosts.
    """
    parsed = parse_access_log(access_lines).where(F.col("reason").isNull())
    lines = one_per_line(parsed.where(in_range(F.col("ts"), start, end)).select("source_file", "line_no", "host"), access_lines)
    return lines.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))


def host_totals(access_lines: DataFrame, start, end) -> DataFrame:
    """``(host, all_requests, requests)``: per host, distinct parsed lines of the whole log and of ``start <= ts < end``.

    The log is parsed once, here: the counts (a row per host) are checkpointed, so several results can be drawn from them.
    """
    shared_root(access_lines.sparkSession)
    lines = parsed_requests(access_lines, ["host", "ts"])
    counts = lines.groupBy("host").agg(F.count(F.lit(1)).alias("all_requests"), F.count_if(in_range(F.col("ts"), start, end)).alias("requests"))
    return counts.checkpoint()


def host_totals_of_files(lines: DataFrame, start, end, strict: bool = False) -> DataFrame:
    """:func:`host_totals` over raw log files (``source_file``, ``raw``), where equal lines are separate requests.

    The row with a null host counts the lines that do not parse. With ``strict`` the first such line that a task meets fails the job.
    """
    shared_root(lines.sparkSession)
    parsed = parse_lines(lines.select("source_file", repair_utf8(F.col("raw")).alias("line")))
    host = F.when(F.col("reason").isNull(), F.col("host"))
    if strict:
        host = host.otherwise(F.raise_error(F.concat(F.lit("line does not parse in "), F.col("source_file"), F.lit(": "), F.col("line"))))
    counts = parsed.select(host.alias("host"), "ts").groupBy("host")
    return counts.agg(F.count(F.lit(1)).alias("all_requests"), F.count_if(in_range(F.col("ts"), start, end)).alias("requests")).checkpoint()


def number_visits(spans: DataFrame, idle_minutes: int) -> DataFrame:
    """Add ``_visit``, counted per host, to spans of lines (``host``, ``_interval``, ``_first``, ``_last``) that each lie within one visit."""
    in_order = Window.partitionBy("host").orderBy("_interval")
    idle = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    starts = spans.withColumn("_starts", F.coalesce(idle >= idle_minutes * 60_000_000, F.lit(True)).cast("long"))
    return starts.withColumn("_visit", F.sum("_starts").over(in_order))


def host_sessions(access_lines: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Visits per host: a line ``idle_minutes`` or more after the host's previous one starts a new visit.

    Two lines of a host in the same ``idle_minutes`` of the clock belong to one visit, so lines are first
    reduced to one row per host and such interval. A busy host then has a few thousand rows to put in order, not all its lines.
    """
    interval = bucket_start(F.col("ts"), idle_minutes).alias("_interval")
    spans = parsed_requests(access_lines, ["host", "ts"]).groupBy("host", interval).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_lines")
    )
    visits = number_visits(spans, idle_minutes).groupBy("host", "_visit").agg(
        F.min("_first").alias("started_at"), F.max("_last").alias("ended_at"), F.sum("_lines").alias("requests")
    )
    duration = F.unix_seconds("ended_at") - F.unix_seconds("started_at")
    return visits.select("host", "started_at", "ended_at", "requests", duration.alias("duration_seconds"))


def page_view(request: Column) -> Column:
    """The path of a request for a page, without its query string; NULL for images, other files and requests without a path."""
    path = F.substring_index(F.get(F.split(request, " ", 3), F.lit(1)), "?", 1)
    return F.when(path.rlike(r"(?i)(/|\.html?)\z"), path)


def page_flows(access_lines: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """``(from_path, to_path, moves, hosts)``: how often a visit's page view is followed by which one; '' stands before the first and after the last.

    Views are put in order within each minute of a host. A minute then counts as one row with its first and last view, and those rows
    are put in order per host, so a busy host's lines are spread over as many groups as it has busy minutes.
    """
    parsed = parse_access_log(access_lines).where(F.col("reason").isNull())
    lines = one_per_line(parsed.select(*LINE_KEY, "host", "ts", page_view(F.col("request")).alias("_page")), access_lines)
    views_first = Window.partitionBy("host", "_interval").orderBy(F.col("_page").isNull(), "ts", *LINE_KEY)
    ordered = lines.withColumn("_interval", bucket_start(F.col("ts"), 1)).select(
        "host", "_interval", "ts", "_page", F.lead("_page").over(views_first).alias("_next"), F.row_number().over(views_first).alias("_place")
    )
    within = ordered.where(F.col("_next").isNotNull()).select("host", F.col("_page").alias("from_path"), F.col("_next").alias("to_path"))

    minutes = ordered.groupBy("host", "_interval").agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.max(F.when(F.col("_place") == 1, F.col("_page"))).alias("_enters"),
        F.max(F.when(F.col("_next").isNull(), F.col("_page"))).alias("_leaves"),
    )
    in_visit = Window.partitionBy("host", "_visit").orderBy("_interval")
    came_from = F.coalesce(F.lag("_leaves").over(in_visit), F.lit(""))
    ends = F.lead("_enters").over(in_visit).isNull()
    viewed = number_visits(minutes, idle_minutes).where(F.col("_enters").isNotNull())
    joints = viewed.select("host", "_enters", "_leaves", came_from.alias("_from"), ends.alias("_ends"))
    move = [F.struct(F.col(a).alias("from_path"), b.alias("to_path")) for a, b in (("_from", F.col("_enters")), ("_leaves", F.lit("")))]
    between = joints.select("host", F.inline(F.when(F.col("_ends"), F.array(*move)).otherwise(F.array(move[0]))))

    per_host = within.unionByName(between).groupBy("from_path", "to_path", "host").agg(F.count(F.lit(1)).alias("n"))
    return per_host.groupBy("from_path", "to_path").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("hosts"))


def server_day(ts: Column) -> Column:
    """Calendar date of an instant on the server's clock (-04:00)."""
    return day_at_offset(ts, SERVER_OFFSET_MINUTES)


def daily_requests(access_lines: DataFrame) -> DataFrame:
    """``(day, requests, hosts)`` per server-clock day over distinct parsed lines."""
    lines = parsed_requests(access_lines, ["host", "ts"]).withColumn("day", server_day(F.col("ts")))
    per_host = lines.groupBy("day", "host").agg(F.count(F.lit(1)).alias("n"))
    return per_host.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("hosts")
    )


def daily_host_counts(access_lines: DataFrame) -> DataFrame:
    """``(day, host, requests)`` per server-clock day."""
    lines = parsed_requests(access_lines, ["host", "ts"]).withColumn("day", server_day(F.col("ts")))
    return lines.groupBy("day", "host").agg(F.count(F.lit(1)).alias("requests"))


def status_class(response: Column) -> Column:
    """'2xx'..'5xx' for three-digit statuses 200-599, else 'other'."""
    return F.when(response.rlike("^[2-5][0-9][0-9]$"), F.concat(F.substring(response, 1, 1), F.lit("xx"))).otherwise(
        F.lit("other")
    )


def daily_status_counts(access_lines: DataFrame) -> DataFrame:
    """``(day, status_class, requests, bytes)`` per server-clock day over distinct parsed lines.

    ``bytes`` sums the numeric sizes; '-' (no body) adds nothing.
    """
    lines = parsed_requests(access_lines, ["ts", "response", "bytes"])
    return lines.groupBy(server_day(F.col("ts")).alias("day"), status_class(F.col("response")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.col("bytes").try_cast("bigint")), F.lit(0)).cast("bigint").alias("bytes"),
    )


# ---------------------------------------------------------------- analytics over the ingested table

def server_days_covering(start, end) -> tuple:
    """First and last server-clock day that ``[start, end)`` touches (for partition pruning)."""
    offset = dt.timezone(dt.timedelta(minutes=SERVER_OFFSET_MINUTES))
    first = (instant(start) if isinstance(start, str) else start).astimezone(offset).date()
    last = ((instant(end) if isinstance(end, str) else end) - dt.timedelta(microseconds=1)).astimezone(offset).date()
    return first, last


def ingested_in_range(parsed: DataFrame, start, end) -> DataFrame:
    """Rows of an ingested request table (one row per line) with ``start <= ts < end``.

    When the table carries its ``request_date`` partition column, the matching days are selected
    first, so only the partitions of the range are read.
    """
    rows = parsed
    if "request_date" in parsed.columns:
        first, last = server_days_covering(start, end)
        rows = rows.where(F.col("request_date").between(F.lit(first), F.lit(last)))
    return rows.where(in_range(F.col("ts"), start, end))


def host_counts_ingested(parsed: DataFrame, start, end) -> DataFrame:
    """``host_counts`` over an ingested table: no parsing, no de-duplication, pruned partitions."""
    return ingested_in_range(parsed, start, end).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))


def request_path(request: Column) -> Column:
    """The path of a request line ``METHOD PATH [PROTOCOL]`` without its query string; NULL when the
    request has no path."""
    target = F.regexp_extract(request, r"(?U)^\S+ (\S+)", 1)
    return F.when(target != "", F.split(target, r"\?").getItem(0))


def daily_path_counts(access_lines: DataFrame) -> DataFrame:
    """``(day, path, requests)`` per server-clock day over distinct parsed lines with a path."""
    lines = parsed_requests(access_lines, ["ts", "request"])
    with_path = lines.select(server_day(F.col("ts")).alias("day"), request_path(F.col("request")).alias("path"))
    return with_path.where(F.col("path").isNotNull()).groupBy("day", "path").agg(F.count(F.lit(1)).alias("requests"))
