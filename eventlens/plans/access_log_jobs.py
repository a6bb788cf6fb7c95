"""Access-log jobs: ingest, rejects, request counts, busiest hosts, countries and coverage.

The report range is 1995-08-18 00:00:01 to 1995-08-21 00:00:01 on the server clock (-04:00), start
included; the geolocation budget of 50 keeps the busiest 51 hosts (the budget counts the hosts after
the first).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators import access_log as al
from eventlens.operators import geo
from eventlens.operators.ranking import by_count_then_key, cumulative_rank, top_k, top_k_per_group
from eventlens.operators.sketches import approx_distinct, heavy_hitters
from eventlens.session import run_folder, use_utc
from eventlens.sources.schemas import ACCESS_LOG, LOG_REJECTS
from eventlens.sources.sinks import write_partitioned
from eventlens.sources.tables import read_log_lines, read_table, spread

REPORT_START = "1995-08-18T00:00:01-04:00"
REPORT_END = "1995-08-21T00:00:01-04:00"
GEO_BUDGET = 50
TOP_K = 10


def host_order():
    """Busiest first, then host text ascending by code point."""
    return by_count_then_key("requests", "host")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, data_dir, "access_lines"))


def _lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "host_ip"), read_table(spark, data_dir, "ip_country")


def budget_hosts(counts: DataFrame, budget: int | None = GEO_BUDGET) -> DataFrame:
    """The busiest ``max(budget + 1, 1)`` hosts with ``rank`` (all hosts when fewer, or without a budget)."""
    if budget is None:
        return cumulative_rank(counts, host_order(), "requests").select(*counts.columns, F.col("rank").cast("int").alias("rank"))
    return top_k(counts, host_order(), max(budget + 1, 1))


def collapse_rows(*parts: DataFrame) -> DataFrame:
    """Merge one-row results that have disjoint columns into a single row (no cross join).

    The parts are stacked with ``unionByName`` (missing columns NULL) and folded with
    ``first(ignorenulls)``, one aggregate over a handful of rows.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    names = list(dict.fromkeys(n for p in parts for n in p.columns))
    return stacked.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])


# ---------------------------------------------------------------- ingest and rejects

def ingest_access_log(access_lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Parse the raw log once and write the parsed table and the quarantine in one pass.

    One scan and one write. Copies are removed by a ``distinct`` on the narrow parsed rows, then a
    ``rebalance`` on the partition columns lets adaptive execution cut the output into evenly sized
    tasks per date (splitting a busy date, merging quiet ones), so the date-partitioned table gets a
    few well-sized files per date instead of one small file per task and date. Output lands in
    ``<out>/outcome=parsed`` (partitioned by ``request_date``, the server-clock day) and
    ``<out>/outcome=rejected``. Returns the two folder paths.
    """
    parsed = al.parse_access_log(access_lines)
    ok = F.col("reason").isNull()
    rows = al.one_per_line(
        parsed.select(
            "source_file", "line_no",
            F.when(~ok, F.col("line")).alias("line"),
            "reason", "host", "time_text", "ts", "request", "response", "bytes",
        ),
        access_lines,
    ).select(
        "*",
        F.when(ok, F.lit("parsed")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(ok, al.server_day(F.col("ts"))).alias("request_date"),
    )
    balanced = rows.hint("rebalance", "outcome", "request_date")
    write_partitioned(balanced, out_dir, ["outcome", "request_date"], mode="errorifexists")
    return os.path.join(out_dir, "outcome=parsed"), os.path.join(out_dir, "outcome=rejected")


def read_parsed_log(spark: SparkSession, path: str, with_date: bool = False) -> DataFrame:
    """The parsed table written by :func:`ingest_access_log`; ``with_date`` keeps the ``request_date``
    partition column so later filters prune partitions."""
    schema = T.StructType(list(ACCESS_LOG.fields) + [T.StructField("request_date", T.DateType())])
    table = spark.read.schema(schema).parquet(path)
    return table if with_date else table.select(*al.PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines written by :func:`ingest_access_log`."""
    schema = T.StructType(list(LOG_REJECTS.fields) + [T.StructField("request_date", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*LOG_REJECTS.fieldNames())


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request table, written partitioned by request date and read back; rejects quarantined."""
    parsed_path, _ = ingest_access_log(_lines(spark, data_dir), run_folder(spark, "access_log_ingest"))
    return read_parsed_log(spark, parsed_path)


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, with reason 'pattern' or 'time'."""
    return al.rejected_lines(_lines(spark, data_dir))


def log_repair_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line decoded with invalid UTF-8 bytes dropped."""
    lines = _lines(spark, data_dir)
    return al.one_per_line(al.decode_lines(lines), lines)


# ---------------------------------------------------------------- counts and rankings

def request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total parsed requests over the whole log."""
    return al.request_count(_lines(spark, data_dir))


def host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per exact host text in the report range."""
    return al.host_counts(_lines(spark, data_dir), REPORT_START, REPORT_END)


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest hosts of the report range."""
    counts = al.host_counts(_lines(spark, data_dir), REPORT_START, REPORT_END)
    return top_k(counts, host_order(), TOP_K).select("rank", "host", "requests").orderBy("rank")


def host_coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests covered by the k busiest hosts of the range, for every k."""
    counts = al.host_counts(_lines(spark, data_dir), REPORT_START, REPORT_END)
    ranked = cumulative_rank(
        counts, host_order(), "requests", cumulative_col="cumulative_requests", total_col="_total"
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "host",
        "requests",
        "cumulative_requests",
        (F.col("cumulative_requests") / F.col("_total")).alias("cumulative_share"),
    )


def daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct hosts per server-clock day."""
    return al.daily_requests(_lines(spark, data_dir))


def top_hosts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest hosts of every server-clock day."""
    counts = al.daily_host_counts(_lines(spark, data_dir))
    ranked = top_k_per_group(counts, ["day"], host_order(), TOP_K)
    return ranked.select("day", "rank", "host", "requests").orderBy("day", "rank")


def approx_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts with at least 1% of the range's requests, counted with a frequent-items sketch."""
    lines = al.parsed_requests(_lines(spark, data_dir), ["host", "ts"])
    in_range = lines.where(al.in_range(F.col("ts"), REPORT_START, REPORT_END))
    return heavy_hitters(in_range, "host", "requests")


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct host texts over the whole log."""
    parsed = al.parse_access_log(_lines(spark, data_dir)).where(F.col("reason").isNull())
    return approx_distinct(parsed, "host", "hosts")


# ---------------------------------------------------------------- resolution and geography

def host_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct host of the parsed log with its IPv4 address (NULL when unresolvable)."""
    host_ip, _ = _lookups(spark, data_dir)
    parsed = al.parse_access_log(_lines(spark, data_dir)).where(F.col("reason").isNull())
    hosts = parsed.select("host").distinct()
    return geo.resolve_hosts(hosts, host_ip).select("host", "ip")


def ip_geolocate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country of every resolved host name."""
    use_utc(spark)
    host_ip, ip_country = _lookups(spark, data_dir)
    return geo.geolocate(host_ip, ip_country).select("host", "ip", "country")


def _host_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    host_ip, ip_country = _lookups(spark, data_dir)
    counts = al.host_counts(_lines(spark, data_dir), REPORT_START, REPORT_END)
    return geo.host_countries(counts, host_ip, ip_country)


def host_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host of the range with its requests, address and country (no budget)."""
    return _host_countries(spark, data_dir)


def country_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and hosts per country over every host of the range, 'XX' included."""
    return geo.country_requests(_host_countries(spark, data_dir))


def _kept_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    host_ip, ip_country = _lookups(spark, data_dir)
    counts = al.host_counts(_lines(spark, data_dir), REPORT_START, REPORT_END)
    kept = budget_hosts(counts)
    return geo.geolocate(geo.resolve_hosts(kept, host_ip), ip_country)


def host_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest 51 hosts of the range with their countries."""
    return _kept_hosts(spark, data_dir).select("rank", "host", "requests", "country").orderBy("rank")


def first_known_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country of the busiest kept host whose country is known."""
    return geo.first_known_country(_kept_hosts(spark, data_dir))


def top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country with the most requests among the kept hosts, 'XX' only when alone."""
    return geo.top_country(_kept_hosts(spark, data_dir))


def top_host_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all parsed requests made by the busiest 51 hosts of the range."""
    hosts = al.host_totals(_lines(spark, data_dir), REPORT_START, REPORT_END)
    total = hosts.agg(F.coalesce(F.sum("all_requests"), F.lit(0)).alias("total"))
    counts = hosts.where("requests > 0").select("host", "requests")
    covered = budget_hosts(counts).agg(F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("covered"))
    row = collapse_rows(covered, total)
    return row.select(
        "covered",
        "total",
        F.when(F.col("total") > 0, F.col("covered") / F.col("total")).alias("share"),
    )


def log_report(
    access_lines: DataFrame, host_ip: DataFrame, ip_country: DataFrame, start, end,
    budget: int | None = GEO_BUDGET, k: int = TOP_K,
) -> DataFrame:
    """One row: total parsed requests of the whole log, the ``k`` busiest hosts of ``[start, end)``,
    and the first-known and top countries over the busiest ``budget + 1`` hosts.

    With no request in range, ``top_hosts`` is empty and both countries are NULL.
    """
    return report_of_hosts(al.host_totals(access_lines, start, end), host_ip, ip_country, budget, k)


def report_of_hosts(hosts: DataFrame, host_ip: DataFrame, ip_country: DataFrame, budget: int | None, k: int) -> DataFrame:
    """:func:`log_report` from the requests per host."""
    total = hosts.agg(F.coalesce(F.sum("all_requests"), F.lit(0)).alias("total_requests"))
    counts = hosts.where("requests > 0").select("host", "requests")
    kept = geo.geolocate(geo.resolve_hosts(budget_hosts(counts, budget), host_ip), ip_country)
    listed = F.when(F.col("rank") <= k, F.struct("rank", "host"))
    hosts_part = kept.agg(
        F.transform(F.sort_array(F.collect_list(listed)), lambda s: s["host"]).alias("top_hosts")
    )
    first = geo.first_known_country(kept).select(F.col("country").alias("first_known_country"))
    best = geo.top_country(kept).select(F.col("country").alias("top_country"))
    row = collapse_rows(total, hosts_part, first, best)
    return row.select(
        F.col("total_requests").cast("bigint").alias("total_requests"),
        F.coalesce(F.col("top_hosts"), F.array().cast("array<string>")).alias("top_hosts"),
        F.col("first_known_country").cast("string").alias("first_known_country"),
        F.col("top_country").cast("string").alias("top_country"),
    )


def access_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: total requests, ten busiest hosts of the range, and the two country answers."""
    host_ip, ip_country = _lookups(spark, data_dir)
    return log_report(_lines(spark, data_dir), host_ip, ip_country, REPORT_START, REPORT_END)


def log_file_report(log_files: str, host_ip: DataFrame, ip_country: DataFrame, strict: bool = False) -> DataFrame:
    """The log report straight from raw log files, with the lines that do not parse counted, and countries over every host of the range.

    ``strict`` fails at a line that does not parse instead.
    """
    use_utc(host_ip.sparkSession)
    hosts = al.host_totals_of_files(read_log_lines(host_ip.sparkSession, log_files), REPORT_START, REPORT_END, strict)
    report = report_of_hosts(hosts.where("host is not null"), host_ip, ip_country, None, TOP_K)
    rejected = hosts.where("host is null").agg(F.coalesce(F.sum("all_requests"), F.lit(0)).alias("rejected_lines"))
    return collapse_rows(report, rejected).select("total_requests", "rejected_lines", "top_hosts", "first_known_country", "top_country")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Geolocation of the name table, computed with a plain range condition; tests compare it with the
# bucketed range join above.

IP_GEOLOCATE_SQL = r"""
WITH h AS (
  SELECT host, ip,
    CASE WHEN regexp_full_match(ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
         THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
              + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS num
  FROM host_ip)
SELECT h.host, h.ip, coalesce(c.country, 'XX') AS country
FROM h LEFT JOIN ip_country c ON h.num BETWEEN c.ip_lo AND c.ip_hi
"""


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host's visits, split at 30 minutes of inactivity, with requests and duration."""
    return al.host_sessions(_lines(spark, data_dir))


def page_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which page visitors move to which next one, where visits begin and where they end."""
    return al.page_flows(_lines(spark, data_dir))


def status_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes served per server-clock day and status class (2xx..5xx, other)."""
    return al.daily_status_counts(_lines(spark, data_dir))


def top_paths_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most requested paths (query strings stripped) of every server-clock day."""
    counts = al.daily_path_counts(_lines(spark, data_dir))
    ranked = top_k_per_group(counts, ["day"], by_count_then_key("requests", "path"), TOP_K)
    return ranked.select("day", "rank", "path", "requests").orderBy("day", "rank")
