"""Host resolution and IP geolocation as joins.

Name resolution is a left equi-join against ``host_ip`` on the ASCII-lower-cased host; IPv4
literals are their own address. Geolocation is a left range join against ``ip_country``: both sides
carry the /16 block of the address (each range is exploded over the blocks it touches) so the join is
an equi-join on the block plus ``ip_lo <= ip <= ip_hi``, never a nested loop. Ranges do not overlap,
so the exploded table holds at most 65,536 + (number of ranges) rows whatever the data size, and at
most one range matches an address. Hosts are aggregated before any lookup, so each host is looked up
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.net import ascii_lower, ipv4_number, is_ipv4

UNKNOWN_COUNTRY = "XX"


def resolve_hosts(hosts: DataFrame, host_ip: DataFrame, host_col: str = "host") -> DataFrame:
    """Add ``ip``: the host itself when it is an IPv4 literal, else its ``host_ip`` address, else NULL."""
    names = host_ip.select(F.col("host").alias("_name"), F.col("ip").alias("_resolved"))
    host = F.col(host_col)
    # IPv4 literals need no lookup. They get a key that cannot match any name (a leading U+0000),
    # spread by host, instead of NULL: in a sort-merge join all NULL keys would meet in one task.
    keyed = hosts.withColumn(
        "_name", F.when(is_ipv4(host), F.concat(F.lit("\u0000"), host)).otherwise(ascii_lower(host))
    )
    joined = keyed.join(names, "_name", "left")
    return joined.withColumn("ip", F.when(is_ipv4(host), host).otherwise(F.col("_resolved"))).drop(
        "_name", "_resolved"
    )


def address_blocks(ip_country: DataFrame) -> DataFrame:
    """``(_block, _lo, _hi, _country)``: each range repeated over the /16 blocks it touches."""
    valid = ip_country.where(F.col("ip_lo") <= F.col("ip_hi"))
    return valid.select(
        F.explode(F.sequence(F.shiftright("ip_lo", 16), F.shiftright("ip_hi", 16))).alias("_block"),
        F.col("ip_lo").alias("_lo"),
        F.col("ip_hi").alias("_hi"),
        F.col("country").alias("_country"),
    )


def geolocate(df: DataFrame, ip_country: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``country``: the range holding the address (inclusive ends), 'XX' when none or no address."""
    blocks = address_blocks(ip_country)
    # Rows without an address get a negative block (blocks are never negative), spread by a hash of
    # the row, instead of NULL: in a sort-merge join all NULL keys would meet in one task.
    spread_key = F.lit(-1) - F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(1024))
    with_num = df.withColumn("_num", ipv4_number(F.col(ip_col))).withColumn(
        "_nblock", F.coalesce(F.shiftright("_num", 16), spread_key)
    )
    cond = (
        (with_num["_nblock"] == blocks["_block"])
        & (with_num["_num"] >= blocks["_lo"])
        & (with_num["_num"] <= blocks["_hi"])
    )
    joined = with_num.join(blocks, cond, "left")
    return joined.withColumn("country", F.coalesce(F.col("_country"), F.lit(UNKNOWN_COUNTRY))).drop(
        "_num", "_nblock", "_block", "_lo", "_hi", "_country"
    )


def host_countries(counts: DataFrame, host_ip: DataFrame, ip_country: DataFrame) -> DataFrame:
    """``(host, requests, ip, country)`` for per-host counts."""
    return geolocate(resolve_hosts(counts, host_ip), ip_country).select("host", "requests", "ip", "country")


def country_requests(located: DataFrame) -> DataFrame:
    """``(country, requests, hosts)`` summed over geolocated hosts, 'XX' included."""
    return located.groupBy("country").agg(
        F.sum("requests").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("hosts")
    )


def first_known_country(kept: DataFrame) -> DataFrame:
    """``(country)``: country of the first kept host (by ``rank``) that is not 'XX', else 'XX'.

    No row when ``kept`` is empty. ``kept`` is bounded by the geolocation budget.
    """
    known = F.when(F.col("country") != UNKNOWN_COUNTRY, F.struct("rank", "country"))
    return (
        kept.agg(F.min(known).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 0)
        .select(F.coalesce(F.col("_first.country"), F.lit(UNKNOWN_COUNTRY)).alias("country"))
    )


def top_country(kept: DataFrame) -> DataFrame:
    """``(country, requests)``: largest request sum among kept hosts; 'XX' only when it is alone.

    Ties go to the smaller country code. No row when ``kept`` is empty.
    """
    per_country = kept.groupBy("country").agg(F.sum("requests").cast("bigint").alias("requests"))
    flagged = per_country.withColumn("_unknown", F.col("country") == UNKNOWN_COUNTRY)
    best = flagged.agg(
        F.min(F.struct("_unknown", (-F.col("requests")).alias("_neg"), "country", "requests")).alias("_b")
    )
    return best.where(F.col("_b").isNotNull()).select("_b.country", "_b.requests")
