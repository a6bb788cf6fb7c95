"""Approximate aggregates with bounded memory: heavy hitters and distinct counts.

All sketches are Spark built-ins and mergeable, so they run as partial aggregates on every
partition and merge in the final aggregate; no task holds more than a sketch per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent-items sketch size: its estimates are within about 3.5 / 10,000 of the total.
ITEMS_TRACKED = 10_000


def heavy_hitters(
    df: DataFrame, item_col: str, count_col: str, support: float = 0.01, floor: float = 0.009
) -> DataFrame:
    """Items whose share of rows is at least ``support``, with estimated counts.

    A frequent-items sketch (``approx_top_k``) tracks ``ITEMS_TRACKED`` items, so each estimate lies
    within about 0.00035 N of the true count. Items are reported when their estimate reaches the
    midpoint of ``floor`` and ``support``: every item at or above ``support`` is reported and none
    below ``floor``. At most ``1 / midpoint`` items can qualify, which bounds the sketch's k.
    """
    cut = (support + floor) / 2.0
    k = int(2.0 / cut) + 1
    summary = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k({item_col}, {k}, {ITEMS_TRACKED})").alias("_top"),
    )
    items = summary.select("_n", F.explode("_top").alias("_e"))
    return items.where(F.col("_e.count") >= F.col("_n") * F.lit(cut)).select(
        F.col("_e.item").alias(item_col), F.col("_e.count").cast("bigint").alias(count_col)
    )


def approx_distinct(df: DataFrame, col: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the number of distinct non-null values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).alias(alias))
