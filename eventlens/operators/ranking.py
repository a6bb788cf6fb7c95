"""Ordering, top-k and cumulative ranks.

Ties are broken explicitly (count descending, then key ascending by code point, NULL last), so every
ranking is deterministic. Top-k plans as a per-partition top-k plus a final merge
(``TakeOrderedAndProject``); per-group top-k plans as a window with a group limit. The global
cumulative rank never routes all rows through one task: rows are range-partitioned on the sort key,
ranked inside each partition, and shifted by per-partition offsets, all in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import shared_root


def by_count_then_key(count_col: str, key_col: str) -> list[Column]:
    return [F.col(count_col).desc(), F.col(key_col).asc_nulls_last()]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` (all if fewer), numbered 1..k in ``rank_col``.

    The limit bounds the ranked rows to k, so the numbering window runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """First ``k`` rows of each group in ``order``; planned with a window group limit."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def cumulative_rank(
    df: DataFrame,
    order: Sequence[Column],
    value_col: str,
    rank_col: str = "rank",
    cumulative_col: str = "cumulative",
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n in ``order`` and add the running sum of ``value_col``, at any scale.

    1. Range-partition on the sort key (which must be unique, so partitions stay balanced even when
       many rows share a value) and sort inside partitions; tag each row with its partition and an id
       that increases within the partition. The tagged rows are checkpointed (a reliable write to the
       shared checkpoint folder) so every later use sees the same tags.
    2. Rank and sum within each range partition with a window keyed by the partition tag (each window
       group is one balanced range partition).
    3. Total each partition (one row per partition), turn the totals into offsets with a window over
       those few rows, and add them back.
    ``total_col`` optionally adds the grand total of ``value_col`` to every row.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_part").orderBy("_pos")
    local = tagged.select(
        "*",
        F.row_number().over(within).cast("long").alias("_local_rank"),
        F.sum(F.coalesce(F.col(value_col), F.lit(0))).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_local_cum"),
    )
    totals = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.coalesce(F.col(value_col), F.lit(0))).alias("_sum")
    )
    # One row per partition: a single-partition window over them is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rank_offset"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_cum_offset"),
        F.sum("_sum").over(every).alias("_grand_total"),
    )
    joined = local.join(F.broadcast(offsets), "_part")
    extra = [F.col("_grand_total").cast("bigint").alias(total_col)] if total_col else []
    return joined.select(
        *[F.col(f.name) for f in df.schema.fields],
        (F.col("_rank_offset") + F.col("_local_rank")).alias(rank_col),
        (F.col("_cum_offset") + F.col("_local_cum")).cast("bigint").alias(cumulative_col),
        *extra,
    )
