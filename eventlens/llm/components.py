"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns ``a`` and ``b``, any direction).

    Returns ``node`` and ``component`` for every node that is not the smallest of its own component.
    Links to itself and repeated links change nothing; a link with a null end is ignored.

    Two steps alternate until nothing changes: every node's larger neighbours are tied to its smallest
    neighbour, then its smaller neighbours are. The links shrink to stars around each smallest node within
    a number of rounds that grows with the logarithm of the longest path. Only counts reach the driver.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = _state(edges)
    while state[0]:
        edges = _tie_smaller(_tie_larger(edges))
        state, before = _state(edges), state
        if state == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _tie_larger(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).union(edges.select("low", "high"))
    least = saved(ends.groupBy(F.col("node").alias("low")).agg(F.least(F.min("next"), F.min("node")).alias("least")))
    return saved(edges.join(least, "low").select("high", F.col("least").alias("low")).distinct())


def _tie_smaller(edges: DataFrame) -> DataFrame:
    least = saved(edges.groupBy("high").agg(F.min("low").alias("least")))
    moved = edges.join(least, "high").where(F.col("low") > F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return saved(moved.union(least.select("high", "least")).distinct())


def _state(edges: DataFrame) -> tuple:
    """How many links there are, and a mark that changes with them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
