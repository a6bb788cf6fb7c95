"""Schema constraints as data-quality operators.

Each check returns the offending rows (or keys); ``rule_counts`` folds the checks of a table into one
``(rule, violations)`` row per rule, and ``load_if_clean`` writes a batch only when every count is 0,
as a database would refuse a failing insert. Counting is aggregate-first: key checks group by the key
(partial aggregation absorbs hot keys) and reference checks group the child by the referenced id
before the anti-join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def too_long(limits: Mapping[str, int]) -> Column:
    """Value longer than its limit in code points once trailing spaces are cut; NULL passes."""
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(F.char_length(F.rtrim(F.col(c))) > n, F.lit(False))
    return cond


def not_in_enum(col: str, allowed: Sequence[str]) -> Column:
    """Non-null value outside ``allowed`` (exact text: case and white space count)."""
    return F.col(col).isNotNull() & ~F.col(col).isin(*allowed)


def null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.where(any_null(cols))


def length_violations(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    return df.where(too_long(limits))


def enum_violations(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """``(value, rows)`` per distinct non-allowed value."""
    return df.where(not_in_enum(col, allowed)).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def key_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (no NULL part) held by more than one row: ``rows`` and ``versions`` (distinct whole rows).

    ``versions`` = 1 means only exact copies. Rows are first counted per whole distinct row, so the
    key aggregation sees one row per version.
    """
    cols = df.columns
    keyed = df.where(~any_null(keys))
    per_version = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_version.groupBy(*keys).agg(
        F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("rows") > 1)


def reference_violations(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """``(value, rows)`` per non-null child value equal to no parent value (exact text)."""
    counts = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull())
    return counts.join(parents, col, "left_anti")


def row_rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """``(rule, violations)``: for every condition, the rows that meet it, all counted in one pass."""
    counts = df.agg(*[F.count_if(broken).alias(rule) for rule, broken in rules.items()])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in rules])))


def rule_counts(row_rules: DataFrame, others: Mapping[str, DataFrame]) -> DataFrame:
    """Add rules that compare rows, each a single figure in the column ``violations``, to the counts of row-level rules."""
    stacked = row_rules
    for rule, df in others.items():
        stacked = stacked.unionByName(df.select(F.lit(rule).alias("rule"), F.col("violations").cast("bigint").alias("violations")))
    return stacked


def sum_of(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).alias("violations"))


def load_if_clean(
    batch: DataFrame, rules: DataFrame, target: str, partition_by: Sequence[str] | None = None
) -> bool:
    """Append ``batch`` to ``target`` only if every rule count is 0. Returns whether it was written.

    Only the per-rule counts (one row per rule) reach the driver.
    """
    counts = {r["rule"]: r["violations"] for r in rules.collect()}
    if any(v for v in counts.values()):
        return False
    writer = batch.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return True
