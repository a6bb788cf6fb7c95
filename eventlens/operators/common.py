"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, computed exactly once per row.

    The optimizer pushes filters below projections by inlining the projected expressions, which would
    repeat an expensive expression (a regex, a JSON parse) in the filter and again in the projection.
    A generator is evaluated once per row, and filters on its output stay above it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
