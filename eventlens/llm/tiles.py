"""All-against-all comparison inside groups of any size, in tiles of bounded size.

A group may hold a third of all rows. Its rows are dealt at random into slices, and every pair of slices
is one unit of work, so a large group spreads over many tasks and no task holds more than two slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import saved

#: Groups larger than a tile are listed to be broadcast up to this many (about 40 bytes each).
LISTED_GROUPS = 100_000


def deal_tiles(rows: DataFrame, keys: list[str], member: str, tile: int) -> DataFrame:
    """Deal ``rows`` so that each two rows with equal ``keys`` meet in at least one tile.

    Adds ``slice`` (the row's own slice of its group) and the tile's number ``tile_a`` <= ``tile_b``: the
    two slices that meet in it. Rows of a tile arrive together, sorted by ``keys``, ``tile_a`` and
    ``tile_b``. ``member`` identifies a row and decides its slice. No key may be null.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > tile)
    sizes = saved(sizes.select(*keys, F.ceil(F.col("size") / tile).cast("int").alias("slices")))
    if sizes.count() <= LISTED_GROUPS:
        sizes = F.broadcast(sizes)
    order = [*keys, "tile_a", "tile_b"]
    return (
        rows.join(sizes, keys, "left")
        .withColumn("slices", F.coalesce("slices", F.lit(1)))
        .withColumn("slice", F.pmod(F.xxhash64(member), F.col("slices")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn("tile_a", F.least("slice", "other"))
        .withColumn("tile_b", F.greatest("slice", "other"))
        .drop("slices", "other")
        .repartition(*order)
        .sortWithinPartitions(*order)
    )


def whole_tiles(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted batches at the borders of tiles: tables of whole tiles, and each tile's first row and end."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        borders = _borders(held, keys)
        if borders.size:
            yield held.slice(0, borders[-1]), np.concatenate(([0], borders))
            held = held.slice(borders[-1])
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])


def _borders(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
    for key in (*keys, "tile_a", "tile_b"):
        values = table.column(key).to_numpy()
        changed |= values[1:] != values[:-1]
    return np.flatnonzero(changed) + 1


def linked_groups(members: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray], block: int = 256) -> Iterator[np.ndarray]:
    """Split ``members`` into groups connected by links.

    ``near(some, others)`` says which of ``others`` each of ``some`` links with. Groups grow from one
    member outwards, so even a group in which all link with all costs about one comparison per member.
    """
    while members.size:
        edge, members = members[:1], members[1:]
        group = [edge]
        while edge.size and members.size:
            found = np.zeros(members.size, dtype=bool)
            for start in range(0, edge.size, block):
                open_ = np.flatnonzero(~found)
                found[open_] = near(edge[start : start + block], members[open_]).any(axis=0)
            edge, members = members[found], members[~found]
            group.append(edge)
        yield np.concatenate(group)
