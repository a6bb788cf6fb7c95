"""Near-duplicate embeddings through an index of pivot permutations."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.components import connected_components
from eventlens.llm.shared import saved
from eventlens.llm.tiles import deal_tiles, linked_groups, whole_tiles

#: Reference vectors at least; there are as many as the square root of the rows, if that is more. They are chosen from a sample of
#: ``SAMPLED`` times as many rows, those with the smallest hashes of their ids.
PIVOTS, SAMPLED = 256, 16
KEYS = ["label", "width", "pivot"]


def unit_rows(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and double-precision unit vectors of a list column, one pair per vector length.

    Left out: null and empty lists, lists with null or non-finite components, and zero vectors.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    widths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(widths) - widths
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        found = values[starts[rows][:, None] + np.arange(width)]
        largest = np.abs(found).max(axis=1)
        good = np.isfinite(largest) & (largest > 0)
        found = found[good] / largest[good, None]
        yield rows[good], found / np.linalg.norm(found, axis=1)[:, None]


def choose_pivots(vectors: DataFrame, id_col: str, vector_col: str, count: int, rows: int) -> list[np.ndarray]:
    """At most ``count`` reference vectors, no two of them closer than a cosine of 0.9, from a sample of ``SAMPLED`` times as many of
    the ``rows`` vectors. The limit binds the sample only: every row is indexed."""
    many, lot = SAMPLED * count, F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    likely = vectors.where(F.col(vector_col).isNotNull() & (lot <= 2_000_000 * many // max(1, rows) + 10))  # so that few rows are sorted
    pivots: list[np.ndarray] = []
    for _, units in unit_rows(likely.orderBy(lot, id_col).limit(many).select(vector_col).toArrow().column(0)):
        chosen = np.empty((count, units.shape[1]))
        taken = 0
        for unit in units:
            if len(pivots) < count and not (taken and np.max(chosen[:taken] @ unit) > 0.9):
                chosen[taken] = unit
                pivots.append(unit)
                taken += 1
    return pivots


def _resized(pivots: list[np.ndarray], width: int) -> np.ndarray:
    """The pivots cut or padded with zeros to ``width``; they only describe vectors, so any point serves."""
    return np.stack([np.pad(p[:width], (0, max(0, width - p.size))) for p in pivots])


def _bits(lists: np.ndarray, count: int, below: int | None = None) -> np.ndarray:
    """Each row's pivot numbers (those under ``below``) as a set of ``count`` bits."""
    words = np.zeros((len(lists), -(-count // 64)), dtype=np.uint64)
    for column in lists.T:
        taken = np.uint64(1) if below is None else (column < below).astype(np.uint64)
        words[np.arange(len(lists)), column >> 6] |= taken << (column & 63).astype(np.uint64)
    return words


def vector_groups(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.98,
    pivots: int | None = None,
    nearest: int = 12,
    listed: int = 5,
    shared: int = 4,
    tile: int = 1024,
) -> DataFrame:
    """Link vectors with equal labels whose cosine is at least ``threshold``, and group them.

    Returns, per row of ``vectors``: the id (unique, not null), ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable over links, its own included) and ``kept`` (whether the row
    is that smallest one). Vectors that are null, empty, zero or hold null or non-finite components, and
    rows with a null label, link with nothing, nor do vectors of different lengths. Other columns are not used.

    The lists stay short as the table grows, since there are more pivots then. Each vector is described by its ``nearest`` pivots in order of closeness and entered in the inverted
    lists of the first ``listed``. Two vectors in one list are candidates if they share ``shared`` pivots, and
    links if their cosine, in double precision, reaches the threshold. The index is approximate: a link is
    missed if its two vectors share fewer pivots, which is rare at high thresholds (the tests measure it).
    Equal vectors are compared once and counted with their number, and links are counted where they are
    found, so large groups of copies never expand into pairs.
    """
    kind = vectors.schema[vector_col].dataType.simpleString()
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    total = rows.count()
    points = choose_pivots(rows, "id", "vector", pivots or max(PIVOTS, math.isqrt(total)), total)
    count, nearest = len(points), min(nearest, len(points))
    shared = min(shared, nearest)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, near, widths = [None] * batch.num_rows, [None] * batch.num_rows, [0] * batch.num_rows
            for at, units in unit_rows(batch.column("vector")):
                closeness = units @ _resized(points, units.shape[1]).T
                order = np.argsort(-closeness, axis=1, kind="stable")[:, :nearest].astype(np.int32)
                for row, unit, pivot in zip(at.tolist(), units, order):
                    content[row] = hashlib.blake2b(unit.tobytes(), digest_size=16).digest()
                    near[row], widths[row] = pivot, unit.size
            made = [pa.array(widths, pa.int32()), pa.array(content, pa.binary()), pa.array(near, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, "width", "content", "near"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_tiles(batches, KEYS):
            nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
            pivot, slices = table.column("pivot").to_numpy(), table.column("slice").to_numpy()
            near = table.column("near").combine_chunks().flatten().to_numpy().reshape(-1, nearest)
            sets = _bits(near, count)
            found = [np.empty((3, 0), dtype=np.int64)]
            many = np.flatnonzero(np.diff(borders) > 1)
            for a, b in zip(borders[many].tolist(), borders[many + 1].tolist()):
                ((_, units),) = unit_rows(table.column("vector").slice(a, b - a))
                earlier = _bits(near[a:b, :listed], count, below=int(pivot[a]))
                found.append(_links(units, sets[a:b], earlier, slices[a:b], nodes[a:b], copies[a:b], threshold, shared))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))), ["node", "links", "low"])

    if not points:
        return vectors.select(
            id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"), F.lit(True).alias("kept")
        )
    index = f"id long, label {vectors.schema[label_col].dataType.simpleString()}, vector {kind}, width int, content binary, near array<int>"
    index = saved(rows.mapInArrow(described, index))
    content = ["label", "width", "content"]
    distinct = index.where("content is not null and label is not null").groupBy(*content)
    distinct = saved(distinct.agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("near").alias("near"), F.first("vector").alias("vector")))
    entries = distinct.select(
        "label", "width", "node", "copies", "near", "vector", F.explode(F.slice("near", 1, listed)).alias("pivot")
    )
    links = saved(deal_tiles(entries, KEYS, "node", tile).mapInArrow(compared, "node long, links long, low long"))

    tied = connected_components(links.select(F.col("node").alias("a"), F.col("low").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.select(*content, "node", "copies").join(counted, "node", "left").join(tied, "node", "left")
    named = named.select(
        *content, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")
    )
    result = index.select("id", *content).join(named, content, "left")
    own = vectors.schema[id_col].dataType
    return result.select(
        F.col("id").cast(own).alias(id_col),
        F.coalesce("links", F.lit(0)).cast(T.LongType()).alias("n_links"),
        F.coalesce("component", "id").cast(own).alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )


def _links(units, sets, earlier, slices, nodes, copies, threshold, shared, block=256) -> np.ndarray:
    """Links inside one tile: for each linked vector its node, its number of links and its group's smallest node.

    A pair may meet in several lists; it counts in the first list that both are entered in.
    """

    def near(some: np.ndarray, others: np.ndarray) -> np.ndarray:
        common = sum(np.bitwise_count(s[some][:, None] & s[others][None, :]) for s in sets.T)
        likely = common >= shared
        return likely & (units[some] @ units[others].T >= threshold) if likely.any() else likely

    everyone, crossing = np.arange(nodes.size), slices.min() != slices.max()
    links, linked = np.zeros(nodes.size, dtype=np.int64), np.zeros(nodes.size, dtype=bool)
    for start in range(0, nodes.size, block):
        some = everyone[start : start + block]
        pairs = near(some, everyone)
        pairs[np.arange(some.size), some] = False
        linked[some] = pairs.any(axis=1)
        for e in earlier.T:
            pairs &= (e[some][:, None] & e[None, :]) == 0
        if crossing:
            pairs &= slices[some][:, None] != slices[None, :]
        links[some] = pairs @ copies
    found = [np.empty((3, 0), dtype=np.int64)]
    for group in linked_groups(np.flatnonzero(linked), near):
        found.append(np.stack([nodes[group], links[group], np.full(group.size, nodes[group].min())]))
    return np.concatenate(found, axis=1)
