"""Near-duplicate documents by 64-bit fingerprints of their word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.components import connected_components
from eventlens.llm.shared import saved
from eventlens.llm.tiles import deal_tiles, linked_groups, whole_tiles

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEED = 42
#: Shingles hashed at a time, so that a very long text needs little memory.
CHUNK = 50_000


def fingerprint(text: bytes, width: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z in lower case. Every ``width`` consecutive words (all
    words, if there are fewer) are hashed, and a bit is set if more than half of the hashes set it. A text
    without words has fingerprint 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for k in range(0, starts.size, CHUNK):
        spans = zip(starts[k : k + CHUNK].tolist(), ends[k : k + CHUNK].tolist())
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > starts.size, bitorder="little").view("<i8")[0])


def near_prints(prints: np.ndarray, radius: int, tile: int = 256) -> Iterator[np.ndarray]:
    """Groups of positions in ``prints`` (unsigned 64-bit) connected by links of at most ``radius`` bits.

    Fingerprints are ordered by their number of set bits and compared tile by tile with exclusive-or and
    bit counts. Two fingerprints differ in at least as many bits as their numbers of set bits do, so pairs of tiles
    further apart than ``radius`` are skipped.
    """
    ones = np.bitwise_count(prints).astype(np.int16)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order]
    linked = np.zeros(prints.size, dtype=bool)
    for a in range(0, prints.size, tile):
        rows = prints[a : a + tile]
        for b in range(a, prints.size, tile):
            if ones[b] - ones[a + rows.size - 1] > radius:
                break
            near = np.bitwise_count(rows[:, None] ^ prints[None, b : b + tile]) <= radius
            if a == b:
                np.fill_diagonal(near, False)
            linked[a : a + tile] |= near.any(axis=1)
            linked[b : b + tile] |= near.any(axis=0)
    near = lambda some, others: np.bitwise_count(prints[some][:, None] ^ prints[others][None, :]) <= radius
    for group in linked_groups(np.flatnonzero(linked), near):
        yield order[group]


def _fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int, carried: str | None = None) -> DataFrame:
    """``id`` and ``fingerprint`` of every row, and its column ``carried``."""

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text or b"", width) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64()), *batch.columns[2:]], names)

    names = ["id", "fingerprint", *([carried] if carried else ())]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), *names[2:])
    kinds = [T.StructField(name, T.LongType()) for name in names[:2]] + [rows.schema[name] for name in names[2:]]
    return rows.mapInArrow(prints_of, T.StructType(kinds))


def _components(prints: DataFrame, radius: int, tile: int) -> DataFrame:
    """For every fingerprint of ``prints``: ``component`` (the smallest fingerprint reachable over links) and ``component_id`` (the smallest id).

    Equal fingerprints are handled once. The 64 bits are cut into ``radius`` + 1 parts; fingerprints at most
    ``radius`` bits apart agree in one part at least, so only those that share a part are compared, all of
    them, in tiles of at most two times ``tile``.
    """

    def links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_tiles(batches, ["part"]):
            nodes = table.column("fingerprint").to_numpy()
            many = np.flatnonzero(np.diff(borders) > 1)
            found = [np.empty((2, 0), dtype=np.int64)]
            for a, b in zip(borders[many].tolist(), borders[many + 1].tolist()):
                for group in near_prints(nodes[a:b].view(np.uint64), radius):
                    own = nodes[a:b][group]
                    found.append(np.stack([own, np.full(own.size, own.min())]))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))), ["a", "b"])

    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    bits = 64 // (radius + 1)
    cuts = [(k, bits * k, 64 if k == radius else bits * (k + 1)) for k in range(radius + 1)]
    parts = [F.shiftrightunsigned(F.shiftleft(F.col("fingerprint"), 64 - end), 64 - end + start) for _, start, end in cuts]
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*parts)).alias("place", "value"))
    keyed = keyed.select("fingerprint", F.xxhash64("place", "value").alias("part"))
    tied = connected_components(deal_tiles(keyed, ["part"], "fingerprint", tile).mapInArrow(links_of, "a long, b long"))

    named = distinct.join(tied.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = saved(named.withColumn("component", F.coalesce("component", "fingerprint")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return named.join(least, "component").select("fingerprint", "component", "component_id")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 3, tile: int = 4096
) -> DataFrame:
    """Fingerprint every document and group those linked by fingerprints at most ``radius`` bits apart.

    Returns, per row of ``docs``: the id, ``fingerprint`` (signed 64-bit) and ``component_id``, the smallest
    id reachable over any number of links, its own included. A null text counts as empty; all texts without
    words share fingerprint 0. Rows with a null id get a fingerprint and no component. Other columns are not
    used. An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    prints = saved(_fingerprints(docs, id_col, text_col, width))
    return prints.join(_components(prints, radius, tile), "fingerprint", "left").select(
        F.col("id").cast(kind).alias(id_col), "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).cast(kind).alias("component_id")
    )


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 3, tile: int = 4096
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group of ``simhash_groups``: the one with the smallest id; null ids come last.

    Different texts that share an id are judged each by its own text. For that, rows whose id is null or occurs again are fingerprinted
    a second time; there are none in most tables.
    """
    prints = saved(_fingerprints(docs, id_col, text_col, width))
    groups = prints.join(_components(prints, radius, tile), "fingerprint")
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "fingerprint")).alias("first")
    kept = saved(groups.groupBy("component").agg(first)).select("first.id", "first.fingerprint")
    ids = prints.where("id is not null").groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    chosen = kept.where("id is not null").select("id", F.lit(True).alias("chosen")).distinct()
    listed = saved(ids.join(chosen, "id", "left").where("rows > 1 or chosen is null").select(F.col("id").alias("listed_id"), (F.col("rows") > 1).alias("again")))

    same = docs[id_col] == listed["listed_id"]
    single = docs.where(F.col(id_col).isNotNull()).join(listed, same, "left_anti")
    again = docs.join(listed.where("again"), same, "left_semi").union(docs.where(F.col(id_col).isNull()))
    if again.isEmpty():
        return single
    again = _fingerprints(again.select(F.struct("*").alias("row"), id_col, text_col), id_col, text_col, width, "row").alias("a")
    own = F.col("a.id").eqNullSafe(F.col("k.id")) & (F.col("a.fingerprint") == F.col("k.fingerprint"))
    again = again.join(kept.alias("k"), own, "left_semi").dropDuplicates(["id", "fingerprint"])
    return single.union(again.select(*(F.col("row").getField(name).alias(name) for name in docs.columns)))
