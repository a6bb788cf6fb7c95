"""Exact copies of documents, found by counting their digests in mergeable filters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import saved

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Fingerprints in one filter at most while it is built.
FILLED = 1 << 20
#: Different fingerprints that one task merges, on average. Each filter is cut into at least ``SHARES`` shares.
MERGED, SHARES = 1 << 22, 64
#: Repeated fingerprints are sent to all tasks up to this many (8 bytes each), and else joined by shuffling.
LISTED = 1_000_000


def pack_filter(prints: np.ndarray, counts: np.ndarray) -> bytes:
    """A counting quotient filter of ascending ``prints`` (unsigned 64-bit) and how often each occurs.

    A fingerprint's leading bits, its quotient, are not stored: remainders lie in order, and one bit a slot tells where each
    quotient's remainders end. Only counts above one are written.
    """
    bits = max(1, int(prints.size).bit_length())
    rest, width = 64 - bits, (64 - bits + 7) // 8
    ends = np.ones(prints.size + (1 << bits), dtype=np.uint8)
    ends[(prints >> np.uint64(rest)).astype(np.int64) + np.arange(prints.size)] = 0
    rests = (prints & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    (many,) = np.nonzero(counts > 1)
    head = np.array([prints.size, many.size], dtype="<i8")
    return b"".join(part.tobytes() for part in (head, many.astype("<i8"), counts[many].astype("<i8"), rests, np.packbits(ends)))


def open_filter(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints, ascending, and the counts of a filter."""
    size, many = np.frombuffer(packed, "<i8", 2)
    bits = max(1, int(size).bit_length())
    rest, width = 64 - bits, (64 - bits + 7) // 8
    at, counted = np.frombuffer(packed, "<i8", 2 * many, 16).reshape(2, -1)
    rests = np.zeros((size, 8), dtype=np.uint8)
    rests[:, :width] = np.frombuffer(packed, np.uint8, size * width, 16 * (many + 1)).reshape(-1, width)
    ends = np.unpackbits(np.frombuffer(packed, np.uint8, offset=16 * (many + 1) + size * width), count=size + (1 << bits))
    quotient = np.flatnonzero(ends == 0) - np.arange(size)
    counts = np.ones(size, dtype=np.int64)
    counts[at] = counted
    return quotient.astype(np.uint64) << np.uint64(rest) | rests.view("<u8").ravel(), counts


def merge_filters(filters: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of all ``filters`` in order, with the sums of their counts: what one filter of all rows would hold."""
    prints, counts = map(np.concatenate, zip(*map(open_filter, filters)))
    order = np.argsort(prints, kind="stable")  # merges stretches that are in order already
    first = np.flatnonzero(np.concatenate(([True], np.diff(prints[order]) > 0)))
    return prints[order][first], np.add.reduceat(counts[order], first)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns, per row of ``docs``: the id, ``keep_id`` (the largest id of its group), ``group_size``, ``kept`` (true for one row of each group, of
    that id) and ``digest`` (SHA-256 of the lower-cased text). A null text counts as empty. A null id is smaller than any other. Other
    columns are not used; an empty table gives an empty result.

    Each task counts the first 64 bits of its texts' digests in filters, and equal shares of all filters are merged. Only texts whose
    64 bits occur more than once are compared byte by byte. All counts are summed before rows move, so large groups are no burden.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [hashlib.sha256((text.as_py() or b"").translate(LOWER)).digest() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], ["id", "digest"])

    def lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text.as_py() or b"").translate(LOWER) for text in batch.column(0)]
            prints = pa.array([int.from_bytes(hashlib.sha256(text).digest()[:8], signed=True) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([prints, pa.array(texts, pa.binary())], ["print", "text"])

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.frombuffer(b"".join(d[:8] for d in batch.column(0).to_pylist()), ">u8").astype(np.uint64))
            if sum(part.size for part in held) >= FILLED:
                yield shares_of(np.concatenate(held))
                held = []
        if held:
            yield shares_of(np.concatenate(held))

    def shares_of(prints: np.ndarray) -> pa.RecordBatch:
        prints, counts = np.unique(prints, return_counts=True)
        share = (prints >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(share, prepend=-1))
        packed = [pack_filter(p << np.uint64(bits), c) for p, c in zip(np.split(prints, cuts[1:]), np.split(counts, cuts[1:]))]
        return pa.RecordBatch.from_arrays([pa.array(share[cuts]), pa.array(packed if prints.size else [], pa.binary())], ["share", "filter"])

    def merged(share: pa.Table) -> pa.Table:
        prints, counts = merge_filters(share.column("filter").to_pylist())
        high = np.uint64(share.column("share")[0].as_py() << 64 - bits)
        return pa.table({"print": (prints[counts > 1] >> np.uint64(bits) | high).view(np.int64)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    marked = saved(rows.mapInArrow(digests, f"id {kind}, digest binary").withColumn("row", F.monotonically_increasing_id()))
    bits = max(SHARES, marked.count() // MERGED).bit_length() - 1
    repeated = marked.select("digest").mapInArrow(filters, "share long, filter binary").groupBy("share").applyInArrow(merged, "print long")
    repeated = saved(repeated)
    if repeated.count() <= LISTED:
        repeated = F.broadcast(repeated)
    texts = rows.select("text").mapInArrow(lowered, "print long, text binary").join(repeated, "print", "left_semi")
    equal = texts.groupBy("text").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    equal = saved(equal.select(F.unhex(F.sha2("text", 256)).alias("digest"), "size"))
    # Saved, so that the join below shuffles for itself and Spark can split a digest that very many rows share.
    last = saved(marked.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("last")).join(equal, "digest"))
    return marked.join(last, "digest", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("last").isNull(), F.col("id")).otherwise(F.col("last.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("last.row"), F.lit(True)).alias("kept"),
        "digest",
    )
