"""Packing of tokenised documents into training sequences of bounded length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tokens import encoder


#: What a piece may leave empty of its slot, as a share; smaller values cut documents into more pieces.
SLACK = 1 / 32


class Bins:
    """Harmonic packing: class k holds the pieces that fit ``capacity`` k times, and its bins take exactly k of them.

    No class waits for another, nor does any worker. Documents are cut so that each piece nearly fills its slot
    of ``capacity`` / k tokens: whole sequences first, then slots of the classes that fit the rest best.
    A piece is a document's id, its number of tokens, the piece's start in it and its ids (4 bytes each).
    """

    def __init__(self, capacity: int, first: int):
        if capacity < 1 or capacity & (capacity - 1):
            raise ValueError("the capacity must be a power of two")
        self.capacity, self.next = capacity, first
        self.waiting: dict[int, list[tuple]] = {}

    def cut(self, length: int) -> list[int]:
        """The lengths of the pieces of a document, in order."""
        pieces, rest = [self.capacity] * (length // self.capacity), length % self.capacity
        while rest:
            count = self.capacity // rest
            slot = self.capacity // count
            piece = rest if slot - rest <= SLACK * slot else self.capacity // (count + 1)
            pieces.append(piece)
            rest -= piece
        return pieces

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Deal a document's tokens to the bins; yields the pieces of all bins that it fills, each with sequence and offset."""
        start, tokens = 0, len(ids) // 4
        for size in self.cut(tokens):
            count = self.capacity // size
            waiting = self.waiting.setdefault(count, [])
            waiting.append((doc_id, tokens, start, ids[4 * start : 4 * (start + size)]))
            start += size
            if len(waiting) == count:
                yield from self._close(waiting)
                waiting.clear()

    def rest(self) -> Iterator[tuple]:
        """Lay what is left in unfinished bins end to end.

        It is cut into whole sequences and, at the very end, sequences whose lengths are falling powers of two.
        """
        left = [piece for count in sorted(self.waiting) for piece in self.waiting[count]]
        total, bin_, room = sum(len(ids) // 4 for *_, ids in left), [], 0
        for doc_id, tokens, start, ids in left:
            while ids:
                room = room or min(self.capacity, 1 << (total.bit_length() - 1))
                part, ids = ids[: 4 * room], ids[4 * room :]
                bin_.append((doc_id, tokens, start, part))
                size = len(part) // 4
                start, room, total = start + size, room - size, total - size
                if not room:
                    yield from self._close(bin_)
                    bin_ = []

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, tokens, start, ids in pieces:
            yield doc_id, start, ids, tokens, self.next, offset
            offset += len(ids) // 4
        self.next += 1


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> DataFrame:
    """Cut all documents into pieces and place them in sequences of at most ``capacity`` tokens.

    ``end_id`` ends each document; a null text is an empty one and gives that one token. Returns one row per
    piece: the id, ``start`` (the document's tokens before it), ``ids`` (binary: little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (in the sequence). Most sequences are full or lack a few
    tokens, under one in a hundred overall; the last few of a partition are as long as smaller powers of two. ``capacity`` must
    be a power of two. Other columns are not used; repeated rows are packed as often as they occur, and an empty table gives no piece.

    Workers pack on their own: nothing is shuffled, and a sequence's id holds its partition's number.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, encode = Bins(capacity, TaskContext.get().partitionId() << 33), encoder(tokenizer).encode
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for at in range(0, len(doc_ids), 256):
                part = [text or "" for text in texts.slice(at, 256).to_pylist()]
                found = zip(doc_ids[at : at + 256], encode(part, end_id))
                yield _batch([row for doc_id, ids in found for row in bins.add(doc_id, ids)])
        yield _batch(list(bins.rest()))

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [list(c) for c in zip(*rows)] or [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = texts.mapInArrow(packed, "id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumnRenamed("id", id_col)
