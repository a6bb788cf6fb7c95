"""Binary files of token ids, stored as compressed bit or byte planes.

A file holds blocks of ``BLOCK`` ids (the last may be shorter), then an index, then the index's length
(8 bytes, little-endian) and ``MAGIC``. A block's ids are unsigned 32-bit numbers, transposed so that all
lowest bits (or bytes) come first, then all next ones. Each such plane is compressed on its own with
zstandard: high planes are nearly constant and vanish. The index is JSON, compressed too: the plane kind,
for each block its offset, number of ids and the length of each plane, and the ids and lengths of the documents.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.shared import create, dealt_files, opened, saved
from eventlens.llm.tokens import encoder

BLOCK = 65_536
MAGIC = b"IDPLANE1"
#: A file is closed once it holds this many ids.
FILE_IDS = 32_000_000


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The planes of an array of unsigned 32-bit ids, lowest first."""
    octets = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return [octets[:, k].tobytes() for k in range(4)]
    return [np.packbits(octets[:, k // 8] >> (k % 8) & 1).tobytes() for k in range(32)]


def from_planes(planes: list[bytes], count: int, bits: bool) -> np.ndarray:
    octets = np.zeros((count, 4), dtype=np.uint8)
    for k, plane in enumerate(planes):
        found = np.frombuffer(plane, dtype=np.uint8)
        if bits:
            octets[:, k // 8] |= np.unpackbits(found, count=count) << (k % 8)
        else:
            octets[:, k] = found
    return octets.reshape(-1).view("<u4")


class PlaneWriter:
    """Writes one file; ids are buffered up to a block."""

    def __init__(self, path: str, bits: bool = False, level: int = 3):
        self.out, self.bits, self.packer = create(path), bits, zstandard.ZstdCompressor(level)
        self.held, self.size, self.at, self.blocks = [], 0, 0, []
        self.doc_ids, self.lengths, self.total = [], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        found = np.frombuffer(ids, dtype="<u4")
        self.doc_ids.append(doc_id)
        self.lengths.append(found.size)
        self.total += found.size
        self.held.append(found)
        self.size += found.size
        if self.size >= BLOCK:
            held = np.concatenate(self.held)
            whole = held.size - held.size % BLOCK
            for start in range(0, whole, BLOCK):
                self._write(held[start : start + BLOCK])
            self.held, self.size = [held[whole:]], held.size - whole

    def _write(self, ids: np.ndarray) -> None:
        planes = [self.packer.compress(plane) for plane in to_planes(ids, self.bits)]
        self.blocks.append([self.at, int(ids.size), [len(plane) for plane in planes]])
        for plane in planes:
            self.out.write(plane)
            self.at += len(plane)

    def close(self) -> None:
        if self.size:
            self._write(np.concatenate(self.held))
        index = {"bits": self.bits, "blocks": self.blocks, "doc_ids": self.doc_ids, "lengths": self.lengths}
        index = self.packer.compress(json.dumps(index, separators=(",", ":")).encode())
        self.out.write(index + len(index).to_bytes(8, "little") + MAGIC)
        self.out.close()


def read_planes(path: str) -> Iterator[tuple[int | None, bytes]]:
    """The documents of a file in order: id, and token ids as little-endian unsigned 32-bit numbers."""
    with opened(path) as file:
        size, tail = file.size(), len(MAGIC) + 8
        end = file.read_at(tail, max(0, size - tail))
        if end[8:] != MAGIC:
            raise ValueError(f"{path} is no complete file of token ids")
        length = int.from_bytes(end[:8], "little")
        unpack = zstandard.ZstdDecompressor().decompress
        index = json.loads(unpack(file.read_at(length, size - tail - length)))
        blocks, held = iter(index["blocks"]), b""
        for doc_id, count in zip(index["doc_ids"], index["lengths"]):
            parts, missing = [], 4 * count
            while missing:
                if not held:
                    at, ids, lengths = next(blocks)
                    planes = []
                    for n in lengths:
                        planes.append(unpack(file.read_at(n, at)))
                        at += n
                    held = from_planes(planes, ids, index["bits"]).tobytes()
                parts.append(held[:missing])
                held, missing = held[missing:], missing - len(parts[-1])
            yield doc_id, b"".join(parts)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, bits: bool = False
) -> DataFrame:
    """Encode every text and write the ids to files under ``folder`` in ascending order of the documents' ids.

    ``end_id`` follows each document. A null text is an empty one; a null id sorts first; documents with equal
    ids stay together, in no certain order. Returns one row per file: ``path``, ``file`` (its place in the
    order), ``documents``, ``tokens`` and ``start`` (the ids in all files before it). An empty table gives no file.

    Texts are range-partitioned on the id before they are encoded, so each task encodes and writes its own
    range. File names hold the task attempt: what a lost attempt leaves behind is never listed, nor read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, writer, number, rows = TaskContext.get(), None, 0, []
        encode = encoder(tokenizer).encode

        def close() -> None:
            writer.close()
            rows.append((path, (task.partitionId() << 32) + number, len(writer.doc_ids), writer.total))

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for start in range(0, len(ids), 256):
                part = [text or "" for text in texts.slice(start, 256).to_pylist()]
                for doc_id, found in zip(ids[start : start + 256], encode(part, end_id)):
                    if writer and writer.total >= FILE_IDS:
                        close()
                        writer, number = None, number + 1
                    if not writer:
                        path = posixpath.join(folder, f"part-{task.partitionId():05d}-{task.taskAttemptId()}-{number}.ids")
                        writer = PlaneWriter(path, bits)
                    writer.add(doc_id, found)
        if writer:
            close()
        columns = [list(c) for c in zip(*rows)] or [[]] * 4
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["path", "file", "documents", "tokens"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = texts.repartitionByRange("id").sortWithinPartitions("id")
    files = saved(texts.mapInArrow(write, "path string, file long, documents long, tokens long"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file, not per document
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in the files listed by ``write_token_files``.

    Returns ``doc_id``, ``start`` (the ids of all documents before it) and ``ids`` (binary: little-endian
    unsigned 32-bit numbers), one row per document.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows, size = [], 0
                for doc_id, ids in read_planes(path):
                    rows.append((doc_id, start, ids))
                    start, size = start + len(ids) // 4, size + len(ids)
                    if size > 16_000_000:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [list(c) for c in zip(*rows)] or [[]] * 3
        kinds = [pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["doc_id", "start", "ids"])

    return dealt_files(files.select("path", "start")).mapInArrow(read, "doc_id long, start long, ids binary")
