"""Tables and files that every executor must see, kept in the session's shared folder."""

from __future__ import annotations

import hashlib
import os
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import shared_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that later steps neither repeat
    the work nor depend on the executors that did it."""
    shared_root(df.sparkSession)  # names a folder where a local session has none
    return df.checkpoint()


def dealt_files(files: DataFrame) -> DataFrame:
    """``files`` (column ``path``) dealt to about as many tasks as there are files. The number is given, because Spark
    would merge rows as small as these, and one task would read all files."""
    return files.repartition(max(1, files.count()), "path")


def listed_digests(rows: DataFrame, keys: list[str], value: str, piece: int = 1000) -> DataFrame:
    """SHA-256 (hexadecimal) of each key's ``value`` numbers, ascending and joined by commas; keys are whole numbers too.

    All tasks write pieces of the lists. One task reads a key's pieces in order, as the hash demands, and holds one batch of them
    at a time.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.stack([column.to_numpy() for column in batch.columns])
            begins = np.flatnonzero(np.any(np.diff(own[:-1], prepend=own[:-1, :1] - 1), axis=0)) if batch.num_rows else []
            cuts = sorted({*begins, *range(0, batch.num_rows, piece)})
            texts = [",".join(map(str, part.tolist())) for part in np.split(own[-1], cuts[1:])][: len(cuts)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, own[:, cuts]), pa.array(texts, pa.string())], [*keys, "first", "piece"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for *own, _, text in zip(*(column.to_pylist() for column in batch.columns)):
                if own == key:
                    state.update(b"," + text.encode())
                    continue
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = own, hashlib.sha256(text.encode())
            yield found(done)
        if key:
            yield found([(*key, state.hexdigest())])

    def found(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * (len(keys) + 1)
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.string())], [*keys, "sha256"])

    longs = "".join(f"{key} long, " for key in keys)
    many = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.select(*(F.col(name).cast("long").alias(name) for name in (*keys, value)))
    rows = rows.repartitionByRange(many, *keys, value).sortWithinPartitions(*keys, value).mapInArrow(pieces, f"{longs}first long, piece string")
    return rows.repartition(*keys).sortWithinPartitions(*keys, "first").mapInArrow(hashed, f"{longs}sha256 string")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a local path or a URI, and the path in it.

    Spark on S3 uses addresses with ``s3a``, which Arrow knows as ``s3``. Credentials, and the region and address of the service if need be, come
    from the usual ``AWS_...`` variables.
    """
    scheme, _, inner = path.partition("://")
    if scheme not in ("s3", "s3a", "s3n"):
        return fs.FileSystem.from_uri(path)
    region = os.environ.get("AWS_REGION") or os.environ.get("AWS_DEFAULT_REGION")
    if not region and "AWS_ENDPOINT_URL" not in os.environ:
        region = fs.resolve_s3_region(inner.split("/")[0])
    return fs.S3FileSystem(region=region), inner


def create(path: str):
    """A new file at ``path`` (see ``file_system``), open for writing."""
    store, inner = file_system(path)
    store.create_dir(posixpath.dirname(inner), recursive=True)
    return store.open_output_stream(inner, compression=None)  # else Arrow packs files by their names


def opened(path: str):
    """The file at ``path``, open for reading at any position."""
    store, inner = file_system(path)
    return store.open_input_file(inner)
