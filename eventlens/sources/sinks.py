"""Writers for the tables the jobs produce.

Writes are whole-folder commits by Spark's file committer, so a failed task or a lost executor
never leaves partial files visible. Streaming sinks write one folder per micro-batch id and replace
that folder if the batch is replayed, which makes every batch idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "append") -> None:
    """Write Parquet partitioned by ``partition_by`` (e.g. a date column for partition pruning).

    ``append`` adds files; ``errorifexists`` refuses a folder that already exists.
    """
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to its own ``batch_id=N`` folder, replacing it on replay.

    Only that batch's folder is replaced, and only this writer creates it.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(path, batch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever file system it names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)
