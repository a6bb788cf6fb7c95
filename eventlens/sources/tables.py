"""Readers for the input tables, batch and streaming, always with a declared schema.

A data folder holds one Parquet file (or folder of files) per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A single large file or row group (gzip logs are not splittable either) is read by one task; the
    CPU-heavy parsing that follows should not run in that one task. Large inputs already split into
    many partitions and are returned unchanged, so this adds no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of the Parquet files landing in ``folder``.

    ``file_glob`` restricts the source to matching file names (a table stored as one file is
    watched through its folder this way); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of the table ``<data_dir>/<name>.parquet``, at most ``files_per_batch`` files at a time.

    A table written by Spark is a folder, which the file source watches directly; a table stored as a
    single local file is watched through its parent folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    if "://" not in path and os.path.isfile(path):
        return stream_folder(spark, data_dir, TABLES[name], f"{name}.parquet", files_per_batch)
    return stream_folder(spark, path, TABLES[name], None, files_per_batch)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw access-log files, gzip or plain, as ``(source_file, raw)``: one row per line, equal lines included.

    Lines end at LF only (a lone CR stays inside its line) and keep their bytes as read, invalid UTF-8 too.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").cast("binary").alias("raw"))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw gzip access-log files as ``(source_file, line_no, raw)``, the shape of ``access_lines``.

    Lines are read as by :func:`read_log_lines` and numbered from 1 in each file. Gzip files cannot be split, so each is read start to
    end by one task and ``monotonically_increasing_id`` counts its lines in order; the line number is that id minus the
    file's first id, plus one. Only one row per file (its first id) is aggregated, and it is joined
    back on the file name. Other files may be read in pieces, so the job fails if it meets one.
    """
    refused = F.raise_error(F.concat(F.lit("not a gzip file, so its lines can't be numbered: "), F.col("source_file")))
    checked = F.when(F.col("source_file").endswith(".gz"), F.col("source_file")).otherwise(refused)
    rows = read_log_lines(spark, path).select(checked.alias("source_file"), F.monotonically_increasing_id().alias("_pos"), "raw")
    firsts = rows.groupBy("source_file").agg(F.min("_pos").alias("_first"))
    return rows.join(firsts, "source_file").select("source_file", (F.col("_pos") - F.col("_first") + 1).alias("line_no"), "raw")
