"""Timed refresh of the labelled vote distribution snapshot.

A clock stream drives the refresh: every trigger reads both tallies from those that the vote ingest keeps (a row per
candidate, and the ten-second buckets of the last minutes) and appends a versioned snapshot with its refresh time.
Readers take the newest snapshot instead of rescanning votes; appending versions instead of
overwriting one file means a reader never sees a half-written snapshot.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.timecols import UTC, epoch_micros
from eventlens.operators import votes as v
from eventlens.session import run_folder, use_utc
from eventlens.sources.schemas import CANDIDATE_NAMES
from eventlens.sources.sinks import write_batch
from eventlens.sources.tables import read_table, table_path
from eventlens.streaming.vote_stream import VoteTables, run_to_end, running_recent, running_totals, stage_votes

TALLY = T.StructType([
    T.StructField("last_update_time", T.StringType()),
    T.StructField(
        "distribution",
        T.StructType([T.StructField("count", T.MapType(T.StringType(), T.LongType()))]),
    ),
])
SNAPSHOT = T.StructType([
    T.StructField("refresh_time", T.TimestampType()),
    T.StructField("last_10_minute", TALLY),
    T.StructField("total_vote_count", TALLY),
])


def clock(spark: SparkSession, start: dt.datetime | None = None, every_seconds: int = 10) -> DataFrame:
    """A stream with one tick per micro-batch; ``start`` replays a clock from a fixed instant."""
    if start is None:
        return spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("startTimestamp", epoch_micros(start) // 1000)
        .option("advanceMillisPerBatch", every_seconds * 1000)
        .load()
    )


class SnapshotWriter:
    """``foreachBatch`` handler: distribution of the kept votes as of the batch's latest tick."""

    def __init__(self, tables: VoteTables, names_path: str, out_dir: str, minutes: int = 10):
        self.tables = tables
        self.names_path = names_path
        self.out_dir = out_dir
        self.minutes = minutes

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        spark = ticks.sparkSession
        micros = ticks.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        if micros is None:
            return
        as_of = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)
        names = spark.read.schema(CANDIDATE_NAMES).parquet(self.names_path)
        recent = running_recent(spark, self.tables, as_of, self.minutes, with_stored=True)
        snap = v.distribution(recent, running_totals(spark, self.tables, with_stored=True), names, as_of)
        stamped = snap.select(F.timestamp_micros(F.lit(micros)).alias("refresh_time"), "*")
        write_batch(stamped, self.out_dir, batch_id)


def start_snapshot_refresh(
    ticks: DataFrame, tables: VoteTables, names_path: str, out_dir: str, checkpoint: str,
    every: str = "10 seconds", **trigger,
) -> StreamingQuery:
    trig = trigger or {"processingTime": every}
    return (
        ticks.writeStream.foreachBatch(SnapshotWriter(tables, names_path, out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**trig)
        .start()
    )


def snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    full = T.StructType(list(SNAPSHOT.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(out_dir)


REFRESH_START = dt.datetime(2020, 2, 1, 20, 0, 0, tzinfo=UTC)


def vote_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh tick at 2020-02-01 20:00 UTC over the stored votes; returns the published snapshots."""
    use_utc(spark)
    root = run_folder(spark, "vote_snapshot_refresh")
    tables = VoteTables(os.path.join(root, "votes"))
    stage_votes(read_table(spark, data_dir, "votes"), tables)
    out = os.path.join(root, "snapshots")
    query = start_snapshot_refresh(
        clock(spark, REFRESH_START), tables, table_path(data_dir, "candidate_names"),
        out, os.path.join(root, "checkpoint"), availableNow=True,
    )
    run_to_end(query)
    return snapshots(spark, out).select(*SNAPSHOT.fieldNames())
