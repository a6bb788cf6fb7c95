"""Streaming access-log jobs: continuous ingest and a running top-hosts board.

Parsing is stateless. A shipped copy of a file may arrive at any later time, so line identity must
be remembered forever. The ingest does not hold one state entry per line: copies come from whole
files shipped again, so it keeps a small index of the line-number intervals already ingested per
file. Each micro-batch anti-joins its lines with the intervals of the files it touches, writes the
new lines (per-batch partitions, rewritten on replay) and appends the intervals of what it wrote,
computed as gaps-and-islands: a file ingested in one piece costs one index row whatever its length.

The running top-hosts board keeps line keys and per-host counts in the checkpointed state store.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators import access_log as al
from eventlens.operators.ranking import by_count_then_key, top_k
from eventlens.plans.access_log_jobs import REPORT_END, REPORT_START, TOP_K
from eventlens.session import run_folder, shared_root, use_rocksdb_state, use_utc
from eventlens.sources.schemas import ACCESS_LOG, LOG_REJECTS
from eventlens.sources.sinks import write_batch
from eventlens.sources.tables import spread, stream_table
from eventlens.streaming.vote_stream import run_to_end

INDEX = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("lo", T.LongType()),
    T.StructField("hi", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
])
OUTPUT_PARTITIONS = ["outcome", "request_date", "batch_id"]
# Line-number block size for the interval index: bounds each gaps-and-islands window group.
LINE_BLOCK = 1_000_000


def parsed_rows(lines: DataFrame) -> DataFrame:
    """Decoded and parsed lines with ``outcome`` ('parsed' or 'rejected') and ``request_date``."""
    parsed = al.parse_access_log(lines)
    ok = F.col("reason").isNull()
    return parsed.select(
        *al.PARSED_COLUMNS,
        F.when(~ok, F.col("line")).alias("line"),
        "reason",
        F.when(ok, F.lit("parsed")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(ok, al.server_day(F.col("ts"))).alias("request_date"),
    )


def line_block(line_no: Column) -> Column:
    """Block of ``LINE_BLOCK`` consecutive line numbers a line falls in."""
    return F.floor(line_no / F.lit(LINE_BLOCK)).cast("long")


def line_intervals(keys: DataFrame) -> DataFrame:
    """``(source_file, lo, hi)``: maximal runs of consecutive line numbers per file and block (gaps and
    islands).

    ``line_no - rank`` is constant along a run of consecutive numbers. The rank is taken per file and
    block of ``LINE_BLOCK`` lines, so a file holding a large share of all lines is spread over many
    window groups; runs are cut at block edges, which costs at most one extra row per block.
    """
    blocked = keys.withColumn("_block", line_block(F.col("line_no")))
    ranked = blocked.select(
        "source_file", "_block", "line_no",
        (
            F.col("line_no")
            - F.row_number().over(Window.partitionBy("source_file", "_block").orderBy("line_no"))
        ).alias("_run"),
    )
    return ranked.groupBy("source_file", "_block", "_run").agg(
        F.min("line_no").alias("lo"), F.max("line_no").alias("hi")
    ).drop("_block", "_run")


class LineIngestWriter:
    """``foreachBatch`` handler: writes lines not ingested before and records their intervals."""

    def __init__(self, out_dir: str, index_dir: str):
        self.out_dir = out_dir
        self.index_dir = index_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_root(spark)
        # The files a batch touches come from the raw rows (one column, no parsing); copies within the
        # batch are equal rows, removed by the distinct.
        files = [r[0] for r in batch.select("source_file").distinct().collect()]
        rows = al.one_per_line(parsed_rows(spread(batch)), batch)
        seen = (
            spark.read.schema(INDEX).parquet(self.index_dir)
            .where((F.col("batch_id") < batch_id) & F.col("source_file").isin(files))
        )
        # Intervals never cross a block, so the join is keyed on (file, block): a hot file is spread
        # over its blocks instead of landing in one task.
        rows_b = rows.withColumn("_block", line_block(F.col("line_no")))
        seen_b = seen.withColumn("_block", line_block(F.col("lo")))
        covered = (
            (rows_b["source_file"] == seen_b["source_file"])
            & (rows_b["_block"] == seen_b["_block"])
            & rows_b["line_no"].between(seen_b["lo"], seen_b["hi"])
        )
        new = rows_b.join(seen_b, covered, "left_anti").drop("_block").withColumn("batch_id", F.lit(batch_id))
        (
            new.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*OUTPUT_PARTITIONS)
            .parquet(self.out_dir)
        )
        written = spark.read.schema(_OUTPUT).parquet(self.out_dir).where(F.col("batch_id") == batch_id)
        write_batch(line_intervals(written.select("source_file", "line_no")), self.index_dir, batch_id)


_OUTPUT = T.StructType(
    list(ACCESS_LOG.fields)
    + [
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)


def spread_stream(lines: DataFrame, spread_to: int | None) -> DataFrame:
    """Round-robin a stream over ``spread_to`` partitions before parsing (for sources that deliver few,
    large partitions, such as single files); ``None`` keeps the source's partitioning."""
    return lines.repartition(spread_to) if spread_to else lines


def start_log_ingest(
    lines: DataFrame, out_dir: str, checkpoint: str, spread_to: int | None = None, **trigger
) -> StreamingQuery:
    """Ingest a stream of raw lines into ``<out>/lines`` (parsed and rejected rows, partitioned by
    outcome, request date and batch) with the interval index in ``<out>/line_index``.

    Micro-batches with fewer partitions than the cluster has cores are spread before parsing, or to
    ``spread_to`` partitions when given.
    """
    trig = trigger or {"processingTime": "1 minute"}
    index_dir = os.path.join(out_dir, "line_index")
    spark = lines.sparkSession
    spark.createDataFrame([], INDEX).write.mode("ignore").partitionBy("batch_id").parquet(index_dir)
    return (
        spread_stream(lines, spread_to)
        .writeStream.foreachBatch(LineIngestWriter(os.path.join(out_dir, "lines"), index_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**trig)
        .start()
    )


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parsed table and quarantine written by :func:`start_log_ingest`."""
    rows = spark.read.schema(_OUTPUT).parquet(os.path.join(out_dir, "lines"))
    parsed = rows.where(F.col("outcome") == "parsed").select(*al.PARSED_COLUMNS)
    rejected = rows.where(F.col("outcome") == "rejected").select(*LOG_REJECTS.fieldNames())
    return parsed, rejected


def running_host_counts(lines: DataFrame, start, end) -> DataFrame:
    """Streaming per-host request counts in ``[start, end)``; line copies count once at any lateness."""
    parsed = al.parse_access_log(lines).where(F.col("reason").isNull())
    in_range = parsed.where(al.in_range(F.col("ts"), start, end)).select("source_file", "line_no", "host")
    return in_range.dropDuplicates(al.LINE_KEY).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))


class TopHostsWriter:
    """``foreachBatch`` handler publishing the current top ``k`` as a versioned snapshot per batch."""

    def __init__(self, out_dir: str, k: int):
        self.out_dir = out_dir
        self.k = k

    def __call__(self, counts: DataFrame, batch_id: int) -> None:
        board = top_k(counts, by_count_then_key("requests", "host"), self.k)
        write_batch(board.select("rank", "host", "requests"), self.out_dir, batch_id)


def start_top_hosts(
    lines: DataFrame, start, end, out_dir: str, checkpoint: str, k: int = 10, spread_to: int | None = None, **trigger
) -> StreamingQuery:
    """Keep per-host counts in the state store and publish the top ``k`` after every micro-batch.

    Complete mode re-emits the per-host table (bounded by the number of hosts, not by lines).
    """
    trig = trigger or {"processingTime": "1 minute"}
    return (
        running_host_counts(spread_stream(lines, spread_to), start, end)
        .writeStream.outputMode("complete")
        .foreachBatch(TopHostsWriter(out_dir, k))
        .option("checkpointLocation", checkpoint)
        .trigger(**trig)
        .start()
    )


def latest_snapshot(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Rows of the most recent ``batch_id=N`` snapshot folder."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    snaps = spark.read.schema(full).parquet(out_dir)
    last = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.where(F.col("batch_id") == F.lit(last)).select(*schema.fieldNames())


# ---------------------------------------------------------------- named jobs

def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log through parsing into a parsed table and a quarantine; return the parsed table."""
    use_utc(spark)
    root = run_folder(spark, "stream_log_ingest")
    out = os.path.join(root, "log")
    lines = stream_table(spark, data_dir, "access_lines")
    run_to_end(start_log_ingest(lines, out, os.path.join(root, "checkpoint"), availableNow=True))
    return read_ingested(spark, out)[0]


TOP_HOSTS_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("host", T.StringType()),
    T.StructField("requests", T.LongType()),
])


def stream_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running top ten hosts of the report range; returns the board after the stream drains."""
    use_utc(spark)
    use_rocksdb_state(spark)
    root = run_folder(spark, "stream_top_hosts")
    out = os.path.join(root, "board")
    query = start_top_hosts(
        stream_table(spark, data_dir, "access_lines"), REPORT_START, REPORT_END, out,
        os.path.join(root, "checkpoint"), TOP_K, spread_to=spark.sparkContext.defaultParallelism, availableNow=True,
    )
    run_to_end(query)
    return latest_snapshot(spark, out, TOP_HOSTS_SCHEMA)
