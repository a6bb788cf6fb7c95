"""Running per-day like counts over a clickstream stream.

Retried copies are identical in all four columns; the state store remembers every like row seen
(no watermark, since rows arrive days late) and counts per (day, article) are kept in the same
checkpointed state. Update mode emits only the groups a batch changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.clickstream import EVENT_COLUMNS, LIKE_ARTICLE, utc_day
from eventlens.session import run_folder, use_rocksdb_state, use_utc
from eventlens.sources.sinks import write_batch
from eventlens.sources.tables import stream_table
from eventlens.streaming.vote_stream import run_to_end

UPDATES = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("object_id", T.StringType()),
    T.StructField("like_received", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def running_like_counts(clicks: DataFrame) -> DataFrame:
    likes = clicks.where(F.col("action") == LIKE_ARTICLE).select(*EVENT_COLUMNS).dropDuplicates(EVENT_COLUMNS)
    return likes.groupBy(utc_day(F.col("ts")).alias("day"), "object_id").agg(
        F.count(F.lit(1)).alias("like_received")
    )


def start_like_counts(clicks: DataFrame, out_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Write each batch's changed (day, article) counts to its own ``batch_id=N`` folder."""
    trig = trigger or {"processingTime": "1 minute"}
    return (
        running_like_counts(clicks)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, out_dir, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**trig)
        .start()
    )


def current_like_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest count of every (day, article): counts only grow, so the latest is the largest."""
    updates = spark.read.schema(UPDATES).parquet(out_dir)
    return updates.groupBy("day", "object_id").agg(F.max("like_received").alias("like_received"))


def stream_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day like counts for every article after the clickstream has streamed through."""
    use_utc(spark)
    use_rocksdb_state(spark)
    root = run_folder(spark, "stream_like_counts")
    out = os.path.join(root, "counts")
    run_to_end(start_like_counts(stream_table(spark, data_dir, "clickstream"), out, os.path.join(root, "checkpoint"), availableNow=True))
    return current_like_counts(spark, out)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Once the whole clickstream has streamed through, the running counts equal this statement.

STREAM_LIKE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, object_id, count(*)::BIGINT AS like_received
FROM (SELECT DISTINCT user_id, ts, action, object_id FROM clickstream WHERE action = 'LIKE_ARTICLE')
GROUP BY 1, 2
"""
