"""Vote ingest as a streaming job: decode, quarantine, first arrival wins, stored keys are kept.

The table of kept votes is also the memory of the keys seen: a micro-batch reduces its messages to one row per
``(vote_time, kiosk_id)`` and adds those that no earlier batch, and no vote stored before, has. Neither
clocks nor the order of delivery decide, no key expires, and late votes of any age are accepted. Only the dates
that the batch's votes fall on are read back.

A batch's votes, tallies and undecodable messages come into force together, with its number (see
``sources.lasting``). The checkpoint commit follows: rows are committed before messages are acknowledged. A batch that is
delivered again after a stop is known by its number and adds nothing. Folders of small batches are folded into larger ones.

Running tallies are kept per candidate and per 10-second bucket, so they are read from a few small rows instead of the whole
table, and the largest id is noted, so id assignment never scans the table.
"""

from __future__ import annotations

import datetime as dt
import os
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.timecols import UTC, bucket_start, epoch_micros, ts_literal, utc_day_expr
from eventlens.operators import votes as v
from eventlens.operators.ranking import cumulative_rank
from eventlens.plans.vote_jobs import VOTE_DEDUP_SQL
from eventlens.session import run_folder, use_utc
from eventlens.sources.lasting import LastingTables, Listing
from eventlens.sources.schemas import VOTE_MESSAGES, VOTE_REJECTS, VOTES
from eventlens.sources.tables import read_table, stream_table

BUCKET_SECONDS = 10
#: One task sorts and writes a file, so a folding of a busy date is shared by as many tasks as it has files.
ROWS_PER_FILE = 2_000_000

#: ``seq`` is null for votes that were stored before the ingest began.
KEPT = T.StructType([*VOTES.fields, T.StructField("seq", T.LongType())])
TALLY = T.StructType([T.StructField("candidate", T.StringType()), T.StructField("votes", T.LongType())])
BUCKETS = T.StructType([T.StructField("bucket_start", T.TimestampType()), T.StructField("stored", T.BooleanType()), *TALLY.fields])


@dataclass(frozen=True)
class VoteTables:
    """The folder of one vote ingest. Its tables: kept votes, tallies by bucket and in all, and rejected messages."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def open(self, spark: SparkSession) -> LastingTables:
        return LastingTables(spark, posixpath.join(self.root, "tables"))


def _with_votes(tables: LastingTables, listing: Listing, votes: DataFrame, stored: bool) -> Listing:
    """Enter ``votes`` (columns of ``KEPT``) and their tallies by bucket."""
    listing = tables.add(listing, "votes", votes, utc_day_expr(F.col("vote_time")), ["vote_time"])
    tallied = votes.groupBy(bucket_start(F.col("vote_time"), seconds=BUCKET_SECONDS).alias("bucket_start"), "candidate")
    tallied = tallied.agg(F.count(F.lit(1)).alias("votes")).select("bucket_start", F.lit(stored).alias("stored"), "candidate", "votes")
    return tables.add(listing, "buckets", tallied, utc_day_expr(F.col("bucket_start")))


def stage_votes(stored: DataFrame, tables: VoteTables) -> None:
    """Begin with the stored votes (none will do), their tally and their largest id."""
    store = tables.open(stored.sparkSession)
    listing = _with_votes(store, Listing(), stored.select(*VOTES.fieldNames(), F.lit(None).cast("bigint").alias("seq")), stored=True)
    high = stored.agg(F.max("vote_id")).first()[0] or 0
    listing.notes = {"batch": -1, "max_id": high, "stored": dict(v.tally(stored).collect()), "added": {}}  # codes are single characters
    store.publish(listing)


class FirstArrivalWriter:
    """``foreachBatch`` handler: adds the votes of a micro-batch whose keys are new."""

    def __init__(self, tables: VoteTables, assign_ids: bool = True):
        self.tables = tables
        self.assign_ids = assign_ids
        self._store: LastingTables | None = None

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        store = self._store = self._store or self.tables.open(messages.sparkSession)
        listing = store.newest()
        if listing.notes["batch"] >= batch_id:
            return
        decoded = v.decode_messages(messages).persist()
        first = v.first_arrivals(v.accepted(decoded)).persist()
        new = None
        try:
            days = [row[0] for row in first.select(utc_day_expr(F.col("vote_time")).cast("string")).distinct().collect()]
            new = v.unseen_votes(first, store.read("votes", KEPT, days, listing)).persist()
            above, added = listing.notes["max_id"], listing.notes["added"]
            for candidate, votes in v.tally(new).collect():
                added[candidate] = added.get(candidate, 0) + votes
                listing.notes["max_id"] += votes if self.assign_ids else 0
            listing.notes["batch"] = batch_id
            numbered = v.with_new_ids(new, above) if self.assign_ids else new.withColumn("vote_id", F.lit(None).cast("bigint"))
            listing = _with_votes(store, listing, numbered.select(*KEPT.fieldNames()), stored=False)
            store.publish(store.add(listing, "rejects", v.rejected(decoded)))
        finally:
            for rows in (decoded, first, new):
                if rows is not None:
                    rows.unpersist()
        self.fold()

    def fold(self, everything: bool = False) -> None:
        """Fold the folders of small batches; see ``LastingTables.fold``."""
        store = self._store or self.tables.open(SparkSession.active())
        store.fold("votes", KEPT, v.VOTE_KEY, ROWS_PER_FILE, everything)
        store.fold("buckets", BUCKETS, ["bucket_start", "candidate"], ROWS_PER_FILE, everything)
        store.fold("rejects", VOTE_REJECTS, ["seq"], ROWS_PER_FILE, everything)
        if everything:
            store.remove_replaced()


def start_vote_ingest(
    messages: DataFrame, tables: VoteTables, assign_ids: bool = True, spread_to: int | None = None, **trigger
) -> StreamingQuery:
    """Start the ingest of a vote-message stream into ``tables`` (see :func:`stage_votes`).

    ``trigger`` defaults to ``processingTime='10 seconds'``; ``spread_to`` round-robins micro-batches
    from sources with few partitions before decoding.
    """
    source = messages.repartition(spread_to) if spread_to else messages
    return (
        source.writeStream.foreachBatch(FirstArrivalWriter(tables, assign_ids))
        .option("checkpointLocation", os.path.join(tables.checkpoint, "ingest"))
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to drain their sources, surfacing any failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def read_kept(spark: SparkSession, tables: VoteTables, days: list[str] | None = None) -> DataFrame:
    return tables.open(spark).read("votes", KEPT, days)


def kept_votes(spark: SparkSession, tables: VoteTables) -> DataFrame:
    return read_kept(spark, tables).select(*VOTES.fieldNames())


def first_arrivals_so_far(spark: SparkSession, tables: VoteTables) -> DataFrame:
    return read_kept(spark, tables).where("seq is not null").select("vote_time", "kiosk_id", "candidate", "seq")


def quarantined(spark: SparkSession, tables: VoteTables) -> DataFrame:
    """Messages the ingest could not decode."""
    return tables.open(spark).read("rejects", VOTE_REJECTS)


def running_totals(spark: SparkSession, tables: VoteTables, with_stored: bool = False) -> DataFrame:
    """Current all-time tally, a row per candidate; ``with_stored`` includes the votes stored before the ingest began."""
    notes = tables.open(spark).newest().notes
    rows = [*notes["added"].items(), *(notes["stored"].items() if with_stored else ())]
    return spark.createDataFrame(rows, TALLY).groupBy("candidate").agg(F.sum("votes").cast("bigint").alias("votes"))


def running_recent(spark: SparkSession, tables: VoteTables, as_of: dt.datetime, minutes: int = 10, with_stored: bool = False) -> DataFrame:
    """Tally of kept votes with ``vote_time >= as_of - minutes`` (no upper bound).

    Whole 10-second buckets from the cutoff on come from the tallies by bucket; if the cutoff falls inside a
    bucket, that bucket's part is counted exactly from the kept votes of its date.
    """
    store = tables.open(spark)
    listing = store.newest()
    cutoff = as_of - dt.timedelta(minutes=minutes)
    width = BUCKET_SECONDS * 1_000_000
    cut = epoch_micros(cutoff)
    first_whole = F.timestamp_micros(F.lit(cut + (-cut) % width))
    day = cutoff.astimezone(UTC).date().isoformat()
    since = [part for part in listing.tables.get("buckets", {}) if part >= day]
    counted = F.lit(with_stored) | ~F.col("stored")
    parts = store.read("buckets", BUCKETS, since, listing).where(counted & (F.col("bucket_start") >= first_whole)).select("candidate", "votes")
    if cut % width:
        edge = store.read("votes", KEPT, [day], listing).where((F.col("vote_time") >= ts_literal(cutoff)) & (F.col("vote_time") < first_whole))
        parts = parts.unionByName(v.tally(edge if with_stored else edge.where("seq is not null")))
    return parts.groupBy("candidate").agg(F.sum("votes").cast("bigint").alias("votes"))


# ---------------------------------------------------------------- named jobs

def _staged(spark: SparkSession, data_dir: str, folder: str, stored: bool) -> VoteTables:
    """The tables in ``folder``, begun if they are not there yet."""
    use_utc(spark)
    tables = VoteTables(folder)
    if not tables.open(spark).newest().number:
        stage_votes(read_table(spark, data_dir, "votes") if stored else spark.createDataFrame([], VOTES), tables)
    return tables


def _run(spark: SparkSession, data_dir: str, folder: str, stored: bool, assign_ids: bool, files_per_batch: int | None = None) -> VoteTables:
    tables = _staged(spark, data_dir, folder, stored)
    messages = stream_table(spark, data_dir, "vote_messages", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    run_to_end(start_vote_ingest(messages, tables, assign_ids, spread_to=cores, availableNow=True))
    return tables


def vote_ingest(spark: SparkSession, data_dir: str, target: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the queued messages into a copy of the stored votes table; return the final table.

    ``target`` names a lasting folder for the tables: the first run copies the stored votes there, later runs
    go on where the last one ended. Without it each run takes a fresh folder. ``files_per_batch`` bounds a micro-batch.
    """
    folder = target or run_folder(spark, "vote_ingest")
    return kept_votes(spark, _run(spark, data_dir, folder, stored=True, assign_ids=True, files_per_batch=files_per_batch))


def vote_compaction(spark: SparkSession, data_dir: str, batches: int = 20) -> DataFrame:
    """Ingest the queue in many small batches of equal size, folding their files along the way; votes and files per date.

    Batches follow the order of delivery. There is one per message if there are fewer messages than ``batches``.
    """
    folder = run_folder(spark, "vote_compaction")
    tables = _staged(spark, data_dir, folder, stored=True)
    messages = read_table(spark, data_dir, "vote_messages")
    count = messages.count()
    many = min(batches, count)
    queue = cumulative_rank(messages, [F.col("seq")], "attempt")
    batch = F.floor((F.col("rank") - 1) * many / count).cast("int")
    # Ranked rows lie in ranges of seq, so each task writes to a few neighbouring batches and no further shuffle is needed.
    queue.select(*VOTE_MESSAGES.fieldNames(), batch.alias("batch")).write.partitionBy("batch").parquet(posixpath.join(folder, "queue"))
    writer = FirstArrivalWriter(tables)
    for k in range(many):
        messages = spark.read.schema(VOTE_MESSAGES).parquet(posixpath.join(folder, "queue", f"batch={k}"))
        writer(messages.repartition(spark.sparkContext.defaultParallelism), k)
    writer.fold(everything=True)
    kept = read_kept(spark, tables).select(utc_day_expr(F.col("vote_time")).alias("vote_date"), F.col("_metadata.file_path").alias("file"))
    per_file = kept.groupBy("vote_date", "file").agg(F.count(F.lit(1)).alias("votes"))
    return per_file.groupBy("vote_date").agg(F.sum("votes").alias("votes"), F.count(F.lit(1)).alias("files"))


def stream_vote_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival per kiosk and instant over the message stream (stored votes play no part)."""
    tables = _run(spark, data_dir, run_folder(spark, "stream_vote_dedup"), stored=False, assign_ids=False)
    return first_arrivals_so_far(spark, tables)


def stream_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running all-time tally of the de-duplicated message stream."""
    tables = _run(spark, data_dir, run_folder(spark, "stream_vote_totals"), stored=False, assign_ids=False)
    return running_totals(spark, tables)


STREAM_AS_OF = dt.datetime(2020, 2, 2, 8, 0, 0, tzinfo=UTC)


def stream_votes_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing ten-minute tally of the de-duplicated message stream at 2020-02-02 08:00 UTC."""
    tables = _run(spark, data_dir, run_folder(spark, "stream_votes_recent"), stored=False, assign_ids=False)
    return running_recent(spark, tables, STREAM_AS_OF)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Once the whole message table has streamed through, the streaming jobs equal these statements.

STREAM_VOTE_DEDUP_SQL = VOTE_DEDUP_SQL

STREAM_VOTE_TOTALS_SQL = f"""
SELECT candidate, count(*)::BIGINT AS votes FROM ({STREAM_VOTE_DEDUP_SQL}) GROUP BY candidate
"""

STREAM_VOTES_RECENT_SQL = f"""
SELECT candidate, count(*)::BIGINT AS votes FROM ({STREAM_VOTE_DEDUP_SQL})
WHERE vote_time >= TIMESTAMPTZ '2020-02-02 07:50:00+00' GROUP BY candidate
"""
