"""Streaming jobs over several micro-batches, with restarts and replays, against the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators import votes as v
from eventlens.plans import access_log_jobs, clickstream_jobs, vote_jobs
from eventlens.session import shared_root
from eventlens.sources.schemas import ACCESS_LINES, CLICKSTREAM, VOTE_MESSAGES, VOTES
from eventlens.sources.tables import read_table
from eventlens.streaming import click_stream, log_stream, vote_stream
from tests.conftest import rows_of


def land_in_parts(df, folder, order_col, parts, which=None):
    """Write ``df`` as ``parts`` files (one per micro-batch) in ``order_col`` order; ``which`` picks
    the part numbers (1-based) to land now."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in which or range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))


def landing_files(folder):
    return sorted(p for p in os.listdir(folder) if p.startswith("part"))


def test_vote_ingest_in_batches_with_restart_and_replay(spark, sf0001):
    work = tempfile.mkdtemp(prefix="vote-stream-")
    landing = os.path.join(work, "landing")
    messages = read_table(spark, sf0001, "vote_messages")
    stored = read_table(spark, sf0001, "votes")
    land_in_parts(messages, landing, "seq", 4, which=[1, 2])
    tables = vote_stream.VoteTables(os.path.join(work, "out"))
    vote_stream.stage_votes(stored, tables)

    def run():
        stream = spark.readStream.schema(VOTE_MESSAGES).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
        vote_stream.run_to_end(vote_stream.start_vote_ingest(stream, tables, True, availableNow=True))

    # first two files, then a restart that picks up two more, then a restart with nothing new
    run()
    land_in_parts(messages, landing, "seq", 4, which=[3, 4])
    run()
    run()

    final = vote_stream.kept_votes(spark, tables)
    expected_new = vote_jobs.new_votes(spark, sf0001)
    assert final.count() == stored.count() + expected_new.count()
    assert final.select("vote_id").distinct().count() == final.count()
    stored_max = stored.agg(F.max("vote_id")).first()[0]
    added = final.join(stored.select("vote_time", "kiosk_id"), ["vote_time", "kiosk_id"], "left_anti")
    assert added.agg(F.min("vote_id")).first()[0] > stored_max
    assert rows_of(added.select("vote_time", "kiosk_id", "candidate")) == rows_of(expected_new)
    assert rows_of(final.join(stored, ["vote_id", "candidate", "vote_time", "kiosk_id"], "inner")) == rows_of(stored.select("vote_id", "candidate", "vote_time", "kiosk_id"))
    assert rows_of(vote_stream.quarantined(spark, tables)) == rows_of(vote_jobs.vote_message_rejects(spark, sf0001))

    # a crash after the write but before the commit: Spark replays the last batch on restart, and the
    # replay rewrites only its own partitions (the commit file of this test's own checkpoint is removed)
    before = rows_of(final.select("vote_id", "candidate", "vote_time", "kiosk_id"))
    commits = os.path.join(tables.checkpoint, "ingest", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    assert sorted(int(n) for n in os.listdir(commits) if n.isdigit())[-1] == last
    after = rows_of(vote_stream.kept_votes(spark, tables).select("vote_id", "candidate", "vote_time", "kiosk_id"))
    assert [r[1:] for r in after] == [r[1:] for r in before]
    assert len({r[0] for r in after}) == len(after)


def test_a_key_is_kept_once_whatever_the_order_of_delivery(spark):
    """Made-up messages: one vote sent again in later batches, after a restart and with a lower ``seq``."""
    work = tempfile.mkdtemp(prefix="vote-order-")
    tables = vote_stream.VoteTables(os.path.join(work, "out"))
    vote_stream.stage_votes(spark.createDataFrame([(41, "1", dt.datetime(2020, 2, 1, 9), 1)], VOTES), tables)

    def deliver(number, *votes):
        body = '{{"candidate": "{}", "vote_time": "2020-02-01 {}", "kiosk_id": 3}}'
        rows = [(seq, f"m{seq}", body.format(candidate, time), dt.datetime(2020, 2, 1, 12), 1) for seq, candidate, time in votes]
        spark.createDataFrame(rows, VOTE_MESSAGES).coalesce(1).write.parquet(os.path.join(work, "landing", f"part{number}"))
        stream = spark.readStream.schema(VOTE_MESSAGES).parquet(os.path.join(work, "landing", "*"))
        vote_stream.run_to_end(vote_stream.start_vote_ingest(stream, tables, availableNow=True))

    deliver(1, (20, "2", "12:00:00"), (21, "3", "12:00:00"), (22, "1", "12:00:01"))
    deliver(2, (23, "3", "12:00:00"))
    deliver(3, (5, "1", "12:00:00"), (6, "1", "07:00:00"))
    kept = vote_stream.kept_votes(spark, tables).where("kiosk_id = 3").orderBy("vote_time").collect()
    assert [(row.vote_time.hour, row.vote_time.second, row.candidate) for row in kept] == [(7, 0, "1"), (12, 0, "2"), (12, 1, "1")]
    assert sorted(row.vote_id for row in kept) == [42, 43, 44]  # no gaps
    assert {row.candidate: row.votes for row in vote_stream.running_totals(spark, tables).collect()} == {"1": 2, "2": 1}


def test_ingest_into_a_lasting_folder_resumes(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="vote-target-"), "votes")
    checkpoints = lambda: {name for name in os.listdir(shared_root(spark).removeprefix("file:")) if "eventlens" not in name}
    before = checkpoints()
    first = rows_of(vote_stream.vote_ingest(spark, sf0001, target))
    assert rows_of(vote_stream.vote_ingest(spark, sf0001, target)) == first
    written = [name for name in checkpoints() - before if os.listdir(os.path.join(shared_root(spark).removeprefix("file:"), name))]
    assert not written


def test_vote_stream_tallies_match_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="vote-tally-")
    landing = os.path.join(work, "landing")
    land_in_parts(read_table(spark, sf0001, "vote_messages"), landing, "seq", 3)
    tables = vote_stream.VoteTables(os.path.join(work, "out"))
    vote_stream.stage_votes(spark.createDataFrame([], read_table(spark, sf0001, "votes").schema), tables)
    stream = spark.readStream.schema(VOTE_MESSAGES).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
    vote_stream.run_to_end(vote_stream.start_vote_ingest(stream, tables, False, availableNow=True))
    first = vote_jobs.vote_dedup(spark, sf0001)
    assert rows_of(vote_stream.first_arrivals_so_far(spark, tables)) == rows_of(first)
    assert rows_of(vote_stream.running_totals(spark, tables)) == rows_of(v.tally(first))
    as_of = vote_stream.STREAM_AS_OF
    assert rows_of(vote_stream.running_recent(spark, tables, as_of)) == rows_of(v.tally(v.recent_votes(first, as_of)))
    # a cutoff inside a 10-second bucket is counted exactly as well
    odd_as_of = as_of.replace(second=3, microsecond=250)
    assert rows_of(vote_stream.running_recent(spark, tables, odd_as_of)) == rows_of(v.tally(v.recent_votes(first, odd_as_of)))


def test_log_ingest_and_top_hosts_over_batches(spark, sf0001):
    work = tempfile.mkdtemp(prefix="log-stream-")
    landing = os.path.join(work, "landing")
    lines = read_table(spark, sf0001, "access_lines")
    land_in_parts(lines, landing, "line_no", 3)
    # a shipped copy of some lines arrives much later, in its own file
    lines.where(F.col("line_no") <= 20).coalesce(1).write.parquet(os.path.join(landing, "part99"))

    def stream():
        return spark.readStream.schema(ACCESS_LINES).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))

    out, ck = os.path.join(work, "log"), os.path.join(work, "ck")
    vote_stream.run_to_end(log_stream.start_log_ingest(stream(), out, ck, availableNow=True))
    vote_stream.run_to_end(log_stream.start_log_ingest(stream(), out, ck, availableNow=True))
    parsed, rejected = log_stream.read_ingested(spark, out)
    assert rows_of(parsed) == rows_of(access_log_jobs.access_log_ingest(spark, sf0001))
    assert rows_of(rejected) == rows_of(access_log_jobs.log_rejects(spark, sf0001))

    board = os.path.join(work, "board")
    q = log_stream.start_top_hosts(stream(), access_log_jobs.REPORT_START, access_log_jobs.REPORT_END, board,
                                   os.path.join(work, "ck2"), 10, availableNow=True)
    vote_stream.run_to_end(q)
    got = log_stream.latest_snapshot(spark, board, log_stream.TOP_HOSTS_SCHEMA)
    assert rows_of(got) == rows_of(access_log_jobs.top_hosts(spark, sf0001))


def test_like_counts_over_batches_with_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="click-stream-")
    landing = os.path.join(work, "landing")
    clicks = read_table(spark, sf0001, "clickstream")
    land_in_parts(clicks.withColumn("_o", F.monotonically_increasing_id()), landing, "_o", 3)
    # retried copies arriving later
    clicks.limit(50).coalesce(1).write.parquet(os.path.join(landing, "part98"))
    out, ck = os.path.join(work, "counts"), os.path.join(work, "ck")

    def run():
        stream = spark.readStream.schema(CLICKSTREAM).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
        vote_stream.run_to_end(click_stream.start_like_counts(stream, out, ck, availableNow=True))

    run()
    run()
    got = click_stream.current_like_counts(spark, out)
    day = clickstream_jobs.REPORT_DAY
    assert rows_of(got.where(F.col("day") == F.lit(day)).select("object_id", "like_received")) == rows_of(
        clickstream_jobs.like_counts(spark, sf0001)
    )


def test_named_streams_equal_their_batch_twins_on_odd_rows(spark, odd):
    assert rows_of(log_stream.stream_log_ingest(spark, odd)) == rows_of(access_log_jobs.access_log_ingest(spark, odd))
    assert rows_of(log_stream.stream_top_hosts(spark, odd)) == rows_of(access_log_jobs.top_hosts(spark, odd))
    ingested = vote_stream.vote_ingest(spark, odd)
    stored = read_table(spark, odd, "votes")
    new = vote_jobs.new_votes(spark, odd)
    assert ingested.count() == stored.count() + new.count()
    assert ingested.select("vote_id").distinct().count() == ingested.count()
    assert rows_of(vote_stream.stream_vote_dedup(spark, odd)) == rows_of(vote_jobs.vote_dedup(spark, odd))


def test_stream_table_reads_single_files_and_folders(spark, sf0001):
    from eventlens.sources.tables import stream_table

    folder = tempfile.mkdtemp(prefix="tables-")
    read_table(spark, sf0001, "votes").write.parquet(os.path.join(folder, "votes.parquet"))
    for data_dir in (sf0001, folder):
        out = tempfile.mkdtemp(prefix="sink-")
        query = (
            stream_table(spark, data_dir, "votes").writeStream.format("parquet")
            .option("checkpointLocation", os.path.join(out, "ck")).trigger(availableNow=True)
            .start(os.path.join(out, "rows"))
        )
        vote_stream.run_to_end(query)
        assert spark.read.parquet(os.path.join(out, "rows")).count() == read_table(spark, sf0001, "votes").count()


def test_line_intervals_and_small_index(spark, sf0001):
    keys = spark.createDataFrame(
        [("a", n) for n in [1, 2, 3, 5, 6, 9]] + [("b", n) for n in [7, 8]], "source_file string, line_no bigint"
    )
    got = sorted(tuple(r) for r in log_stream.line_intervals(keys).collect())
    assert got == [("a", 1, 3), ("a", 5, 6), ("a", 9, 9), ("b", 7, 8)]

    work = tempfile.mkdtemp(prefix="log-index-")
    landing = os.path.join(work, "landing")
    lines = read_table(spark, sf0001, "access_lines")
    land_in_parts(lines, landing, "line_no", 2)
    stream = spark.readStream.schema(ACCESS_LINES).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
    out = os.path.join(work, "log")
    vote_stream.run_to_end(log_stream.start_log_ingest(stream, out, os.path.join(work, "ck"), availableNow=True))
    index = spark.read.schema(log_stream.INDEX).parquet(os.path.join(out, "line_index"))
    files = lines.select("source_file").distinct().count()
    assert index.count() <= 4 * files  # a handful of runs per file, not one row per line
    assert index.agg(F.sum(F.col("hi") - F.col("lo") + 1)).first()[0] == lines.select("source_file", "line_no").distinct().count()


def test_log_ingest_replay_after_a_crash_changes_nothing(spark, sf0001):
    work = tempfile.mkdtemp(prefix="log-replay-")
    landing = os.path.join(work, "landing")
    lines = read_table(spark, sf0001, "access_lines")
    land_in_parts(lines, landing, "line_no", 3)
    out, ck = os.path.join(work, "log"), os.path.join(work, "ck")

    def run():
        stream = spark.readStream.schema(ACCESS_LINES).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
        vote_stream.run_to_end(log_stream.start_log_ingest(stream, out, ck, availableNow=True))

    run()
    before = [rows_of(df) for df in log_stream.read_ingested(spark, out)]
    # simulate a crash after the last batch wrote its output but before its commit (this test's own file)
    commits = os.path.join(ck, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    assert [rows_of(df) for df in log_stream.read_ingested(spark, out)] == before
    assert rows_of(log_stream.read_ingested(spark, out)[0]) == rows_of(access_log_jobs.access_log_ingest(spark, sf0001))


def test_line_intervals_are_cut_at_block_edges(spark):
    block = log_stream.LINE_BLOCK
    keys = spark.createDataFrame(
        [("a", n) for n in range(block - 2, block + 3)] + [("a", 5)], "source_file string, line_no bigint"
    )
    got = sorted(tuple(r) for r in log_stream.line_intervals(keys).collect())
    assert got == [("a", 5, 5), ("a", block - 2, block - 1), ("a", block, block + 2)]
