"""Vote operators: decode, first-arrival de-duplication, tallies, labels and the nested snapshot.

A vote's key is ``(vote_time, kiosk_id)`` to the microsecond; the candidate is not part of it. The
first message to arrive (lowest ``seq``) wins. First arrival is a mergeable aggregate -- the minimum
of ``(seq, candidate)`` per key -- so it runs as a partial aggregate on every partition and needs no
ordering of the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import bucket_start, ts_literal, utc_text_of
from eventlens.functions.vote_json import body_end, complete_vote, document_fields, encode_vote, field_texts, parse_body, typed_fields
from eventlens.operators.common import evaluate_once
from eventlens.operators.ranking import top_k_per_group

VOTE_KEY = ["vote_time", "kiosk_id"]
CANDIDATE_LIMIT = 1


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages with a ``vote`` struct (NULL when the body does not decode).

    Each step uses the result of the one before it several times, so each is a column of its own: written as one expression, the JSON
    would be parsed again for every use.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # other keys are ignored, repeated or not
    body, end = F.col("body"), F.col("_end")
    ended = evaluate_once(messages, body_end(body), "_end")
    parsed = evaluate_once(ended, parse_body(body, end), "_parts")
    found = evaluate_once(parsed, document_fields(F.col("_parts"), end), "_fields")
    texts = evaluate_once(found, field_texts(F.col("_fields")), "_texts")
    typed = evaluate_once(texts, typed_fields(F.col("_texts"), body), "_typed")
    return evaluate_once(typed, complete_vote(F.col("_typed")), "vote").drop("_end", "_parts", "_fields", "_texts", "_typed")


def accepted(decoded: DataFrame) -> DataFrame:
    """Typed votes of already decoded messages (see :func:`decode_messages`)."""
    return decoded.where(F.col("vote").isNotNull()).select(
        "seq", "message_id", "vote.candidate", "vote.vote_time", "vote.kiosk_id"
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """Undecodable rows of already decoded messages, as stored."""
    return decoded.where(F.col("vote").isNull()).select("seq", "message_id", "body")


def decoded_votes(messages: DataFrame) -> DataFrame:
    """``(seq, message_id, candidate, vote_time, kiosk_id)`` for every decodable message."""
    return accepted(decode_messages(messages))


def message_rejects(messages: DataFrame) -> DataFrame:
    """``(seq, message_id, body)`` of messages that do not decode."""
    return rejected(decode_messages(messages))


def first_arrivals(decoded: DataFrame) -> DataFrame:
    """One row per key: the decoded message with the lowest ``seq`` (its candidate and seq)."""
    best = decoded.groupBy(*VOTE_KEY).agg(F.min(F.struct("seq", "candidate")).alias("_first"))
    return best.select(*VOTE_KEY, F.col("_first.candidate").alias("candidate"), F.col("_first.seq").alias("seq"))


def unseen_votes(first: DataFrame, stored: DataFrame) -> DataFrame:
    """First arrivals whose key is not stored yet (a stored key keeps its row)."""
    return first.join(stored.select(*VOTE_KEY), VOTE_KEY, "left_anti")


def tally(votes: DataFrame) -> DataFrame:
    """``(candidate, votes)``: rows per candidate code, codes compared exactly."""
    return votes.groupBy("candidate").agg(F.count(F.lit(1)).alias("votes"))


def recent_votes(votes: DataFrame, as_of: dt.datetime, minutes: int = 10) -> DataFrame:
    """Votes with ``vote_time >= as_of - minutes``; no upper bound, so future-dated votes count."""
    cutoff = as_of - dt.timedelta(minutes=minutes)
    return votes.where(F.col("vote_time") >= ts_literal(cutoff))


def leaderboard(counts: DataFrame) -> DataFrame:
    """Tally in rank order (votes descending, code ascending), numbered from 1, no limit.

    The tally has one row per candidate code, so ranking it in one window is bounded by the code set.
    """
    order = [F.col("votes").desc(), F.col("candidate").asc()]
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "candidate", "votes"
    )


def label(counts: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``label``: the display name of the code, or the code itself when it is not listed."""
    listed = names.select(F.col("candidate"), F.col("name"))
    joined = counts.join(listed, "candidate", "left")
    return joined.withColumn("label", F.coalesce(F.col("name"), F.col("candidate"))).drop("name")


def distribution(recent: DataFrame, totals: DataFrame, names: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row with ``last_10_minute`` and ``total_vote_count``: refresh time and label-to-votes map.

    Both tallies are labelled, tagged and folded in a single aggregate; an empty tally gives ``{}``.
    """
    stamp = F.lit(utc_text_of(as_of))
    tagged = label(recent, names).withColumn("_which", F.lit("recent")).unionByName(
        label(totals, names).withColumn("_which", F.lit("total"))
    )
    per_label = tagged.groupBy("_which", "label").agg(F.sum("votes").cast("bigint").alias("votes"))

    def packed(which: str):
        entry = F.when(F.col("_which") == which, F.struct(F.col("label"), F.col("votes")))
        return F.map_from_entries(F.coalesce(F.sort_array(F.collect_list(entry)), F.array()))

    folded = per_label.agg(packed("recent").alias("_recent"), packed("total").alias("_total"))

    def snapshot(col: str):
        return F.struct(
            stamp.alias("last_update_time"),
            F.struct(F.col(col).alias("count")).alias("distribution"),
        )

    return folded.select(snapshot("_recent").alias("last_10_minute"), snapshot("_total").alias("total_vote_count"))


def vote_buckets(votes: DataFrame, minutes: int = 10) -> DataFrame:
    """``(bucket_start, candidate, votes)`` over ``minutes``-long buckets aligned to the UTC hour."""
    return votes.groupBy(bucket_start(F.col("vote_time"), minutes).alias("bucket_start"), "candidate").agg(
        F.count(F.lit(1)).alias("votes")
    )


def key_conflicts(decoded: DataFrame) -> DataFrame:
    """Keys whose decoded messages carry two or more candidate codes: sorted codes and message count."""
    per_code = decoded.groupBy(*VOTE_KEY, "candidate").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_code.groupBy(*VOTE_KEY).agg(
        F.sort_array(F.collect_list("candidate")).alias("candidates"),
        F.sum("_n").cast("bigint").alias("messages"),
    )
    return per_key.where(F.size("candidates") >= 2)


def encode_messages(votes: DataFrame) -> DataFrame:
    """``(vote_id, body)``: stored votes rendered as queue messages with microsecond times."""
    return votes.select("vote_id", encode_vote(F.col("candidate"), F.col("vote_time"), F.col("kiosk_id")).alias("body"))


ID_BUCKETS = 1024


def with_new_ids(new_rows: DataFrame, above: int) -> DataFrame:
    """Number new rows ``above + 1``, ``above + 2`` and so on, without gaps.

    Rows are dealt to buckets by a hash of their key and numbered inside each; the buckets' sizes give the
    offsets. The numbers depend on the rows alone, so a task that runs again gives the same ones.
    """
    dealt = new_rows.withColumn("_bucket", F.pmod(F.xxhash64(*VOTE_KEY), F.lit(ID_BUCKETS)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    offsets = dealt.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = offsets.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    placed = dealt.withColumn("_place", F.row_number().over(Window.partitionBy("_bucket").orderBy(*VOTE_KEY)))
    numbered = placed.join(F.broadcast(offsets), "_bucket")
    return numbered.withColumn("vote_id", F.lit(above) + F.col("_offset") + F.col("_place")).drop("_bucket", "_offset", "_place")


def clock_skew(decoded_messages: DataFrame, tolerance_seconds: int = 60, accuracy: int = 10_000) -> DataFrame:
    """Per kiosk: decoded messages, the approximate median, minimum and maximum of enqueue time minus
    vote time (seconds), and how many messages were enqueued more than ``tolerance_seconds`` before
    the time they carry -- only a kiosk clock running ahead produces those.

    The median is a bounded-memory percentile sketch, so a busy kiosk does not hold its messages in
    one task.
    """
    timed = decoded_messages.where(F.col("vote").isNotNull()).select("vote.vote_time", "vote.kiosk_id", "enqueued_at")
    lag = (F.unix_micros("enqueued_at") - F.unix_micros("vote_time")) / F.lit(1_000_000.0)
    return timed.groupBy("kiosk_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx(lag, 0.5, accuracy).alias("median_lag_seconds"),
        F.min(lag).alias("min_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
        F.count(F.when(lag < -tolerance_seconds, 1)).alias("ahead_messages"),
    )


def hourly_deliveries(decoded_messages: DataFrame) -> DataFrame:
    """Per hour of enqueue time: messages, redeliveries (attempt above 1) and undecodable bodies."""
    return decoded_messages.groupBy(bucket_start(F.col("enqueued_at"), 60).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("attempt") > 1, 1)).alias("redeliveries"),
        F.count(F.when(F.col("vote").isNull(), 1)).alias("undecodable"),
    )


def peak_rates(votes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest seconds and the ``k`` busiest minutes of the votes.

    Both granularities are counted in one pass (each vote is counted once per granularity) and
    ranked per granularity with a window group limit, so only the top rows leave each task.
    """
    micros = F.unix_micros("vote_time")
    per_unit = votes.select(
        F.explode(
            F.array(
                F.struct(F.lit("second").alias("granularity"), (micros - F.pmod(micros, F.lit(1_000_000))).alias("_start")),
                F.struct(F.lit("minute").alias("granularity"), (micros - F.pmod(micros, F.lit(60_000_000))).alias("_start")),
            )
        ).alias("_u")
    ).select("_u.granularity", F.timestamp_micros("_u._start").alias("bucket_start"))
    counts = per_unit.groupBy("granularity", "bucket_start").agg(F.count(F.lit(1)).alias("votes"))
    order = [F.col("votes").desc(), F.col("bucket_start").asc()]
    return top_k_per_group(counts, ["granularity"], order, k).select("granularity", "rank", "bucket_start", "votes")


def kiosk_bias(votes: DataFrame, names: DataFrame) -> DataFrame:
    """``(kiosk_id, votes, deviation)``: the chi-square statistic of each kiosk's split against the split of all votes.

    Only votes for candidates in ``names`` count. Candidates that a kiosk never got are expected votes it lacks. Their sum is what its
    other candidates leave of the whole, so no row is made for them, and a split like the whole's gives exactly 0.
    """
    counts = votes.join(names.select("candidate"), "candidate", "left_semi").groupBy("kiosk_id", "candidate").agg(F.count(F.lit(1)).alias("own"))
    totals = counts.groupBy("candidate").agg(F.sum("own").alias("all"))
    totals = totals.withColumn("whole", F.sum("all").over(Window.partitionBy(F.lit(0))))
    # Codes are single characters, so there are few totals, whatever the number of votes.
    shares = counts.join(F.broadcast(totals), "candidate")
    votes_of = F.sum("own").over(Window.partitionBy("kiosk_id"))
    expected = F.col("votes") * F.col("all") / F.col("whole")
    parts = shares.withColumn("votes", votes_of).groupBy("kiosk_id", "votes", "whole").agg(
        F.sum(F.pow(F.col("own") - expected, 2) / expected).alias("off"), F.sum("all").alias("covered")
    )
    lacking = F.col("votes") * (F.col("whole") - F.col("covered")) / F.col("whole")
    return parts.select("kiosk_id", "votes", (F.col("off") + lacking).alias("deviation"))


def reconcile(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Per kiosk, how the keys of stored votes and of decoded messages compare.

    ``stored`` and ``delivered`` count each side's keys; ``matching`` and ``differing`` those on both sides, by whether every message names
    the stored candidate; ``missing`` those only delivered, ``unseen`` those only stored. A key stored more than once has the candidate of
    its lowest id. Each side is first reduced to one row per key.
    """
    sent = decoded.groupBy(*VOTE_KEY).agg(F.min("candidate").alias("_least"), F.max("candidate").alias("_most"))
    kept = stored.groupBy(*VOTE_KEY).agg(F.min(F.struct("vote_id", "candidate")).alias("_kept"))
    both = kept.join(sent, VOTE_KEY, "full")
    is_kept, is_sent = F.col("_kept").isNotNull(), F.col("_least").isNotNull()
    same = (F.col("_kept.candidate") == F.col("_least")) & (F.col("_least") == F.col("_most"))
    return both.groupBy("kiosk_id").agg(
        F.count_if(is_kept).alias("stored"),
        F.count_if(is_sent).alias("delivered"),
        F.count_if(is_kept & is_sent & same).alias("matching"),
        F.count_if(is_kept & is_sent & ~same).alias("differing"),
        F.count_if(~is_kept).alias("missing"),
        F.count_if(~is_sent).alias("unseen"),
    )
