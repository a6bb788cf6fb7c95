"""Vote jobs over the queued messages and the stored votes table.

The standard snapshot time is 2020-02-01 20:00:00 UTC with a ten-minute recent window; tallies
count candidate codes exactly as stored, unknown codes included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import UTC
from eventlens.operators import quality as q
from eventlens.operators import votes as v
from eventlens.session import run_folder, use_utc
from eventlens.sources.tables import read_table, spread

AS_OF = dt.datetime(2020, 2, 1, 20, 0, 0, tzinfo=UTC)
RECENT_MINUTES = 10
BUCKET_MINUTES = 10


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, data_dir, "vote_messages"))


def _votes(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "votes")


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_names")


def vote_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed votes of every decodable message, in arrival (``seq``) order."""
    return v.decoded_votes(_messages(spark, data_dir)).orderBy("seq")


def vote_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose body does not decode, as stored."""
    return v.message_rejects(_messages(spark, data_dir))


def vote_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vote per kiosk and instant: the decoded message with the lowest seq."""
    return v.first_arrivals(v.decoded_votes(_messages(spark, data_dir)))


def new_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-arrived votes whose kiosk and instant are not stored yet."""
    first = v.first_arrivals(v.decoded_votes(_messages(spark, data_dir)))
    return v.unseen_votes(first, _votes(spark, data_dir)).select("vote_time", "kiosk_id", "candidate")


def vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time votes per candidate code in the stored votes."""
    return v.tally(_votes(spark, data_dir))


def votes_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per candidate from ten minutes before the snapshot time on, future-dated included."""
    return v.tally(v.recent_votes(_votes(spark, data_dir), AS_OF, RECENT_MINUTES))


def vote_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time tally in rank order (votes descending, then code), numbered from 1."""
    return v.leaderboard(v.tally(_votes(spark, data_dir))).orderBy("rank")


def labelled_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time tally with display names in place of listed codes."""
    return v.label(v.tally(_votes(spark, data_dir)), _names(spark, data_dir)).select("label", "candidate", "votes")


def vote_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested labelled snapshot of the ten-minute and all-time tallies."""
    votes = _votes(spark, data_dir)
    recent = v.tally(v.recent_votes(votes, AS_OF, RECENT_MINUTES))
    return v.distribution(recent, v.tally(votes), _names(spark, data_dir), AS_OF)


def vote_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per candidate in ten-minute buckets aligned to the UTC hour."""
    return v.vote_buckets(_votes(spark, data_dir), BUCKET_MINUTES)


def vote_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kiosk-and-instant keys whose messages carry two or more candidate codes."""
    return v.key_conflicts(v.decoded_votes(_messages(spark, data_dir))).select(
        "vote_time", "kiosk_id", "candidates", "messages"
    )


def _repeated_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    counts = df.where(~q.any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))


def votes_rules(votes: DataFrame) -> DataFrame:
    """Violation counts of the stored votes' schema constraints."""
    rows = q.row_rule_counts(votes, {
        "not_null": q.any_null(["vote_id", "candidate", "vote_time", "kiosk_id"]),
        "max_length": q.too_long({"candidate": v.CANDIDATE_LIMIT}),
    })
    return q.rule_counts(rows, {"unique_id": _repeated_rows(votes, ["vote_id"]), "unique_key": _repeated_rows(votes, v.VOTE_KEY)})


def votes_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the stored votes' schema constraints."""
    return votes_rules(_votes(spark, data_dir))


def kiosk_vote_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each kiosk's split of votes departs from that of all votes."""
    return v.kiosk_bias(_votes(spark, data_dir), _names(spark, data_dir))


def vote_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored votes against delivered messages, kiosk by kiosk."""
    return v.reconcile(v.decoded_votes(_messages(spark, data_dir)), _votes(spark, data_dir))


def vote_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored votes as queue messages, also written to a landing folder the ingest can read."""
    encoded = v.encode_messages(_votes(spark, data_dir))
    landing = run_folder(spark, "vote_landing")
    encoded.select(
        F.col("vote_id").alias("seq"),
        F.concat(F.lit("vote-"), F.col("vote_id").cast("string")).alias("message_id"),
        "body",
        F.current_timestamp().alias("enqueued_at"),
        F.lit(1).alias("attempt"),
    ).write.mode("errorifexists").parquet(landing)
    return encoded


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each statement computes the same result as the job of the same name, over views named after the
# tables. Tests run them with DuckDB and compare.

VOTE_DECODE_SQL = r"""
WITH m AS (
  SELECT seq, message_id, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
  FROM vote_messages),
f AS (
  SELECT seq, message_id,
    CASE WHEN is_object AND json_type(body, '$.candidate') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
         THEN rtrim(json_extract_string(body, '$.candidate'), ' ') END AS candidate,
    CASE WHEN is_object AND json_type(body, '$.vote_time') = 'VARCHAR'
         THEN json_extract_string(body, '$.vote_time') END AS vt,
    CASE WHEN is_object THEN json_type(body, '$.kiosk_id') END AS kt,
    CASE WHEN is_object THEN json_extract_string(body, '$.kiosk_id') END AS kv
  FROM m),
d AS (
  SELECT seq, message_id, candidate,
    CASE WHEN regexp_full_match(vt, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_cast(vt || '+00' AS TIMESTAMPTZ) END AS vote_time,
    CASE WHEN kt IN ('BIGINT', 'UBIGINT') OR (kt = 'VARCHAR' AND regexp_full_match(kv, '[0-9]+'))
         THEN try_cast(kv AS INTEGER) END AS kiosk_id
  FROM f)
SELECT seq, message_id, candidate, vote_time, kiosk_id FROM d
WHERE length(candidate) = 1 AND vote_time IS NOT NULL AND kiosk_id IS NOT NULL
"""

VOTE_MESSAGE_REJECTS_SQL = f"""
SELECT seq, message_id, body FROM vote_messages
WHERE seq NOT IN (SELECT seq FROM ({VOTE_DECODE_SQL}))
"""

VOTE_DEDUP_SQL = f"""
SELECT vote_time, kiosk_id, arg_min(candidate, seq) AS candidate, min(seq) AS seq
FROM ({VOTE_DECODE_SQL}) GROUP BY vote_time, kiosk_id
"""

NEW_VOTES_SQL = f"""
SELECT d.vote_time, d.kiosk_id, d.candidate FROM ({VOTE_DEDUP_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM votes s WHERE s.vote_time = d.vote_time AND s.kiosk_id = d.kiosk_id)
"""

VOTE_TOTALS_SQL = "SELECT candidate, count(*)::BIGINT AS votes FROM votes GROUP BY candidate"

VOTES_RECENT_SQL = """
SELECT candidate, count(*)::BIGINT AS votes FROM votes
WHERE vote_time >= TIMESTAMPTZ '2020-02-01 19:50:00+00' GROUP BY candidate
"""

VOTE_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY votes DESC, candidate ASC) AS INTEGER) AS rank, candidate, votes
FROM ({VOTE_TOTALS_SQL})
"""

LABELLED_VOTE_TOTALS_SQL = f"""
SELECT coalesce(n.name, t.candidate) AS label, t.candidate, t.votes
FROM ({VOTE_TOTALS_SQL}) t LEFT JOIN candidate_names n ON n.candidate = t.candidate
"""

VOTE_BUCKETS_SQL = """
SELECT to_timestamp(CAST((epoch_us(vote_time) // 600000000) * 600 AS DOUBLE)) AS bucket_start,
       candidate, count(*)::BIGINT AS votes
FROM votes GROUP BY 1, 2
"""

VOTE_KEY_CONFLICTS_SQL = f"""
SELECT vote_time, kiosk_id, list_sort(list(DISTINCT candidate)) AS candidates, count(*)::BIGINT AS messages
FROM ({VOTE_DECODE_SQL}) GROUP BY vote_time, kiosk_id HAVING count(DISTINCT candidate) >= 2
"""

VOTES_CHECK_SQL = """
SELECT 'not_null' AS rule, count(*)::BIGINT AS violations FROM votes
  WHERE vote_id IS NULL OR candidate IS NULL OR vote_time IS NULL OR kiosk_id IS NULL
UNION ALL SELECT 'max_length', count(*)::BIGINT FROM votes WHERE coalesce(length(rtrim(candidate, ' ')) > 1, false)
UNION ALL SELECT 'unique_id', coalesce(sum(n), 0)::BIGINT
  FROM (SELECT count(*) AS n FROM votes WHERE vote_id IS NOT NULL GROUP BY vote_id HAVING count(*) > 1)
UNION ALL SELECT 'unique_key', coalesce(sum(n), 0)::BIGINT
  FROM (SELECT count(*) AS n FROM votes WHERE vote_time IS NOT NULL AND kiosk_id IS NOT NULL
        GROUP BY vote_time, kiosk_id HAVING count(*) > 1)
"""


def kiosk_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kiosk, how far vote times sit from enqueue times; flags kiosks whose clocks run ahead."""
    messages = _messages(spark, data_dir)
    return v.clock_skew(v.decode_messages(messages)).select(
        "kiosk_id", "messages", "median_lag_seconds", "min_lag_seconds", "max_lag_seconds", "ahead_messages",
        (F.col("ahead_messages") > 0).alias("clock_ahead"),
    )


def vote_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue health per hour: messages, redeliveries and undecodable bodies."""
    return v.hourly_deliveries(v.decode_messages(_messages(spark, data_dir)))


VOTE_REDELIVERIES_SQL = f"""
SELECT to_timestamp(CAST((epoch_us(enqueued_at) // 3600000000) * 3600 AS DOUBLE)) AS hour,
       count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE attempt > 1)::BIGINT AS redeliveries,
       count(*) FILTER (WHERE seq NOT IN (SELECT seq FROM ({VOTE_DECODE_SQL})))::BIGINT AS undecodable
FROM vote_messages GROUP BY 1
"""


def peak_vote_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest seconds and minutes of the stored votes, to check ingest capacity."""
    return v.peak_rates(_votes(spark, data_dir)).orderBy("granularity", "rank")


PEAK_VOTE_RATE_SQL = """
WITH u AS (
  SELECT 'second' AS granularity, to_timestamp(CAST(epoch_us(vote_time) // 1000000 AS DOUBLE)) AS bucket_start FROM votes
  UNION ALL
  SELECT 'minute', to_timestamp(CAST((epoch_us(vote_time) // 60000000) * 60 AS DOUBLE)) FROM votes),
c AS (SELECT granularity, bucket_start, count(*) AS votes FROM u GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY granularity ORDER BY votes DESC, bucket_start ASC) AS rank FROM c)
SELECT granularity, CAST(rank AS INTEGER) AS rank, bucket_start, votes::BIGINT AS votes FROM r WHERE rank <= 10
"""

KIOSK_VOTE_BIAS_SQL = """
WITH v AS (SELECT * FROM votes WHERE candidate IN (SELECT candidate FROM candidate_names)),
c AS (SELECT candidate, count(*) AS whole FROM v GROUP BY candidate), k AS (SELECT kiosk_id, count(*) AS votes FROM v GROUP BY kiosk_id),
o AS (SELECT kiosk_id, candidate, count(*) AS own FROM v GROUP BY kiosk_id, candidate),
e AS (SELECT kiosk_id, candidate, votes, votes * whole / (SELECT count(*) FROM v) AS expected FROM k CROSS JOIN c)
SELECT kiosk_id, votes::BIGINT AS votes, sum(pow(coalesce(own, 0) - expected, 2) / expected) AS deviation
FROM e LEFT JOIN o USING (kiosk_id, candidate) GROUP BY kiosk_id, votes
"""

VOTE_RECONCILIATION_SQL = f"""
WITH d AS (SELECT vote_time, kiosk_id, min(candidate) AS least, max(candidate) AS most FROM ({VOTE_DECODE_SQL}) GROUP BY 1, 2),
s AS (SELECT vote_time, kiosk_id, arg_min(candidate, vote_id) AS candidate FROM votes GROUP BY 1, 2)
SELECT kiosk_id, count(s.candidate)::BIGINT AS stored, count(least)::BIGINT AS delivered,
       count(*) FILTER (least = s.candidate AND most = s.candidate)::BIGINT AS matching,
       count(*) FILTER (least <> s.candidate OR most <> s.candidate)::BIGINT AS differing,
       count(*) FILTER (s.candidate IS NULL)::BIGINT AS missing, count(*) FILTER (least IS NULL)::BIGINT AS unseen
FROM d FULL JOIN s USING (vote_time, kiosk_id) GROUP BY kiosk_id
"""
