"""Declared schemas of the input tables and the tables the jobs write.

Every read uses one of these; nothing is inferred. Timestamps are instants (``TimestampType``).
"""

from pyspark.sql import types as T

ACCESS_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.BinaryType()),
])

HOST_IP = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("ip", T.StringType()),
])

IP_COUNTRY = T.StructType([
    T.StructField("ip_lo", T.LongType()),
    T.StructField("ip_hi", T.LongType()),
    T.StructField("country", T.StringType()),
])

ARTICLES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

CLICKSTREAM = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("object_id", T.StringType()),
])

VOTE_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
])

VOTES = T.StructType([
    T.StructField("vote_id", T.LongType()),
    T.StructField("candidate", T.StringType()),
    T.StructField("vote_time", T.TimestampType()),
    T.StructField("kiosk_id", T.IntegerType()),
])

CANDIDATE_NAMES = T.StructType([
    T.StructField("candidate", T.StringType()),
    T.StructField("name", T.StringType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("request", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("bytes", T.StringType()),
])

LOG_REJECTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

VOTE_REJECTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "access_lines": ACCESS_LINES,
    "host_ip": HOST_IP,
    "ip_country": IP_COUNTRY,
    "articles": ARTICLES,
    "clickstream": CLICKSTREAM,
    "vote_messages": VOTE_MESSAGES,
    "votes": VOTES,
    "candidate_names": CANDIDATE_NAMES,
}
