"""Vote messages: JSON text to typed columns and back.

A body decodes when it is a JSON object holding non-null ``candidate``, ``vote_time`` and
``kiosk_id`` (other keys are ignored):

* ``candidate`` -- a JSON string, or a JSON integer taken as its text; trailing spaces are cut and
  exactly one character (code point) must remain;
* ``vote_time`` -- text ``yyyy-MM-dd HH:mm:ss`` with an optional 1-6 digit fraction, a real UTC
  date and time;
* ``kiosk_id`` -- a JSON integer or a string of decimal digits, within the 32-bit signed range.

Parsing uses Spark's VARIANT type, which keeps each value's JSON type. Keys that occur twice are allowed where
``spark.sql.variant.allowDuplicateKeys`` is set, as ``operators.votes.decode_messages`` does.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.timecols import utc_text

# Java's $ also matches before a final line feed; \z does not.
VOTE_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# The parser reads -0 as 0, but the text as written has two characters.
NEGATIVE_ZERO = r'"candidate"\s*:\s*-0\s*[,}]'


FIELDS = "struct<candidate variant, vote_time variant, kiosk_id variant>"


def parse_body(body: Column, end: Column) -> Column:
    """The elements of a JSON array that holds the body and then the text ``end``; NULL when that is not valid JSON.

    The parser ignores text behind the first value, so the body is whole only if exactly these two elements are found (see
    :func:`document_fields`). ``end`` is a hash of the body, which no body can hold.
    """
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), end, F.lit('"]'))), "$", "array<variant>")


def body_end(body: Column) -> Column:
    """The text that :func:`parse_body` puts behind a body."""
    return F.sha2(body, 256)


def document_fields(parts: Column, end: Column) -> Column:
    """The three fields as written, from what :func:`parse_body` found; NULL when the body is not one JSON object."""
    whole = (F.size(parts) == 2) & (F.try_variant_get(F.get(parts, F.lit(1)), "$", "string") == end)
    return F.when(whole, F.try_variant_get(F.get(parts, F.lit(0)), "$", FIELDS))


def field_texts(fields: Column) -> Column:
    """Struct ``<candidate, vote_time, number, digits>``: the fields' texts, NULL where a value has the wrong JSON type.

    A kiosk id is ``number`` if it is a JSON integer and ``digits`` if it is a string.
    """
    text = lambda name, *kinds: F.when(F.schema_of_variant(fields[name]).isin(*kinds), F.try_variant_get(fields[name], "$", "string"))
    return F.struct(
        text("candidate", "STRING", "BIGINT").alias("candidate"), text("vote_time", "STRING").alias("vote_time"),
        text("kiosk_id", "BIGINT").alias("number"), text("kiosk_id", "STRING").alias("digits"),
    )


def typed_fields(texts: Column, body: Column) -> Column:
    """Struct ``<candidate, vote_time, kiosk_id>`` of what :func:`field_texts` found; fields are NULL where they do not decode."""
    candidate = F.rtrim(texts["candidate"])
    # Only a body whose candidate reads as 0 is searched for -0.
    as_written = (texts["candidate"] != "0") | ~body.rlike(NEGATIVE_ZERO)
    vote_time = F.when(texts["vote_time"].rlike(VOTE_TIME_PATTERN), F.concat(texts["vote_time"], F.lit("Z")).try_cast("timestamp"))
    kiosk_id = F.coalesce(texts["number"], F.when(texts["digits"].rlike(r"^[0-9]+\z"), texts["digits"])).try_cast("int")
    return F.struct(
        F.when((F.char_length(candidate) == 1) & as_written, candidate).alias("candidate"), vote_time.alias("vote_time"), kiosk_id.alias("kiosk_id")
    )


def complete_vote(typed: Column) -> Column:
    """The struct of :func:`typed_fields`, or NULL when one of its fields is."""
    return F.when(typed["candidate"].isNotNull() & typed["vote_time"].isNotNull() & typed["kiosk_id"].isNotNull(), typed)


def decode_vote(body: Column) -> Column:
    """Struct ``<candidate, vote_time, kiosk_id>``; NULL when the body does not decode.

    For many messages use ``operators.votes.decode_messages``, which computes each step once.
    """
    end = body_end(body)
    return complete_vote(typed_fields(field_texts(document_fields(parse_body(body, end), end)), body))


def encode_vote(candidate: Column, vote_time: Column, kiosk_id: Column) -> Column:
    """JSON body with candidate (string), vote_time (UTC, six fraction digits) and kiosk_id (integer)."""
    return F.to_json(
        F.struct(
            candidate.cast("string").alias("candidate"),
            utc_text(vote_time).alias("vote_time"),
            kiosk_id.cast("int").alias("kiosk_id"),
        )
    )
