"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

UTC = dt.timezone.utc


def instant(text: str) -> dt.datetime:
    """Parse an ISO-8601 time with offset (e.g. ``1995-08-18T00:00:01-04:00``) to an aware datetime."""
    value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant (aware datetime or ISO text with offset)."""
    if isinstance(value, str):
        value = instant(value)
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def epoch_micros(value: dt.datetime) -> int:
    delta = value.astimezone(UTC) - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def day_at_offset(ts: Column, offset_minutes: int = 0) -> Column:
    """Calendar date of an instant seen at a fixed UTC offset (0 gives the UTC date)."""
    shifted = F.unix_micros(ts) + F.lit(offset_minutes * 60_000_000)
    day = F.lit(MICROS_PER_DAY)  # in whole numbers: a double can't tell the last microseconds of distant days
    return F.date_from_unix_date(F.call_function("div", shifted - F.pmod(shifted, day), day).cast("int"))


def day_start(day: dt.date, offset_minutes: int = 0) -> dt.datetime:
    """The instant a calendar day starts at a fixed UTC offset."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=UTC)
    return start - dt.timedelta(minutes=offset_minutes)


def bucket_start(ts: Column, minutes: int = 0, seconds: int = 0) -> Column:
    """Start of the interval of ``minutes`` plus ``seconds`` holding ``ts``, aligned to the epoch (hence
    to the UTC hour for widths dividing an hour)."""
    width = (minutes * 60 + seconds) * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff`` in UTC, always six fraction digits (session must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def utc_text_of(value: dt.datetime) -> str:
    """Python-side twin of :func:`utc_text` for parameters such as ``as_of``."""
    return value.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S.%f")


def utc_day_expr(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return day_at_offset(ts, 0)
