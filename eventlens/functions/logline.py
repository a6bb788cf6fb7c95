"""Grammar of a Common Log Format line, as column expressions.

A line parses when ``(\\S+) - - \\[(.*)\\] "(.*)" (\\S+) (\\S+)`` matches somewhere in it (leftmost
match, greedy groups, white space in the Unicode sense, ``.`` matching every character including
CR) and the bracketed time reads as ``d/MMM/yyyy:HH:mm:ss`` plus a ``+hhmm``/``-hhmm`` offset with a
real calendar date. Month names are English abbreviations in any letter case.

All five captures come from a single regex evaluation: the line is rewritten to
``MARK SEP g1 SEP g2 SEP g3 SEP g4 SEP g5`` by one anchored ``regexp_replace`` (``^.*?`` finds the
same leftmost match as a search) and split on ``SEP``: six parts mean a match, one part means none. To keep the separator unambiguous, every U+0001 in the line is first
escaped as U+0001 U+0002; after escaping, U+0001 is always followed by U+0002, so neither the marker
(U+0001 U+0004) nor the separator (U+0001 U+0003) can occur in the text. The escapes contain no
white space and none of the pattern's literal characters, so they do not change what matches.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex flags: (?s) lets '.' match every character, (?U) makes \S Unicode-aware.
WHOLE_LINE_PATTERN = r'(?sU)^.*?(\S+) - - \[(.*)\] "(.*)" (\S+) (\S+).*$'
TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"

FIELDS = ("host", "time_text", "request", "response", "bytes")

_ESC = "\x01"
_ESCAPED = "\x01\x02"
_SEP = "\x01\x03"
_MARK = "\x01\x04"


def line_captures(line: Column) -> Column:
    """Array ``[MARK, g1, .., g5]`` of the line pattern's captures (escaped), or ``[line]`` when the
    pattern matches nowhere; see the module notes."""
    escaped = F.replace(line, F.lit(_ESC), F.lit(_ESCAPED))
    template = _MARK + "".join(f"{_SEP}${i}" for i in range(1, 6))
    return F.split(F.regexp_replace(escaped, WHOLE_LINE_PATTERN, template), _SEP)


def captures_matched(captures: Column) -> Column:
    """True when the line pattern matched."""
    return F.size(captures) == len(FIELDS) + 1


def capture(captures: Column, name: str) -> Column:
    """One capture (unescaped) from :func:`line_captures` output; NULL when the pattern did not match."""
    value = F.replace(F.get(captures, FIELDS.index(name) + 1), F.lit(_ESCAPED), F.lit(_ESC))
    return F.when(captures_matched(captures), value)


def log_time(time_text: Column) -> Column:
    """The instant a bracketed log time names, or NULL when it is not a valid date, time and offset."""
    return F.try_to_timestamp(time_text, F.lit(TIME_FORMAT))
