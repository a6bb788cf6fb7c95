"""IPv4 text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Four decimal numbers 0 to 255 joined by dots, nothing else.
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def is_ipv4(text: Column) -> Column:
    return F.coalesce(text.rlike(IPV4_PATTERN), F.lit(False))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only (case-insensitive matching 'ignoring ASCII letter case')."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)


def ipv4_number(text: Column) -> Column:
    """Dotted IPv4 text as an unsigned 32-bit number (bigint); NULL when it is not an address."""
    parts = F.split(text, r"\.")
    number = (
        parts.getItem(0).cast("bigint") * F.lit(16777216)
        + parts.getItem(1).cast("bigint") * F.lit(65536)
        + parts.getItem(2).cast("bigint") * F.lit(256)
        + parts.getItem(3).cast("bigint")
    )
    return F.when(is_ipv4(text), number)
