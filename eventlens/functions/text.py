"""Text repair."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"


def repair_utf8(raw: Column) -> Column:
    """Decode UTF-8 bytes, dropping every byte that is not part of a valid sequence.

    Equivalent to Python's ``bytes.decode('utf-8', errors='ignore')`` for lines without LF:
    genuine U+FFFD characters are parked on LF, invalid sequences become U+FFFD and are removed,
    then the parked characters are restored. Valid text, CR and control characters are kept.
    Valid lines (nearly all) are passed through after a validity scan.
    """
    text = raw.cast("string")
    parked = F.replace(text, F.lit(REPLACEMENT_CHAR), F.lit("\n"))
    cleaned = F.replace(F.make_valid_utf8(parked), F.lit(REPLACEMENT_CHAR), F.lit(""))
    repaired = F.replace(cleaned, F.lit("\n"), F.lit(REPLACEMENT_CHAR))
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)
