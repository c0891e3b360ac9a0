"""Trip id checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed trip id: exactly 32 lower-case hexadecimal digits.
TRIP_ID_PATTERN = r"^[0-9a-f]{32}$"


def is_valid_trip_id(c) -> Column:
    """True for exactly 32 lower-case hexadecimal digits."""
    col = F.col(c) if isinstance(c, str) else c
    # The length test guards against the pattern's end anchor accepting a
    # trailing line break.
    return (F.length(col) == 32) & col.rlike(TRIP_ID_PATTERN)


def loose_trip_id(c) -> Column:
    """Trip id with surrounding white space removed and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
