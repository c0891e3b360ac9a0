"""Time arithmetic on wall-clock (TIMESTAMP_NTZ) columns.

All sample times are UTC wall-clock values without a zone.  Differences are
taken in microseconds so they are exact, and epoch seconds are converted by
adding to the epoch as a wall-clock value, which never depends on the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)
MICROS_PER_HOUR = 3.6e9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    """The epoch as a TIMESTAMP_NTZ literal."""
    return F.lit(_EPOCH).cast("timestamp_ntz")


def epoch_seconds_to_ntz(seconds) -> Column:
    """Integer epoch seconds as a UTC wall-clock TIMESTAMP_NTZ; NULL outside the years 1 to 9999."""
    whole = _col(seconds).cast("long")
    return F.when(whole.between(-62_135_596_800, 253_402_300_799), F.timestamp_add("SECOND", whole, epoch_ntz()))


def micros_between(start, end) -> Column:
    """Exact difference in microseconds."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def hours_between(start, end) -> Column:
    """Exact difference in hours: microseconds divided by 3.6e9, unrounded."""
    return micros_between(start, end) / F.lit(MICROS_PER_HOUR)


def seconds_between(start, end) -> Column:
    """Difference in seconds, to the microsecond."""
    return micros_between(start, end) / F.lit(1e6)
