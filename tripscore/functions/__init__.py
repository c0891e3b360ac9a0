"""Column expressions shared by the operators."""

from tripscore.functions.time import epoch_seconds_to_ntz, hours_between, seconds_between
from tripscore.functions.ids import is_valid_trip_id, loose_trip_id
from tripscore.functions.numeric import missing_if_zero, safe_rate

__all__ = [
    "epoch_seconds_to_ntz",
    "hours_between",
    "seconds_between",
    "is_valid_trip_id",
    "loose_trip_id",
    "missing_if_zero",
    "safe_rate",
]
