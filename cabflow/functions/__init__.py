"""Column expressions shared by batch and streaming jobs. All are built-in Spark functions, so
they stay inside generated code."""

from cabflow.functions.measures import cast_measures, round_money
from cabflow.functions.predicates import (
    costly_trip,
    light_trip,
    loaded_trip,
    long_trip,
    midnight_trip,
    nonzero_trip,
    positive_trip,
    valid_trip_month,
    valid_trip_strict,
    valid_trip_year,
)
from cabflow.functions.timefuncs import (
    day_label,
    in_month,
    in_year,
    month_name,
    parse_timestamp,
    pickup_hour,
    pickup_month,
    reformat_timestamp,
    timestamp_text,
    trip_hours,
    trip_seconds,
    ntz,
)

__all__ = [
    "cast_measures", "round_money", "costly_trip", "light_trip", "loaded_trip", "long_trip",
    "midnight_trip", "nonzero_trip", "positive_trip", "valid_trip_month", "valid_trip_strict",
    "valid_trip_year", "day_label", "in_month", "in_year", "month_name", "parse_timestamp",
    "pickup_hour", "pickup_month", "reformat_timestamp", "timestamp_text", "trip_hours",
    "trip_seconds", "ntz",
]
