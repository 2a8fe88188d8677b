"""Named cleaning profiles and trip segments as Column predicates.

Profiles look alike but differ; each keeps a row only when its predicate is true, so a null in
any tested column drops the row (SQL ``WHERE`` semantics). Counting with ``count_if`` over the
same predicate gives the number of rows a filter would keep.

| Condition                    | valid_trip_year | valid_trip_month | valid_trip_strict | nonzero_trip | positive_trip |
| pickup != drop-off           | yes             | yes              | yes               | yes          | yes           |
| passengers, distance, total  | > 0             | > 0              | > 0               | != 0         | > 0 (total > min) |
| fare_amount                  | > 0             | > 0              | > 0               |              |               |
| pickup period                | year            | month            | year              |              |               |
| drop-off period              |                 |                  | year              |              |               |
| both location ids not null   | yes             |                  | yes               |              |               |
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabflow.functions.timefuncs import in_month, in_year, pickup_hour
from cabflow.schemas import Feed, feed as _feed


def _distinct_times(pickup: str, dropoff: str) -> Column:
    # Both non-null and different; the comparison alone is null when either side is null.
    return F.col(pickup).isNotNull() & F.col(dropoff).isNotNull() & (F.col(pickup) != F.col(dropoff))


def _positive_measures(passengers: str = "passenger_count", distance: str = "trip_distance",
                       fare: str | None = "fare_amount", total: str = "total_amount") -> Column:
    cond = (F.col(passengers) > 0) & (F.col(distance) > 0) & (F.col(total) > 0)
    if fare is not None:
        cond = cond & (F.col(fare) > 0)
    return cond


def valid_trip_year(feed: str | Feed = "yellow", year: int = 2019) -> Column:
    """Batch-ETL cleaning: distinct non-null times, pickup in ``year``, positive passengers,
    distance, fare and total, and both location ids present."""
    f = _feed(feed)
    return (_distinct_times(f.pickup, f.dropoff) & in_year(f.pickup, year)
            & _positive_measures()
            & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())


def broken_rules(feed: str | Feed = "yellow", year: int = 2019) -> Column:
    """Names of the batch-ETL rules that a trip breaks, comma-joined in a fixed order; empty for a
    trip that ``valid_trip_year`` keeps. A rule is broken unless it is true."""
    f = _feed(feed)
    rules = {
        "pickup_time": F.col(f.pickup).isNotNull(), "drop_time": F.col(f.dropoff).isNotNull(),
        "times_differ": F.col(f.pickup) != F.col(f.dropoff), "pickup_year": in_year(f.pickup, year),
        **{c: F.col(c) > 0 for c in ("passenger_count", "trip_distance", "fare_amount", "total_amount")},
        "pickup_location": F.col("PULocationID").isNotNull(), "drop_location": F.col("DOLocationID").isNotNull(),
    }
    return F.concat_ws(",", *[F.when(~F.coalesce(rule, F.lit(False)), name) for name, rule in rules.items()])


def valid_trip_month(feed: str | Feed = "yellow", year: int = 2019, month: int = 6) -> Column:
    """Vendor-analysis cleaning: as the batch profile, but the pickup must fall in one month
    and location ids are not tested."""
    f = _feed(feed)
    return _distinct_times(f.pickup, f.dropoff) & in_month(f.pickup, year, month) & _positive_measures()


def valid_trip_strict(feed: str | Feed = "yellow", year: int = 2019) -> Column:
    """SQL-style cleaning: the batch profile plus a drop-off in the same year."""
    f = _feed(feed)
    return valid_trip_year(f, year) & in_year(f.dropoff, year)


def nonzero_trip(pickup: str = "tpep_pickup_datetime",
                 dropoff: str = "tpep_dropoff_datetime") -> Column:
    """Multi-hop silver check: distinct times and non-null, non-zero passengers, distance and
    total. Negative values pass."""
    return ((F.col(pickup) != F.col(dropoff)) & (F.col("passenger_count") != 0)
            & (F.col("trip_distance") != 0) & (F.col("total_amount") != 0))


def positive_trip(min_total: float = 0.0, pickup: str = "tpep_pickup_datetime",
                  dropoff: str = "tpep_dropoff_datetime") -> Column:
    """Positive passengers and distance, total above ``min_total``, distinct times."""
    return ((F.col(pickup) != F.col(dropoff)) & (F.col("passenger_count") > 0)
            & (F.col("trip_distance") > 0) & (F.col("total_amount") > F.lit(min_total)))


# Trip segments used by the fleet reports and the raw-table views.
def light_trip(passengers: str = "PassengerCount", most: int = 2) -> Column:
    """At most ``most`` passengers."""
    return F.col(passengers) <= most


def loaded_trip(passengers: str = "PassengerCount", least: int = 4) -> Column:
    """At least ``least`` passengers."""
    return F.col(passengers) >= least


def midnight_trip(pickup: str = "PickupTime", before_hour: int = 4) -> Column:
    """Pickup wall-clock hour from 0 up to, not including, ``before_hour``."""
    h = pickup_hour(pickup)
    return (h >= 0) & (h < before_hour)


def long_trip(distance: str = "trip_distance", miles: float = 5.0) -> Column:
    """At least ``miles`` miles."""
    return F.col(distance) >= miles


def costly_trip(total: str = "total_amount", dollars: float = 50.0) -> Column:
    """Charged more than ``dollars``."""
    return F.col(total) > dollars
