"""Declared schemas of the trip feeds, the lookups and the derived trip tables.

Feeds are always read with a declared schema: inference costs an extra pass over the data and
guesses types differently from file to file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_INT = IntegerType()
_DBL = DoubleType()
_STR = StringType()
_TS = TimestampNTZType()


def _fields(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# Yellow-cab feed, 18 columns in feed order.
YELLOW_SCHEMA = _fields([
    ("VendorID", _INT),
    ("tpep_pickup_datetime", _TS),
    ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _INT),
    ("trip_distance", _DBL),
    ("RatecodeID", _INT),
    ("store_and_fwd_flag", _STR),
    ("PULocationID", _INT),
    ("DOLocationID", _INT),
    ("payment_type", _INT),
    ("fare_amount", _DBL),
    ("extra", _DBL),
    ("mta_tax", _DBL),
    ("tip_amount", _DBL),
    ("tolls_amount", _DBL),
    ("improvement_surcharge", _DBL),
    ("total_amount", _DBL),
    ("congestion_surcharge", _DBL),
])

# A later yellow drop: the 18 yellow columns, then airport_fee.
YELLOW_WIDE_SCHEMA = StructType(YELLOW_SCHEMA.fields + [StructField("airport_fee", _DBL, True)])

# Street-hail (green) feed, 20 columns in its own order.
GREEN_SCHEMA = _fields([
    ("VendorID", _INT),
    ("lpep_pickup_datetime", _TS),
    ("lpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", _STR),
    ("RatecodeID", _INT),
    ("PULocationID", _INT),
    ("DOLocationID", _INT),
    ("passenger_count", _INT),
    ("trip_distance", _DBL),
    ("fare_amount", _DBL),
    ("extra", _DBL),
    ("mta_tax", _DBL),
    ("tip_amount", _DBL),
    ("tolls_amount", _DBL),
    ("ehail_fee", _STR),
    ("improvement_surcharge", _DBL),
    ("total_amount", _DBL),
    ("payment_type", _INT),
    ("trip_type", _INT),
    ("congestion_surcharge", _DBL),
])

# For-hire vehicle trips.
FHV_TRIPS_SCHEMA = _fields([
    ("dispatching_base_num", _STR),
    ("pickup_datetime", _TS),
    ("dropoff_datetime", _TS),
    ("PULocationID", _INT),
    ("DOLocationID", _INT),
    ("SR_Flag", _INT),
])

# For-hire base registry, nested as the JSON records are.
FHV_BASES_SCHEMA = StructType([
    StructField("license_number", _STR, True),
    StructField("entity_name", _STR, True),
    StructField("telephone_number", LongType(), True),
    StructField("shl_endorsed", _STR, True),
    StructField("address", _fields([
        ("Building", _STR), ("Street", _STR), ("City", _STR), ("State", _STR),
        ("Postcode", LongType()),
    ]), True),
    StructField("geo_location", _fields([
        ("Latitude", _DBL), ("Longitude", _DBL), ("Location", _STR),
    ]), True),
    StructField("type_of_base", _STR, True),
    StructField("date", _STR, True),
    StructField("time", _STR, True),
])

TAXI_ZONES_SCHEMA = _fields([
    ("LocationID", _INT), ("Borough", _STR), ("Zone", _STR), ("service_zone", _STR),
])

PAYMENT_TYPES_SCHEMA = _fields([("PaymentTypeID", _INT), ("PaymentType", _STR)])

RATE_CODES_SCHEMA = _fields([("RateCodeID", _INT), ("RateCode", _STR), ("IsApproved", _STR)])

# The 17 conformed trip columns shared by both fleets, in table order.
CONFORMED_COLUMNS = [
    "VendorID", "PickupTime", "DropTime", "PassengerCount", "TripDistance", "RatecodeID",
    "PickupLocationId", "DropLocationId", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge",
]

# Types of the conformed trip columns.
CONFORMED_SCHEMA = StructType([
    StructField(name, dtype, True) for name, dtype in zip(CONFORMED_COLUMNS, [
        _INT, _TS, _TS, _INT, _DBL, _INT, _INT, _INT, _INT, _DBL, _DBL, _DBL, _DBL, _DBL, _DBL,
        _DBL, _DBL])
])

# Lineage columns added by bronze layers and partitioned tables.
LINEAGE_TYPES = {"receipt_time": TimestampType(), "updated": TimestampType(), "source_file": _STR}


@dataclass(frozen=True)
class Feed:
    """One trip feed: its fleet label, its time columns and its declared schema."""

    label: str
    pickup: str
    dropoff: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


YELLOW = Feed("Yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", YELLOW_SCHEMA)
GREEN = Feed("Green", "lpep_pickup_datetime", "lpep_dropoff_datetime", GREEN_SCHEMA)
FEEDS = {"yellow": YELLOW, "green": GREEN}


def feed(name_or_feed: str | Feed) -> Feed:
    """Look a feed up by name ('yellow', 'green') or pass a Feed through."""
    if isinstance(name_or_feed, Feed):
        return name_or_feed
    try:
        return FEEDS[name_or_feed.lower()]
    except KeyError:
        raise ValueError(f"unknown feed {name_or_feed!r}; expected one of {sorted(FEEDS)}") from None
