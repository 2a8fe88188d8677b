"""Conform the trip feeds to shared column names, tag the fleet and add lineage columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.schemas import CONFORMED_COLUMNS, Feed, feed as _feed

# Raw feed column -> conformed trip-table column, for the columns that are renamed.
_CONFORMED_NAMES = {
    "passenger_count": "PassengerCount",
    "trip_distance": "TripDistance",
    "PULocationID": "PickupLocationId",
    "DOLocationID": "DropLocationId",
}

# Raw feed column -> SQL-style column name, for the columns that are renamed.
_SQL_STYLE_NAMES = {
    "PULocationID": "PickupLocationID",
    "DOLocationID": "DropLocationID",
}

_MEASURES = [
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]


def conform_trips(df: DataFrame, feed: str | Feed = "yellow", *more: str) -> DataFrame:
    """Keep the 17 shared trip columns under their conformed names, and the columns in ``more``.

    ``store_and_fwd_flag`` is dropped, and so are green's ``ehail_fee`` and ``trip_type``.
    Columns are bound by name, so the feeds' different column orders do not matter.
    """
    f = _feed(feed)
    cols = [
        F.col("VendorID"),
        F.col(f.pickup).alias("PickupTime"),
        F.col(f.dropoff).alias("DropTime"),
        F.col("passenger_count").alias(_CONFORMED_NAMES["passenger_count"]),
        F.col("trip_distance").alias(_CONFORMED_NAMES["trip_distance"]),
        F.col("RatecodeID"),
        F.col("PULocationID").alias(_CONFORMED_NAMES["PULocationID"]),
        F.col("DOLocationID").alias(_CONFORMED_NAMES["DOLocationID"]),
    ] + [F.col(m) for m in _MEASURES]
    out = df.select(*cols, *more)
    assert out.columns == [*CONFORMED_COLUMNS, *more]
    return out


def conform_trips_sql_style(df: DataFrame, feed: str | Feed = "yellow") -> DataFrame:
    """The SQL-style projection: pickup_datetime/dropoff_datetime, raw measure names, and
    PickupLocationID/DropLocationID. Green keeps ``ehail_fee`` and ``trip_type`` at the end."""
    f = _feed(feed)
    cols = [
        F.col("VendorID"),
        F.col(f.pickup).alias("pickup_datetime"),
        F.col(f.dropoff).alias("dropoff_datetime"),
        F.col("passenger_count"),
        F.col("trip_distance"),
        F.col("RatecodeID"),
        F.col("PULocationID").alias(_SQL_STYLE_NAMES["PULocationID"]),
        F.col("DOLocationID").alias(_SQL_STYLE_NAMES["DOLocationID"]),
    ] + [F.col(m) for m in _MEASURES]
    if f.label == "Green":
        cols += [F.col("ehail_fee"), F.col("trip_type")]
    return df.select(cols)


def tag_fleet(df: DataFrame, label: str) -> DataFrame:
    """Add the constant fleet column ``taxiType``."""
    return df.withColumn("taxiType", F.lit(label))


def combine_fleets(*tagged: DataFrame) -> DataFrame:
    """Union fleet-tagged trip frames by column name, keeping duplicates."""
    out = tagged[0]
    for other in tagged[1:]:
        out = out.unionByName(other)
    return out


def add_lineage(df: DataFrame, time_col: str = "receipt_time", file_col: str = "source_file",
                first: bool = False) -> DataFrame:
    """Add the load time and the full path of the file each row was read from.

    The file path comes from the scan's ``_metadata`` column, so call this directly on a file
    source (batch or streaming), before any join or aggregation.
    """
    lineage = [F.current_timestamp().alias(time_col), F.col("_metadata.file_path").alias(file_col)]
    data = [F.col(c) for c in df.columns]
    return df.select(lineage + data) if first else df.select(data + lineage)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; new names may contain spaces."""
    return df.withColumnsRenamed(mapping)
