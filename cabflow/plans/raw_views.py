"""Views and extracts over the typed raw yellow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import views
from cabflow.plans import inputs
from cabflow.plans.trip_tables import raw_table


def loaded_trips_view(spark: SparkSession, folder: str, name: str = "loaded_yellow_trips") -> DataFrame:
    """Stored view of raw yellow trips with four or more passengers."""
    return views.loaded_trips_view(spark, raw_table(spark, folder, "yellow"), name)


def long_trips_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Raw yellow trips of five miles or more, shortest first."""
    return views.long_trips_sorted(inputs.raw_yellow(spark, folder))


def costly_trips_sorted(spark: SparkSession, folder: str, name: str = "costly_yellow_trips") -> DataFrame:
    """Raw yellow trips over 50 dollars, largest first, as a view every session can read."""
    return views.global_view(views.costly_trips_sorted(inputs.raw_yellow(spark, folder)), name)


def high_fare_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Eight renamed columns of high-fare raw yellow trips."""
    return views.high_fare_trips(inputs.raw_yellow(spark, folder))


def high_fare_vendor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total charged per vendor over high-fare trips, largest first."""
    return views.high_fare_vendor_totals(inputs.raw_yellow(spark, folder))


def high_fare_vendor_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers per vendor over high-fare trips, largest first."""
    return views.high_fare_vendor_passengers(inputs.raw_yellow(spark, folder))


def crowded_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw yellow trips with five or more passengers."""
    return views.crowded_trip_count(inputs.raw_yellow(spark, folder))


def vendor_fare_totals(spark: SparkSession, folder: str, name: str = "vendor_fare_totals") -> DataFrame:
    """Stored view of the rounded total charged per vendor over positive-measure raw yellow trips."""
    return views.vendor_fare_totals(spark, raw_table(spark, folder, "yellow"), name)


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ten rows of the combined trips."""
    return views.preview_rows(inputs.combined(spark, folder), n)


def pickup_time_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw yellow trip: date label, month name, timestamp text and trip hours."""
    return views.pickup_time_labels(inputs.raw_yellow(spark, folder))
