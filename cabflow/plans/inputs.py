"""Input tables of the jobs, read from a folder with one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators.trips import combined_from_raw
from cabflow.sources import feeds


def raw_yellow(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.yellow_trips(spark, feeds.table_file(folder, "yellow_trips"))


def raw_yellow_wide(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.yellow_trips_wide(spark, feeds.table_file(folder, "yellow_trips_wide"))


def raw_green(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.green_trips(spark, feeds.table_file(folder, "green_trips"))


def raw_fhv_trips(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.fhv_trips(spark, feeds.table_file(folder, "fhv_trips"))


def raw_fhv_bases(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.fhv_bases(spark, feeds.table_file(folder, "fhv_bases"))


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.taxi_zones(spark, feeds.table_file(folder, "taxi_zones"))


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.payment_types(spark, feeds.table_file(folder, "payment_types"))


def rates(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.rate_codes(spark, feeds.table_file(folder, "rate_codes"))


def combined(spark: SparkSession, folder: str, trips: DataFrame | None = None,
             year: int = 2019) -> DataFrame:
    """The combined cleaned trips of both fleets: ``trips``, such as a read of the stored combined
    table, if given, else computed from the raw feeds."""
    if trips is not None:
        return trips
    return combined_from_raw(raw_yellow(spark, folder), raw_green(spark, folder), year)
