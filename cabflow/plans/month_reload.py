"""Reloading corrected months into a stored trip table partitioned by fleet and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.trips import clean_trips, combined_from_raw
from cabflow.plans import inputs
from cabflow.schemas import CONFORMED_COLUMNS, YELLOW, YELLOW_SCHEMA
from cabflow.sources.tables import overwrite_table, replace_partitions
from cabflow.storage import run_folder, table_path

_PARTITIONS = ["taxiType", "PickupMonth"]


def _by_month(trips: DataFrame) -> DataFrame:
    month = F.date_format("PickupTime", "yyyy-MM")
    return trips.select(*CONFORMED_COLUMNS, "taxiType", month.alias("PickupMonth"))


def monthly_trip_table(trips: DataFrame, name: str, path: str) -> DataFrame:
    """Store combined trips partitioned by fleet and pickup month."""
    return overwrite_table(_by_month(trips), name, path, partition_by=_PARTITIONS, listed_partitions=True)


def reload_months(trips: DataFrame, name: str, path: str) -> DataFrame:
    """Replace, in a table made by ``monthly_trip_table``, every fleet's months in which ``trips``
    has a row. Other months aren't read or written. Loading the same trips again leaves the same
    table, and no trips change nothing."""
    replace_partitions(_by_month(trips), name, path)
    return trips.sparkSession.table(name)


def trip_month_reload(spark: SparkSession, folder: str, root: str | None = None,
                      name: str = "monthly_trips", year: int = 2019) -> DataFrame:
    """Store the combined trips by month, then let a later yellow delivery correct the months it
    covers. Returns the whole table afterwards."""
    path = table_path(root or run_folder(spark, "trip_month_reload"), name)
    monthly_trip_table(combined_from_raw(inputs.raw_yellow(spark, folder), inputs.raw_green(spark, folder), year),
                       name, path)
    later = inputs.raw_yellow_wide(spark, folder).select(*YELLOW_SCHEMA.names)
    corrected = clean_trips(later, YELLOW, year).withColumn("taxiType", F.lit(YELLOW.label))
    return reload_months(corrected, name, path).select(*CONFORMED_COLUMNS, "taxiType")
