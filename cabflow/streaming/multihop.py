"""Multi-hop layers: raw files -> bronze (with lineage) -> silver (cleaned, joined to the
drop-off zone) -> gold (running passengers per zone and vendor).

Each hop is its own streaming query with its own checkpoint, linked only through the stored
table of the hop before it, so a hop can be restarted or rebuilt on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.measures import cast_measures
from cabflow.functions.predicates import nonzero_trip
from cabflow.operators.conform import add_lineage
from cabflow.operators.joins import join_lookup
from cabflow.schemas import YELLOW_SCHEMA
from cabflow.streaming.ingest import (
    await_done,
    file_stream,
    start_append,
    stream_session,
    table_stream,
)
from cabflow.streaming.vendor_counts import start_complete

SILVER_TYPES = {"passenger_count": "int", "trip_distance": "float", "total_amount": "double"}


def bronze_append(spark: SparkSession, source: str, table: str, path: str, checkpoint: str,
                  fmt: str = "parquet", schema=YELLOW_SCHEMA, wait: bool = True):
    """Append raw trip rows from landed files with ``receipt_time`` and ``source_file``."""
    lined = add_lineage(file_stream(spark, source, schema, fmt))
    query = start_append(lined, table, path, checkpoint)
    return await_done(query) if wait else query


def silver_rows(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Bronze trips with distinct times and non-zero passengers, distance and total (negative
    values kept), joined to their drop-off zone; seven columns.

    The zone lookup is static and broadcast after a size check, so the join is stateless and
    keeps no trip in state; a trip whose zone is unknown is dropped, never retried.
    """
    kept = bronze.filter(nonzero_trip())
    typed = cast_measures(kept, SILVER_TYPES)
    joined = join_lookup(typed, "DOLocationID", zones, "LocationID", ["Zone", "service_zone"])
    return joined.select("VendorID", "DOLocationID", "passenger_count", "trip_distance",
                         "total_amount", F.col("Zone").alias("zone"), "service_zone")


def silver_enrich(spark: SparkSession, bronze_table: str, zones: DataFrame, table: str, path: str,
                  checkpoint: str, wait: bool = True):
    """Append the cleaned, zone-joined rows of new bronze rows to the silver table."""
    query = start_append(silver_rows(table_stream(spark, bronze_table), zones), table, path,
                         checkpoint)
    return await_done(query) if wait else query


def gold_totals(silver: DataFrame) -> DataFrame:
    """Running total passengers per drop-off zone name and vendor (negatives included)."""
    return silver.groupBy(F.col("zone").alias("Zone"), "VendorID").agg(
        F.sum("passenger_count").cast("bigint").alias("total_passenger_count"))


def gold_zone_passengers(spark: SparkSession, silver_table: str, table: str, path: str,
                         checkpoint: str, wait: bool = True, state_partitions: int | None = None):
    """Keep the gold table equal to the running totals over the silver stream, rewriting it
    in full after each batch. State holds one row per (zone, vendor); ``state_partitions``
    sizes it (see ``stream_session``)."""
    silver = table_stream(stream_session(spark, state_partitions), silver_table)
    query = start_complete(gold_totals(silver), table, path, checkpoint, {"availableNow": True})
    if not wait:
        return query
    await_done(query)
    spark.catalog.refreshTable(table)
    return spark.table(table)
