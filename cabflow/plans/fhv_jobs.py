"""For-hire vehicle jobs: the current base registry and trip counts per base and zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import fhv
from cabflow.plans import inputs
from cabflow.sources.tables import drop_table, overwrite_table
from cabflow.storage import run_folder


def upsert_base_table(spark: SparkSession, incoming: DataFrame, name: str, folder: str) -> DataFrame:
    """Merge flat base records into the stored current table ``name`` (created if absent).

    Each merge writes a new version folder under ``folder`` and points the table at it, so
    readers of the previous version are never disturbed and a failed merge leaves the table
    as it was.
    """
    if spark.catalog.tableExists(name):
        merged = fhv.upsert_registrations(spark.table(name), incoming)
    else:
        merged = fhv.latest_registrations(incoming)
    return overwrite_table(merged, name, f"{folder.rstrip('/')}/{name}")


def fhv_base_upsert(spark: SparkSession, folder: str, root: str | None = None,
                    name: str = "fhv_bases_current") -> DataFrame:
    """Keep one current record per base licence, the latest registration winning.

    The registry is merged twice to show that re-applying the same records changes nothing.
    """
    root = root if root is not None else run_folder(spark, "fhv_base_upsert")
    drop_table(spark, name)
    incoming = fhv.flatten_fhv_bases(inputs.raw_fhv_bases(spark, folder))
    upsert_base_table(spark, incoming, name, root)
    return upsert_base_table(spark, incoming, name, root)


def fhv_trips_per_base(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips per normalised base, flagged when the base is registered."""
    return fhv.trips_per_base(inputs.raw_fhv_trips(spark, folder), inputs.raw_fhv_bases(spark, folder))


def fhv_zone_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips and shared rides per pickup borough and zone."""
    return fhv.zone_pickups(inputs.raw_fhv_trips(spark, folder), inputs.zones(spark, folder))


def fhv_monthly_trips(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips and shared rides per dispatching base and pickup month."""
    return fhv.monthly_trips(inputs.raw_fhv_trips(spark, folder))
