"""Table management jobs: partitioned, guarded, copied, snapshotted, audited, external and
literal-insert tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators.trips import clean_trips
from cabflow.plans import inputs
from cabflow.plans.trip_tables import yellow_trip_table
from cabflow.schemas import GREEN, TAXI_ZONES_SCHEMA, YELLOW, YELLOW_SCHEMA
from cabflow.sources import loads, tables
from cabflow.storage import new_version_folder, run_folder, table_path

PARTITIONED_COMMENT = "Cleaned yellow trips partitioned by vendor, with load time and source file"

# Named checks of the guarded trip table: name -> SQL predicate.
TRIP_CHECKS = {
    "passenger_count_positive": "passenger_count > 0",
    "trip_distance_positive": "trip_distance > 0",
}


def partitioned_trip_table(spark: SparkSession, folder: str, root: str | None = None,
                           name: str = "yellow_trips_by_vendor") -> DataFrame:
    """Write the cleaned yellow trip table as a commented table partitioned by VendorID at a
    chosen location, adding the write time and each row's source file."""
    root = root if root is not None else run_folder(spark, "partitioned_trip_table")
    source = yellow_trip_table(spark, folder, root)
    return tables.partitioned_table(source, name, new_version_folder(table_path(root, name)), ["VendorID"],
                                    comment=PARTITIONED_COMMENT)


def trip_table_copy(spark: SparkSession, folder: str, root: str | None = None,
                    name: str = "yellow_trips_by_vendor_copy") -> DataFrame:
    """Deep copy of the partitioned trip table: same rows, same partitioning, own files."""
    root = root if root is not None else run_folder(spark, "trip_table_copy")
    source = "yellow_trips_by_vendor"
    original = partitioned_trip_table(spark, folder, root, source)
    return tables.copy_table(spark, source, name, table_path(root, name)).select(*original.columns)


def trip_table_snapshot(spark: SparkSession, folder: str, root: str | None = None,
                        name: str = "yellow_trips_snapshot") -> DataFrame:
    """Zero-copy snapshot of the cleaned yellow table; green rows appended to the table
    afterwards stay out of the snapshot."""
    root = root if root is not None else run_folder(spark, "trip_table_snapshot")
    source = "snapshot_source_trips"
    yellow_trip_table(spark, folder, root, name=source)
    snap = tables.snapshot_view(spark, source, name)
    tables.insert_from(clean_trips(inputs.raw_green(spark, folder), GREEN), source)
    return snap


def load_history(spark: SparkSession, folder: str, root: str | None = None,
                 name: str = "audited_trips") -> DataFrame:
    """Overwrite a table with the cleaned yellow trips, then append the cleaned green trips,
    recording one audit row per load; replaying a load records nothing new."""
    root = root if root is not None else run_folder(spark, "load_history")
    path = table_path(root, name)
    yellow = clean_trips(inputs.raw_yellow(spark, folder), YELLOW)
    green = clean_trips(inputs.raw_green(spark, folder), GREEN)
    loads.add_load(yellow, name, path, "overwrite", load_id="yellow-initial")
    loads.add_load(green, name, path, "append", load_id="green-append")
    loads.add_load(green, name, path, "append", load_id="green-append")
    return loads.load_history(spark, name)


def external_trip_table(spark: SparkSession, folder: str, root: str | None = None,
                        name: str = "external_yellow_trips") -> DataFrame:
    """Write the cleaned yellow trips at a chosen path, drop the table, and register the same
    path again: the files outlive the table."""
    root = root if root is not None else run_folder(spark, "external_trip_table")
    path = new_version_folder(table_path(root, name))
    tables.external_table(clean_trips(inputs.raw_yellow(spark, folder), YELLOW), name, path)
    tables.drop_table(spark, name)
    return tables.register_table(spark, name, path)


def constrained_trip_table(spark: SparkSession, folder: str, root: str | None = None,
                           name: str = "guarded_yellow_trips") -> DataFrame:
    """Guard a raw yellow trip table with the two named checks, try to load every raw row,
    and report the violations per check; any violation leaves the table unchanged."""
    root = root if root is not None else run_folder(spark, "constrained_trip_table")
    tables.drop_table(spark, name)
    tables.create_typed_table(spark, name, YELLOW_SCHEMA, new_version_folder(table_path(root, name)))
    tables.add_checks(spark, name, TRIP_CHECKS)
    raw = inputs.raw_yellow(spark, folder)
    try:
        tables.guarded_append(raw, name)
    except tables.CheckViolation:
        pass
    return tables.violation_counts(raw, tables.table_checks(spark, name))


def zone_values_table(spark: SparkSession, folder: str, root: str | None = None,
                      name: str = "lookups.zone_values") -> DataFrame:
    """Create the database and typed zone table if absent, then insert the zone rows.

    The lookup is a few hundred rows at any scale of trips, so they go in as literal ``VALUES``.
    """
    root = root if root is not None else run_folder(spark, "zone_values_table")
    tables.drop_table(spark, name)
    database = name.split(".")[0] if "." in name else None
    tables.create_typed_table(spark, name, TAXI_ZONES_SCHEMA, new_version_folder(table_path(root, name)),
                              database_location=f"{root}/databases/{database}" if database else None)
    return tables.insert_rows(spark, name, [tuple(row) for row in inputs.zones(spark, folder).collect()])

