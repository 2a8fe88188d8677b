"""Batch ETL jobs: the cleaned trip tables, the lookups, the for-hire tables, and the job that
rebuilds every trip table and saved report in order."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.fhv import flatten_fhv_bases
from cabflow.operators.rollup import reports_from_rollup, trip_rollup
from cabflow.operators.trips import clean_trips, combined_from_raw
from cabflow.operators.trips import rejected_trips as rejected
from cabflow.operators.views import permanent_view, strict_trips_sql
from cabflow.plans import inputs
from cabflow.schemas import CONFORMED_SCHEMA, GREEN, GREEN_SCHEMA, YELLOW, YELLOW_SCHEMA
from cabflow.sources.feeds import table_file
from cabflow.sources.tables import drop_table, overwrite_table, register_table
from cabflow.storage import run_folder, table_path


def _job_root(spark: SparkSession, label: str, root: str | None) -> str:
    return root if root is not None else run_folder(spark, label)


def yellow_trip_table(spark: SparkSession, folder: str, root: str | None = None,
                      name: str = "yellow_trip_table", year: int = 2019) -> DataFrame:
    """Clean and conform the yellow feed and replace the yellow trip table with it."""
    root = _job_root(spark, "yellow_trip_table", root)
    clean = clean_trips(inputs.raw_yellow(spark, folder), YELLOW, year)
    return overwrite_table(clean, name, table_path(root, name))


def green_trip_table(spark: SparkSession, folder: str, root: str | None = None,
                     name: str = "green_trip_table", year: int = 2019) -> DataFrame:
    """Clean and conform the green feed (columns bound by name) and replace its table."""
    root = _job_root(spark, "green_trip_table", root)
    clean = clean_trips(inputs.raw_green(spark, folder), GREEN, year)
    return overwrite_table(clean, name, table_path(root, name))


def combined_trip_table(spark: SparkSession, folder: str, root: str | None = None,
                        name: str = "combined_trip_table", year: int = 2019,
                        fleet_tables: tuple[str, str] = ("yellow_trip_table", "green_trip_table"),
                        ) -> DataFrame:
    """Clean both feeds and write their tagged union as the combined trip table that every
    fleet and zone report reads.

    The table is partitioned by ``taxiType``, and the cleaned yellow and green tables are views
    of their part of it, so the cleaned trips are written once, not once per fleet and again
    combined, and a fleet filter reads only its own files.
    """
    root = _job_root(spark, "combined_trip_table", root)
    path = table_path(root, name)
    combined = combined_from_raw(inputs.raw_yellow(spark, folder), inputs.raw_green(spark, folder),
                                 year)
    out = overwrite_table(combined, name, path, partition_by=["taxiType"])
    columns = ", ".join(CONFORMED_SCHEMA.names)
    for table, fleet in zip(fleet_tables, (YELLOW.label, GREEN.label)):
        drop_table(spark, table)
        spark.sql(f"CREATE VIEW {table} AS SELECT {columns} FROM {name} WHERE taxiType = '{fleet}'")
    return out


def rejected_trips(spark: SparkSession, folder: str, root: str | None = None,
                   name: str = "rejected_trips", year: int = 2019) -> DataFrame:
    """Replace the quarantine table: every raw trip that the cleaning drops, with the rules it
    breaks. With the combined trip table it accounts for every raw row once."""
    root = _job_root(spark, "rejected_trips", root)
    dropped = rejected(inputs.raw_yellow(spark, folder), YELLOW, year).unionByName(
        rejected(inputs.raw_green(spark, folder), GREEN, year))
    return overwrite_table(dropped, name, table_path(root, name))


def taxi_zones_table(spark: SparkSession, folder: str, root: str | None = None,
                     name: str = "taxi_zones") -> DataFrame:
    """Load the zone lookup into a typed table; text is kept exactly."""
    root = _job_root(spark, "taxi_zones_table", root)
    return overwrite_table(inputs.zones(spark, folder), name, table_path(root, name))


def payment_types_table(spark: SparkSession, folder: str, root: str | None = None,
                        name: str = "payment_types") -> DataFrame:
    """Load the payment-type lookup with an int id (an id beyond int range is an error)."""
    root = _job_root(spark, "payment_types_table", root)
    return overwrite_table(inputs.payments(spark, folder), name, table_path(root, name))


def rate_codes_table(spark: SparkSession, folder: str, root: str | None = None,
                     name: str = "rate_codes") -> DataFrame:
    """Load the rate-code lookup into a typed table."""
    root = _job_root(spark, "rate_codes_table", root)
    return overwrite_table(inputs.rates(spark, folder), name, table_path(root, name))


def raw_table(spark: SparkSession, folder: str, feed: str = "yellow",
              name: str | None = None) -> str:
    """Register a raw feed's files in place as a typed table; returns the table name."""
    schema = YELLOW_SCHEMA if feed == "yellow" else GREEN_SCHEMA
    name = name or f"{feed}_trips_raw"
    register_table(spark, name, table_file(folder, f"{feed}_trips"), schema=schema)
    return name


def strict_yellow_trips(spark: SparkSession, folder: str, name: str = "strict_yellow_trips",
                        year: int = 2019) -> DataFrame:
    """Stored view of the typed raw yellow table under strict cleaning, SQL-style names."""
    raw = raw_table(spark, folder, "yellow")
    return permanent_view(spark, name, strict_trips_sql(raw, YELLOW, year))


def strict_green_trips(spark: SparkSession, folder: str, name: str = "strict_green_trips",
                       year: int = 2019) -> DataFrame:
    """Stored view of the typed raw green table under strict cleaning; keeps ehail_fee and
    trip_type."""
    raw = raw_table(spark, folder, "green")
    return permanent_view(spark, name, strict_trips_sql(raw, GREEN, year))


def fhv_trip_table(spark: SparkSession, folder: str, root: str | None = None,
                   name: str = "fhv_trips") -> DataFrame:
    """Read the for-hire feed with its declared schema and store it unchanged."""
    root = _job_root(spark, "fhv_trip_table", root)
    return overwrite_table(inputs.raw_fhv_trips(spark, folder), name, table_path(root, name))


def fhv_base_table(spark: SparkSession, folder: str, root: str | None = None,
                   name: str = "fhv_bases_flat") -> DataFrame:
    """Flatten the nested base records into a 15-column table."""
    root = _job_root(spark, "fhv_base_table", root)
    flat = flatten_fhv_bases(inputs.raw_fhv_bases(spark, folder))
    return overwrite_table(flat, name, table_path(root, name))


# Report tables written at the same time by the refresh job.
REPORT_WRITERS = 4


def trip_reports_refresh(spark: SparkSession, folder: str, root: str | None = None,
                         year: int = 2019) -> DataFrame:
    """Rebuild, in order, the cleaned yellow, green and combined trip tables, the three
    lookups, the trip rollup and every saved report table.

    Raw feeds are read once and the cleaned trips written once (the per-fleet tables are the
    combined table's partitions). The stored combined table is then scanned once more, to
    build the rollup, and every saved report is computed from the small stored rollup.
    Returns one (table, rows) row per table written.
    """
    root = _job_root(spark, "trip_reports_refresh", root)
    combined = combined_trip_table(spark, folder, root, year=year)
    with ThreadPoolExecutor(max_workers=3) as pool:
        zones, payments, rates = [f.result() for f in [
            pool.submit(taxi_zones_table, spark, folder, root),
            pool.submit(payment_types_table, spark, folder, root),
            pool.submit(rate_codes_table, spark, folder, root)]]
    rollup = overwrite_table(trip_rollup(combined), "trip_rollup", table_path(root, "trip_rollup"))
    written = ["yellow_trip_table", "green_trip_table", "combined_trip_table", "taxi_zones",
               "payment_types", "rate_codes", "trip_rollup"]
    saved = reports_from_rollup(rollup, zones, payments, rates)
    # The report tables are independent small jobs over the stored rollup; submitting them
    # together lets the scheduler run their tasks side by side.
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        list(pool.map(lambda item: overwrite_table(item[1], item[0], table_path(root, item[0])),
                      saved.items()))
    written += list(saved)
    counts = None
    for name in written:
        one = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts
