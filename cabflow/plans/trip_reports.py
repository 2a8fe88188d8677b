"""Report jobs over the combined trips (fleet and dimension reports) and over June-valid
yellow trips (vendor reports). Reports marked as saved replace a report table. Reports over the
combined trips take a stored combined table as ``trips`` and then don't read the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabflow.operators import reports, rollup
from cabflow.operators.cleaning import valid_trips_month
from cabflow.plans import inputs
from cabflow.schemas import YELLOW
from cabflow.streaming import multihop
from cabflow.sources.feeds import read_declared
from cabflow.sources.tables import export_csv, overwrite_table
from cabflow.storage import run_folder, table_path


def _saved(spark: SparkSession, df: DataFrame, name: str, root: str | None) -> DataFrame:
    root = root if root is not None else run_folder(spark, name)
    return overwrite_table(df, name, table_path(root, name))


# Planning reports ----------------------------------------------------------------------

def zone_pair_trips(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """Trips, passengers, median minutes and median charge between each two zones."""
    return reports.zone_pair_trips(inputs.combined(spark, folder, trips), inputs.zones(spark, folder))


def zone_hourly_demand(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """Pickups per zone and hour, quiet hours included, beside the same hour a week earlier."""
    return reports.zone_hourly_demand(inputs.combined(spark, folder, trips), inputs.zones(spark, folder))


def fleet_daily_share(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """Daily trips of the yellow, green and for-hire fleets and their shares of the day."""
    return reports.fleet_daily_share(inputs.combined(spark, folder, trips), inputs.raw_fhv_trips(spark, folder))


# Fleet reports -------------------------------------------------------------------------

def fleet_hours(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """Total trip hours per fleet."""
    return reports.fleet_hours(inputs.combined(spark, folder, trips))


def fleet_monthly_hours(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """Total trip hours per fleet and pickup month."""
    return reports.fleet_monthly_hours(inputs.combined(spark, folder, trips))


def fleet_monthly_passengers(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """Total passengers per fleet and pickup month."""
    return reports.fleet_monthly_passengers(inputs.combined(spark, folder, trips))


def fleet_payments(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """Trips per fleet and payment code, unknown codes included."""
    return reports.fleet_payments(inputs.combined(spark, folder, trips))


def light_trips(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """Trips with at most two passengers per fleet."""
    return reports.light_trips(inputs.combined(spark, folder, trips))


def light_trips_monthly(spark: SparkSession, folder: str, root: str | None = None, trips: DataFrame | None = None) -> DataFrame:
    """Light trips per fleet and pickup month, saved as a report table."""
    return _saved(spark, reports.light_trips_monthly(inputs.combined(spark, folder, trips)),
                  "light_trips_monthly", root)


def loaded_trips(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """Trips with four or more passengers per fleet."""
    return reports.loaded_trips(inputs.combined(spark, folder, trips))


def loaded_trips_monthly(spark: SparkSession, folder: str, root: str | None = None, trips: DataFrame | None = None) -> DataFrame:
    """Fully loaded trips per fleet and pickup month, saved as a report table."""
    return _saved(spark, reports.loaded_trips_monthly(inputs.combined(spark, folder, trips)),
                  "loaded_trips_monthly", root)


def midnight_trips(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """Trips picked up between midnight and 4 a.m. per fleet."""
    return reports.midnight_trips(inputs.combined(spark, folder, trips))


def midnight_trips_monthly(spark: SparkSession, folder: str, root: str | None = None, trips: DataFrame | None = None) -> DataFrame:
    """Midnight trips per fleet and pickup month, saved as a report table."""
    return _saved(spark, reports.midnight_trips_monthly(inputs.combined(spark, folder, trips)),
                  "midnight_trips_monthly", root)


# Dimension reports (saved) ---------------------------------------------------------------

def zone_passengers(spark: SparkSession, folder: str, root: str | None = None, trips: DataFrame | None = None) -> DataFrame:
    """Total passengers per pickup zone name; the flagship report."""
    df = reports.zone_passengers(inputs.combined(spark, folder, trips), inputs.zones(spark, folder))
    return _saved(spark, df, "zone_passengers", root)


def zone_trip_counts(spark: SparkSession, folder: str, root: str | None = None, trips: DataFrame | None = None) -> DataFrame:
    """Trips per pickup zone name, fleet, pickup month and vendor."""
    df = reports.zone_trip_counts(inputs.combined(spark, folder, trips), inputs.zones(spark, folder))
    return _saved(spark, df, "zone_trip_counts", root)


def borough_hours(spark: SparkSession, folder: str, root: str | None = None, trips: DataFrame | None = None) -> DataFrame:
    """Total trip hours per pickup borough, fleet, pickup month and vendor."""
    df = reports.borough_hours(inputs.combined(spark, folder, trips), inputs.zones(spark, folder))
    return _saved(spark, df, "borough_hours", root)


def service_zone_fares(spark: SparkSession, folder: str, root: str | None = None, trips: DataFrame | None = None) -> DataFrame:
    """Total charged amount per pickup service zone, fleet and pickup month."""
    df = reports.service_zone_fares(inputs.combined(spark, folder, trips), inputs.zones(spark, folder))
    return _saved(spark, df, "service_zone_fares", root)


def payment_methods(spark: SparkSession, folder: str, root: str | None = None, trips: DataFrame | None = None) -> DataFrame:
    """Trips per fleet, pickup month, vendor and payment method name."""
    df = reports.payment_methods(inputs.combined(spark, folder, trips), inputs.payments(spark, folder))
    return _saved(spark, df, "payment_methods", root)


def zone_payment_methods(spark: SparkSession, folder: str, root: str | None = None, trips: DataFrame | None = None) -> DataFrame:
    """Trips per pickup zone name, fleet, pickup month, vendor and payment method name."""
    df = reports.zone_payment_methods(inputs.combined(spark, folder, trips), inputs.zones(spark, folder),
                                      inputs.payments(spark, folder))
    return _saved(spark, df, "zone_payment_methods", root)


def standard_rate_trips(spark: SparkSession, folder: str, root: str | None = None, trips: DataFrame | None = None) -> DataFrame:
    """Standard-rate trips per fleet."""
    df = reports.standard_rate_trips(inputs.combined(spark, folder, trips), inputs.rates(spark, folder))
    return _saved(spark, df, "standard_rate_trips", root)


def trip_rollup(spark: SparkSession, folder: str, trips: DataFrame | None = None) -> DataFrame:
    """The one-pass rollup of the combined trips that every saved report can be derived
    from: trips, passengers, seconds and charged total per (pickup zone id, payment code,
    rate code, fleet, month, vendor, passenger class, midnight flag)."""
    return rollup.trip_rollup(inputs.combined(spark, folder, trips))


def dropoff_zone_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Batch answer of the multi-hop gold layer: passengers per drop-off zone name and vendor
    over raw yellow trips passing the non-zero checks, from the same transforms the streaming
    silver and gold use, to reconcile the stream against."""
    silver = multihop.silver_rows(inputs.raw_yellow(spark, folder), inputs.zones(spark, folder))
    return multihop.gold_totals(silver)


# Vendor analysis ---------------------------------------------------------------------------

def june_valid_yellow_trips(spark: SparkSession, folder: str, year: int = 2019,
                            month: int = 6) -> DataFrame:
    """Yellow trips valid for one month (June 2019 by default), all 18 columns."""
    return valid_trips_month(inputs.raw_yellow(spark, folder), YELLOW, year, month)


def vendor_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Valid June 2019 yellow trips per vendor."""
    return reports.vendor_trip_count(june_valid_yellow_trips(spark, folder))


def vendor_trip_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Total charged amount of valid June 2019 yellow trips per vendor."""
    return reports.vendor_trip_cost(june_valid_yellow_trips(spark, folder))


def vendor_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Total passengers of valid June 2019 yellow trips per vendor."""
    return reports.vendor_passengers(june_valid_yellow_trips(spark, folder))


def vendor_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Total miles of valid June 2019 yellow trips per vendor."""
    return reports.vendor_distance(june_valid_yellow_trips(spark, folder))


def daily_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Total passengers of valid June 2019 yellow trips per pickup day."""
    return reports.daily_passengers(june_valid_yellow_trips(spark, folder))


VENDOR_DAILY_SCHEMA = "VendorID int, pickup_date string, total_passenger_count bigint"


def vendor_daily_passengers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Passengers per vendor and pickup day, exported as a headered CSV folder and read back
    from it. The export replaces what ``target`` held before."""
    target = target if target is not None else run_folder(spark, "vendor_daily_passengers")
    exported = export_csv(reports.vendor_daily_passengers(june_valid_yellow_trips(spark, folder)), target)
    return read_declared(spark, exported, StructType.fromDDL(VENDOR_DAILY_SCHEMA), "csv")
