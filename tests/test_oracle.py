"""Every batch job equals its plain-SQL statement run on DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from cabflow.plans import fhv_jobs, load_checks, month_reload, planning, raw_views, table_jobs, trip_reports, trip_tables
from cabflow.plans import oracle_sql as sql
from tests.conftest import assert_matches_sql, duck

JOBS = {
    "yellow_trip_table": (trip_tables.yellow_trip_table, sql.YELLOW_TRIP_TABLE_SQL),
    "green_trip_table": (trip_tables.green_trip_table, sql.GREEN_TRIP_TABLE_SQL),
    "combined_trip_table": (trip_tables.combined_trip_table, sql.COMBINED_TRIP_TABLE_SQL),
    "taxi_zones_table": (trip_tables.taxi_zones_table, sql.TAXI_ZONES_TABLE_SQL),
    "payment_types_table": (trip_tables.payment_types_table, sql.PAYMENT_TYPES_TABLE_SQL),
    "rate_codes_table": (trip_tables.rate_codes_table, sql.RATE_CODES_TABLE_SQL),
    "strict_yellow_trips": (trip_tables.strict_yellow_trips, sql.STRICT_YELLOW_TRIPS_SQL),
    "strict_green_trips": (trip_tables.strict_green_trips, sql.STRICT_GREEN_TRIPS_SQL),
    "fhv_trip_table": (trip_tables.fhv_trip_table, sql.FHV_TRIP_TABLE_SQL),
    "fhv_base_table": (trip_tables.fhv_base_table, sql.FHV_BASE_TABLE_SQL),
    "zone_passengers": (trip_reports.zone_passengers, sql.ZONE_PASSENGERS_SQL),
    "zone_trip_counts": (trip_reports.zone_trip_counts, sql.ZONE_TRIP_COUNTS_SQL),
    "borough_hours": (trip_reports.borough_hours, sql.BOROUGH_HOURS_SQL),
    "service_zone_fares": (trip_reports.service_zone_fares, sql.SERVICE_ZONE_FARES_SQL),
    "payment_methods": (trip_reports.payment_methods, sql.PAYMENT_METHODS_SQL),
    "zone_payment_methods": (trip_reports.zone_payment_methods, sql.ZONE_PAYMENT_METHODS_SQL),
    "standard_rate_trips": (trip_reports.standard_rate_trips, sql.STANDARD_RATE_TRIPS_SQL),
    "trip_rollup": (trip_reports.trip_rollup, sql.TRIP_ROLLUP_SQL),
    "dropoff_zone_passengers": (trip_reports.dropoff_zone_passengers,
                                sql.DROPOFF_ZONE_PASSENGERS_SQL),
    "fleet_hours": (trip_reports.fleet_hours, sql.FLEET_HOURS_SQL),
    "fleet_monthly_hours": (trip_reports.fleet_monthly_hours, sql.FLEET_MONTHLY_HOURS_SQL),
    "fleet_monthly_passengers": (trip_reports.fleet_monthly_passengers,
                                 sql.FLEET_MONTHLY_PASSENGERS_SQL),
    "fleet_payments": (trip_reports.fleet_payments, sql.FLEET_PAYMENTS_SQL),
    "light_trips": (trip_reports.light_trips, sql.LIGHT_TRIPS_SQL),
    "light_trips_monthly": (trip_reports.light_trips_monthly, sql.LIGHT_TRIPS_MONTHLY_SQL),
    "loaded_trips": (trip_reports.loaded_trips, sql.LOADED_TRIPS_SQL),
    "loaded_trips_monthly": (trip_reports.loaded_trips_monthly, sql.LOADED_TRIPS_MONTHLY_SQL),
    "midnight_trips": (trip_reports.midnight_trips, sql.MIDNIGHT_TRIPS_SQL),
    "midnight_trips_monthly": (trip_reports.midnight_trips_monthly,
                               sql.MIDNIGHT_TRIPS_MONTHLY_SQL),
    "june_valid_yellow_trips": (trip_reports.june_valid_yellow_trips,
                                sql.JUNE_VALID_YELLOW_TRIPS_SQL),
    "vendor_trip_count": (trip_reports.vendor_trip_count, sql.VENDOR_TRIP_COUNT_SQL),
    "vendor_trip_cost": (trip_reports.vendor_trip_cost, sql.VENDOR_TRIP_COST_SQL),
    "vendor_passengers": (trip_reports.vendor_passengers, sql.VENDOR_PASSENGERS_SQL),
    "vendor_distance": (trip_reports.vendor_distance, sql.VENDOR_DISTANCE_SQL),
    "daily_passengers": (trip_reports.daily_passengers, sql.DAILY_PASSENGERS_SQL),
    "vendor_daily_passengers": (trip_reports.vendor_daily_passengers,
                                sql.VENDOR_DAILY_PASSENGERS_SQL),
    "cleaning_row_counts": (load_checks.cleaning_row_counts, sql.CLEANING_ROW_COUNTS_SQL),
    "layer_row_counts": (load_checks.layer_row_counts, sql.LAYER_ROW_COUNTS_SQL),
    "raw_vendor_trip_count": (load_checks.raw_vendor_trip_count, sql.RAW_VENDOR_TRIP_COUNT_SQL),
    "loaded_trips_view": (raw_views.loaded_trips_view, sql.LOADED_TRIPS_VIEW_SQL),
    "long_trips_sorted": (raw_views.long_trips_sorted, sql.LONG_TRIPS_SORTED_SQL),
    "costly_trips_sorted": (raw_views.costly_trips_sorted, sql.COSTLY_TRIPS_SORTED_SQL),
    "high_fare_trips": (raw_views.high_fare_trips, sql.HIGH_FARE_TRIPS_SQL),
    "high_fare_vendor_totals": (raw_views.high_fare_vendor_totals,
                                sql.HIGH_FARE_VENDOR_TOTALS_SQL),
    "high_fare_vendor_passengers": (raw_views.high_fare_vendor_passengers,
                                    sql.HIGH_FARE_VENDOR_PASSENGERS_SQL),
    "crowded_trip_count": (raw_views.crowded_trip_count, sql.CROWDED_TRIP_COUNT_SQL),
    "vendor_fare_totals": (raw_views.vendor_fare_totals, sql.VENDOR_FARE_TOTALS_SQL),
    "pickup_time_labels": (raw_views.pickup_time_labels, sql.PICKUP_TIME_LABELS_SQL),
    "fhv_trips_per_base": (fhv_jobs.fhv_trips_per_base, sql.FHV_TRIPS_PER_BASE_SQL),
    "fhv_zone_pickups": (fhv_jobs.fhv_zone_pickups, sql.FHV_ZONE_PICKUPS_SQL),
    "zone_pair_trips": (trip_reports.zone_pair_trips, sql.ZONE_PAIR_TRIPS_SQL),
    "zone_hourly_demand": (trip_reports.zone_hourly_demand, sql.ZONE_HOURLY_DEMAND_SQL),
    "fleet_daily_share": (trip_reports.fleet_daily_share, sql.FLEET_DAILY_SHARE_SQL),
    "fhv_monthly_trips": (fhv_jobs.fhv_monthly_trips, sql.FHV_MONTHLY_TRIPS_SQL),
    "rejected_trips": (trip_tables.rejected_trips, sql.REJECTED_TRIPS_SQL),
    "trip_month_reload": (month_reload.trip_month_reload, sql.TRIP_MONTH_RELOAD_SQL),
    "shareable_trips": (planning.shareable_trips, sql.SHAREABLE_TRIPS_SQL),
    "trip_feed_profile": (planning.trip_feed_profile, sql.TRIP_FEED_PROFILE_SQL),
    "zone_values_table": (table_jobs.zone_values_table, sql.ZONE_VALUES_TABLE_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf_mid, name):
    job, statement = JOBS[name]
    assert_matches_sql(job(spark, sf_mid), duck(sf_mid), statement)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    """The small table copy with nulls, repeated rows and repeated keys."""
    job, statement = JOBS[name]
    assert_matches_sql(job(spark, odd), duck(odd), statement)


ROLLUP_REPORTS = {
    "light_trips_monthly": sql.LIGHT_TRIPS_MONTHLY_SQL,
    "loaded_trips_monthly": sql.LOADED_TRIPS_MONTHLY_SQL,
    "midnight_trips_monthly": sql.MIDNIGHT_TRIPS_MONTHLY_SQL,
    "zone_passengers": sql.ZONE_PASSENGERS_SQL,
    "zone_trip_counts": sql.ZONE_TRIP_COUNTS_SQL,
    "borough_hours": sql.BOROUGH_HOURS_SQL,
    "service_zone_fares": sql.SERVICE_ZONE_FARES_SQL,
    "payment_methods": sql.PAYMENT_METHODS_SQL,
    "zone_payment_methods": sql.ZONE_PAYMENT_METHODS_SQL,
    "standard_rate_trips": sql.STANDARD_RATE_TRIPS_SQL,
}


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_refresh_writes_every_saved_report_from_the_rollup(spark, request, folder):
    path = request.getfixturevalue(folder)
    counts = {r["table"]: r["rows"] for r in trip_tables.trip_reports_refresh(spark, path).collect()}
    con = duck(path)
    for name, statement in ROLLUP_REPORTS.items():
        assert_matches_sql(spark.table(name), con, statement)
        assert counts[name] == spark.table(name).count()
    assert counts["combined_trip_table"] == counts["yellow_trip_table"] + counts["green_trip_table"]
