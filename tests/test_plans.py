"""Physical plans: filters and column pruning reach the Parquet scans, trips are aggregated
before any lookup join, lookups are broadcast, and no Python runs per row."""

from __future__ import annotations

import contextlib
import io
import re

from cabflow.operators import reports
from cabflow.plans import inputs, trip_reports


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _plan(df) -> str:
    return _explain(df, "extended")


def _formatted(df) -> str:
    return _explain(df, "formatted")


def test_trip_scan_has_pushed_filters_and_pruned_columns(spark, sf_small):
    df = reports.zone_passengers(inputs.combined(spark, sf_small), inputs.zones(spark, sf_small))
    text = _formatted(df)
    scans = [s for s in text.split("Scan parquet") if "yellow_trips.parquet" in s.split("ReadSchema")[0]]
    assert scans, text
    scan = scans[0]
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in scan
    assert "GreaterThan(passenger_count,0)" in scan
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", scan).group(1)
    for unused in ["store_and_fwd_flag", "tip_amount", "extra", "mta_tax", "congestion_surcharge"]:
        assert unused not in read_schema


def test_reports_aggregate_before_joining_lookups(spark, sf_small):
    df = reports.zone_payment_methods(inputs.combined(spark, sf_small), inputs.zones(spark, sf_small),
                                      inputs.payments(spark, sf_small))
    text = _formatted(df)
    tree = text.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 2
    # The first partial aggregate sits below both joins: trips are reduced before joining.
    lines = tree.splitlines()
    join_depth = min(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line)
    agg_below = [i for i, line in enumerate(lines) if "HashAggregate" in line and i > join_depth]
    assert agg_below


def test_no_python_evaluation_in_reports(spark, sf_small):
    for df in [trip_reports.vendor_trip_count(spark, sf_small),
               trip_reports.fleet_monthly_hours(spark, sf_small),
               trip_reports.daily_passengers(spark, sf_small)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_vendor_month_filter_is_pushed(spark, sf_small):
    text = _formatted(trip_reports.vendor_trip_count(spark, sf_small))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2019-06-01T00:00)" in text
    assert "LessThan(tpep_pickup_datetime,2019-07-01T00:00)" in text


def test_reports_do_not_depend_on_partitioning(spark, sf_small):
    trips = inputs.combined(spark, sf_small)
    zones, payments = inputs.zones(spark, sf_small), inputs.payments(spark, sf_small)
    scattered = trips.repartition(37)
    for build in [lambda t: reports.zone_trip_counts(t, zones),
                  lambda t: reports.zone_payment_methods(t, zones, payments),
                  reports.fleet_payments, reports.midnight_trips_monthly]:
        a, b = build(trips), build(scattered)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
