"""Cleaning profiles, segments and time functions on hand-built boundary rows, checked against
a direct Python reading of each rule."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cabflow.functions import timefuncs
from cabflow.operators import reports, views
from cabflow.operators.cleaning import profile_counts
from cabflow.operators.trips import combined_from_raw
from cabflow.schemas import GREEN, GREEN_SCHEMA, YELLOW, YELLOW_SCHEMA
from tests.rows import case_rows, green_row, yellow_row


def _gt(v, bound):
    return v is not None and v > bound


def _profile(row: dict, name: str) -> bool:
    pu, do = row["pickup"], row["dropoff"]
    distinct = pu is not None and do is not None and pu != do
    positive = all(_gt(row[c], 0) for c in ("passenger_count", "trip_distance", "total_amount"))
    fare = _gt(row["fare_amount"], 0)
    locs = row["PULocationID"] is not None and row["DOLocationID"] is not None
    y2019 = pu is not None and pu.year == 2019
    if name == "raw":
        return True
    if name == "F1":
        return distinct and positive and fare and y2019 and locs
    if name == "F2":
        return distinct and positive and fare and pu.year == 2019 and pu.month == 6
    if name == "F3":
        return _profile(row, "F1") and do.year == 2019
    if name == "F4":
        return (distinct and all(row[c] is not None and row[c] != 0
                                 for c in ("passenger_count", "trip_distance", "total_amount")))
    if name == "F5_0":
        return distinct and positive
    if name == "F5_50":
        return distinct and positive and row["total_amount"] > 50
    raise ValueError(name)


def _rows():
    from tests.rows import BASE
    return [(label, {**BASE, **o}) for label, o in case_rows()]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([yellow_row(o) for _, o in case_rows()], YELLOW_SCHEMA)


@pytest.fixture(scope="module")
def raw_green(spark):
    return spark.createDataFrame([green_row(o) for _, o in case_rows()], GREEN_SCHEMA)


def test_profile_counts_match_rules(raw, raw_green):
    got = {(r["feed"], r["profile"]): r["rows"] for r in
           profile_counts({"Yellow": (raw, YELLOW), "Green": (raw_green, GREEN)}).collect()}
    assert len(got) == 14
    for profile in ["raw", "F1", "F2", "F3", "F4", "F5_0", "F5_50"]:
        want = sum(_profile(row, profile) for _, row in _rows())
        assert got[("Yellow", profile)] == want, profile
        assert got[("Green", profile)] == want, profile


def test_combined_keeps_repeats_and_drop_before_pickup(raw, raw_green):
    combined = combined_from_raw(raw, raw_green)
    labels = Counter(label for label, row in _rows() if _profile(row, "F1"))
    assert combined.count() == 2 * sum(labels.values())
    assert labels["valid"] == 2 and labels["dropoff_first"] == 1
    hours = reports.fleet_hours(combined).collect()
    want = sum((row["dropoff"] - row["pickup"]).total_seconds() / 3600
               for _, row in _rows() if _profile(row, "F1"))
    for r in hours:
        assert r["TotalTripTimeHours"] == pytest.approx(want)


def test_segments(raw, raw_green):
    combined = combined_from_raw(raw, raw_green)
    kept = [row for _, row in _rows() if _profile(row, "F1")]
    light = {r["taxiType"]: r["TotalLightTrips"] for r in reports.light_trips(combined).collect()}
    loaded = {r["taxiType"]: r["TotalFullyLoadedTrips"]
              for r in reports.loaded_trips(combined).collect()}
    midnight = {r["taxiType"]: r["TotalMidnightTrips"]
                for r in reports.midnight_trips(combined).collect()}
    assert light["Yellow"] == sum(r["passenger_count"] <= 2 for r in kept)
    assert loaded["Yellow"] == sum(r["passenger_count"] >= 4 for r in kept)
    assert midnight["Yellow"] == sum(r["pickup"].hour < 4 for r in kept)
    assert sum(r["passenger_count"] == 3 for r in kept) == 1


def test_monthly_reports_sum_to_totals(raw, raw_green):
    combined = combined_from_raw(raw, raw_green)
    total = {r["taxiType"]: r["TotalTripTimeHours"] for r in reports.fleet_hours(combined).collect()}
    monthly = reports.fleet_monthly_hours(combined).groupBy("taxiType").agg(
        F.sum("TotalTripTimeHours").alias("h")).collect()
    for r in monthly:
        assert r["h"] == pytest.approx(total[r["taxiType"]])


def test_sorted_extracts(raw):
    long = [r["trip_distance"] for r in views.long_trips_sorted(raw).collect()]
    assert long == sorted(long) and all(d >= 5 for d in long) and 23506.7 in long
    costly = [r["total_amount"] for r in views.costly_trips_sorted(raw).collect()]
    assert costly == sorted(costly, reverse=True) and 50.0 not in costly and 50.01 in costly
    totals = [r["total_fare_per_Vendor"] for r in views.high_fare_vendor_totals(raw).collect()]
    assert totals == sorted(totals, reverse=True)


def test_cleaning_is_idempotent(raw):
    from cabflow.operators.cleaning import valid_trips_year
    once = valid_trips_year(raw, YELLOW)
    assert valid_trips_year(once, YELLOW).count() == once.count()


def test_time_functions_ignore_session_zone(spark):
    # Made-up times across the 2019 New York daylight-saving jump.
    df = spark.createDataFrame(
        [(datetime(2019, 3, 10, 1, 30, 0), datetime(2019, 3, 10, 3, 30, 0))],
        "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(timefuncs.trip_hours("a", "b").alias("h"), timefuncs.day_label("a").alias("d"),
                          timefuncs.month_name("a").alias("m"), timefuncs.timestamp_text("b").alias("t"),
                          timefuncs.pickup_hour("a").alias("hr"),
                          timefuncs.in_year("a", 2019).alias("y")).first()
            assert (r["h"], r["d"], r["m"], r["t"], r["hr"], r["y"]) == \
                (2.0, "2019-03-10", "Mar", "2019-03-10 03:30:00", 1, True), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_parse_and_reformat_24_hour_clock(spark):
    df = spark.createDataFrame([("06/01/2019 13:05:00",), ("06/01/2019 00:01:02",), ("junk",)], "s string")
    out = [r[0] for r in df.select(timefuncs.reformat_timestamp("s", "MM/dd/yyyy HH:mm:ss")).collect()]
    assert out == ["2019-06-01 13:05:00", "2019-06-01 00:01:02", None]


def test_times_are_parsed_without_the_session_zone(spark):
    df = spark.createDataFrame([("2019-03-10 02:30:00",), ("2019-13-01 00:00:00",), (None,)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = [r[0] for r in df.select(timefuncs.reformat_timestamp("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out == ["2019-03-10 02:30:00", None, None]
