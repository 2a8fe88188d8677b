"""Demand forecasts and fare quotes: accuracy on held-out weeks, and what may not influence them."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cabflow.operators.demand import zone_demand_forecast
from cabflow.operators.quotes import learn_charges, quote_charges
from cabflow.plans import inputs, planning
from cabflow.storage import run_folder

WEEK = date(2019, 6, 24)


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd"])
def test_forecast_beats_repeating_the_week_before(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = planning.zone_demand_forecast(spark, path, WEEK).collect()
    before = {(r.LocationID, r.pickup_hour + timedelta(days=7)): r.actual_trips
              for r in planning.zone_demand_forecast(spark, path, WEEK - timedelta(days=7)).collect()}
    zones = {r.LocationID for r in inputs.zones(spark, path).collect()} - {None}
    start = datetime(2019, 6, 24)
    assert sorted((r.LocationID, r.pickup_hour) for r in rows) == sorted(
        (z, start + timedelta(hours=h)) for z in zones for h in range(168))
    trips = inputs.combined(spark, path).where("PickupTime >= '2019-06-24' AND PickupTime < '2019-07-01'")
    counted = {(r[0], r[1]): r[2] for r in trips.groupBy("PickupLocationId", F.date_trunc("hour", "PickupTime").cast(
        "timestamp_ntz")).count().collect()}
    assert all(r.actual_trips == counted.get((r.LocationID, r.pickup_hour), 0) for r in rows)
    error = sum((r.forecast_trips - r.actual_trips) ** 2 for r in rows)
    assert error <= 0.6 * sum((before[r.LocationID, r.pickup_hour] - r.actual_trips) ** 2 for r in rows)
    assert sum(r.forecast_trips for r in rows) == pytest.approx(sum(r.actual_trips for r in rows), rel=0.1)


def test_forecast_follows_zones_with_their_own_rhythm_and_ignores_the_week_itself(spark):
    # Zone 1 is busy at 8, zone 2 at 20; zone 3 never has a trip; zone 9 isn't in the lookup.
    trips = [(datetime(2019, 6, 3, 8 if zone == 1 else 20, 30) + timedelta(days=day), zone)
             for zone in (1, 2, 9) for day in range(21) for _ in range(30)]
    schema = "PickupTime timestamp_ntz, PickupLocationId int"
    zones = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "LocationID int")
    early = spark.createDataFrame(trips, schema)
    late = spark.createDataFrame([(datetime(2019, 6, 24, 3), 3)] * 50 + [(datetime(2019, 7, 1), 1), (None, 1)], schema)

    def forecast(df):
        return {(r.LocationID, r.pickup_hour): (r.forecast_trips, r.actual_trips)
                for r in zone_demand_forecast(df, zones, WEEK).collect()}

    alone, both = forecast(early), forecast(early.union(late))
    assert len(alone) == 3 * 168
    assert {k: v[0] for k, v in alone.items()} == {k: v[0] for k, v in both.items()}
    assert both[3, datetime(2019, 6, 24, 3)] == (0.0, 50)
    assert alone[1, datetime(2019, 6, 25, 8)][0] > 25 > 5 > alone[1, datetime(2019, 6, 25, 20)][0]
    assert set(forecast(early.limit(0)).values()) == {(0.0, 0)}


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd"])
def test_quotes_halve_the_error_of_the_median(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = planning.charge_estimates(spark, path, WEEK).collect()
    combined = inputs.combined(spark, path)
    week = combined.where("PickupTime >= '2019-06-24' AND PickupTime < '2019-07-01'")
    middle = combined.where("PickupTime < '2019-06-24'").select(F.median("total_amount")).first()[0]
    assert len(rows) == week.count()
    error = sum(abs(r.estimated_amount - r.total_amount) for r in rows)
    assert error <= 0.5 * sum(abs(middle - r.total_amount) for r in rows)


def test_quotes_come_from_the_stored_model_and_cover_unknown_trips(spark):
    schema = "RatecodeID int, TripDistance double, total_amount double"
    learned = [(1, 2.0, 10.0)] * 12 + [(1, 2.05, 11.0)] * 5 + [(2, 2.0, 52.0)] * 15 + [(3, 2.0, 99.0)] * 2 + [
        (None, 40.0, 150.0)] * 10 + [(1, 2.0, float("inf")), (1, 2.0, float("nan")), (1, 2.0, None)]
    path = f"{run_folder(spark, 'quotes')}/model"
    learn_charges(spark.createDataFrame(learned, schema)).write.parquet(path)
    asked = [(1, 2.0), (2, 2.0), (1, 3.5), (3, 2.0), (7, 40.0), (None, 33.0), (1, None), (1, float("nan")), (1, 0.0), (1, 2.0)]
    trips = spark.createDataFrame([(i, *a) for i, a in enumerate(asked)], "id int, RatecodeID int, TripDistance double")
    rows = quote_charges(trips, spark.read.parquet(path)).orderBy("id").collect()
    every = 52.0  # The 22nd and the 23rd of all 44 finite amounts.
    near_two = (11.0 + 52.0) / 2  # The 17th and the 18th of the 34 amounts for distances from 2 to 4.
    assert [r.estimated_amount for r in rows] == [10.0, 52.0, 10.0, near_two, 150.0, 150.0, every, every, every, 10.0]
    assert trips.columns + ["estimated_amount"] == rows[0].__fields__
    nothing = learn_charges(spark.createDataFrame([], schema))
    assert {r.estimated_amount for r in quote_charges(trips, nothing, 5.0).collect()} == {5.0}
