"""Property test: for random trip rows, every cleaning profile keeps exactly the rows a
direct reading of its rule keeps, and monthly reports add up to their totals."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabflow.operators import reports
from cabflow.operators.cleaning import profile_counts
from cabflow.operators.trips import combined_from_raw
from cabflow.schemas import GREEN, GREEN_SCHEMA, YELLOW, YELLOW_SCHEMA
from tests.rows import green_row, yellow_row
from tests.test_edge_rows import _profile

_EDGES = [datetime(2018, 12, 31, 23, 59, 59), datetime(2019, 1, 1), datetime(2019, 5, 31, 23, 59, 59),
          datetime(2019, 6, 1), datetime(2019, 6, 30, 23, 59, 59), datetime(2019, 7, 1),
          datetime(2019, 12, 31, 23, 59, 59), datetime(2020, 1, 1)]

times = st.one_of(st.none(), st.sampled_from(_EDGES),
                  st.datetimes(min_value=datetime(2018, 12, 1), max_value=datetime(2020, 1, 31)))
measures = st.one_of(st.none(), st.sampled_from([0.0, -1.0, 50.0, 50.01]),
                     st.floats(min_value=-100, max_value=500, allow_nan=False))
trip = st.fixed_dictionaries({
    "pickup": times,
    "dropoff": st.one_of(st.none(), st.just("same"),
                         st.integers(min_value=-3600, max_value=86400)),
    "passenger_count": st.one_of(st.none(), st.integers(min_value=-1, max_value=9)),
    "trip_distance": measures,
    "fare_amount": measures,
    "total_amount": measures,
    "PULocationID": st.one_of(st.none(), st.integers(min_value=1, max_value=270)),
    "DOLocationID": st.one_of(st.none(), st.integers(min_value=1, max_value=270)),
    "VendorID": st.one_of(st.none(), st.sampled_from([1, 2, 4])),
})


def _resolve(row: dict) -> dict:
    # Made-up trip rows: the drop-off is given relative to the pickup.
    out = dict(row)
    pu, do = row["pickup"], row["dropoff"]
    if do == "same":
        out["dropoff"] = pu
    elif do is None or pu is None:
        out["dropoff"] = None if do is None else datetime(2019, 6, 1) + timedelta(seconds=do)
    else:
        out["dropoff"] = pu + timedelta(seconds=do)
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trip, min_size=1, max_size=120))
def test_profiles_match_direct_reading(spark, rows):
    resolved = [_resolve(r) for r in rows]
    yellow = spark.createDataFrame([yellow_row(r) for r in resolved], YELLOW_SCHEMA)
    green = spark.createDataFrame([green_row(r) for r in resolved], GREEN_SCHEMA)
    got = {(r["feed"], r["profile"]): r["rows"] for r in
           profile_counts({"Yellow": (yellow, YELLOW), "Green": (green, GREEN)}).collect()}
    from tests.rows import BASE
    for profile in ["raw", "F1", "F2", "F3", "F4", "F5_0", "F5_50"]:
        want = sum(_profile({**BASE, **r}, profile) for r in resolved)
        assert got[("Yellow", profile)] == want == got[("Green", profile)], profile

    combined = combined_from_raw(yellow, green)
    monthly = reports.fleet_monthly_passengers(combined).groupBy("taxiType").agg(
        F.sum("TotalPassengers").alias("p"))
    direct = combined.groupBy("taxiType").agg(F.sum("PassengerCount").alias("p"))
    assert sorted(monthly.collect()) == sorted(direct.collect())
