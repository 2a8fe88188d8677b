"""Small hand-built trip rows for edge-case tests. All values are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from cabflow.schemas import GREEN_SCHEMA, YELLOW_SCHEMA

BASE = {
    "VendorID": 1, "pickup": datetime(2019, 6, 1, 10, 0, 0), "dropoff": datetime(2019, 6, 1, 10, 10, 0),
    "passenger_count": 1, "trip_distance": 1.5, "RatecodeID": 1, "store_and_fwd_flag": "N",
    "PULocationID": 142, "DOLocationID": 236, "payment_type": 1, "fare_amount": 9.0,
    "extra": 0.5, "mta_tax": 0.5, "tip_amount": 1.0, "tolls_amount": 0.0,
    "improvement_surcharge": 0.3, "total_amount": 11.3, "congestion_surcharge": 2.5,
}

# (label, overrides) pairs covering each cleaning boundary.
CASES = [
    ("valid", {}),
    ("null_pickup", {"pickup": None}),
    ("null_dropoff", {"dropoff": None}),
    ("same_times", {"dropoff": datetime(2019, 6, 1, 10, 0, 0)}),
    ("dropoff_first", {"dropoff": datetime(2019, 6, 1, 9, 0, 0)}),
    ("last_second_2018", {"pickup": datetime(2018, 12, 31, 23, 59, 59),
                          "dropoff": datetime(2019, 1, 1, 0, 5, 0)}),
    ("first_second_2019", {"pickup": datetime(2019, 1, 1, 0, 0, 0),
                           "dropoff": datetime(2019, 1, 1, 0, 9, 0)}),
    ("into_2020", {"pickup": datetime(2019, 12, 31, 23, 50, 0),
                   "dropoff": datetime(2020, 1, 1, 0, 10, 0)}),
    ("end_of_may", {"pickup": datetime(2019, 5, 31, 23, 59, 59),
                    "dropoff": datetime(2019, 6, 1, 0, 10, 0)}),
    ("end_of_june", {"pickup": datetime(2019, 6, 30, 23, 59, 59),
                     "dropoff": datetime(2019, 7, 1, 0, 10, 0)}),
    ("start_of_july", {"pickup": datetime(2019, 7, 1, 0, 0, 0),
                       "dropoff": datetime(2019, 7, 1, 0, 10, 0)}),
    ("junk_year", {"pickup": datetime(2088, 6, 1, 1, 0, 0), "dropoff": datetime(2088, 6, 1, 1, 9, 0)}),
    ("hour_3_59", {"pickup": datetime(2019, 6, 2, 3, 59, 59), "dropoff": datetime(2019, 6, 2, 4, 9, 0)}),
    ("hour_4", {"pickup": datetime(2019, 6, 2, 4, 0, 0), "dropoff": datetime(2019, 6, 2, 4, 9, 0)}),
    ("midnight", {"pickup": datetime(2019, 6, 2, 0, 0, 0), "dropoff": datetime(2019, 6, 2, 0, 9, 0)}),
    ("zero_passengers", {"passenger_count": 0}),
    ("negative_passengers", {"passenger_count": -1}),
    ("null_passengers", {"passenger_count": None, "VendorID": None, "RatecodeID": None,
                         "payment_type": None, "store_and_fwd_flag": None}),
    ("three_passengers", {"passenger_count": 3}),
    ("four_passengers", {"passenger_count": 4}),
    ("nine_passengers", {"passenger_count": 9}),
    ("zero_distance", {"trip_distance": 0.0}),
    ("negative_distance", {"trip_distance": -1.5}),
    ("null_distance", {"trip_distance": None}),
    ("huge_distance", {"trip_distance": 23506.7}),
    ("zero_fare", {"fare_amount": 0.0}),
    ("refund", {"fare_amount": -9.0, "extra": -0.5, "mta_tax": -0.5, "tip_amount": -1.0,
                "improvement_surcharge": -0.3, "total_amount": -11.3, "congestion_surcharge": -2.5}),
    ("zero_total", {"total_amount": 0.0}),
    ("null_total", {"total_amount": None}),
    ("total_50", {"total_amount": 50.0}),
    ("total_50_01", {"total_amount": 50.01}),
    ("null_pickup_zone", {"PULocationID": None}),
    ("null_dropoff_zone", {"DOLocationID": None}),
    ("unknown_zone", {"PULocationID": 268, "DOLocationID": 270}),
    ("placeholder_zone", {"PULocationID": 264, "DOLocationID": 265}),
    ("unknown_payment", {"payment_type": 7}),
    ("unknown_rate", {"RatecodeID": 99}),
    ("vendor_4", {"VendorID": 4}),
    ("null_congestion", {"congestion_surcharge": None}),
]


def yellow_row(overrides: dict) -> tuple:
    v = {**BASE, **overrides}
    values = {**v, "tpep_pickup_datetime": v["pickup"], "tpep_dropoff_datetime": v["dropoff"]}
    return tuple(values[f.name] for f in YELLOW_SCHEMA.fields)


def green_row(overrides: dict) -> tuple:
    v = {**BASE, **overrides}
    values = {**v, "lpep_pickup_datetime": v["pickup"], "lpep_dropoff_datetime": v["dropoff"],
              "ehail_fee": None, "trip_type": 1, "VendorID": v["VendorID"] if v["VendorID"] != 4 else 2}
    return tuple(values[f.name] for f in GREEN_SCHEMA.fields)


def case_rows(repeat_valid: int = 2) -> list[tuple[str, dict]]:
    """All cases, with the valid row repeated to check that repeats count every time."""
    return CASES + [("valid", {})] * (repeat_valid - 1)
