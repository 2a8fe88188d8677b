"""A trip rollup: the combined trips reduced once to every grouping the saved reports need.

Each saved report groups by a subset of (pickup zone id, payment code, rate code, fleet,
month, vendor), optionally restricted to a passenger class or to midnight pickups, and sums a
count, passengers, seconds or the charged total. One aggregate over the trips at that grain
serves them all, so rebuilding every report scans the trip table once instead of once per
report; its size is bounded by the distinct key combinations, not by the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.predicates import light_trip, loaded_trip, midnight_trip
from cabflow.functions.timefuncs import pickup_month, trip_seconds
from cabflow.operators.joins import aggregate_by_lookup

ROLLUP_KEYS = ["PickupLocationId", "payment_type", "RatecodeID", "taxiType", "TripMonth",
               "VendorID", "PassengerClass", "Midnight"]


def trip_rollup(trips: DataFrame) -> DataFrame:
    """Counts and sums of the combined trips per rollup key."""
    cls = (F.when(light_trip(), F.lit("light")).when(loaded_trip(), F.lit("loaded"))
           .otherwise(F.lit("other")))
    keyed = trips.select(
        "PickupLocationId", "payment_type", "RatecodeID", "taxiType",
        pickup_month("PickupTime").alias("TripMonth"), "VendorID",
        cls.alias("PassengerClass"), midnight_trip().alias("Midnight"),
        "PassengerCount", trip_seconds("PickupTime", "DropTime").alias("seconds"), "total_amount")
    return keyed.groupBy(*ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("PassengerCount").cast("bigint").alias("passengers"),
        F.sum("seconds").alias("seconds"),
        F.sum("total_amount").alias("total_amount"))


def _count_by(rollup: DataFrame, cond, keys: list[str], name: str) -> DataFrame:
    src = rollup.filter(cond) if cond is not None else rollup
    return src.groupBy(*keys).agg(F.sum("trips").alias(name))


def reports_from_rollup(rollup: DataFrame, zones: DataFrame, payments: DataFrame,
                        rates: DataFrame) -> dict[str, DataFrame]:
    """Every saved report, computed from the rollup; same columns as the direct reports."""
    month = ["taxiType", "TripMonth"]
    zone = ("PickupLocationId", zones, "LocationID")
    return {
        "light_trips_monthly": _count_by(rollup, F.col("PassengerClass") == "light", month,
                                         "TotalLightTrips"),
        "loaded_trips_monthly": _count_by(rollup, F.col("PassengerClass") == "loaded", month,
                                          "TotalFullyLoadedTrips"),
        "midnight_trips_monthly": _count_by(rollup, F.col("Midnight"), month,
                                            "TotalMidnightTrips"),
        "zone_passengers": aggregate_by_lookup(
            rollup, [(*zone, ["Zone"])], ["Zone"],
            {"TotalPassengerCount": F.sum("passengers").cast("bigint")}),
        "zone_trip_counts": aggregate_by_lookup(
            rollup, [(*zone, ["Zone"])], ["Zone", "taxiType", "TripMonth", "VendorID"],
            {"TotalTripCount": F.sum("trips")}),
        "borough_hours": aggregate_by_lookup(
            rollup, [(*zone, ["Borough"])], ["Borough", "taxiType", "TripMonth", "VendorID"],
            {"TotalTripTimeHours": F.sum("seconds")},
            finals={"TotalTripTimeHours": F.col("TotalTripTimeHours") / F.lit(3600.0)}),
        "service_zone_fares": aggregate_by_lookup(
            rollup, [(*zone, ["service_zone"])], ["service_zone", "taxiType", "TripMonth"],
            {"TotalFare": F.sum("total_amount")}),
        "payment_methods": aggregate_by_lookup(
            rollup, [("payment_type", payments, "PaymentTypeID", ["PaymentType"])],
            ["taxiType", "TripMonth", "VendorID", "PaymentType"],
            {"PaymentMethodCount": F.sum("trips")}),
        "zone_payment_methods": aggregate_by_lookup(
            rollup, [(*zone, ["Zone"]), ("payment_type", payments, "PaymentTypeID", ["PaymentType"])],
            ["Zone", "taxiType", "TripMonth", "VendorID", "PaymentType"],
            {"PaymentMethodCount": F.sum("trips")}),
        "standard_rate_trips": aggregate_by_lookup(
            rollup, [("RatecodeID", rates.filter(F.col("RateCode") == "Standard Rate"),
                      "RateCodeID", [])], ["taxiType"],
            {"StandardRateTripCount": F.sum("trips")}),
    }
