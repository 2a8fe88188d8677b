"""Grouped counts and sums over trips: vendor, fleet, dimension and load-check reports.

Every report is a hash aggregate with a partial (map-side) stage, so skewed group keys (a hot
zone or vendor) are collapsed before the shuffle. Reports that name a lookup attribute
aggregate by the lookup id first and join the reduced rows (see ``aggregate_by_lookup``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.predicates import light_trip, loaded_trip, midnight_trip
from cabflow.functions.timefuncs import day_label, in_year, pickup_month, trip_seconds
from cabflow.operators.joins import aggregate_by_lookup

# ---------------------------------------------------------------------------
# Vendor analysis: input is yellow trips after the June-2019 profile, raw column names.
# ---------------------------------------------------------------------------


def vendor_trip_count(trips: DataFrame) -> DataFrame:
    """Trips per vendor, as ``count``."""
    return trips.groupBy("VendorID").count()


def vendor_trip_cost(trips: DataFrame) -> DataFrame:
    """Total charged amount per vendor."""
    return trips.groupBy("VendorID").agg(F.sum("total_amount").alias("total_trip_cost"))


def vendor_passengers(trips: DataFrame) -> DataFrame:
    """Total passengers per vendor."""
    return trips.groupBy("VendorID").agg(
        F.sum("passenger_count").cast("bigint").alias("total_passenger_count"))


def vendor_distance(trips: DataFrame) -> DataFrame:
    """Total miles per vendor."""
    return trips.groupBy("VendorID").agg(F.sum("trip_distance").alias("total_trip_distance"))


def daily_passengers(trips: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Total passengers per pickup day (``yyyy-MM-dd`` text)."""
    return trips.groupBy(day_label(pickup).alias("pickup_date")).agg(
        F.sum("passenger_count").cast("bigint").alias("total_passenger_count"))


def vendor_daily_passengers(trips: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Total passengers per vendor and pickup day."""
    return trips.groupBy("VendorID", day_label(pickup).alias("pickup_date")).agg(
        F.sum("passenger_count").cast("bigint").alias("total_passenger_count"))


# ---------------------------------------------------------------------------
# Fleet reports: input is the combined trip table (conformed columns plus taxiType).
# ---------------------------------------------------------------------------

def _with_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn("TripMonth", pickup_month("PickupTime"))


def _hours(seconds_sum: str = "seconds") -> F.Column:
    return F.col(seconds_sum) / F.lit(3600.0)


def fleet_hours(trips: DataFrame) -> DataFrame:
    """Total trip time in hours per fleet. Durations are summed as whole seconds, exactly,
    and converted to hours once."""
    return trips.groupBy("taxiType").agg(
        F.sum(trip_seconds("PickupTime", "DropTime")).alias("seconds")
    ).select("taxiType", _hours().alias("TotalTripTimeHours"))


def fleet_monthly_hours(trips: DataFrame) -> DataFrame:
    """Total trip hours per fleet and pickup month (month number, year ignored)."""
    return _with_month(trips).groupBy("taxiType", "TripMonth").agg(
        F.sum(trip_seconds("PickupTime", "DropTime")).alias("seconds")
    ).select("taxiType", "TripMonth", _hours().alias("TotalTripTimeHours"))


def fleet_monthly_passengers(trips: DataFrame) -> DataFrame:
    """Total passengers per fleet and pickup month."""
    return _with_month(trips).groupBy("taxiType", "TripMonth").agg(
        F.sum("PassengerCount").cast("bigint").alias("TotalPassengers"))


def fleet_payments(trips: DataFrame) -> DataFrame:
    """Trips per fleet and payment code; unknown and null codes are their own groups."""
    return trips.groupBy("taxiType", "payment_type").agg(F.count(F.lit(1)).alias("TotalPayments"))


def _segment_count(trips: DataFrame, cond, name: str, monthly: bool) -> DataFrame:
    keys = ["taxiType", "TripMonth"] if monthly else ["taxiType"]
    src = _with_month(trips) if monthly else trips
    return src.filter(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def light_trips(trips: DataFrame) -> DataFrame:
    """Trips with at most two passengers, per fleet."""
    return _segment_count(trips, light_trip(), "TotalLightTrips", False)


def light_trips_monthly(trips: DataFrame) -> DataFrame:
    """Trips with at most two passengers, per fleet and pickup month."""
    return _segment_count(trips, light_trip(), "TotalLightTrips", True)


def loaded_trips(trips: DataFrame) -> DataFrame:
    """Trips with four or more passengers, per fleet."""
    return _segment_count(trips, loaded_trip(), "TotalFullyLoadedTrips", False)


def loaded_trips_monthly(trips: DataFrame) -> DataFrame:
    """Trips with four or more passengers, per fleet and pickup month."""
    return _segment_count(trips, loaded_trip(), "TotalFullyLoadedTrips", True)


def midnight_trips(trips: DataFrame) -> DataFrame:
    """Trips picked up from 00:00:00 to 03:59:59, per fleet."""
    return _segment_count(trips, midnight_trip(), "TotalMidnightTrips", False)


def midnight_trips_monthly(trips: DataFrame) -> DataFrame:
    """Trips picked up from 00:00:00 to 03:59:59, per fleet and pickup month."""
    return _segment_count(trips, midnight_trip(), "TotalMidnightTrips", True)


# ---------------------------------------------------------------------------
# Dimension reports: combined trips joined to lookups on the pickup zone, payment code or
# rate code. Names group as exact text, so ids sharing a name merge.
# ---------------------------------------------------------------------------

_ZONE = "LocationID"


def zone_passengers(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Total passengers per pickup zone name."""
    return aggregate_by_lookup(
        trips, [("PickupLocationId", zones, _ZONE, ["Zone"])], ["Zone"],
        {"TotalPassengerCount": F.sum("PassengerCount").cast("bigint")})


def zone_trip_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup zone name, fleet, pickup month and vendor."""
    return aggregate_by_lookup(
        _with_month(trips), [("PickupLocationId", zones, _ZONE, ["Zone"])],
        ["Zone", "taxiType", "TripMonth", "VendorID"], {"TotalTripCount": F.count(F.lit(1))})


def borough_hours(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Total trip hours per pickup borough, fleet, pickup month and vendor."""
    return aggregate_by_lookup(
        _with_month(trips), [("PickupLocationId", zones, _ZONE, ["Borough"])],
        ["Borough", "taxiType", "TripMonth", "VendorID"],
        {"TotalTripTimeHours": F.sum(trip_seconds("PickupTime", "DropTime"))},
        finals={"TotalTripTimeHours": _hours("TotalTripTimeHours")})


def service_zone_fares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Total charged amount (``total_amount``) per pickup service zone, fleet and month."""
    return aggregate_by_lookup(
        _with_month(trips), [("PickupLocationId", zones, _ZONE, ["service_zone"])],
        ["service_zone", "taxiType", "TripMonth"], {"TotalFare": F.sum("total_amount")})


def payment_methods(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips per fleet, pickup month, vendor and payment method name."""
    return aggregate_by_lookup(
        _with_month(trips), [("payment_type", payments, "PaymentTypeID", ["PaymentType"])],
        ["taxiType", "TripMonth", "VendorID", "PaymentType"],
        {"PaymentMethodCount": F.count(F.lit(1))})


def zone_payment_methods(trips: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips per pickup zone name, fleet, pickup month, vendor and payment method name."""
    return aggregate_by_lookup(
        _with_month(trips),
        [("PickupLocationId", zones, _ZONE, ["Zone"]),
         ("payment_type", payments, "PaymentTypeID", ["PaymentType"])],
        ["Zone", "taxiType", "TripMonth", "VendorID", "PaymentType"],
        {"PaymentMethodCount": F.count(F.lit(1))})


def standard_rate_trips(trips: DataFrame, rates: DataFrame,
                        rate_name: str = "Standard Rate") -> DataFrame:
    """Trips per fleet whose rate code is named exactly ``rate_name``."""
    standard = rates.filter(F.col("RateCode") == rate_name)
    return aggregate_by_lookup(
        trips, [("RatecodeID", standard, "RateCodeID", [])], ["taxiType"],
        {"StandardRateTripCount": F.count(F.lit(1))})


# ---------------------------------------------------------------------------
# Load checks.
# ---------------------------------------------------------------------------

def row_count(df: DataFrame, name: str = "count") -> DataFrame:
    """Ungrouped row count of a table or layer."""
    return df.agg(F.count(F.lit(1)).alias(name))


def raw_vendor_trip_count(raw: DataFrame) -> DataFrame:
    """Trips per vendor over uncleaned rows; counts sum to the input's row count."""
    return raw.groupBy("VendorID").agg(F.count(F.lit(1)).alias("total_trip_count"))


# ---------------------------------------------------------------------------
# Planning reports: flows between zones, hourly demand, and the fleets' market shares.
# ---------------------------------------------------------------------------

def zone_pair_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, passengers and exact medians of duration and charge for each pickup and drop-off
    zone. Pairs with an unknown zone are left out."""
    keys = ["PickupLocationId", "DropLocationId"]
    measures = F.create_map(F.lit("minutes"), (trip_seconds("PickupTime", "DropTime") / 60).cast("double"),
                            F.lit("charge"), F.col("total_amount").cast("double"))
    # One pass counts the trips per distinct duration and per distinct charge of a pair.
    counted = trips.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()) \
        .select(*keys, "PassengerCount", F.explode(measures).alias("measure", "v")) \
        .groupBy(*keys, "measure", "v").agg(F.count("*").alias("n"), F.sum("PassengerCount").alias("p"))
    pair = Window.partitionBy(*keys, "measure")
    upto = pair.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.select("*", F.sum("n").over(upto).alias("upto"), F.sum("n").over(pair).alias("total"))

    def median(measure: str) -> Column:
        def at(rank: Column) -> Column:
            here = (F.col("measure") == measure) & (F.col("upto") > rank) & (F.col("upto") - F.col("n") <= rank)
            return F.max(F.when(here, F.col("v")))
        return (at(F.floor((F.col("total") - 1) / 2)) + at(F.floor(F.col("total") / 2))) / 2

    once = F.col("measure") == "minutes"
    pairs = ranked.groupBy(*keys).agg(
        F.sum(F.when(once, F.col("n"))).alias("trips"), F.sum(F.when(once, F.col("p"))).cast("bigint").alias("passengers"),
        median("minutes").alias("median_minutes"), median("charge").alias("median_charge"))
    pickup = zones.select(F.col("LocationID").alias(keys[0]), F.col("Zone").alias("PickupZone"))
    drop = zones.select(F.col("LocationID").alias(keys[1]), F.col("Zone").alias("DropZone"))
    return pairs.join(pickup, keys[0]).join(drop, keys[1]) \
        .select(*keys, "PickupZone", "DropZone", "trips", "passengers", "median_minutes", "median_charge")


def zone_hourly_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per zone and hour of every served date (a date with any trip), with the trips
    picked up then and in the same hour a week earlier; null if that date wasn't served."""
    counted = trips.groupBy(F.col("PickupLocationId").alias("LocationID"),
                            F.date_trunc("hour", "PickupTime").cast("timestamp_ntz").alias("pickup_hour")) \
        .agg(F.count("*").alias("n"))
    dates = counted.select(F.to_date("pickup_hour").alias("date")).distinct()
    # Every zone gets every hour: the report's size is zones times hours of service.
    ids = F.array_sort(F.collect_set("LocationID"))
    hours = dates.select("date", F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: (
        F.col("date").cast("timestamp_ntz") + F.make_dt_interval(hours=h)))).alias("pickup_hour"))
    grid = hours.withColumn("_all", F.lit(1)).join(zones.agg(ids.alias("ids")).withColumn("_all", F.lit(1)), "_all") \
        .select("date", "pickup_hour", F.explode("ids").alias("LocationID"))
    week = F.make_dt_interval(days=F.lit(7))
    before = counted.select("LocationID", (F.col("pickup_hour") + week).alias("pickup_hour"), F.col("n").alias("b"))
    served = dates.select(F.date_add("date", 7).alias("date"), F.lit(0).alias("served"))
    keys = ["LocationID", "pickup_hour"]
    return grid.join(counted, keys, "left").join(before, keys, "left").join(served, "date", "left").select(
        *keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("b", "served").cast("bigint").alias("trips_week_before"))


def fleet_daily_share(trips: DataFrame, for_hire: DataFrame, year: int = 2019) -> DataFrame:
    """Each fleet's trips per pickup day and its share of all three fleets' trips that day."""
    valid = (F.col("pickup_datetime") != F.col("dropoff_datetime")) & in_year("pickup_datetime", year)
    fleets = trips.select(F.col("PickupTime").alias("at"), "taxiType").unionByName(
        for_hire.where(valid).select(F.col("pickup_datetime").alias("at"), F.lit("ForHire").alias("taxiType")))
    daily = fleets.groupBy(day_label("at").alias("pickup_date"), "taxiType").agg(F.count("*").alias("trips"))
    day = F.sum("trips").over(Window.partitionBy("pickup_date"))
    return daily.withColumn("share", F.col("trips") / day)
