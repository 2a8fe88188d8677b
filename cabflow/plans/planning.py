"""Jobs that look at deliveries and routes before decisions are made about them."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timefuncs import ntz
from cabflow.operators import demand, quotes, sharing
from cabflow.operators.profile import column_profile
from cabflow.operators.trips import clean_trips
from cabflow.plans import inputs
from cabflow.schemas import GREEN, YELLOW
from cabflow.sources.tables import overwrite_table
from cabflow.storage import run_folder, table_path


def shareable_trips(spark: SparkSession, folder: str, within_seconds: int = 300, full_load: int = 4) -> DataFrame:
    """Per route of the cleaned yellow and green trips, how many trips could have shared a cab. Records
    that landed more than once are one trip."""
    columns = ["PickupTime", "PickupLocationId", "DropLocationId", "PassengerCount"]
    yellow = clean_trips(inputs.raw_yellow(spark, folder).distinct(), YELLOW).select(*columns)
    green = clean_trips(inputs.raw_green(spark, folder).distinct(), GREEN).select(*columns)
    return sharing.shareable_trips(yellow.union(green), within_seconds, full_load)


def trip_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of the four raw trip feeds."""
    feeds = {"yellow_trips": inputs.raw_yellow, "green_trips": inputs.raw_green,
             "yellow_trips_wide": inputs.raw_yellow_wide, "fhv_trips": inputs.raw_fhv_trips}
    return reduce(DataFrame.union, [column_profile(read(spark, folder)).select(F.lit(name).alias("feed"), "*")
                                    for name, read in feeds.items()])


def zone_demand_forecast(spark: SparkSession, folder: str, first_day: date = date(2019, 6, 24),
                         trips: DataFrame | None = None) -> DataFrame:
    """Pickups to expect per zone and hour of the week from ``first_day``, beside those that came."""
    return demand.zone_demand_forecast(inputs.combined(spark, folder, trips), inputs.zones(spark, folder), first_day)


def charge_estimates(spark: SparkSession, folder: str, first_day: date = date(2019, 6, 24), trips: DataFrame | None = None,
                     root: str | None = None, name: str = "charge_model") -> DataFrame:
    """Learn charges from the trips before ``first_day``, store them as table ``name``, and quote every
    trip of the week that follows. Later trips can be quoted from the stored table alone."""
    combined = inputs.combined(spark, folder, trips)
    start, end = ntz(f"{first_day} 00:00:00"), ntz(f"{first_day + timedelta(days=7)} 00:00:00")
    model = overwrite_table(quotes.learn_charges(combined.where(F.col("PickupTime") < start)), name,
                            table_path(root or run_folder(spark, "charge_estimates"), name))
    week = combined.where((F.col("PickupTime") >= start) & (F.col("PickupTime") < end))
    return quotes.quote_charges(week.select(
        "taxiType", "VendorID", "PickupTime", "PickupLocationId", "DropLocationId", "PassengerCount", "TripDistance",
        "RatecodeID", "total_amount"), model)
