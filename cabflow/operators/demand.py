"""How many pickups to expect in each zone and hour of a week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.timefuncs import ntz

_WEEK_HOURS = 7 * 24


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, first_day: date, weeks: int = 3) -> DataFrame:
    """Expected and actual pickups for every zone and hour of the week that starts on ``first_day``.

    ``trips`` has PickupTime and PickupLocationId; only those of the ``weeks`` weeks before count
    towards the forecast. Each zone is first expected to follow the week's rhythm of the whole city.
    That figure then moves towards what the zone itself had in the same hour of the earlier weeks,
    the more trips it had and the more zones differ in rhythm, which is measured over all of them.
    Zones without earlier trips are forecast at 0. Trips are counted per zone and hour before anything else.
    """
    start = ntz(f"{first_day} 00:00:00")
    hours = F.floor(F.timestamp_diff("SECOND", start, "PickupTime") / 3600)
    counts = trips.where((F.col("PickupTime") >= start - F.expr(f"INTERVAL {7 * weeks} DAYS"))
                         & (F.col("PickupTime") < start + F.expr("INTERVAL 7 DAYS"))) \
        .groupBy(F.col("PickupLocationId").alias("LocationID"), F.pmod(hours, F.lit(_WEEK_HOURS)).cast("int").alias("hour")) \
        .agg(F.count_if(hours < 0).alias("earlier"), F.count_if(hours >= 0).alias("actual_trips"))
    slots = zones.where("LocationID IS NOT NULL").select("LocationID").distinct() \
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(_WEEK_HOURS - 1))))
    known = slots.join(counts, ["LocationID", "hour"], "left").fillna(0, ["earlier", "actual_trips"])

    city = known.agg(F.sum("earlier")).scalar()
    in_hour, in_zone = (F.sum("earlier").over(Window.partitionBy(key)) for key in ("hour", "LocationID"))
    expected = known.withColumn("expected", F.coalesce(F.try_divide(in_hour * in_zone.cast("double"), city), F.lit(0.0)))
    # Counts that follow the city differ from the expected ones by chance alone, with a variance equal
    # to their mean. What lies beyond that is the zones' own rhythm.
    beyond_chance = F.sum(F.pow(F.col("earlier") - F.col("expected"), 2) - F.col("expected"))
    own_rhythm = expected.agg(F.coalesce(
        F.greatest(F.try_divide(beyond_chance, F.sum(F.pow("expected", F.lit(2)))), F.lit(0.0)), F.lit(0.0))).scalar()
    forecast = F.col("expected") * (1 + own_rhythm * F.col("earlier")) / (1 + own_rhythm * F.col("expected")) / weeks
    return expected.select("LocationID", (start + F.make_dt_interval(hours="hour")).alias("pickup_hour"),
                           forecast.alias("forecast_trips"), "actual_trips")
