"""Which trips could have shared a cab with another one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.timefuncs import ntz

#: Length of the pieces that a route's trips are cut into, so that a busy route isn't one task.
_PIECE_SECONDS = 6 * 3600


def shareable_trips(trips: DataFrame, within_seconds: int = 300, full_load: int = 4) -> DataFrame:
    """Per route, the trips and how many of them could share a cab with at least one other trip of the
    same route: picked up at most ``within_seconds`` apart, with at most ``full_load`` passengers
    together.

    ``trips`` has PickupTime, PickupLocationId, DropLocationId and PassengerCount, one row a trip.
    Trips aren't joined with each other: a window over time counts the trips around each one that
    leave it enough seats. Routes are cut into pieces of time, and a trip near the edge of a piece also
    stands in the next one, where it only counts as a partner.
    """
    at = F.timestamp_diff("SECOND", ntz("1970-01-01 00:00:00"), F.col("PickupTime"))
    length = max(_PIECE_SECONDS, within_seconds)

    def piece(seconds: F.Column) -> F.Column:
        return F.floor(seconds / length)

    placed = trips.select("PickupLocationId", "DropLocationId", F.col("PassengerCount").alias("load"), at.alias("at")) \
        .withColumn("piece", F.explode(F.sequence(piece(F.col("at") - within_seconds), piece(F.col("at") + within_seconds))))
    around = Window.partitionBy("PickupLocationId", "DropLocationId", "piece").orderBy("at") \
        .rangeBetween(-within_seconds, within_seconds)
    partners = F.lit(0)
    for load in range(1, full_load):
        fitting = F.count_if(F.col("load") <= full_load - load).over(around)
        partners = F.when(F.col("load") == load, fitting - (1 if 2 * load <= full_load else 0)).otherwise(partners)
    return placed.withColumn("partners", partners).where(F.col("piece") == piece(F.col("at"))) \
        .groupBy("PickupLocationId", "DropLocationId") \
        .agg(F.count("*").alias("trips"), F.count_if(F.col("partners") > 0).alias("shareable_trips"))
