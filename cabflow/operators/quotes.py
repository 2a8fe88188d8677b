"""What a trip will cost, judged by what earlier trips of its kind cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of groups that a quote may come from, closest first, and the columns that define each.
_LEVELS = {"near": ["RatecodeID", "distance_step"], "rate": ["RatecodeID", "doublings"], "distance": ["doublings"], "all": []}
_KEYS = ["RatecodeID", "distance_step", "doublings"]
_STEPS_PER_DOUBLING = 10


def _with_steps(trips: DataFrame) -> DataFrame:
    """Add ``distance_step``, shared by distances within about 7% of each other, and ``doublings``, shared
    within a factor of two. Both are null for distances that aren't a positive number."""
    miles = F.col("TripDistance")
    doublings = F.when((miles > 0) & (miles < float("inf")), F.log2(miles))
    return trips.withColumns({"distance_step": F.floor(doublings * _STEPS_PER_DOUBLING).cast("int"),
                              "doublings": F.floor(doublings).cast("int")})


def learn_charges(trips: DataFrame, enough: int = 10) -> DataFrame:
    """Median charges of trips alike in rate code and distance, from narrow groups to that of all trips.

    ``trips`` has RatecodeID, TripDistance and total_amount. Groups of fewer than ``enough`` trips are
    left out, except that of all. The result has one row a group, with ``level`` naming its kind, and
    is meant to be stored: ``quote_charges`` needs nothing else. Equal amounts are counted before the
    medians are taken, so a common kind of trip is no burden.
    """
    amounts = _with_steps(trips.where("abs(total_amount) < double('infinity')")) \
        .groupBy(*_KEYS, F.round("total_amount", 2).alias("amount")).agg(F.count("*").alias("trips"))
    kinds = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), *[(F.col(c) if c in keys else F.lit(None).cast("int")).alias(c) for c in _KEYS])
        for level, keys in _LEVELS.items()]))
    return amounts.select(kinds.alias("kind"), "amount", "trips").groupBy("kind.level", *[f"kind.{c}" for c in _KEYS]) \
        .agg(F.percentile("amount", 0.5, F.col("trips")).alias("amount"), F.sum("trips").alias("trips")) \
        .where((F.col("level") == "all") | (F.col("trips") >= enough))


def quote_charges(trips: DataFrame, model: DataFrame, unlearned: float = 0.0) -> DataFrame:
    """``trips`` with ``estimated_amount``, from the closest group in ``model`` (see ``learn_charges``).

    Reads only RatecodeID and TripDistance. A rate code or distance that is null or was never seen
    gets the median of a wider group; ``unlearned`` is quoted if nothing was learned at all.
    """
    found = _with_steps(trips)
    for level, keys in _LEVELS.items():
        if keys:
            group = model.where(F.col("level") == level).select(*keys, F.col("amount").alias(f"_{level}"))
            found = found.join(group, keys, "left")
    overall = model.where("level = 'all'").select(F.max("amount")).scalar()
    return found.select(*trips.columns, F.coalesce(
        *[f"_{level}" for level, keys in _LEVELS.items() if keys], overall, F.lit(unlearned)).alias("estimated_amount"))
