"""Lookup joins. Spark broadcasts a lookup when its size in bytes allows it, and else shuffles.

Every trip join in this package is an inner equi-join against a small dimension (zones,
payment types, rate codes, bases): a trip whose key is null or unknown drops out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def join_lookup(facts: DataFrame, fact_key: str, lookup: DataFrame, lookup_key: str,
                columns: list[str] | None = None) -> DataFrame:
    """Inner-join ``facts`` to ``lookup`` on ``fact_key = lookup_key``, adding ``columns``.

    The lookup key is renamed before the join, so keys whose names differ only by case
    (``RatecodeID`` and ``RateCodeID``) never clash.
    """
    columns = columns if columns is not None else [c for c in lookup.columns if c != lookup_key]
    side = lookup.select(F.col(lookup_key).alias("__lookup_key"), *[F.col(c) for c in columns])
    return facts.join(side, facts[fact_key] == side["__lookup_key"], "inner").drop("__lookup_key")


def join_pickup_zone(trips: DataFrame, zones: DataFrame, key: str = "PickupLocationId") -> DataFrame:
    """Trips with the Borough, Zone and service_zone of their pickup location."""
    return join_lookup(trips, key, zones, "LocationID", ["Borough", "Zone", "service_zone"])


def join_dropoff_zone(trips: DataFrame, zones: DataFrame, key: str = "DOLocationID") -> DataFrame:
    """Trips with the Borough, Zone and service_zone of their drop-off location."""
    return join_lookup(trips, key, zones, "LocationID", ["Borough", "Zone", "service_zone"])


def join_payment_type(trips: DataFrame, payments: DataFrame, key: str = "payment_type") -> DataFrame:
    """Trips with the name of their payment method."""
    return join_lookup(trips, key, payments, "PaymentTypeID", ["PaymentType"])


def join_rate_code(trips: DataFrame, rates: DataFrame, key: str = "RatecodeID") -> DataFrame:
    """Trips with the name and approval flag of their rate code."""
    return join_lookup(trips, key, rates, "RateCodeID", ["RateCode", "IsApproved"])


def join_zone_and_payment(trips: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    """Star join: pickup zone and payment method together."""
    return join_payment_type(join_pickup_zone(trips, zones), payments)


def aggregate_by_lookup(facts: DataFrame, lookups: list[tuple[str, DataFrame, str, list[str]]],
                        keys: list[str], measures: dict[str, Column],
                        finals: dict[str, Column] | None = None) -> DataFrame:
    """Group facts by lookup attributes, aggregating before the join.

    ``lookups`` holds ``(fact_key, lookup, lookup_key, lookup_columns)``; ``keys`` are the
    output group keys in order, each a fact column or a lookup column; ``measures`` maps an
    output name to an additive partial aggregate (a count or a sum) over the facts.

    The facts are first reduced to one row per (fact keys, fact-side group keys) with partial
    aggregation before any shuffle, so a hot key costs nothing extra and the join touches only
    the reduced rows, whose number is bounded by the distinct keys, not by the trips. The
    lookup join then attaches names, and a second, small aggregate merges ids that share a
    name. An inner join drops facts whose key is null or unknown, exactly as a row-level join
    would. ``finals`` may replace a summed measure by an expression over it.
    """
    lookup_cols = {c for _, _, _, cols in lookups for c in cols}
    fact_keys = [fk for fk, _, _, _ in lookups]
    by = [k for k in keys if k not in lookup_cols]
    partial = facts.groupBy(*fact_keys, *[k for k in by if k not in fact_keys]).agg(
        *[expr.alias(name) for name, expr in measures.items()])
    for fact_key, lookup, lookup_key, cols in lookups:
        partial = join_lookup(partial, fact_key, lookup, lookup_key, cols)
    out = partial.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])
    if finals:
        out = out.withColumns(finals)
    return out.select(*keys, *measures)
