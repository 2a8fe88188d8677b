"""Named row rules: drop rows that break any rule and count passes and failures per rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four rules of the rule-checked silver layer: name -> SQL predicate.
TRIP_RULES = {
    "positive_passenger_count": "passenger_count > 0",
    "positive_trip_distance": "trip_distance > 0",
    "positive_total_amount": "total_amount > 0",
    "pickup_drop_datetime_not_same": "pickup_datetime != dropoff_datetime",
}


def _passes(rule: str | Column) -> Column:
    # A rule passes only when its predicate is true; null fails.
    pred = F.expr(rule) if isinstance(rule, str) else rule
    return F.coalesce(pred, F.lit(False))


def apply_expectations(df: DataFrame, rules: dict[str, str | Column] | None = None) -> DataFrame:
    """Keep only the rows that pass every rule."""
    rules = TRIP_RULES if rules is None else rules
    keep = F.lit(True)
    for rule in rules.values():
        keep = keep & _passes(rule)
    return df.filter(keep)


def rule_counts(df: DataFrame, rules: dict[str, str | Column] | None = None) -> DataFrame:
    """Per rule, the rows that passed and failed it: (rule, passed, failed).

    A row failing two rules counts in both; passed + failed is the row count for every rule.
    """
    rules = TRIP_RULES if rules is None else rules
    names = list(rules)
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(_passes(r)).alias(n) for n, r in rules.items()])
    stacked = counts.selectExpr(
        "__rows",
        f"stack({len(names)}, " + ", ".join(f"'{n}', `{n}`" for n in names) + ") as (rule, passed)")
    return stacked.select("rule", F.col("passed").cast("bigint").alias("passed"),
                          (F.col("__rows") - F.col("passed")).cast("bigint").alias("failed"))
