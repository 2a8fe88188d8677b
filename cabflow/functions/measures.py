"""Casts and rounding for trip measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cast_measures(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns; text that does not convert becomes null instead of failing.

    Integers go through double first, so text such as ``'1.0'`` still gives 1; fractions
    truncate toward zero.
    """
    out = {}
    for name, dtype in types.items():
        c = F.col(name)
        if dtype.lower() in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
            out[name] = c.try_cast("double").try_cast(dtype)
        else:
            out[name] = c.try_cast(dtype)
    return df.withColumns(out)


def round_money(value: str | Column, digits: int = 2) -> Column:
    """Round an amount to cents (half up)."""
    return F.round(F.col(value) if isinstance(value, str) else value, digits)
