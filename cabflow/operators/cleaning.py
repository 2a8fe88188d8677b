"""Cleaning profiles applied to raw trip feeds, and row counts per profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.predicates import (
    nonzero_trip,
    positive_trip,
    valid_trip_month,
    valid_trip_strict,
    valid_trip_year,
)
from cabflow.schemas import Feed, feed as _feed


def valid_trips_year(df: DataFrame, feed: str | Feed = "yellow", year: int = 2019) -> DataFrame:
    """Rows passing the batch-ETL profile (see ``valid_trip_year``)."""
    return df.filter(valid_trip_year(feed, year))


def valid_trips_month(df: DataFrame, feed: str | Feed = "yellow", year: int = 2019,
                      month: int = 6) -> DataFrame:
    """Rows passing the vendor-analysis profile for one month."""
    return df.filter(valid_trip_month(feed, year, month))


def valid_trips_strict(df: DataFrame, feed: str | Feed = "yellow", year: int = 2019) -> DataFrame:
    """Rows passing the batch profile with a drop-off in the same year."""
    return df.filter(valid_trip_strict(feed, year))


def nonzero_trips(df: DataFrame, feed: str | Feed = "yellow") -> DataFrame:
    """Rows with distinct times and non-zero passengers, distance and total; negatives kept."""
    f = _feed(feed)
    return df.filter(nonzero_trip(f.pickup, f.dropoff))


def positive_trips(df: DataFrame, min_total: float = 0.0, feed: str | Feed = "yellow") -> DataFrame:
    """Rows with positive passengers and distance and a total above ``min_total``."""
    f = _feed(feed)
    return df.filter(positive_trip(min_total, f.pickup, f.dropoff))


def profiles(feed: str | Feed, year: int = 2019, month: int = 6) -> dict[str, Column]:
    """Every cleaning profile of a feed as a named predicate; 'raw' keeps all rows."""
    f = _feed(feed)
    return {
        "raw": F.lit(True),
        "F1": valid_trip_year(f, year),
        "F2": valid_trip_month(f, year, month),
        "F3": valid_trip_strict(f, year),
        "F4": nonzero_trip(f.pickup, f.dropoff),
        "F5_0": positive_trip(0.0, f.pickup, f.dropoff),
        "F5_50": positive_trip(50.0, f.pickup, f.dropoff),
    }


def unpivot_counts(df: DataFrame, names: list[str], key: str, value: str = "rows") -> DataFrame:
    """Turn one row of named counts into one (key, value) row per name."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) as ({key}, {value})")


def profile_counts(feeds: dict[str, tuple[DataFrame, str | Feed]], year: int = 2019,
                   month: int = 6) -> DataFrame:
    """Rows kept by each cleaning profile of each feed: (feed, profile, rows).

    Each feed is scanned once; every profile is a ``count_if`` in the same global aggregate,
    so the work is one partial count per partition and a single tiny merge.
    """
    out = None
    for label, (df, feed) in feeds.items():
        preds = profiles(feed, year, month)
        counts = df.agg(*[F.count_if(p).alias(name) for name, p in preds.items()])
        rows = unpivot_counts(counts, list(preds), "profile").select(
            F.lit(label).alias("feed"), "profile", "rows")
        out = rows if out is None else out.unionByName(rows)
    return out
