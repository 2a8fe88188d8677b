"""The cleaned, conformed trip tables built from the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabflow.operators.cleaning import valid_trips_strict, valid_trips_year
from cabflow.operators.conform import combine_fleets, conform_trips, conform_trips_sql_style, tag_fleet
from cabflow.functions.predicates import broken_rules
from cabflow.schemas import CONFORMED_COLUMNS, GREEN, YELLOW, Feed, feed as _feed


def clean_trips(raw: DataFrame, feed: str | Feed, year: int = 2019) -> DataFrame:
    """Batch-ETL cleaning then the 17-column conformed projection of one feed."""
    f = _feed(feed)
    return conform_trips(valid_trips_year(raw, f, year), f)


def strict_trips(raw: DataFrame, feed: str | Feed, year: int = 2019) -> DataFrame:
    """Strict cleaning (drop-off in the year too) with SQL-style column names."""
    f = _feed(feed)
    return conform_trips_sql_style(valid_trips_strict(raw, f, year), f)


def combined_trips(yellow_clean: DataFrame, green_clean: DataFrame) -> DataFrame:
    """Union of the cleaned fleets, tagged ``taxiType`` 'Yellow' and 'Green'."""
    return combine_fleets(tag_fleet(yellow_clean, YELLOW.label), tag_fleet(green_clean, GREEN.label))


def combined_from_raw(yellow_raw: DataFrame, green_raw: DataFrame, year: int = 2019) -> DataFrame:
    """Clean, conform, tag and union both raw feeds in one lazy plan."""
    return combined_trips(clean_trips(yellow_raw, YELLOW, year), clean_trips(green_raw, GREEN, year))


def rejected_trips(raw: DataFrame, feed: str | Feed, year: int = 2019) -> DataFrame:
    """The rows that ``clean_trips`` drops, conformed and tagged, with the rules each breaks."""
    f = _feed(feed)
    marked = raw.withColumn("broken_rules", broken_rules(f, year)).where("broken_rules <> ''")
    return tag_fleet(conform_trips(marked, f, "broken_rules"), f.label).select(
        *CONFORMED_COLUMNS, "taxiType", "broken_rules")
