"""Load checks: raw and cleaned row counts per feed, profile and layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.predicates import valid_trip_year
from cabflow.operators.cleaning import profile_counts, unpivot_counts
from cabflow.plans.trip_tables import raw_table
from cabflow.plans import inputs
from cabflow.schemas import GREEN, YELLOW


def cleaning_row_counts(spark: SparkSession, folder: str, year: int = 2019,
                        month: int = 6) -> DataFrame:
    """Rows kept by every cleaning profile of both feeds: 14 (feed, profile, rows) rows."""
    return profile_counts({
        YELLOW.label: (inputs.raw_yellow(spark, folder), YELLOW),
        GREEN.label: (inputs.raw_green(spark, folder), GREEN),
    }, year, month)


def layer_row_counts(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """Rows of each raw feed, each cleaned table and the combined table.

    Both feeds are scanned once, as one union feeding a single global aggregate of
    conditional counts.
    """
    y = inputs.raw_yellow(spark, folder).select(
        F.lit("yellow").alias("feed"), valid_trip_year(YELLOW, year).alias("ok"))
    g = inputs.raw_green(spark, folder).select(
        F.lit("green").alias("feed"), valid_trip_year(GREEN, year).alias("ok"))
    both = y.unionByName(g)
    is_y, is_g, ok = F.col("feed") == "yellow", F.col("feed") == "green", F.col("ok")
    counts = both.agg(
        F.count_if(is_y).alias("yellow_raw"), F.count_if(is_g).alias("green_raw"),
        F.count_if(is_y & ok).alias("yellow_clean"), F.count_if(is_g & ok).alias("green_clean"),
        F.count_if(ok).alias("combined"))
    return unpivot_counts(counts, ["yellow_raw", "green_raw", "yellow_clean", "green_clean",
                                   "combined"], "layer")


VENDOR_COUNT_VIEW = "SELECT VendorID, count(*) AS total_trip_count FROM {raw} GROUP BY VendorID"


def raw_vendor_trip_count(spark: SparkSession, folder: str,
                          name: str = "raw_vendor_trip_count") -> DataFrame:
    """Trips per vendor over raw yellow rows, as a view that follows ingestion.

    The raw feed is registered as a table and the view is defined in SQL over that table, so
    every use resolves the table afresh: files landed in its folder show after a
    ``REFRESH TABLE``. (A view built from a DataFrame would keep the file list it was built
    with.) For a continuously updated count, run the streaming vendor counts instead.
    """
    raw = raw_table(spark, folder, "yellow")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS {VENDOR_COUNT_VIEW.format(raw=raw)}")
    return spark.table(name)
