"""Views, sorted extracts and derived projections over the typed raw yellow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.predicates import costly_trip, long_trip, positive_trip
from cabflow.functions.timefuncs import day_label, month_name, timestamp_text, trip_hours
from cabflow.schemas import Feed, feed as _feed


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Name a batch or streaming DataFrame for use in SQL within this session."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def global_view(df: DataFrame, name: str) -> DataFrame:
    """Share a view with every session of the application, read as ``global_temp.<name>``."""
    df.createOrReplaceGlobalTempView(name)
    return df.sparkSession.table(f"global_temp.{name}")


def permanent_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Store a view in the catalog. Its query may read tables and other stored views only."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def strict_trips_sql(raw_table: str, feed: str | Feed = "yellow", year: int = 2019) -> str:
    """Spark SQL text of strict cleaning with SQL-style names over a typed raw table, for a
    stored view. The periods are half-open ranges so the filter reaches the file scan."""
    f = _feed(feed)
    pu, do = f"`{f.pickup}`", f"`{f.dropoff}`"
    start, end = f"TIMESTAMP_NTZ '{year:04d}-01-01 00:00:00'", f"TIMESTAMP_NTZ '{year + 1:04d}-01-01 00:00:00'"
    extra = ", ehail_fee, trip_type" if f.label == "Green" else ""
    return f"""SELECT VendorID, {pu} AS pickup_datetime, {do} AS dropoff_datetime, passenger_count,
  trip_distance, RatecodeID, PULocationID AS PickupLocationID, DOLocationID AS DropLocationID,
  payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
  total_amount, congestion_surcharge{extra}
FROM {raw_table}
WHERE {pu} IS NOT NULL AND {do} IS NOT NULL AND {pu} <> {do}
  AND {pu} >= {start} AND {pu} < {end} AND {do} >= {start} AND {do} < {end}
  AND passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL"""


def loaded_trips_view(spark: SparkSession, raw_table: str, name: str = "loaded_yellow_trips",
                      least: int = 4) -> DataFrame:
    """Stored view of raw trips carrying at least ``least`` passengers."""
    return permanent_view(
        spark, name, f"SELECT * FROM {raw_table} WHERE passenger_count >= {int(least)}")


def sort_spread(df: DataFrame, key) -> DataFrame:
    """Sort by ``key`` with a hash of the whole row as a tiebreak.

    A global sort range-partitions on its keys, and rows with equal keys cannot be split
    across ranges; a value shared by a large share of the rows (a flat fare, a common
    distance) would otherwise land in one task. Order among equal keys is arbitrary anyway,
    so the row hash spreads them over as many ranges as needed.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.orderBy(key, spread)


def long_trips_sorted(raw: DataFrame, miles: float = 5.0) -> DataFrame:
    """Trips of ``miles`` or more, shortest first (a distributed range-partitioned sort)."""
    return sort_spread(raw.filter(long_trip("trip_distance", miles)), F.col("trip_distance").asc())


def costly_trips_sorted(raw: DataFrame, dollars: float = 50.0) -> DataFrame:
    """Trips charging more than ``dollars``, largest total first."""
    return sort_spread(raw.filter(costly_trip("total_amount", dollars)),
                       F.col("total_amount").desc())


def high_fare_trips(raw: DataFrame, dollars: float = 50.0) -> DataFrame:
    """Eight columns, four renamed, of trips over ``dollars`` with positive passengers and
    distance and distinct times."""
    return raw.filter(positive_trip(dollars)).select(
        F.col("VendorID"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("passenger_count"),
        F.col("trip_distance"),
        F.col("PULocationID").alias("PickupLocationID"),
        F.col("DOLocationID").alias("DropLocationID"),
        F.col("total_amount"),
    )


def order_by_measure(df: DataFrame, measure: str, descending: bool = True) -> DataFrame:
    """Order groups by an aggregate's output column."""
    return df.orderBy(F.col(measure).desc() if descending else F.col(measure).asc())


def high_fare_vendor_totals(raw: DataFrame, dollars: float = 50.0) -> DataFrame:
    """Total charged per vendor over high-fare trips, largest first."""
    agg = high_fare_trips(raw, dollars).groupBy("VendorID").agg(
        F.sum("total_amount").alias("total_fare_per_Vendor"))
    return order_by_measure(agg, "total_fare_per_Vendor")


def high_fare_vendor_passengers(raw: DataFrame, dollars: float = 50.0) -> DataFrame:
    """Passengers per vendor over high-fare trips, largest first."""
    agg = high_fare_trips(raw, dollars).groupBy("VendorID").agg(
        F.sum("passenger_count").cast("bigint").alias("HighFare_PassengerCount_PerVendor"))
    return order_by_measure(agg, "HighFare_PassengerCount_PerVendor")


def crowded_trip_count(raw: DataFrame, least: int = 5) -> DataFrame:
    """Number of raw trips with at least ``least`` passengers, one row."""
    return raw.filter(F.col("passenger_count") >= least).agg(
        F.count(F.lit(1)).alias("Number of Loaded Yellow Trips"))


def vendor_fare_totals(spark: SparkSession, raw_table: str, name: str) -> DataFrame:
    """Store a view of the total charged per vendor over trips with positive passengers, distance
    and total and distinct times, rounded to cents. It follows the raw table."""
    return permanent_view(spark, name, f"""
SELECT VendorID, round(sum(total_amount), 2) AS `Total Fare Amount Per Vendor` FROM {raw_table}
WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0
  AND tpep_pickup_datetime <> tpep_dropoff_datetime
GROUP BY VendorID""")


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, unordered, for a quick look."""
    return df.limit(n)


def pickup_time_labels(raw: DataFrame, pickup: str = "tpep_pickup_datetime",
                       dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Per trip: pickup day label, month name, 24-hour timestamp text and trip hours."""
    return raw.select(
        F.col("VendorID"),
        day_label(pickup).alias("pickup_date"),
        month_name(pickup).alias("pickup_month"),
        timestamp_text(pickup).alias("pickup_text"),
        trip_hours(pickup, dropoff).alias("trip_hours"),
    )
