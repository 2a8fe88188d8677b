"""The nightly run: landed trip files go into the stored trips, the quarantine and a daily summary.

All three are tables of loads (``cabflow.sources.loads``), so a run that stops anywhere is simply
started again: what was committed isn't repeated, and what wasn't is done anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timefuncs import trip_hours
from cabflow.operators.conform import tag_fleet
from cabflow.operators.trips import clean_trips, rejected_trips
from cabflow.schemas import GREEN, YELLOW, Feed
from cabflow.sources.loads import LOAD_COLUMN, add_load, last_load, loaded_rows, show_loads
from cabflow.storage import checkpoint_path, table_path
from cabflow.streaming.distinct import distinct_file_stream
from cabflow.streaming.ingest import await_done

TRIPS, QUARANTINE, SUMMARY = "nightly_trips", "nightly_quarantine", "nightly_zone_summary"
_KEYS = ["taxiType", "pickup_date", "PickupLocationId"]
_SUMMARY_SCHEMA = ("taxiType string, pickup_date string, PickupLocationId int, trips bigint, passengers bigint, "
                   "hours double, charged double")


def take_trips(spark: SparkSession, source: str, feed: Feed, root: str, year: int = 2019,
               state_partitions: int | None = None) -> None:
    """Add one feed's newly landed trips, each once however often it lands, to the stored trips or, if
    they break a cleaning rule, to the quarantine."""
    stream = distinct_file_stream(spark, source, feed.schema, state_partitions=state_partitions)

    def add(batch: DataFrame, number: int) -> None:
        load = f"{feed.label}-{number}"
        batch.persist()
        try:
            add_load(tag_fleet(clean_trips(batch, feed, year), feed.label), TRIPS, table_path(root, TRIPS), load_id=load)
            add_load(rejected_trips(batch, feed, year), QUARANTINE, table_path(root, QUARANTINE), load_id=load)
        finally:
            batch.unpersist()

    await_done(stream.writeStream.option("checkpointLocation", checkpoint_path(root, f"{TRIPS}_{feed.label}"))
               .trigger(availableNow=True).foreachBatch(add).start())


def update_summary(spark: SparkSession, root: str) -> DataFrame:
    """Add the trips stored since the last update to the summary per fleet, day and pickup zone.

    The summary is replaced as one load that notes how far it read, so no trip counts twice.
    """
    trips, summary = table_path(root, TRIPS), table_path(root, SUMMARY)
    newest, last = last_load(spark, trips), last_load(spark, summary)
    if newest is None:
        return spark.createDataFrame([], _SUMMARY_SCHEMA)
    read_until = last[1]["read_until"] if last else -1
    if newest[0] > read_until:
        new = loaded_rows(spark, trips, read_until, newest[0]).select(
            "taxiType", F.date_format("PickupTime", "yyyy-MM-dd").alias("pickup_date"), "PickupLocationId",
            F.lit(1).alias("trips"), F.col("PassengerCount").alias("passengers"),
            trip_hours("PickupTime", "DropTime").alias("hours"), F.col("total_amount").alias("charged"))
        if last:
            new = new.union(loaded_rows(spark, summary).drop(LOAD_COLUMN))
        totals = new.groupBy(*_KEYS).agg(*[F.sum(c).alias(c) for c in ("trips", "passengers", "hours", "charged")])
        add_load(totals, SUMMARY, summary, "overwrite", f"trips-{newest[0]}", lambda: {"read_until": newest[0]})
    return show_loads(spark, SUMMARY, summary)


def nightly_trip_load(spark: SparkSession, yellow_source: str, green_source: str, root: str, year: int = 2019,
                      state_partitions: int | None = None) -> DataFrame:
    """Take in what landed in both feeds' folders since the last run and return the updated summary.

    Tables and checkpoints lie under ``root``. The trips seen so far are remembered on the executors'
    disks (see ``cabflow.streaming.distinct``).
    """
    for source, feed in ((yellow_source, YELLOW), (green_source, GREEN)):
        take_trips(spark, source, feed, root, year, state_partitions)
    return update_summary(spark, root)
