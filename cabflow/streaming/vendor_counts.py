"""Running trip counts per vendor over raw trip files, rewritten in full after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabflow.operators.reports import raw_vendor_trip_count
from cabflow.schemas import YELLOW_SCHEMA
from cabflow.sources.tables import overwrite_table
from cabflow.streaming.ingest import await_done, file_stream, stream_session


# Seconds for which a replaced version of a result table stays, so that a reader that started on
# it can finish.
KEEP_SECONDS = 3600


def overwrite_each_batch(table: str, path: str):
    """A ``foreachBatch`` function replacing ``table`` with each batch's complete result.

    Rewriting the whole result is idempotent, so a batch replayed after a failure leaves the
    same table. Versions that this process wrote itself are removed once they have been replaced
    for ``KEEP_SECONDS``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(batch, table, path, keep_seconds=KEEP_SECONDS)
    return write


def start_complete(result: DataFrame, table: str, path: str, checkpoint: str,
                   trigger: dict) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, replacing ``table`` after every batch."""
    return (result.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(overwrite_each_batch(table, path))
            .trigger(**trigger).start())


def vendor_count_stream(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Running ``total_trip_count`` per VendorID over the raw trip files in ``source``.

    State holds one count per vendor; no watermark, so a late file always counts.
    """
    return raw_vendor_trip_count(file_stream(spark, source, YELLOW_SCHEMA, fmt))


def vendor_counts_available_now(spark: SparkSession, source: str, table: str, path: str,
                                checkpoint: str, fmt: str = "parquet",
                                state_partitions: int | None = None) -> DataFrame:
    """Process every landed file not yet counted, rewrite the result table, then stop.
    ``state_partitions`` sizes the query's state (see ``stream_session``)."""
    query = start_complete(vendor_count_stream(stream_session(spark, state_partitions), source, fmt),
                           table, path, checkpoint, {"availableNow": True})
    await_done(query)
    if not spark.catalog.tableExists(table):  # nothing has landed yet
        return overwrite_table(spark.createDataFrame([], "VendorID int, total_trip_count bigint"), table, path)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def vendor_counts_periodic(spark: SparkSession, source: str, table: str, path: str,
                           checkpoint: str, every: str = "4 seconds", fmt: str = "parquet",
                           state_partitions: int | None = None) -> StreamingQuery:
    """Start the vendor counts on a fixed interval, resuming ``checkpoint`` so counts from an
    earlier run carry over (its state partition count comes from that checkpoint). Returns
    the running query; stop it when done."""
    return start_complete(vendor_count_stream(stream_session(spark, state_partitions), source, fmt),
                          table, path, checkpoint, {"processingTime": every})
