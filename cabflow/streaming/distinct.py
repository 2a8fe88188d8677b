"""Ingestion that keeps each record once, however often and however late it lands again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from cabflow.schemas import YELLOW_SCHEMA
from cabflow.streaming.ingest import await_done, file_stream, start_append, stream_session

# Landed bytes that a micro-batch takes for each state partition. Whole rows are shuffled to the state,
# so this bounds what one task reads, however large the backlog.
BATCH_BYTES_PER_PARTITION = 32 * 2 ** 20


def distinct_records(stream: DataFrame) -> DataFrame:
    """The first of all rows that are equal in every column. Null equals null and 0.0 equals
    -0.0, which streaming state would otherwise keep apart."""
    keys = {f"_key_{f.name}": F.when(F.col(f.name) == 0, 0.0).otherwise(F.col(f.name))
            for f in stream.schema if isinstance(f.dataType, (DoubleType, FloatType))}
    exact = [c for c in stream.columns if f"_key_{c}" not in keys]
    return stream.withColumns(keys).dropDuplicates([*exact, *keys]).drop(*keys)


def distinct_file_stream(spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet",
                         state_partitions: int | None = None) -> DataFrame:
    """The distinct records of the files landing in ``source``. A large backlog is taken in several
    micro-batches (see ``BATCH_BYTES_PER_PARTITION``)."""
    session = stream_session(spark, state_partitions)
    # Counting the records in the state would look up each new one a second time when it is stored.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    size = BATCH_BYTES_PER_PARTITION * int(session.conf.get("spark.sql.shuffle.partitions"))
    return distinct_records(file_stream(session, source, schema, fmt, maxBytesPerTrigger=str(size)))


def ingest_distinct(spark: SparkSession, source: str, table: str, path: str, checkpoint: str,
                    schema: StructType = YELLOW_SCHEMA, fmt: str = "parquet",
                    state_partitions: int | None = None) -> DataFrame:
    """Append the records landed in ``source`` since the last run to ``table``, leaving out any
    that it holds already.

    A repeat may come at any time, so the records seen are never forgotten. They are kept in
    RocksDB on the executors' disks, not in their memory, and saved with the checkpoint;
    ``state_partitions`` sets over how many partitions they spread (fixed at the first run).
    """
    stream = distinct_file_stream(spark, source, schema, fmt, state_partitions)
    await_done(start_append(stream, table, path, checkpoint))
    spark.catalog.refreshTable(table)
    return spark.table(table)
