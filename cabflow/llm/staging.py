"""Intermediate results kept in the shared storage folder, so that a result used by several
later steps is computed once and survives lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabflow.storage import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back."""
    spark = df.sparkSession
    folder = run_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def unused_name(df: DataFrame, wish: str) -> str:
    """``wish``, with leading underscores until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish = "_" + wish
    return wish
