"""Profile of every column of a table: gaps, variety, range and dominant values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``, which may hold text, numbers and wall-clock times.

    Columns are turned into rows of (column, value) and counted per value, which each task does for
    its own rows first, so a value that fills most of a column costs one row a task. An empty table
    still gives a row for every column.
    """
    def value(field, kind: type, name: str, sql_type: str) -> F.Column:
        return (F.col(field.name).cast(sql_type) if isinstance(field.dataType, kind) else F.lit(None).cast(sql_type)).alias(name)

    cells = [F.struct(F.lit(f.name).alias("column_name"), value(f, StringType, "text", "string"),
                      value(f, NumericType, "number", "double"), value(f, TimestampNTZType, "moment", "timestamp_ntz"))
             for f in df.schema.fields]
    counted = df.select(F.inline(F.array(*cells))).groupBy("column_name", "text", "number", "moment").count()
    filled = F.coalesce("text", F.col("number").cast("string"), F.col("moment").cast("string")).isNotNull()
    found = counted.groupBy("column_name").agg(
        F.sum("count").alias("row_count"), F.sum(F.when(~filled, F.col("count"))).alias("null_count"),
        F.count_if(filled).alias("distinct_count"), F.max(F.when(filled, F.col("count"))).alias("top_count"),
        F.min("number").alias("lowest"), F.max("number").alias("highest"),
        F.min("moment").alias("earliest"), F.max("moment").alias("latest"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count", "distinct_count", "top_count")]
    return names.join(found, "column_name", "left") \
        .select("column_name", *numbers, "lowest", "highest", "earliest", "latest")
