"""CSV and JSON folders: typed, untyped and fail-fast reads, views and tables over files in
place, and queries on files by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabflow.sources.tables import CSV_TIME_FORMAT, register_table


def csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headered CSV with inferred types. Inference costs an extra pass over the files; prefer
    a declared schema for anything large."""
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep)


def csv_typed(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
              **options: str) -> DataFrame:
    """Headered CSV read with a declared schema; the header must match it by name and order."""
    return (spark.read.schema(schema).option("header", "true").option("enforceSchema", "false")
            .option("sep", sep).option("timestampNTZFormat", CSV_TIME_FORMAT)
            .options(**options).csv(path))


def csv_strings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headered CSV with every column left as text."""
    return spark.read.csv(path, header=True, sep=sep)


def csv_failfast(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                 **options: str) -> DataFrame:
    """Read CSV with a declared schema, failing on any malformed line.

    Spark parses only the columns a query uses, so a malformed value in an unused column
    would go unnoticed. The files are therefore validated up front by a full parse of every
    column (a pass that writes nothing); any bad line, wrong field count or mismatched header
    raises before a single row is returned.
    """
    df = csv_typed(spark, path, schema, sep, mode="FAILFAST", **options)
    df.write.format("noop").mode("overwrite").save()
    return df


def csv_view(spark: SparkSession, name: str, path: str, schema: StructType | None = None,
             **options: str) -> DataFrame:
    """Expose CSV files as a temporary view without copying them."""
    opts = {"header": "true", "enforceSchema": "false", **options}
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    reader.csv(path).createOrReplaceTempView(name)
    return spark.table(name)


def csv_table(spark: SparkSession, name: str, path: str, schema: StructType,
              **options: str) -> DataFrame:
    """Register a folder of headered CSV files as a table in place. Files landing later show
    after ``refresh``."""
    options.setdefault("timestampNTZFormat", CSV_TIME_FORMAT)
    options.setdefault("enforceSchema", "false")
    return register_table(spark, name, path, "csv", schema, header="true", **options)


def refresh(spark: SparkSession, name: str) -> DataFrame:
    """Re-list a file-backed table's files and return a fresh read of it."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """One JSON object per line."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def path_query(spark: SparkSession, fmt: str, path: str) -> DataFrame:
    """Query files by path with no registration, as ``SELECT * FROM fmt.`path```."""
    if fmt not in ("parquet", "json", "csv", "orc", "text"):
        raise ValueError(f"unsupported format {fmt}")
    return spark.sql(f"SELECT * FROM {fmt}.`{path}`")
