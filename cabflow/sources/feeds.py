"""Read trip feeds and lookup tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cabflow.schemas import (
    FHV_BASES_SCHEMA,
    FHV_TRIPS_SCHEMA,
    GREEN_SCHEMA,
    PAYMENT_TYPES_SCHEMA,
    RATE_CODES_SCHEMA,
    TAXI_ZONES_SCHEMA,
    YELLOW_SCHEMA,
    YELLOW_WIDE_SCHEMA,
)

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def table_file(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                  **options: str) -> DataFrame:
    """Read files with a declared schema.

    Parquet and JSON bind columns by name. CSV binds by position, so its header is checked
    against the schema (``enforceSchema=false``): a reordered or renamed header fails the read
    instead of shifting values between columns.
    """
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = (reader.option("header", "true").option("enforceSchema", "false")
                  .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"))
    return reader.options(**options).load(path)


def _strict_int(name: str):
    # A value outside the int range is an error, never a silent null or wrap-around.
    c = F.col(name)
    return F.when(c.isNull() | c.between(_INT_MIN, _INT_MAX), c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} does not fit an int: "), c.cast("string")))
    ).cast("int")


def _conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, narrowing integral ids strictly."""
    cols = []
    for field in schema.fields:
        source = dict(df.dtypes).get(field.name)
        if source in ("bigint", "smallint", "tinyint") and field.dataType.simpleString() == "int":
            cols.append(_strict_int(field.name).alias(field.name))
        elif source == field.dataType.simpleString():
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_table_as(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                  **options: str) -> DataFrame:
    """Read self-describing files (Parquet, JSON lines) and conform them to ``schema`` by name.

    Used for lookups whose files carry wider integer types than the declared model.
    """
    reader = spark.read.format(fmt).options(**options)
    return _conform_to(reader.load(path), schema)


def yellow_trips(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Raw yellow-cab trips, 18 columns."""
    return read_declared(spark, path, YELLOW_SCHEMA, fmt, **options)


def yellow_trips_wide(spark: SparkSession, path: str, fmt: str = "parquet",
                      **options: str) -> DataFrame:
    """Raw yellow-cab trips of the later drop with the trailing ``airport_fee``, 19 columns."""
    return read_declared(spark, path, YELLOW_WIDE_SCHEMA, fmt, **options)


def green_trips(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Raw street-hail trips, 20 columns in the green feed's own order."""
    return read_declared(spark, path, GREEN_SCHEMA, fmt, **options)


def fhv_trips(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """For-hire trips with the declared six-column schema."""
    return read_declared(spark, path, FHV_TRIPS_SCHEMA, fmt, **options)


# Top-level keys of the for-hire base JSON documents and the model column each becomes.
FHV_BASE_JSON_KEYS = [
    ("License Number", "license_number"),
    ("Entity Name", "entity_name"),
    ("Telephone Number", "telephone_number"),
    ("SHL Endorsed", "shl_endorsed"),
    ("Address", "address"),
    ("GeoLocation", "geo_location"),
    ("Type of Base", "type_of_base"),
    ("Date", "date"),
    ("Time", "time"),
]


def fhv_bases(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Nested for-hire base records.

    Parquet carries the model's column names. JSON sources are multi-line documents whose keys
    contain spaces (``"License Number"``); they are read with a declared schema under those
    keys and renamed to the model's columns.
    """
    if fmt != "json":
        return read_declared(spark, path, FHV_BASES_SCHEMA, fmt, **options)
    options.setdefault("multiLine", "true")
    model = {f.name: f for f in FHV_BASES_SCHEMA.fields}
    json_schema = StructType([StructField(key, model[name].dataType, True)
                              for key, name in FHV_BASE_JSON_KEYS])
    raw = spark.read.schema(json_schema).options(**options).json(path)
    return raw.select(*[F.col(f"`{key}`").alias(name) for key, name in FHV_BASE_JSON_KEYS])


def taxi_zones(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Zone lookup: LocationID, Borough, Zone, service_zone; text kept exactly."""
    if fmt == "csv":
        return read_declared(spark, path, TAXI_ZONES_SCHEMA, fmt, **options)
    return read_table_as(spark, path, TAXI_ZONES_SCHEMA, fmt, **options)


def payment_types(spark: SparkSession, path: str, fmt: str = "parquet",
                  **options: str) -> DataFrame:
    """Payment-type lookup with an int id; JSON-lines records carry the id as a long."""
    return read_table_as(spark, path, PAYMENT_TYPES_SCHEMA, fmt, **options)


def rate_codes(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Rate-code lookup. CSV files may start with a byte-order mark, which the UTF-8 reader
    drops, so the first column is named ``RateCodeID`` and not ``\\ufeffRateCodeID``."""
    if fmt == "csv":
        return read_declared(spark, path, RATE_CODES_SCHEMA, fmt, **options)
    return read_table_as(spark, path, RATE_CODES_SCHEMA, fmt, **options)
