"""Incremental jobs: after any sequence of arrivals and restarts the stored result equals the
batch answer over everything that landed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabflow.operators import reports
from cabflow.schemas import YELLOW_SCHEMA
from cabflow.sources.tables import drop_table, table_location
from cabflow.storage import checkpoint_path, run_folder, table_path
from cabflow.streaming import multihop, vendor_counts
from tests.rows import case_rows, yellow_row


@pytest.fixture()
def root(spark):
    return run_folder(spark, "stream-test")


@pytest.fixture(scope="module")
def trips(spark):
    rows = [yellow_row(o) for _, o in case_rows(repeat_valid=3)]
    return spark.createDataFrame(rows, YELLOW_SCHEMA)


def _land(df, folder, fmt="parquet"):
    writer = df.coalesce(1).write.mode("append").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    writer.save(folder)


def _waves(df, n):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.filter(bucket == i) for i in range(n)]


def _bag_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_vendor_counts_carry_over_between_runs(spark, root, trips):
    landing, name = f"{root}/landing", "vendor_counts_test"
    path, ck = table_path(root, name), checkpoint_path(root, name)
    first, second, third = _waves(trips, 3)
    _land(first, landing)
    vendor_counts.vendor_counts_available_now(spark, landing, name, path, ck)
    query = vendor_counts.vendor_counts_periodic(spark, landing, name, path, ck, every="1 second")
    try:
        _land(second, landing)
        query.processAllAvailable()
        _land(third, landing)
        query.processAllAvailable()
    finally:
        query.stop()
    spark.catalog.refreshTable(name)
    assert _bag_equal(spark.table(name), reports.raw_vendor_trip_count(trips))


def test_multihop_layers_equal_batch(spark, root, trips, sf_small):
    from cabflow.plans import inputs
    zones = inputs.zones(spark, sf_small)
    landing = f"{root}/landing"
    for wave in _waves(trips, 2):
        _land(wave, landing)
        multihop.bronze_append(spark, landing, "mh_bronze", table_path(root, "b"), checkpoint_path(root, "b"))
        multihop.silver_enrich(spark, "mh_bronze", zones, "mh_silver", table_path(root, "s"),
                               checkpoint_path(root, "s"))
        multihop.gold_zone_passengers(spark, "mh_silver", "mh_gold", table_path(root, "g"),
                                      checkpoint_path(root, "g"))
    bronze = spark.table("mh_bronze")
    assert bronze.filter(F.col("receipt_time").isNull() | F.col("source_file").isNull()).count() == 0
    assert _bag_equal(bronze.drop("receipt_time", "source_file"), trips)
    silver = multihop.silver_rows(trips, zones)
    assert _bag_equal(spark.table("mh_silver"), silver)
    assert _bag_equal(spark.table("mh_gold"), multihop.gold_totals(silver))
    assert dict(spark.table("mh_silver").dtypes)["trip_distance"] == "float"


def _land_csv(folder, name, value):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.csv", "w") as file:
        file.write(f"id,extra\n1,{value}\n")


def test_vendor_counts_before_anything_lands(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    counts = vendor_counts.vendor_counts_available_now(
        spark, str(tmp_path / "landing"), "no_vendor_counts", str(tmp_path / "t"), str(tmp_path / "c"))
    assert counts.count() == 0 and counts.columns == ["VendorID", "total_trip_count"]
