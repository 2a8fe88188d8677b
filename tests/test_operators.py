"""Readers, writers, joins and column functions not covered by the job tests."""

from __future__ import annotations

import contextlib
import io
import random
from datetime import datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from cabflow.functions.measures import cast_measures, round_money
from cabflow.operators import joins, reports
from cabflow.operators.conform import add_lineage, rename_columns
from cabflow.operators.trips import combined_from_raw
from cabflow.plans import inputs
from cabflow.schemas import TAXI_ZONES_SCHEMA, YELLOW_SCHEMA
from cabflow.sources import files, tables
from cabflow.storage import run_folder, table_path
from tests.rows import case_rows, yellow_row


@pytest.fixture()
def root(spark):
    return run_folder(spark, "operators")


def test_row_level_joins_equal_aggregate_first_reports(spark, sf_small):
    trips = inputs.combined(spark, sf_small)
    zones, payments = inputs.zones(spark, sf_small), inputs.payments(spark, sf_small)
    rates = inputs.rates(spark, sf_small)
    star = joins.join_zone_and_payment(trips, zones, payments)
    direct = (star.withColumn("TripMonth", F.month("PickupTime"))
              .groupBy("Zone", "taxiType", "TripMonth", "VendorID", "PaymentType")
              .agg(F.count(F.lit(1)).alias("PaymentMethodCount")))
    reduced = reports.zone_payment_methods(trips, zones, payments)
    assert direct.exceptAll(reduced).count() == 0 and reduced.exceptAll(direct).count() == 0
    rated = joins.join_rate_code(trips, rates).filter(F.col("RateCode") == "Standard Rate")
    direct_rate = rated.groupBy("taxiType").agg(F.count(F.lit(1)).alias("StandardRateTripCount"))
    assert sorted(direct_rate.collect()) == sorted(reports.standard_rate_trips(trips, rates).collect())


def _analyzed(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue().split("== Optimized Logical Plan ==")[0]


def test_create_table_as_and_literal_rows(spark, root):
    spark.createDataFrame([yellow_row(o) for _, o in case_rows()], YELLOW_SCHEMA) \
        .createOrReplaceTempView("edge_trips")
    out = tables.create_table_as(
        spark, "loaded_edge_trips", "SELECT * FROM edge_trips WHERE passenger_count >= 4",
        table_path(root, "loaded"))
    assert out.count() == sum(1 for _, o in case_rows() if (o.get("passenger_count", 1) or 0) >= 4)
    name = "zones_db_test.zone_rows"
    tables.create_typed_table(spark, name, TAXI_ZONES_SCHEMA, table_path(root, "zone_rows"),
                              database_location=f"{root}/zones_db")
    # Made-up zone rows typed as literal values.
    rows = [(1, "EWR", "Newark Airport", "EWR"), (264, "Unknown", "NV", "N/A")]
    out = tables.insert_rows(spark, name, rows)
    assert sorted(tuple(r) for r in out.collect()) == sorted(rows)
    assert sorted(tuple(r) for r in tables.table_scan(spark, name).collect()) == sorted(rows)


def test_csv_readers_and_views(spark, root):
    rows = [yellow_row(o) for _, o in case_rows()]
    folder = tables.export_csv(spark.createDataFrame(rows, YELLOW_SCHEMA), f"{root}/csv")
    typed = files.csv_typed(spark, folder, YELLOW_SCHEMA)
    assert typed.exceptAll(spark.createDataFrame(rows, YELLOW_SCHEMA)).count() == 0
    text = files.csv_strings(spark, folder)
    assert set(t for _, t in text.dtypes) == {"string"} and text.count() == len(rows)
    inferred = files.csv_inferred(spark, folder)
    assert dict(inferred.dtypes)["passenger_count"] == "int"
    assert dict(inferred.dtypes)["trip_distance"] == "double"
    view = files.csv_view(spark, "edge_csv_view", folder, YELLOW_SCHEMA,
                          timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
    assert spark.sql("SELECT count(*) FROM edge_csv_view").first()[0] == len(rows)
    assert view.count() == len(rows)


def test_json_lines_and_path_queries(spark, root, tmp_path):
    (tmp_path / "payments").write_text('{"PaymentTypeID":1,"PaymentType":"Card"}\r\n'
                                       '{"PaymentTypeID":2,"PaymentType":"Cash"}\r\n')
    df = files.json_lines(spark, str(tmp_path / "payments"))
    assert dict(df.dtypes)["PaymentTypeID"] == "bigint" and df.count() == 2
    typed = files.json_lines(spark, str(tmp_path / "payments"), "PaymentTypeID int, PaymentType string")
    assert dict(typed.dtypes)["PaymentTypeID"] == "int"
    assert files.path_query(spark, "json", str(tmp_path / "payments")).count() == 2
    with pytest.raises(ValueError):
        files.path_query(spark, "delta", str(tmp_path))


def test_lineage_rename_cast_and_round(spark, sf_small):
    raw = inputs.raw_yellow(spark, sf_small)
    lined = add_lineage(raw)
    row = lined.select("receipt_time", "source_file").first()
    assert row["receipt_time"] is not None and row["source_file"].endswith("yellow_trips.parquet")
    renamed = rename_columns(reports.vendor_trip_count(raw), {"count": "Number of trips"})
    assert renamed.columns == ["VendorID", "Number of trips"]
    text = spark.createDataFrame([("1.0", "2.5", "x"), ("-1.9", None, "3")], "a string, b string, c string")
    out = cast_measures(text, {"a": "int", "b": "double", "c": "int"}).collect()
    assert [tuple(r) for r in out] == [(1, 2.5, None), (-1, None, 3)]
    money = spark.createDataFrame([(12.345,), (0.125,)], "x double").select(round_money("x")).collect()
    assert [r[0] for r in money] == [12.35, 0.13]


def test_combined_union_matches_feed_counts(spark, sf_small):
    combined = combined_from_raw(inputs.raw_yellow(spark, sf_small), inputs.raw_green(spark, sf_small))
    by_fleet = {r["taxiType"]: r["count"] for r in combined.groupBy("taxiType").count().collect()}
    assert set(by_fleet) == {"Yellow", "Green"}
    assert sum(by_fleet.values()) == combined.count()


def test_command_line_lists_and_runs_jobs(spark, sf_small, capsys):
    from cabflow.__main__ import jobs, main
    known = jobs()
    for name in ["zone_passengers", "trip_reports_refresh", "cleaning_row_counts",
                 "fhv_trips_per_base", "partitioned_trip_table", "dropoff_zone_passengers"]:
        assert name in known
    assert "raw_table" not in known
    main(["fleet_hours", sf_small, "--show", "5"])
    out = capsys.readouterr().out
    assert "TotalTripTimeHours" in out and "Yellow" in out


def test_zone_pairs_read_the_trips_once(spark, tmp_path):
    start = datetime(2019, 6, 1)
    rng = random.Random(3)
    rows = [(rng.choice([1, 2, None]), rng.choice([1, 2]), start, start + timedelta(seconds=rng.randrange(60, 600)),
             rng.randrange(1, 5), rng.randrange(1, 40) / 4) for _ in range(301)]
    spark.createDataFrame(rows, "PickupLocationId int, DropLocationId int, PickupTime timestamp_ntz, "
                          "DropTime timestamp_ntz, PassengerCount int, total_amount double").write.parquet(f"{tmp_path}/trips")
    zones = spark.createDataFrame([(1, "One"), (2, "Two")], "LocationID int, Zone string")
    out = reports.zone_pair_trips(spark.read.parquet(f"{tmp_path}/trips"), zones)
    expected = []
    for a, b in [(1, 1), (1, 2), (2, 1), (2, 2)]:
        pair = [r for r in rows if r[:2] == (a, b)]
        expected.append((a, b, len(pair), sum(r[4] for r in pair), median((r[3] - r[2]).seconds / 60 for r in pair),
                         median(r[5] for r in pair)))
    got = sorted((r[0], r[1], *r[4:]) for r in out.collect())
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    assert [x for r in got for x in r[4:]] == pytest.approx([x for r in expected for x in r[4:]])
    assert out._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 1
