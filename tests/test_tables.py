"""Stored-table jobs: guarded writes, snapshots, copies, the load audit, external tables, the
base-registry merge, and lookup files with odd encodings."""

from __future__ import annotations

import json
import os
import threading
import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cabflow.operators import fhv
from cabflow.plans import fhv_jobs, table_jobs
from cabflow.schemas import YELLOW_SCHEMA
from cabflow.sources import feeds, files, tables
from cabflow.storage import run_folder, table_path
from tests.rows import case_rows, yellow_row


@pytest.fixture()
def root(spark):
    return run_folder(spark, "test")


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_guarded_append_refuses_any_violation(spark, root):
    name = _name("guarded")
    tables.create_typed_table(spark, name, YELLOW_SCHEMA, table_path(root, name))
    tables.add_checks(spark, name, table_jobs.TRIP_CHECKS)
    rows = spark.createDataFrame([yellow_row(o) for _, o in case_rows()], YELLOW_SCHEMA)
    good = rows.filter("passenger_count > 0 AND trip_distance > 0")
    assert tables.guarded_append(good, name) == {"passenger_count_positive": 0,
                                                 "trip_distance_positive": 0}
    before = sorted(spark.table(name).collect(), key=repr)
    with pytest.raises(tables.CheckViolation) as err:
        tables.guarded_append(rows, name)
    # Null passengers and null distance fail their checks too.
    assert err.value.violations == {"passenger_count_positive": 3, "trip_distance_positive": 3}
    assert sorted(spark.table(name).collect(), key=repr) == before


def test_add_checks_rejects_existing_violations(spark, root):
    name = _name("checked")
    tables.create_typed_table(spark, name, YELLOW_SCHEMA, table_path(root, name))
    spark.createDataFrame([yellow_row({"passenger_count": 0})], YELLOW_SCHEMA).write.insertInto(name)
    with pytest.raises(ValueError):
        tables.add_checks(spark, name, table_jobs.TRIP_CHECKS)


def test_snapshot_ignores_later_appends(spark, sf_small, root):
    snap = table_jobs.trip_table_snapshot(spark, sf_small, root)
    source = spark.table("snapshot_source_trips")
    yellow = table_jobs.clean_trips(table_jobs.inputs.raw_yellow(spark, sf_small), "yellow")
    assert snap.count() == yellow.count() < source.count()
    assert snap.exceptAll(yellow).count() == 0 and yellow.exceptAll(snap).count() == 0


def test_copy_is_independent_and_partitioned(spark, sf_small, root):
    copy = table_jobs.trip_table_copy(spark, sf_small, root)
    source = spark.table("yellow_trips_by_vendor").select(*copy.columns)
    assert copy.exceptAll(source).count() == 0 and source.exceptAll(copy).count() == 0
    assert tables.partition_columns(spark, "yellow_trips_by_vendor_copy") == ["VendorID"]
    extra = spark.table("yellow_trips_by_vendor").limit(3)
    tables.insert_from(extra, "yellow_trips_by_vendor_copy")
    assert spark.table("yellow_trips_by_vendor_copy").count() == source.count() + 3
    assert spark.table("yellow_trips_by_vendor").count() == source.count()


def test_partitioned_table_lineage_and_comment(spark, sf_small, root):
    out = table_jobs.partitioned_trip_table(spark, sf_small, root)
    assert out.filter(F.col("updated").isNull() | F.col("source_file").isNull()).count() == 0
    assert tables.table_comment(spark, "yellow_trips_by_vendor") == table_jobs.PARTITIONED_COMMENT
    assert out.columns[-2:] == ["updated", "source_file"]


def test_load_history_replay_adds_nothing(spark, sf_small, root):
    hist = table_jobs.load_history(spark, sf_small, root).orderBy("version").collect()
    assert [(r["version"], r["operation"]) for r in hist] == [(0, "overwrite"), (1, "append")]
    assert spark.table("audited_trips").count() == hist[0]["num_rows"] + hist[1]["num_rows"]


def test_external_table_survives_drop(spark, sf_small, root):
    out = table_jobs.external_trip_table(spark, sf_small, root)
    assert out.count() > 0
    location = tables.table_location(spark, "external_yellow_trips")
    assert location.rstrip("/").rsplit("/", 2)[-2] == "external_yellow_trips"
    tables.drop_table(spark, "external_yellow_trips")
    assert spark.read.parquet(location).count() == out.count()


def test_overwrite_keeps_earlier_files_and_may_read_itself(spark, root):
    name, path = _name("versions"), table_path(root, "versions")
    first = tables.overwrite_table(spark.range(3), name, path)
    old = tables.table_location(spark, name)
    assert first.count() == 3
    doubled = tables.overwrite_table(spark.table(name).union(spark.table(name)), name, path)
    assert doubled.count() == 6
    assert tables.table_location(spark, name) != old
    assert spark.read.parquet(old).count() == 3


def test_upsert_keeps_latest_and_is_idempotent(spark, root):
    # Made-up registry records.
    rows = [
        ("B1", "OLD NAME", 1, "No", None, None, "NY", "NY", 1, 1.0, 2.0, "(1.0, 2.0)", "LIVERY", "01/05/2019", "10:00:00"),
        ("B1", "NEW NAME", 2, "No", None, None, "NY", "NY", 1, 1.0, 2.0, "(1.0, 2.0)", "LIVERY", "12/05/2019", "09:00:00"),
        ("B1", "BAD DATE", 3, "No", None, None, "NY", "NY", 1, 1.0, 2.0, "(1.0, 2.0)", "LIVERY", "2019-13-01", "23:00:00"),
        ("B2", "ONLY BAD", 4, "No", None, None, "NY", "NY", 1, 1.0, 2.0, None, "BLACK CAR", "", "23:00:00"),
        ("B3", "SAME DAY", 5, "No", None, None, "NY", "NY", 1, 1.0, 2.0, None, "BLACK CAR", "03/01/2019", "08:00:00"),
        ("B3", "LATER", 6, "No", None, None, "NY", "NY", 1, 1.0, 2.0, None, "BLACK CAR", "03/01/2019", "18:00:00"),
    ]
    cols = [c for c, _ in fhv.BASE_COLUMNS]
    schema = ("license_number string, entity_name string, telephone_number bigint, shl_endorsed string, "
              "building_no string, street string, city string, state string, postcode bigint, "
              "latitude double, longitude double, location string, type_of_base string, date string, "
              "time string")
    incoming = spark.createDataFrame(rows + rows[:2], schema)
    name = _name("bases")
    first = {r["license_number"]: r["entity_name"]
             for r in fhv_jobs.upsert_base_table(spark, incoming, name, root).collect()}
    assert first == {"B1": "NEW NAME", "B2": "ONLY BAD", "B3": "LATER"}
    again = fhv_jobs.upsert_base_table(spark, incoming, name, root).select(*cols)
    assert sorted(again.collect(), key=repr) == sorted(spark.createDataFrame(
        [rows[1], rows[3], rows[5]], schema).collect(), key=repr)


def test_payment_id_beyond_int_is_an_error(spark, tmp_path):
    path = str(tmp_path / "payments")
    spark.createDataFrame([(1, "Card"), (2 ** 40, "Broken")],
                          "PaymentTypeID bigint, PaymentType string").write.parquet(path)
    with pytest.raises(Exception, match="does not fit an int"):
        feeds.payment_types(spark, path).collect()


def test_rate_codes_csv_with_byte_order_mark(spark, tmp_path):
    path = tmp_path / "rates.csv"
    path.write_bytes("﻿RateCodeID,RateCode,IsApproved\r\n1,Standard Rate,Yes\r\n5,Agreed Fare,\r\n"
                     .encode("utf-8"))
    df = feeds.rate_codes(spark, str(path), fmt="csv")
    assert df.columns == ["RateCodeID", "RateCode", "IsApproved"]
    assert [tuple(r) for r in df.orderBy("RateCodeID").collect()] == [
        (1, "Standard Rate", "Yes"), (5, "Agreed Fare", None)]


def test_zone_text_kept_exactly(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text('"LocationID","Borough","Zone","service_zone"\r\n'
                    '56,"Queens","Corona","Boro Zone"\r\n57,"Queens","Corona","Boro Zone"\r\n'
                    '264,"Unknown","NV","N/A"\r\n265,"Unknown","NA","N/A"\r\n'
                    '7,"Queens","Astoria ","Boro Zone"\r\n')
    df = feeds.taxi_zones(spark, str(path), fmt="csv")
    got = {r["LocationID"]: (r["Zone"], r["service_zone"]) for r in df.collect()}
    assert got[265] == ("NA", "N/A") and got[264] == ("NV", "N/A") and got[7][0] == "Astoria "


def _csv_folder(spark, root, rows):
    return tables.export_csv(spark.createDataFrame(rows, YELLOW_SCHEMA), f"{root}/csv")


def test_failfast_rejects_bad_value_even_in_unused_column(spark, root, tmp_path):
    folder = _csv_folder(spark, root, [yellow_row(o) for _, o in case_rows()])
    assert files.csv_failfast(spark, folder, YELLOW_SCHEMA).count() == len(case_rows())
    bad = f"{root}/bad"
    import os
    os.makedirs(bad)
    header = ",".join(f.name for f in YELLOW_SCHEMA.fields)
    line = "1,2019-06-01 10:00:00,2019-06-01 10:10:00,1,1.5,1,N,142,236,1,9.0,0.5,0.5,1.0,0.0,0.3,11.3,oops"
    with open(f"{bad}/part-bad.csv", "w") as fh:
        fh.write(header + "\n" + line + "\n")
    with pytest.raises(Exception):
        files.csv_failfast(spark, bad, YELLOW_SCHEMA).select("VendorID").collect()
    reordered = f"{root}/reordered"
    os.makedirs(reordered)
    names = [f.name for f in YELLOW_SCHEMA.fields]
    names[10], names[11] = names[11], names[10]
    with open(f"{reordered}/part-x.csv", "w") as fh:
        fh.write(",".join(names) + "\n" + line.replace("oops", "2.5") + "\n")
    with pytest.raises(Exception):
        files.csv_failfast(spark, reordered, YELLOW_SCHEMA)


def test_csv_table_sees_new_files_after_refresh(spark, root):
    rows = [yellow_row(o) for _, o in case_rows()]
    folder = _csv_folder(spark, root, rows)
    name = _name("csv_trips")
    assert files.csv_table(spark, name, folder, YELLOW_SCHEMA).count() == len(rows)
    tables.append_csv(spark.createDataFrame(rows[:5], YELLOW_SCHEMA), folder)
    assert files.refresh(spark, name).count() == len(rows) + 5
    assert files.csv_typed(spark, folder, YELLOW_SCHEMA).exceptAll(
        spark.createDataFrame(rows + rows[:5], YELLOW_SCHEMA)).count() == 0


def test_fhv_base_json_documents(spark, tmp_path):
    # Two invented registry records in the layout with spaced keys: one full, one almost empty.
    full = {"License Number": "Z90210", "Entity Name": "Harbour Rides", "Telephone Number": 2125550147,
            "SHL Endorsed": "Yes", "Type of Base": "LIVERY BASE", "Date": "02/29/2020", "Time": "00:07:59",
            "Address": {"Building": "7-11", "Street": "Pier  Lane", "City": "Port Test", "State": "NJ",
                        "Postcode": 7030},
            "GeoLocation": {"Latitude": 1.25, "Longitude": -2.5, "Location": "(1.25, -2.5)"}}
    bare = {"License Number": "Z00000", "Address": None, "GeoLocation": None, "Date": "", "Time": None}
    (tmp_path / "bases.json").write_text(json.dumps([full, bare], indent=2))
    flat = fhv.flatten_fhv_bases(feeds.fhv_bases(spark, str(tmp_path / "bases.json"), fmt="json"))
    rows = {r["license_number"]: r.asDict() for r in flat.collect()}
    assert flat.columns == [c for c, _ in fhv.BASE_COLUMNS]
    assert rows["Z90210"]["street"] == "Pier  Lane" and rows["Z90210"]["postcode"] == 7030
    assert rows["Z90210"]["location"] == "(1.25, -2.5)" and rows["Z90210"]["telephone_number"] == 2125550147
    assert rows["Z00000"]["city"] is None and rows["Z00000"]["latitude"] is None


def test_managed_tables_are_never_dropped(spark, root):
    name = _name("managed")
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="managed"):
        tables.overwrite_table(spark.range(5), name, table_path(root, name))
    assert spark.table(name).count() == 3


JOBS = ["partitioned_trip_table", "trip_table_copy", "trip_table_snapshot", "load_history", "external_trip_table",
        "constrained_trip_table", "zone_values_table"]


@pytest.mark.parametrize("job", JOBS)
def test_jobs_give_the_same_rows_when_run_again(spark, sf_small, root, job):
    def rows(df):
        return sorted(map(repr, df.drop("updated", "load_time", "source_file").collect()))
    first = rows(getattr(table_jobs, job)(spark, sf_small, root))
    assert rows(getattr(table_jobs, job)(spark, sf_small, root)) == first
    for table in [t.name for t in spark.catalog.listTables() if t.tableType in ("EXTERNAL", "VIEW")]:
        tables.drop_table(spark, table)
    assert rows(getattr(table_jobs, job)(spark, sf_small, root)) == first


def test_files_lie_at_the_path_the_caller_names(spark, root):
    df = spark.range(4).withColumn("part", F.col("id") % 2)
    tables.external_table(df, _name("ext"), f"{root}/a b")
    assert spark.read.parquet(f"{root}/a b").count() == 4
    tables.export_csv(df, f"{root}/csv")
    assert spark.read.csv(f"{root}/csv", header=True).count() == 4
    with pytest.raises(FileExistsError):
        tables.external_table(df, _name("ext"), f"{root}/a b")


def test_an_export_replaces_the_earlier_one(spark, root):
    for rows in (5, 2):
        tables.export_csv(spark.range(rows), f"{root}/csv")
        assert spark.read.csv(f"{root}/csv", header=True).count() == rows
    hidden = [f for f in os.listdir(f"{root}/csv") if f.startswith("_replaced")]
    kept = [f"{root}/csv/{f}" for f in hidden if any(x.endswith(".csv") for x in os.listdir(f"{root}/csv/{f}"))]
    assert spark.read.csv(kept, header=True).count() == 5  # Out of sight, not deleted.


def test_a_refused_partitioned_write_leaves_the_table(spark, sf_small, root):
    source = spark.read.parquet(f"{sf_small}/taxi_zones.parquet")
    name, path = _name("parted"), f"{root}/parted"
    kept = tables.partitioned_table(source, name, path, ["Borough"]).count()
    with pytest.raises(FileExistsError):
        tables.partitioned_table(source, name, path, ["Borough"])
    assert spark.table(name).count() == kept


def test_readers_always_find_a_partitioned_table_and_old_versions_go(spark, root):
    name, path = _name("polled"), f"{root}/polled"
    rows = spark.range(20).withColumn("part", F.col("id") % 3)
    tables.overwrite_table(rows, name, path, partition_by=["part"])
    done, found = threading.Event(), []

    def poll():
        reader = spark.newSession()
        while not done.is_set():
            try:
                found.append(reader.table(name).where("part = 1").count())
            except Exception as error:  # Looked at below, in the main thread.
                found.append(error)

    reading = threading.Thread(target=poll)
    reading.start()
    for _ in range(6):
        tables.overwrite_table(rows, name, path, partition_by=["part"], keep_seconds=60)
    done.set()
    reading.join()
    assert len(found) > 3 and set(found) == {7}
    for _ in range(4):
        tables.overwrite_table(rows, name, path, partition_by=["part"], keep_seconds=0)
    assert len(os.listdir(path)) <= 2 and spark.table(name).count() == 20
    assert tables.partition_columns(spark, name) == ["part"]


def test_a_guarded_write_computes_its_rows_once(spark, root):
    name, computed = _name("guarded"), spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        computed.add(1)
        return value

    tables.create_typed_table(spark, name, spark.range(1).schema, f"{root}/guarded")
    tables.add_checks(spark, name, {"small": "id < 100"})
    rows = spark.range(10).select(counted.asNondeterministic()("id").alias("id"))
    assert tables.guarded_append(rows, name) == {"small": 0}
    assert computed.value == 10 and spark.table(name).count() == 10
    with pytest.raises(tables.CheckViolation):
        tables.guarded_append(spark.range(95, 105), name)
    assert spark.table(name).count() == 10


def test_replacing_a_table_keeps_its_name_taken(spark, root):
    name, path = _name("swapped"), f"{root}/swapped"
    tables.overwrite_table(spark.range(2), name, path, comment="kept")
    with_more = tables.overwrite_table(spark.range(5), name, path)
    assert with_more.count() == 5 and tables.table_comment(spark, name) == "kept"
    assert tables.overwrite_table(spark.range(5).withColumn("x", F.lit(1)), name, path).columns == ["id", "x"]


def test_tasks_write_partitions_without_sorting_their_rows(spark, tmp_path):
    """The setting that keeps several files open holds in the tasks of the write, and only there."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    in_task = F.udf(lambda _: TaskContext.get().getLocalProperty(key), "string")
    spark.range(40).select("id", (F.col("id") % 3).alias("part")).write.parquet(f"{tmp_path}/in")
    rows = spark.read.parquet(f"{tmp_path}/in").withColumn("open_files", in_task("id"))
    written = [tables.overwrite_table(rows, "open_files_a", f"{tmp_path}/a", partition_by=["part"]),
               tables.overwrite_table(rows, "open_files_b", f"{tmp_path}/b", partition_by=["part"], listed_partitions=True),
               tables.partitioned_table(rows, "open_files_c", f"{tmp_path}/c", ["part"])]
    for table in written:
        got = table.select("id", "part", "open_files").collect()
        assert sorted((r.id, r.part) for r in got) == [(i, i % 3) for i in range(40)]
        assert all(int(r.open_files) > 0 for r in got)
    assert spark.conf.get(key) == before
