"""Tables that grow by loads: each load counts once, and their number doesn't slow reading."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabflow.sources import loads, tables
from cabflow.storage import run_folder


@pytest.fixture()
def path(spark):
    return run_folder(spark, "loads")


def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_an_uncommitted_load_does_not_count(spark, path, monkeypatch):
    loads.add_load(spark.range(3), "stopped_loads", path, "overwrite", "one")
    with monkeypatch.context() as stopping:
        stopping.setattr(loads.CommitLog, "commit", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.add_load(spark.range(3, 5), "stopped_loads", path, "append", "two")
    assert _ids(spark.table("stopped_loads")) == [0, 1, 2]
    for _ in range(2):
        assert loads.add_load(spark.range(3, 5), "stopped_loads", path, "append", "two") == 1
    assert _ids(spark.table("stopped_loads")) == [0, 1, 2, 3, 4]
    assert [r["num_rows"] for r in loads.load_history(spark, "stopped_loads").orderBy("version").collect()] == [3, 2]


def test_a_repeated_load_is_found_without_a_spark_job(spark, path, monkeypatch):
    for load in ("one", "two"):
        loads.add_load(spark.range(3), "repeated_loads", path, load_id=load)
    repeat, context = spark.range(3), spark.sparkContext
    monkeypatch.setattr(loads, "_show", lambda *args: None)  # Reads the columns from the files.
    context.setJobGroup(path, "repeated load")
    try:
        assert [loads.add_load(repeat, "repeated_loads", path, load_id=load) for load in ("one", "two")] == [0, 1]
        assert loads._stored_path(spark, "repeated_loads") == path
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert list(context.statusTracker().getJobIdsForGroup(path)) == []


def test_many_loads_stay_in_few_folders(spark, path, monkeypatch):
    monkeypatch.setattr(loads, "_LATEST_KEPT", 6)
    for i in range(20):
        loads.add_load(spark.range(i, i + 1), "many_loads", path, load_id=f"load {i}")
    assert _ids(spark.table("many_loads")) == list(range(20))
    assert len(loads._log(spark, path).latest()[1]["folders"]) == 2 + 4
    history = loads.load_history(spark, "many_loads").orderBy("version").collect()
    assert [(r["version"], r["num_rows"]) for r in history] == [(i, 1) for i in range(20)]
    assert loads.add_load(spark.range(9), "many_loads", path, load_id="load 2") == 2  # Known from the older part.
    assert _ids(loads.loaded_rows(spark, path, after=4, until=9)) == [5, 6, 7, 8, 9]


def test_overwrite_new_session_and_other_columns(spark, path):
    loads.add_load(spark.range(3), "some_loads", path)
    with pytest.raises(ValueError):
        loads.add_load(spark.range(3).withColumn("x", F.lit(1)), "some_loads", path)
    loads.add_load(spark.range(7, 9).withColumn("x", F.lit(1)), "some_loads", path, "overwrite")
    assert spark.table("some_loads").columns == ["id", "x"] and spark.table("some_loads").count() == 2
    tables.drop_table(spark, "some_loads")
    assert loads.show_loads(spark, "some_loads", path).count() == 2
    loads.add_load(spark.range(0).withColumn("x", F.lit(1)), "some_loads", path)
    assert spark.table("some_loads").count() == 2
