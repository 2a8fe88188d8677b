"""The nightly run: every trip once, through repeated files, late rows and stops at any point."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cabflow.schemas import GREEN_SCHEMA, YELLOW_SCHEMA
from cabflow.storage import run_folder
from cabflow.streaming import nightly
from tests.rows import case_rows, green_row, yellow_row


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, root):
    return nightly.nightly_trip_load(spark, f"{root}/yellow", f"{root}/green", root, state_partitions=2)


def _expected(spark):
    totals = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for r in spark.table(nightly.TRIPS).collect():
        row = totals[r.taxiType, f"{r.PickupTime:%Y-%m-%d}", r.PickupLocationId]
        for i, value in enumerate((1, r.PassengerCount, (r.DropTime - r.PickupTime).total_seconds() / 3600, r.total_amount)):
            row[i] += value
    return {key: pytest.approx(row) for key, row in totals.items()}


def _summary(df):
    return {tuple(r[:3]): list(r[3:]) for r in df.collect()}


def test_each_trip_counts_once_through_stops_and_repeats(spark, monkeypatch):
    root = run_folder(spark, "nightly")
    yellow = list(dict.fromkeys(yellow_row(o) for _, o in case_rows()))
    green = list(dict.fromkeys(green_row(o) for _, o in case_rows()))
    _land(spark, yellow[:20] + yellow[:5], YELLOW_SCHEMA, f"{root}/yellow")
    _land(spark, green[:20], GREEN_SCHEMA, f"{root}/green")
    first = _summary(_run(spark, root))
    assert first == _expected(spark)

    _land(spark, yellow[10:], YELLOW_SCHEMA, f"{root}/yellow")
    _land(spark, green, GREEN_SCHEMA, f"{root}/green")
    add_load = nightly.add_load
    for stop_at in (nightly.QUARANTINE, nightly.SUMMARY):
        def stopping(df, name, *args, **kwargs):
            if name == stop_at:
                raise RuntimeError("stopped for the test")
            return add_load(df, name, *args, **kwargs)

        monkeypatch.setattr(nightly, "add_load", stopping)
        with pytest.raises(Exception, match="stopped for the test"):
            _run(spark, root)
    monkeypatch.setattr(nightly, "add_load", add_load)
    second = _run(spark, root)
    assert _summary(second) == _expected(spark) != first

    kept, refused = spark.table(nightly.TRIPS), spark.table(nightly.QUARANTINE)
    assert Counter(r.taxiType for r in kept.union(refused.select(kept.columns)).collect()) == {
        "Yellow": len(yellow), "Green": len(green)}
    assert refused.where("broken_rules = ''").count() == 0
    before = second.inputFiles()
    assert _run(spark, root).inputFiles() == before


def test_nothing_landed(spark):
    root = run_folder(spark, "nightly")
    _land(spark, [], YELLOW_SCHEMA, f"{root}/yellow")
    _land(spark, [], GREEN_SCHEMA, f"{root}/green")
    out = _run(spark, root)
    assert out.count() == 0
    assert out.columns == ["taxiType", "pickup_date", "PickupLocationId", "trips", "passengers", "hours", "charged"]
