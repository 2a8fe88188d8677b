"""Jobs whose result SQL cannot state, checked against a brute-force reading of the inputs or
an exact round trip."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabflow.operators.trips import clean_trips
from cabflow.plans import fhv_jobs, inputs, raw_views, table_jobs
from cabflow.schemas import CONFORMED_COLUMNS, YELLOW
from cabflow.storage import run_folder


@pytest.fixture()
def root(spark):
    return run_folder(spark, "no-sql")


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_preview_rows_are_input_rows(spark, request, folder):
    path = request.getfixturevalue(folder)
    preview = raw_views.preview_rows(spark, path)
    combined = inputs.combined(spark, path)
    rows = _bag(preview, combined.columns)
    assert sum(rows.values()) == min(10, combined.count())
    available = _bag(combined, combined.columns)
    assert all(available[r] >= n for r, n in rows.items())


def test_partitioned_table_keeps_every_cleaned_row(spark, odd, root):
    out = table_jobs.partitioned_trip_table(spark, odd, root)
    clean = clean_trips(inputs.raw_yellow(spark, odd), YELLOW)
    assert _bag(out, CONFORMED_COLUMNS) == _bag(clean, CONFORMED_COLUMNS)
    assert out.filter(F.col("VendorID").isNull()).count() == clean.filter(
        F.col("VendorID").isNull()).count()


def test_external_table_round_trip(spark, odd, root):
    out = table_jobs.external_trip_table(spark, odd, root)
    clean = clean_trips(inputs.raw_yellow(spark, odd), YELLOW)
    assert _bag(out, CONFORMED_COLUMNS) == _bag(clean, CONFORMED_COLUMNS)


def test_constrained_counts_match_brute_force(spark, odd, root):
    got = {r["check"]: r["violations"] for r in table_jobs.constrained_trip_table(spark, odd, root).collect()}
    raw = inputs.raw_yellow(spark, odd).select("passenger_count", "trip_distance").toPandas()
    assert got["passenger_count_positive"] == int((~(raw.passenger_count > 0)).sum())
    assert got["trip_distance_positive"] == int((~(raw.trip_distance > 0)).sum())
    assert spark.table("guarded_yellow_trips").count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_registry_upsert_matches_brute_force(spark, request, folder, root):
    path = request.getfixturevalue(folder)
    out = fhv_jobs.fhv_base_upsert(spark, path, root).toPandas()
    bases = inputs.raw_fhv_bases(spark, path).select(
        "license_number", "date", "time").toPandas()

    def moment(row):
        try:
            day = datetime.strptime(row["date"], "%m/%d/%Y").date() if row["date"] else None
        except ValueError:
            day = None
        clock = row["time"] if isinstance(row["time"], str) and re.fullmatch(
            r"\d{2}:\d{2}:\d{2}", row["time"]) else None
        return (day is not None, day or datetime.min.date(), clock is not None, clock or "")

    bases["moment"] = bases.apply(moment, axis=1)
    best = bases.groupby("license_number")["moment"].max()
    assert sorted(out.license_number) == sorted(best.index)
    for row in out.itertuples():
        assert moment({"date": row.date, "time": row.time}) == best[row.license_number]
    assert not out.license_number.duplicated().any()
    assert isinstance(out, pd.DataFrame)


def test_views_are_visible_from_other_sessions(spark, sf_small):
    shared = raw_views.costly_trips_sorted(spark, sf_small)
    other = spark.newSession()
    totals = [r["total_amount"] for r in other.table("global_temp.costly_yellow_trips").collect()]
    assert totals == sorted(totals, reverse=True) and len(totals) == shared.count()
    stored = raw_views.loaded_trips_view(spark, sf_small)
    assert other.table("loaded_yellow_trips").count() == stored.count()
    assert stored.filter(F.col("passenger_count") < 4).count() == 0


def test_raw_vendor_view_follows_new_files(spark, root):
    from cabflow.plans.load_checks import raw_vendor_trip_count
    from cabflow.schemas import YELLOW_SCHEMA
    from tests.rows import case_rows, yellow_row
    folder = f"{root}/feed"
    rows = spark.createDataFrame([yellow_row(o) for _, o in case_rows()], YELLOW_SCHEMA)
    rows.write.parquet(f"{folder}/yellow_trips.parquet")
    view = raw_vendor_trip_count(spark, folder)
    assert view.agg(F.sum("total_trip_count")).first()[0] == rows.count()
    rows.limit(5).write.mode("append").parquet(f"{folder}/yellow_trips.parquet")
    spark.sql("REFRESH TABLE yellow_trips_raw")
    again = spark.table("raw_vendor_trip_count").agg(F.sum("total_trip_count")).first()[0]
    assert again == rows.count() + 5
