"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from cabflow.session import build_session

RAW_TABLES = ["yellow_trips", "green_trips", "yellow_trips_wide", "fhv_trips", "fhv_bases",
              "taxi_zones", "payment_types", "rate_codes"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = build_session("local[4]", "cabflow-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": str(checkpoints),
                                  "spark.sql.warehouse.dir": str(warehouse)})
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan" if math.isnan(v) else f"{v:.6g}")
    return (1, repr(v))


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> bool:
    """Bag equality of row lists, doubles compared with a relative tolerance."""
    if len(actual) != len(expected):
        return False
    a = sorted(actual, key=lambda r: tuple(_key(v) for v in r))
    b = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


# DuckDB result types and the Spark types they stand for.
SPARK_TYPE_OF = {"INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string",
                 "TIMESTAMP": "timestamp_ntz", "FLOAT": "float", "BOOLEAN": "boolean"}


def assert_matches_sql(df, con, sql: str) -> None:
    """The DataFrame equals the SQL result as a bag, with the same column names and types."""
    res = con.execute(sql)
    expected = res.fetchall()
    names = [d[0] for d in res.description]
    assert df.columns == names
    types = [SPARK_TYPE_OF.get(str(d[1]), str(d[1])) for d in res.description]
    assert [t for _, t in df.dtypes] == types
    actual = [tuple(r) for r in df.collect()]
    if not same_rows(actual, expected):
        # Sort both for a readable diff on failure.
        sa = sorted(actual, key=lambda r: tuple(_key(v) for v in r))[:5]
        sb = sorted(expected, key=lambda r: tuple(_key(v) for v in r))[:5]
        raise AssertionError(f"{len(actual)} rows vs {len(expected)}; first {sa} vs {sb}")
