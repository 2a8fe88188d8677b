"""Tables that grow by loads, each of which counts once and all at once.

A load is written to a folder of its own and counts from the moment it is committed. A commit lists
the folders that make up the table. When eight of them are of one size class they are merged into
one, so their number grows only with the logarithm of the number of loads. The catalog name is a
view over the listed folders. Every row keeps the version of its load, so that a later job can read
only what came since it last ran.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabflow.commits import CommitLog
from cabflow.sources.tables import drop_table, quoted_name, sql_text
from cabflow.storage import new_version_folder

LOAD_COLUMN = "load_version"
_MERGED_AT_ONCE = 8
_LATEST_KEPT = 100
_PATH_PROPERTY = "loads.path"
_HISTORY = "version bigint, operation string, num_rows bigint, load_id string, load_time timestamp, notes string"


def _log(spark: SparkSession, path: str) -> CommitLog:
    return CommitLog(spark, f"{path.rstrip('/')}/_commits")


def _history(spark: SparkSession, state: dict) -> DataFrame:
    latest = [(*row[:4], datetime.fromisoformat(row[4]), row[5]) for row in state["latest"]]
    rows = spark.createDataFrame(latest, _HISTORY)
    return rows.union(spark.read.schema(_HISTORY).parquet(state["earlier"])) if state["earlier"] else rows


def _known_version(spark: SparkSession, state: dict, load_id: str) -> int | None:
    """Version of the load recorded under ``load_id``, if there is one. The latest loads stand in the
    commit itself, so only the older part of the history takes a Spark job."""
    for row in state["latest"]:
        if row[3] == load_id:
            return row[0]
    if not state["earlier"]:
        return None
    earlier = spark.read.schema(_HISTORY).parquet(state["earlier"]).where(F.col("load_id") == load_id).first()
    return earlier["version"] if earlier else None


def _files(spark: SparkSession, state: dict) -> DataFrame:
    return spark.read.schema(StructType.fromJson(state["schema"])).parquet(*[f for f, _ in state["folders"]])


def _merged(spark: SparkSession, path: str, state: dict) -> list:
    """The table's folders after merging eight of one size class into one of the next, as long as
    there are eight."""
    folders = list(state["folders"])
    while len(folders) >= _MERGED_AT_ONCE and len({size for _, size in folders[-_MERGED_AT_ONCE:]}) == 1:
        part = folders[-_MERGED_AT_ONCE:]
        folder = new_version_folder(path)
        _files(spark, {**state, "folders": part}).write.parquet(folder)
        folders[-_MERGED_AT_ONCE:] = [[folder, part[0][1] + 1]]
    return folders


def _show(spark: SparkSession, name: str, path: str, state: dict) -> None:
    """Point the catalog name at the folders that count, in one step if it is such a view already."""
    root = path.rstrip("/")
    columns = ", ".join(f"`{f['name']}`" for f in state["schema"]["fields"] if f["name"] != LOAD_COLUMN)
    listed = ",".join(folder.removeprefix(f"{root}/") for folder, _ in state["folders"])
    query = f"SELECT {columns} FROM parquet.`{root}/{{{listed}}}`"
    if _stored_path(spark, name) == path:
        spark.sql(f"ALTER VIEW {quoted_name(name)} AS {query}")
    else:
        drop_table(spark, name)
        spark.sql(f"CREATE VIEW {quoted_name(name)} TBLPROPERTIES ({sql_text(_PATH_PROPERTY)} = {sql_text(path)}) AS {query}")


def _stored_path(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    properties = spark.sql(f"SHOW TBLPROPERTIES {quoted_name(name)}").collect()
    return next((row["value"] for row in properties if row["key"] == _PATH_PROPERTY), None)


def add_load(df: DataFrame, name: str, path: str, operation: str = "append", load_id: str | None = None,
             notes: Callable[[], dict] | None = None) -> int:
    """Write ``df`` to the table ``name`` kept under ``path`` as one load (``append``, or
    ``overwrite`` to replace all earlier ones). Returns the load's version number.

    A load whose ``load_id`` is recorded already is a replay, also in a session that doesn't know
    the table yet: nothing is written. After a stop before the commit, the load's files are never
    read, and repeating the load writes it once. All loads since an overwrite have the same columns.
    ``notes`` is called after writing; what it returns is kept with the load. One writer at a time.
    """
    spark = df.sparkSession
    log, load_id = _log(spark, path), load_id or uuid.uuid4().hex
    before = log.latest()
    version, state = (before[0] + 1, before[1]) if before else (0, {"folders": [], "latest": [], "earlier": None})
    known = _known_version(spark, state, load_id)
    if known is None:
        rows = df.withColumn(LOAD_COLUMN, F.lit(version).cast("long"))
        schema = StructType([f.__class__(f.name, f.dataType, True) for f in rows.schema.fields])
        if operation == "append" and state["folders"] and _types(schema.jsonValue()) != _types(state["schema"]):
            raise ValueError(f"the columns of this load are not those of {name}")
        counter, folder = Observation(f"load_{uuid.uuid4().hex[:8]}"), new_version_folder(path)
        rows.observe(counter, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
        row = [version, operation, int(counter.get.get("rows", 0)), load_id,
               datetime.now(timezone.utc).isoformat(), json.dumps(notes() if notes else {})]
        kept = state["folders"] if operation == "append" else []
        state = {**state, "schema": schema.jsonValue(), "folders": [*kept, [folder, 0]], "latest": [*state["latest"], row]}
        state["folders"] = _merged(spark, path, state)
        if len(state["latest"]) > _LATEST_KEPT:
            earlier = f"{path.rstrip('/')}/_history-{uuid.uuid4().hex[:12]}"
            _history(spark, state).where(F.col("version") < version).coalesce(1).write.parquet(earlier)
            state |= {"earlier": earlier, "latest": [row]}
        log.commit(version, state)
    _show(spark, name, path, state)
    return version if known is None else known


def _types(schema: dict) -> list:
    return [(f["name"], f["type"]) for f in schema["fields"]]


def load_history(spark: SparkSession, name: str) -> DataFrame:
    """One row per load of a table: version, operation, num_rows, load_time."""
    return loads_at(spark, _stored_path(spark, name)).select("version", "operation", "num_rows", "load_time")


def loads_at(spark: SparkSession, path: str) -> DataFrame:
    """The loads recorded under ``path``, with their ids and notes."""
    last = _log(spark, path).latest()
    return _history(spark, last[1]) if last else spark.createDataFrame([], _HISTORY)


def last_load(spark: SparkSession, path: str) -> tuple[int, dict] | None:
    """Version and notes of the newest load under ``path``, if there is one."""
    last = _log(spark, path).latest()
    return (last[0], json.loads(last[1]["latest"][-1][5])) if last else None


def loaded_rows(spark: SparkSession, path: str, after: int = -1, until: int | None = None) -> DataFrame:
    """The table's rows from loads later than ``after`` and not later than ``until``, with the
    version of their load. Parquet statistics let Spark skip the files of other loads."""
    rows = _files(spark, _log(spark, path).latest()[1]).where(F.col(LOAD_COLUMN) > after)
    return rows if until is None else rows.where(F.col(LOAD_COLUMN) <= until)


def show_loads(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make the table kept under ``path`` known in this session's catalog, and read it."""
    _show(spark, name, path, _log(spark, path).latest()[1])
    return spark.table(name)
