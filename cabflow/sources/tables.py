"""Stored tables: overwrite, external, partitioned and guarded writes, copies, snapshots and
exports. Tables that grow by audited loads are in ``cabflow.sources.loads``.

Tables are Parquet files at an explicit location registered in the session catalog, so a new
session (or another cluster) can register them again from the same path. Replacing a table
never deletes anything: each replacement is written to a new version folder under the
table's path and the table is pointed at it, so earlier versions (and anything else already
at the path) stay untouched and readers of an earlier version keep working. Writes to a path
that the caller wants to read directly go to that very path, which must not hold data yet.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabflow.operators.cleaning import unpivot_counts
from cabflow.storage import move_aside, new_version_folder, path_exists, remove_own_folder, run_folder


def quoted_name(name: str) -> str:
    """A table name, with its database if it has one, quoted for SQL."""
    return ".".join(f"`{part}`" for part in name.split("."))


def sql_text(text: str) -> str:
    """A text literal for SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _staging_name(name: str) -> str:
    return f"{name}__staging_{uuid.uuid4().hex[:8]}"


@contextmanager
def _open_partitions(spark: SparkSession, most: int = 8) -> Iterator[None]:
    """Have each task keep the files of up to ``most`` partitions open while it writes, instead of
    sorting all of its rows by partition in memory first. Beyond that many, it sorts the rest."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    if int(before) >= most:
        yield
        return
    spark.conf.set(setting, str(most))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def overwrite_table(df: DataFrame, name: str, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                    comment: str | None = None, listed_partitions: bool = False,
                    keep_seconds: float | None = None) -> DataFrame:
    """Replace table ``name`` with ``df``; return a read of the table.

    The rows are written to a new version folder under ``path``. If the table has the same columns
    and partitioning already, it is then pointed at that folder in one catalog step, so a reader
    finds the old rows or the new ones. Otherwise the table is made anew and takes the name; a
    reader between those two steps finds no table. Running the same write twice leaves the same
    table, and ``df`` may read the table it replaces.

    Partitions are found in the folder, unless ``listed_partitions`` has the catalog keep a list of
    them, as ``replace_partitions`` needs; such a table is always made anew. Earlier versions stay,
    unless ``keep_seconds`` is given: then those that this process wrote, and replaced longer ago
    than that, are removed. Readers need to be done with a version by then.
    """
    spark = df.sparkSession
    location = new_version_folder(path)
    by = partition_by or []
    writer = df.write.format(fmt).mode("errorifexists")
    if by and listed_partitions:
        staging = _staging_name(name)
        with _open_partitions(spark):
            writer.option("path", location).partitionBy(*by).saveAsTable(staging)
        _take_name(spark, staging, name)
    else:
        with _open_partitions(spark):
            writer.partitionBy(*by).save(location)
        if _same_layout(spark, name, df, fmt, by):
            spark.sql(f"ALTER TABLE {quoted_name(name)} SET LOCATION {sql_text(location)}")
            spark.catalog.refreshTable(name)
        else:
            staging = _staging_name(name)
            _register_folder(df, staging, location, fmt, by)
            _take_name(spark, staging, name)
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {quoted_name(name)} IS {sql_text(comment)}")
    _retire_versions(spark, path, location, keep_seconds)
    return spark.table(name)


def _take_name(spark: SparkSession, staging: str, name: str) -> None:
    drop_table(spark, name)
    spark.sql(f"ALTER TABLE {quoted_name(staging)} RENAME TO {quoted_name(name)}")


def _register_folder(df: DataFrame, name: str, location: str, fmt: str, by: list[str]) -> None:
    """A table over written files whose partitions are found by listing the folder."""
    session = df.sparkSession.newSession()
    session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    fields = sorted(df.schema.fields, key=lambda f: by.index(f.name) if f.name in by else -1)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in by)})" if by else ""
    database = df.sparkSession.catalog.currentDatabase()
    session.catalog.setCurrentDatabase(database)
    session.sql(f"CREATE TABLE {quoted_name(name)} ({columns}) USING {fmt} {parts} LOCATION {sql_text(location)}")


def _same_layout(spark: SparkSession, name: str, df: DataFrame, fmt: str, by: list[str]) -> bool:
    """Whether ``name`` is an external table of ``df``'s columns, this format and this partitioning,
    with partitions that the catalog doesn't list one by one."""
    if not spark.catalog.tableExists(name) or spark.catalog.getTable(name).tableType != "EXTERNAL":
        return False
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quoted_name(name)}").collect()}
    columns = sorted(df.dtypes, key=lambda c: by.index(c[0]) if c[0] in by else -1)
    return (spark.table(name).dtypes == columns and partition_columns(spark, name) == by
            and about.get("Provider", "").lower() == fmt and "Partition Provider" not in about)


#: Versions written by this process, by the path of their table: when each was replaced, and where it lies.
_OWN_VERSIONS: dict[str, list[tuple[float, str]]] = {}


def _retire_versions(spark: SparkSession, path: str, current: str, keep_seconds: float | None) -> None:
    now, own = time.monotonic(), _OWN_VERSIONS.setdefault(path, [])
    if own:
        own[-1] = (now, own[-1][1])
    while keep_seconds is not None and own and own[0][0] < now - keep_seconds:
        remove_own_folder(spark, own.pop(0)[1])
    own.append((now, current))


def _unused(spark: SparkSession, path: str) -> str:
    """``path``, which must not hold data: what lies at a caller's path is never removed."""
    if path_exists(spark, path):
        raise FileExistsError(f"{path} exists; name a new folder or remove it first")
    return path


def table_comment(spark: SparkSession, name: str) -> str | None:
    """The comment stored with a table, if any."""
    return spark.catalog.getTable(name).description


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a catalog table."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quoted_name(name)}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    raise ValueError(f"table {name} has no location")


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Partition columns of a catalog table, in order."""
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a stored table or view by name."""
    return spark.table(name)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema: StructType | None = None, **options: str) -> DataFrame:
    """Register files already at ``path`` as table ``name`` without copying them."""
    drop_table(spark, name)
    kwargs = {"schema": schema} if schema is not None else {}
    spark.catalog.createTable(name, path=path, source=fmt, **kwargs, **options)
    return spark.table(name)


def external_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` as files in the new folder ``path`` and register them as a table. Dropping
    the table keeps the files."""
    df.write.parquet(_unused(df.sparkSession, path))
    return register_table(df.sparkSession, name, path)


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a table's catalog entry; its files stay where they are.

    Only external tables (and views) are dropped: dropping a managed table would delete its
    files, so a managed table of that name is an error instead.
    """
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "MANAGED":
        raise ValueError(f"{name} is a managed table; dropping it would delete its files")
    if kind in ("VIEW", "TEMPORARY"):
        spark.sql(f"DROP VIEW IF EXISTS {quoted_name(name)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {quoted_name(name)}")


def create_table_as(spark: SparkSession, name: str, query: str, path: str,
                    replace: bool = True) -> DataFrame:
    """Create a table from a SQL query; with ``replace`` an existing table is overwritten."""
    if not replace and spark.catalog.tableExists(name):
        return spark.table(name)
    return overwrite_table(spark.sql(query), name, path)


def create_typed_table(spark: SparkSession, name: str, schema: StructType,
                       location: str | None = None,
                       database_location: str | None = None) -> DataFrame:
    """Create an empty typed Parquet table (and its database) if they are absent.

    ``location`` places the table's files; ``database_location`` gives a new database its
    own folder instead of the warehouse default.
    """
    if "." in name:
        db_loc = f" LOCATION {sql_text(database_location)}" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`{db_loc}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    loc = f" LOCATION {sql_text(location)}" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted_name(name)} ({cols}) USING parquet{loc}")
    return spark.table(name)


def insert_rows(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Append a few literal rows to a typed table with ``INSERT INTO ... VALUES``."""
    if rows:
        kinds = [kind for _, kind in spark.table(name).dtypes]
        values = {f"v{i}_{j}": v for i, row in enumerate(rows) for j, v in enumerate(row)}
        literal = ", ".join("(" + ", ".join(f"CAST(:v{i}_{j} AS {kind})" for j, kind in enumerate(kinds)) + ")"
                            for i in range(len(rows)))
        spark.sql(f"INSERT INTO {quoted_name(name)} VALUES {literal}", args=values)
    return spark.table(name)


def insert_from(df: DataFrame, name: str) -> DataFrame:
    """Append a DataFrame's rows to an existing table, by the table's column order."""
    spark = df.sparkSession
    target = spark.table(name)
    df.select(*target.columns).write.insertInto(name)
    return spark.table(name)


def partitioned_table(df: DataFrame, name: str, path: str, by: list[str],
                      comment: str | None = None, time_col: str = "updated",
                      file_col: str = "source_file") -> DataFrame:
    """Write a commented table partitioned by ``by`` in the new folder ``path``, adding the write
    time and the file each row was read from. ``df`` must be a plain file or table scan (possibly
    filtered or projected), since the source file is taken from the scan's metadata."""
    lined = df.select(*[F.col(c) for c in df.columns],
                      F.current_timestamp().alias(time_col),
                      F.col("_metadata.file_path").alias(file_col))
    spark = df.sparkSession
    _unused(spark, path)
    staging = _staging_name(name)
    with _open_partitions(spark):
        lined.write.option("path", path).partitionBy(*by).saveAsTable(staging)
    _take_name(spark, staging, name)
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {quoted_name(name)} IS {sql_text(comment)}")
    return spark.table(name).select(*lined.columns)


def replace_partitions(df: DataFrame, name: str, path: str) -> None:
    """Replace the partitions of table ``name`` in which ``df`` has rows; the others stay as they are.

    The rows are written once, to a new version folder under ``path``. Then the catalog entry of
    each such partition is pointed there, one after the other; earlier files stay. If that is cut
    short, the same write again completes it. Partition values must be plain text, such as
    ``2019-06``. One writer at a time.
    """
    spark = df.sparkSession
    by, folder = partition_columns(spark, name), new_version_folder(path)
    df.write.partitionBy(*by).parquet(folder)
    for row in spark.read.schema(df.schema).parquet(folder).select(*by).distinct().collect():
        part = ", ".join(f"`{c}` = {sql_text(row[c])}" for c in by)
        location = sql_text("/".join([folder, *[f"{c}={row[c]}" for c in by]]))
        table = f"ALTER TABLE {quoted_name(name)}"
        spark.sql(f"{table} ADD IF NOT EXISTS PARTITION ({part}) LOCATION {location}")
        spark.sql(f"{table} PARTITION ({part}) SET LOCATION {location}")
    spark.catalog.refreshTable(name)


def copy_table(spark: SparkSession, source: str, target: str, path: str) -> DataFrame:
    """Deep copy: an independent table with the source's rows and partitioning."""
    parts = partition_columns(spark, source)
    src = spark.table(source)
    out = overwrite_table(src, target, path, partition_by=parts or None)
    return out.select(*src.columns)


def snapshot_view(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Zero-copy, read-only snapshot of a table's current rows as a temporary view.

    The snapshot stays on the version folder that the table has now, and leaves out files written
    later than the newest of now, so appends and overwrites don't show. It lasts as long as that
    version's files do; take a copy for longer.
    """
    current = spark.table(source)
    written = F.col("_metadata.file_modification_time")
    newest = current.agg(F.max(written)).first()[0]
    # An empty table has no newest file: nothing that comes later belongs to the snapshot.
    part = F.lit(False) if newest is None else written <= F.lit(newest)
    current.where(part).select(*current.columns).createOrReplaceTempView(name)
    return spark.table(name)


# Text form of wall-clock times in trip CSV files, written and read alike.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def export_csv(df: DataFrame, path: str) -> str:
    """Export ``df`` as headered CSV files in folder ``path``, in place of what it held before;
    return that folder.

    The export is written in full first. Then earlier contents move to a hidden folder inside
    ``path``, where readers don't look, and the new files take their place. Nothing is deleted.
    """
    draft = f"{path.rstrip('/')}/_export-{uuid.uuid4().hex[:12]}"
    df.write.option("header", "true").option("timestampNTZFormat", CSV_TIME_FORMAT).csv(draft)
    move_aside(df.sparkSession, path, draft)
    return path


def append_csv(df: DataFrame, path: str) -> None:
    """Add headered CSV files to folder ``path``; earlier files are not rewritten."""
    (df.write.mode("append").option("header", "true")
     .option("timestampNTZFormat", CSV_TIME_FORMAT).csv(path))


# ---------------------------------------------------------------------------
# Guarded tables: named checks stored with the table; a write with a violation is refused.
# ---------------------------------------------------------------------------

_CHECK_PREFIX = "check."


def violation_counts(df: DataFrame, checks: dict[str, str]) -> DataFrame:
    """Rows failing each named check (a SQL predicate): one (check, violations) row per check.

    A check fails unless its predicate is true, so a null fails. One pass, one global
    aggregate.
    """
    names = list(checks)
    counts = df.agg(*[F.count_if(~F.coalesce(F.expr(checks[n]), F.lit(False))).alias(n)
                      for n in names])
    return unpivot_counts(counts, names, "check", "violations")


def add_checks(spark: SparkSession, name: str, checks: dict[str, str]) -> dict[str, str]:
    """Store named checks with a table, after verifying that its current rows pass them."""
    bad = [r for r in violation_counts(spark.table(name), checks).collect() if r["violations"]]
    if bad:
        raise ValueError(f"existing rows of {name} violate {[r['check'] for r in bad]}")
    props = ", ".join(f"{sql_text(_CHECK_PREFIX + k)} = {sql_text(v)}" for k, v in checks.items())
    spark.sql(f"ALTER TABLE {quoted_name(name)} SET TBLPROPERTIES ({props})")
    return table_checks(spark, name)


def table_checks(spark: SparkSession, name: str) -> dict[str, str]:
    """The named checks stored with a table."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {quoted_name(name)}").collect()
    return {r["key"][len(_CHECK_PREFIX):]: r["value"] for r in rows
            if r["key"].startswith(_CHECK_PREFIX)}


class CheckViolation(ValueError):
    """A guarded write was refused; ``violations`` holds the per-check counts."""

    def __init__(self, table: str, violations: dict[str, int]):
        super().__init__(f"write to {table} refused: {violations}")
        self.violations = violations


def guarded_append(df: DataFrame, name: str) -> dict[str, int]:
    """Append ``df`` to table ``name`` only if no row violates the table's checks.

    Returns the per-check violation counts. On any violation ``CheckViolation`` is raised, leaving
    the table exactly as it was. ``df`` is computed once: its rows go to a folder of their own while
    the violations are counted, and on to the table only if there are none.
    """
    spark = df.sparkSession
    checks = table_checks(spark, name)
    if not checks:
        insert_from(df, name)
        return {}
    counter, folder = Observation(f"checks_{uuid.uuid4().hex[:8]}"), run_folder(spark, "guarded-append")
    failed = [F.count_if(~F.coalesce(F.expr(check), F.lit(False))).alias(f"c{i}")
              for i, check in enumerate(checks.values())]
    try:
        df.observe(counter, *failed).write.parquet(folder)
        found = counter.get
        counts = {check: int(found.get(f"c{i}", 0)) for i, check in enumerate(checks)}
        if any(counts.values()):
            raise CheckViolation(name, counts)
        insert_from(spark.read.schema(df.schema).parquet(folder), name)
    finally:
        remove_own_folder(spark, folder)
    return counts
