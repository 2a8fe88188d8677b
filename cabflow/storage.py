"""Where jobs keep their tables, checkpoints and staged results.

Every job writes under one shared folder, the one the cluster names in ``spark.checkpoint.dir``,
so that any executor can read what another wrote and a lost executor's work can be recomputed
from durable files. A local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session where it is unset gets one fresh temporary folder, set as the session's
    checkpoint folder too; a cluster session where it is unset is an error, since a folder on
    one machine is not visible to the others.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        folder = tempfile.mkdtemp(prefix="cabflow-")
        spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
        _LOCAL_ROOTS[key] = folder
    return _LOCAL_ROOTS[key]


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the storage root for one run of one job."""
    return f"{storage_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a job's folder."""
    return f"{root.rstrip('/')}/tables/{name}"


def checkpoint_path(root: str, name: str) -> str:
    """Location of the streaming checkpoint of the query writing ``name``."""
    return f"{root.rstrip('/')}/checkpoints/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it (local disk,
    HDFS or an object store alike)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The data files in a landing folder as a DataFrame of (path, modificationTime, file), where
    ``file`` is the path as rows read from it name it in ``_metadata.file_path``.

    Listed by Spark's file index (in parallel for large folders), reading no file contents;
    bookkeeping files (names starting with ``_`` or ``.``) are skipped.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "path string, modificationTime timestamp, file string")
    return spark.read.format("binaryFile").load(folder).select(
        "path", "modificationTime", "_metadata.file_path").withColumnRenamed("file_path", "file")


def new_version_folder(path: str) -> str:
    """A new, unused folder under ``path`` for one version of a table or export; names sort
    by creation time."""
    return f"{path.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run (and nothing else: callers
    pass only paths they created themselves)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` fully qualified by its file system (scheme and authority added), for
    comparing locations written in different forms."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def move_aside(spark: SparkSession, folder: str, replacement: str) -> None:
    """Let the contents of ``replacement``, a hidden folder inside ``folder``, take the place of
    everything else that readers see in it. What was there moves to another hidden folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    aside = path(f"{folder.rstrip('/')}/_replaced-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")
    for source, target in ((path(folder), aside), (path(replacement), path(folder))):
        files.mkdirs(target)
        for status in files.listStatus(source):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")) and not files.rename(status.getPath(), path(target, name)):
                raise OSError(f"could not move {status.getPath()} to {target}")
