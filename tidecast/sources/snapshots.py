"""Snapshot tables: each write is a new, complete directory; readers take the newest.

A table root holds directories ``v=0000000001``, ``v=0000000002``, ...
Rows are first written to a folder of their own.  When they are complete, the
writer claims the next free number by creating a file that must not exist yet,
and renames its folder to that number.  So a write that is killed leaves the
table as it was and blocks no later one, two writers at once get two versions,
and a reader sees a whole old or a whole new table.  Paths go through Hadoop's
file system API; the store must rename folders in one step.
"""

from __future__ import annotations

import os
import tempfile

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

PREFIX = "v="
#: Folders of writes under way, and of the files that claim version numbers; Spark skips such names.
ATTEMPT, CLAIMS = "_attempt-", "_claims"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint directory.

    If the session has none and runs in local mode, a private folder is set
    as its checkpoint directory; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    local = tempfile.mkdtemp(prefix="tidecast-")
    sc.setCheckpointDir(os.path.join(local, "checkpoints"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under :func:`work_dir` for one run's output."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{os.urandom(6).hex()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete snapshot versions under ``root``, oldest first."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[len(PREFIX):]))
    return sorted(found)


def snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{version:010d}"


def latest_path(spark: SparkSession, root: str) -> str | None:
    v = versions(spark, root)
    return snapshot_path(root, v[-1]) if v else None


def _taken(spark: SparkSession, root: str) -> int:
    """The highest number that a finished, unfinished or claimed version has; 0 if none."""
    numbers = [0]
    for folder, prefix in ((root, PREFIX), (f"{root.rstrip('/')}/{CLAIMS}", "")):
        p, fs = _fs(spark, folder)
        if fs.exists(p):
            names = [s.getPath().getName() for s in fs.listStatus(p)]
            numbers += [int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit()]
    return max(numbers)


def _claim(spark: SparkSession, root: str, version: int) -> bool:
    """Whether this writer is the first to ask for ``version``."""
    p, fs = _fs(spark, f"{root.rstrip('/')}/{CLAIMS}/{version:010d}")
    try:
        fs.create(p, False).close()
    except Py4JJavaError as e:
        if "AlreadyExists" not in e.java_exception.getClass().getName():
            raise
        return False
    return True


def write_snapshot(df: DataFrame, root: str, version: int | None = None) -> str:
    """Write ``df`` as the next snapshot of ``root`` (or as ``version``); returns its path.

    Writing an existing version fails instead of mixing two writes.
    """
    spark = df.sparkSession
    attempt = f"{root.rstrip('/')}/{ATTEMPT}{os.urandom(8).hex()}"
    df.write.mode("errorifexists").parquet(attempt)
    if version is None:
        version = _taken(spark, root) + 1
        while not _claim(spark, root, version):
            version += 1
    elif version in versions(spark, root) or not _claim(spark, root, version):
        raise FileExistsError(f"version {version} of {root} exists")
    path = snapshot_path(root, version)
    source, fs = _fs(spark, attempt)
    if not fs.rename(source, _fs(spark, path)[0]):
        raise OSError(f"cannot publish {attempt} as {path}")
    return path


def written(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """``df`` written as the next snapshot of ``root``, or of a new folder, and read back."""
    spark = df.sparkSession
    path = write_snapshot(df, root or new_folder(spark, name))
    return spark.read.schema(df.schema).parquet(path)


def read_latest(spark: SparkSession, root: str, schema, fallback=None) -> DataFrame:
    """The newest complete snapshot of ``root``; ``fallback`` (a DataFrame) or empty if none."""
    path = latest_path(spark, root)
    if path is not None:
        return spark.read.schema(schema).parquet(path)
    if fallback is not None:
        return fallback
    return spark.createDataFrame([], schema)
