"""Session settings and the shared storage folder used by jobs that write tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TIME_ZONE = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every time text in the feed is UTC with no offset, and every date, hour and
    weekday is derived in UTC, so parsing and rendering must not depend on the
    session default.  A response that repeats a key is still valid JSON; the
    last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", TIME_ZONE)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    for getter in (lambda: sc.getConf().get("spark.checkpoint.dir"),
                   lambda: spark.conf.get("spark.checkpoint.dir", None)):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            sc.setCheckpointDir(value)
            return sc.getCheckpointDir() or value
    return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Tables written between stages, checkpoints and job outputs live below it,
    so that every executor (and a restarted one) can read them.  Only a local
    master may fall back to a fresh temporary folder; on a cluster the setting
    is required.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="frota-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def settle(df: DataFrame) -> DataFrame:
    """``df.checkpoint()``, after which Spark can remove the shuffle files and broadcasts of earlier steps.

    Spark removes them once the driver's JVM has collected the objects that
    stand for them.  A chain of many steps makes little garbage there, so
    without a call its files would pile up on the executors' disks.
    """
    done = df.checkpoint()
    df.sparkSession._jvm.System.gc()
    return done


@contextmanager
def open_folders(spark: SparkSession, folders: int = 32) -> Iterator[None]:
    """Writes by partition within this block keep up to ``folders`` folders of a task open.

    By default Spark sorts all rows of a task by folder first, which takes
    memory for every row and spills where that is short.  A task with more
    folders still sorts its further rows.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, folders)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in whatever store it names; other errors than a missing path are raised."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def content_mark(spark: SparkSession, path: str) -> str:
    """Names the state of a stored table: it changes when a file is added, removed, resized or written anew."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
    files = []
    while found.hasNext():
        status = found.next()
        files.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of a job's tables for one input folder, the same in every run."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir") or shared_dir(spark)
    shared_dir(spark)
    return _join(base, "tables", f"{job}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    base = shared_dir(spark)
    return _join(base, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base.removeprefix("file:"), *parts)
