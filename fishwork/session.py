"""Spark session and shared storage for report runs."""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "fishwork", shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for the reports: adaptive execution on, UI off.

    On a cluster leave ``master`` unset and let ``spark-submit`` decide; size
    ``shuffle_partitions`` to the data (adaptive execution coalesces small
    partitions and splits skewed ones at run time).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


class SharedFolderMissing(RuntimeError):
    """A cluster session has no shared folder for checkpoints and written tables."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster, as named by ``spark.checkpoint.dir``.

    Report files, written tables, checkpoints and stream state go below it,
    so they survive the loss of an executor.  A cluster session must name it;
    only a local session (tests, a laptop) without the setting gets a fresh
    local folder, registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise SharedFolderMissing("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fishwork-"))
        path = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of job ``name``."""
    stamp = time.strftime("%Y%m%d_%H%M%S", time.gmtime())
    path = f"{shared_dir(spark)}/fishwork/{name}/{stamp}_{uuid.uuid4().hex[:8]}"
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(sc._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


class FolderNotMounted(RuntimeError):
    """Plain file calls cannot reach a folder that only Hadoop file systems open."""


def mounted_path(path: str) -> str:
    """The plain path of a folder on a mounted disk, for code that opens files itself.

    Accepts a plain path or a ``file:`` address in any of its spellings.
    """
    if not re.match(r"^[A-Za-z][A-Za-z0-9+.-]+:", path):
        return path
    if path.startswith("file:"):
        return "/" + path.removeprefix("file:").lstrip("/")
    raise FolderNotMounted(f"{path} is not on a mounted disk; name a mounted shared folder in spark.checkpoint.dir")
