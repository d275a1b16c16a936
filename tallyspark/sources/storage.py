"""Where jobs keep their intermediate and output folders.

Jobs never pick a machine-local temporary folder: on a cluster every executor and
the driver must see the same path. Scratch space therefore lives under the
session's reliable checkpoint folder (``spark.checkpoint.dir`` or the folder given
to ``SparkContext.setCheckpointDir``), which a cluster puts on shared storage.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder is configured: set spark.checkpoint.dir "
            "or call SparkContext.setCheckpointDir before running this job"
        )
    return root.rstrip("/")


def ensure_reliable_checkpoints(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable when only ``spark.checkpoint.dir`` is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the checkpoint folder, named for ``label``."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@lru_cache(maxsize=1)
def _path_class(jvm):
    """Found once, because each part of the class's name is a call of its own."""
    return jvm.org.apache.hadoop.fs.Path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that ``path`` is on, and the class of its paths."""
    to_path = _path_class(spark._jvm)
    return to_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), to_path


def files_by_time(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """(modification time in ms, path) of all files below ``folder`` that are not hidden, oldest first."""
    files, to_path = file_system(spark, folder)
    found, listed = [], files.listFiles(to_path(folder), True)
    while listed.hasNext():
        status = listed.next()
        if status.getPath().getName()[0] not in "._":
            found.append((status.getModificationTime(), status.getPath().toString()))
    return sorted(found)


def numbered_folder(spark: SparkSession, root: str, fresh: bool) -> str:
    """The newest of the folders ``<root>/run-<n>``, or a new, empty one behind it.

    A job that is to start clean takes a fresh one, so nothing is ever deleted.
    """
    files, to_path = file_system(spark, root)
    names = [status.getPath().getName() for status in files.listStatus(to_path(root))] if files.exists(to_path(root)) else []
    newest = max((int(n[4:]) for n in names if n.startswith("run-") and n[4:].isdecimal()), default=-1)
    folder = f"{root.rstrip('/')}/run-{newest + 1 if fresh or newest < 0 else newest}"
    files.mkdirs(to_path(folder))
    return folder


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system it belongs to.

    A path without one is on the cluster's default file system, which every task can
    reach, and not on the local disk of whichever machine runs a task.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def local_path(path: str) -> str | None:
    """Filesystem path for ``file:`` or scheme-less paths, else None."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path
