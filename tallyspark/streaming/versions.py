"""Numbered versions of a stored table. A version counts once it is complete."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from tallyspark.sources.storage import file_system

_VERSION = re.compile(r"/v([0-9]+)-([^/]*)(/_ready)?$")


def _found(spark: SparkSession, root: str, pattern: str) -> list[tuple[int, str]]:
    files, to_path = file_system(spark, root)
    paths = [status.getPath().toString() for status in files.globStatus(to_path(f"{root.rstrip('/')}/{pattern}")) or []]
    return sorted((int(m[1]), m[2]) for m in map(_VERSION.search, paths) if m)


def newest_version(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """(folder, label) of the last complete version below ``root``."""
    ready = _found(spark, root, "v*/_ready")
    return (f"{root}/v{ready[-1][0]}-{ready[-1][1]}", ready[-1][1]) if ready else None


def next_version(spark: SparkSession, root: str, label: str) -> str:
    """An unused folder for a new version; what an interrupted attempt left is passed over."""
    return f"{root}/v{max((n for n, _ in _found(spark, root, 'v*')), default=-1) + 1}-{label}"


def complete_version(spark: SparkSession, folder: str) -> None:
    """Make the version in ``folder`` the newest one."""
    files, to_path = file_system(spark, folder)
    files.mkdirs(to_path(folder))
    files.create(to_path(f"{folder}/_ready")).close()
