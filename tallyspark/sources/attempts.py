"""Result folders whose content is replaced in one step.

A result is first written to a hidden folder of its own. Its files then move into the
result folder under the number of this attempt, where nobody reads them yet. An empty
folder ``_published-<number>`` ends the attempt; readers take the files of the newest attempt
that has one. So a rewrite that is cut off at any moment leaves the old result whole,
and an empty one replaces it too. Files of replaced attempts stay until the folder's
owner removes it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from tallyspark.sources.storage import file_system

_NUMBER = re.compile(r"^(part|_published)-([0-9]+)")


def new_attempt(root: str) -> str:
    """An unused hidden folder below ``root``."""
    return f"{root.rstrip('/')}/_attempt-{uuid.uuid4().hex}"


def publish(spark: SparkSession, attempt_dir: str, folder: str) -> None:
    """Make the part files in ``attempt_dir`` the content of ``folder``."""
    files, to_path = file_system(spark, folder)
    files.mkdirs(to_path(folder))
    names = [_NUMBER.match(status.getPath().getName()) for status in files.listStatus(to_path(folder))]
    number = 1 + max((int(m[2]) for m in names if m), default=-1)
    written = files.listStatus(to_path(attempt_dir)) if files.exists(to_path(attempt_dir)) else []
    for i, path in enumerate(sorted(s.getPath().toString() for s in written if s.getPath().getName().startswith("part-"))):
        if not files.rename(to_path(path), to_path(f"{folder}/part-{number:05d}-{i:05d}.txt")):
            raise OSError(f"cannot move {path} to {folder}")
    if not files.mkdirs(to_path(f"{folder}/_published-{number:05d}")):
        raise OSError(f"cannot publish attempt {number} in {folder}")


def discard(spark: SparkSession, attempt_dir: str) -> None:
    """Remove what is left of an attempt that this run has made."""
    files, to_path = file_system(spark, attempt_dir)
    files.delete(to_path(attempt_dir), True)


def published_files(spark: SparkSession, root: str) -> list[str]:
    """The current files of all result folders below ``root``."""
    files, to_path = file_system(spark, root)
    newest: dict[str, int] = {}
    parts: list[tuple[str, int, str]] = []
    for status in files.globStatus(to_path(f"{root.rstrip('/')}/*/*")) or []:
        path = status.getPath().toString()
        folder, _, name = path.rpartition("/")
        number = _NUMBER.match(name)
        if number and number[1] == "part":
            parts.append((folder, int(number[2]), path))
        elif number:
            newest[folder] = max(int(number[2]), newest.get(folder, -1))
    return [path for folder, number, path in parts if newest.get(folder) == number]
