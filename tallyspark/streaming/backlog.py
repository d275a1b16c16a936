"""Files that wait in a watched folder, read by several streams at the same time.

A batch of one small file keeps one task busy, so a single stream leaves a cluster idle
while it works through a long backlog. Where batches do not depend on each other, the
files that wait are cut into parts of consecutive ones. Every part is a stream of its
own, still with one file per micro-batch, and batch numbers go on from part to part, so they
are those of a single stream. The parts are stored below the checkpoint before any of
them is read: a restart finishes those that were cut off and adds the files that have
come since.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.files import watch_line_files
from tallyspark.sources.storage import file_system, files_by_time, qualified_path
from tallyspark.streaming.runner import StreamPaths, run_stream
from tallyspark.streaming.versions import complete_version, newest_version, next_version

# Streams that run at the same time, and the fewest and most files of a part.
STREAMS = 8
PART_FILES = (2, 500)

FILE_SCHEMA = "part long, batch_id long, name string"

# Runs the stream of one part: its files, its checkpoint and the number of its first batch.
PartJob = Callable[[list[str] | None, str, int], list[dict]]


def _exists(spark: SparkSession, path: str) -> bool:
    files, to_path = file_system(spark, path)
    return files.exists(to_path(path))


def of_single_stream(spark: SparkSession, paths: StreamPaths) -> bool:
    """Whether the checkpoint is that of a stream which reads the files one after the other."""
    return _exists(spark, f"{paths.checkpoint_dir}/offsets")


def _known_files(spark: SparkSession, paths: StreamPaths) -> list[tuple[int, int, str]]:
    newest = newest_version(spark, f"{paths.checkpoint_dir}/parts")
    return [tuple(r) for r in spark.read.schema(FILE_SCHEMA).parquet(newest[0]).collect()] if newest else []


def batch_count(spark: SparkSession, paths: StreamPaths) -> int:
    """Number of batches that the runs so far have cut the files into."""
    return len(_known_files(spark, paths))


def _parts(spark: SparkSession, paths: StreamPaths, first_files: int | None = None) -> dict[int, list[str]]:
    """The files of every part by its first batch number, with all that are in the folder now."""
    root, watched = f"{paths.checkpoint_dir}/parts", qualified_path(spark, paths.input_dir).rstrip("/") + "/"
    rows = _known_files(spark, paths)
    known = {name for _, _, name in rows}
    names = [path.removeprefix(watched) for _, path in files_by_time(spark, paths.input_dir)]
    names = [name for name in names if not any(step[0] in "._" for step in name.split("/"))]
    new = [name for name in names[:first_files] if name not in known]
    if new:
        size = min(max(-(-len(new) // STREAMS), PART_FILES[0]), PART_FILES[1])
        first = len(rows)
        rows += [(first + i // size * size, first + i, name) for i, name in enumerate(new)]
        table = next_version(spark, root, "files")
        spark.createDataFrame(rows, FILE_SCHEMA).coalesce(1).write.parquet(table)
        complete_version(spark, table)
    parts: dict[int, list[str]] = {}
    for part, _, name in sorted(rows):
        parts.setdefault(part, []).append(name)
    return parts


def read_backlog(spark: SparkSession, paths: StreamPaths, run: PartJob, first_files: int | None = None) -> list[dict]:
    """Read every file that is in the folder and not read yet; return the progress records.

    ``first_files`` leaves all but the oldest so many files to a later run. ``run`` must give the same result for a batch whatever else has been read."""
    if of_single_stream(spark, paths):
        return run(None, paths.checkpoint_dir, 0)  # the checkpoint is that of a single stream

    def run_part(part: tuple[int, list[str]]) -> list[dict]:
        first, names = part
        own = f"{paths.checkpoint_dir}/part-{first}"
        if _exists(spark, f"{own}/_done"):
            return []
        progress = run(names, own, first)
        for record in progress:
            record.update(batchId=first + record["batchId"])
        files, to_path = file_system(spark, own)
        files.mkdirs(to_path(f"{own}/_done"))
        return progress

    with ThreadPoolExecutor(STREAMS) as pool:
        return [record for records in pool.map(run_part, _parts(spark, paths, first_files).items()) for record in records]


def watch_backlog(
    spark: SparkSession, paths: StreamPaths, on_batch: Callable[[DataFrame, int], None], first_files: int | None = None
) -> list[dict]:
    """Give the lines of every file not read yet to ``on_batch``, with the file's batch number."""

    def run(names: list[str] | None, checkpoint_dir: str, first_batch: int) -> list[dict]:
        lines = watch_line_files(spark, paths.input_dir, names=names)
        return run_stream(lines, lambda batch, i: on_batch(batch, first_batch + i), checkpoint_dir)

    return read_backlog(spark, paths, run, first_files)


def refuse_backlog(spark: SparkSession, paths: StreamPaths) -> None:
    """Raise if the checkpoint is that of a backlog; a single stream would read its files again."""
    if _exists(spark, f"{paths.checkpoint_dir}/parts"):
        raise ValueError(f"{paths.checkpoint_dir} belongs to runs without an interval; go on without one, or start a new checkpoint")
