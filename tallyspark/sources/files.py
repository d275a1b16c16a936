"""Text files: line files a watched folder receives, and per-batch result folders.

Line files hold lines separated by ``\\n`` with no final newline, the layout the
feeder writes. They are read with the splittable line reader, so a large file is
spread over many tasks, and ``number_lines`` restores each line's 1-based number
from the byte offsets of the splits.

Result folders hold one folder per micro-batch, ``<root>/batch_id=<n>/``, with a
single text file of ``(key,total)`` lines. A batch written again replaces what readers
see of its own folder only, also when it has no rows any more, so a retried batch never
duplicates.
"""

from __future__ import annotations

import os
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.sources.attempts import discard, new_attempt, publish, published_files
from tallyspark.sources.storage import files_by_time, local_path, qualified_path

# Output line layout of the result sinks: "(" key "," total ")".
_PAIR_LINE = r"(?s)^\((.*),(-?[0-9]+)\)\z"


# --- line files ------------------------------------------------------------------


class _FileSink:
    """Sequential writer of one line file: hidden temporary name, renamed on close."""

    def __init__(self, folder: str, name: str):
        self.name = name
        self.tmp_name = f".{name}.{uuid.uuid4().hex}.tmp"
        self.local = local_path(folder)
        self.lines = 0
        self.first: str | None = None
        self.last: str | None = None
        if self.local is not None:
            os.makedirs(self.local, exist_ok=True)
            self.handle = open(os.path.join(self.local, self.tmp_name), "w", encoding="utf-8", newline="")
        else:
            import pyarrow.fs as pafs

            self.fs, self.root = pafs.FileSystem.from_uri(folder)
            self.fs.create_dir(self.root, recursive=True)
            self.handle = self.fs.open_output_stream(f"{self.root}/{self.tmp_name}")

    def write(self, values: list[str]) -> None:
        if not values:
            return
        text = "\n".join(values)
        if self.lines:
            text = "\n" + text
        if self.first is None:
            self.first = values[0]
        self.last = values[-1]
        self.lines += len(values)
        self.handle.write(text if self.local is not None else text.encode("utf-8"))

    def close(self, mtime_ms: int | None) -> None:
        self.handle.close()
        if self.local is not None:
            tmp = os.path.join(self.local, self.tmp_name)
            if mtime_ms is not None:
                os.utime(tmp, ns=(mtime_ms * 1_000_000, mtime_ms * 1_000_000))
            os.replace(tmp, os.path.join(self.local, self.name))
        else:
            self.fs.move(f"{self.root}/{self.tmp_name}", f"{self.root}/{self.name}")


def write_line_files(
    lines: DataFrame,
    folder: str,
    file_col: str,
    order_col: str,
    value_col: str,
    mtime_ms_col: str | None = None,
) -> DataFrame:
    """Write each group of ``file_col`` as one text file ``<folder>/<file>``.

    Rows are hash-partitioned by file and sorted by (file, ``order_col``) inside
    each task; a task then streams its rows into one open file after another,
    Arrow batch by Arrow batch, so no file is ever held in memory whole. Lines are
    joined by ``\\n`` with no final newline. Each file is written under a hidden
    temporary name and renamed when complete, so a watching stream never sees a
    partial file (file sources skip hidden names) and a retried task rewrites the
    same file. When ``mtime_ms_col`` is given, the file gets that modification time
    (POSIX paths).

    Returns a lazy DataFrame ``(file, n_lines, first_line, last_line)``; the
    files are written when it is evaluated, so evaluate it once.
    """
    cols = [file_col, order_col, value_col] + ([mtime_ms_col] if mtime_ms_col else [])
    target = qualified_path(lines.sparkSession, folder).rstrip("/")

    def write_partition(batches):
        sink: _FileSink | None = None
        mtime: int | None = None
        done = []

        def finish():
            sink.close(mtime)
            done.append((sink.name, sink.lines, sink.first, sink.last))

        for pdf in batches:
            names = pdf[file_col].astype(str).to_numpy()
            values = pdf[value_col].fillna("").astype(str).tolist()
            stamps = pdf[mtime_ms_col].to_numpy() if mtime_ms_col else None
            borders = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
            for start, stop in zip(borders, borders[1:]):
                if start == stop:
                    continue  # a batch without rows
                if sink is None or sink.name != names[start]:
                    if sink is not None:
                        finish()
                    sink = _FileSink(target, names[start])
                    mtime = int(stamps[start]) if stamps is not None else None
                sink.write(values[start:stop])
        if sink is not None:
            finish()
        yield pd.DataFrame(done, columns=["file", "n_lines", "first_line", "last_line"])

    placed = lines.select(*cols).repartition(file_col).sortWithinPartitions(file_col, order_col)
    return placed.mapInPandas(write_partition, "file string, n_lines long, first_line string, last_line string")


def _raw_lines(lines: DataFrame) -> DataFrame:
    """Line-reader rows with the file facts needed to number them."""
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_size"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Give every line of a batch read its 1-based line number in its file.

    A large file is read as several splits in several tasks. Each split's lines
    are counted, each file's splits are ordered by their byte offset, and a line's
    number is the lines of the earlier splits plus its index in its own split.
    The table of splits has a row for each file at least, so how it is joined is left to
    Spark. A file whose size shows a final newline gets its empty last line
    back (the line reader does not emit it). Returns file_name, line_no, value,
    written_at, file_path.
    """
    tagged = raw.withColumn("_row", F.monotonically_increasing_id())
    blocks = tagged.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_row").alias("_first"),
        F.sum(F.octet_length("value") + 1).alias("_bytes"),
        F.first("_size").alias("_size"),
        F.first("file_name").alias("file_name"),
        F.first("written_at").alias("written_at"),
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = blocks.select("_path", "_block", "_offset", "_first")
    numbered = tagged.join(offsets, ["_path", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
        "value",
        "written_at",
        F.col("_path").alias("file_path"),
    )
    files = blocks.groupBy("_path").agg(
        F.sum("_n").alias("_lines"),
        F.sum("_bytes").alias("_bytes"),
        F.first("_size").alias("_size"),
        F.first("file_name").alias("file_name"),
        F.first("written_at").alias("written_at"),
    )
    trailing = files.where(F.col("_bytes") == F.col("_size")).select(
        "file_name",
        (F.col("_lines") + 1).cast("int").alias("line_no"),
        # An empty string taken from a column, not a literal, so that casts of
        # downstream projections are not folded over it during planning.
        F.substring(F.col("file_name"), 1, 0).alias("value"),
        "written_at",
        F.col("_path").alias("file_path"),
    )
    return numbered.unionByName(trailing)


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of a folder of line files: file_name, line_no, value, written_at."""
    lines = spark.read.format("text").option("lineSep", "\n").load(folder)
    return number_lines(_raw_lines(lines))


def _as_glob(name: str) -> str:
    """A pattern that only ``name`` matches."""
    return re.sub(r"([\\{}\[\]*?,^])", r"\\\1", name)


def watch_line_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = 1, first_files: int | None = None, names: list[str] | None = None
) -> DataFrame:
    """Streaming read of a watched folder, one row per line: file_name, written_at,
    value and the split facts ``number_lines`` uses inside a micro-batch.

    Files already in the folder or below it are read too, oldest modification time first,
    ``files_per_batch`` files per micro-batch (so with 1, every micro-batch is
    exactly one file and batch numbers follow file time), or all there are with None.
    ``first_files`` keeps the stream to the oldest so many files, ``names`` to the files with
    these paths below the folder. Large files are split across tasks like any text input.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if first_files is not None:
        first = [path.rpartition("/")[2] for _, path in files_by_time(spark, folder)[:first_files]]
        reader = reader.option("pathGlobFilter", "{" + ",".join(map(_as_glob, first)) + "}")
    if names is not None:
        folder = f"{_as_glob(folder.rstrip('/'))}/{{{','.join(map(_as_glob, names))}}}"
    return _raw_lines(reader.load(folder))


def count_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and files of a folder of line files (empty and malformed lines count)."""
    lines = read_line_files(spark, folder)
    return lines.agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("file_name").alias("n_files"))


# --- per-batch result folders ------------------------------------------------------


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch_lines(
    lines: DataFrame, root: str, batch_id: int, order: list[Column] | None = None, single_file: bool = True, one_task: bool = False
) -> None:
    """Write one batch's ``value`` lines as text in ``batch_id=<n>``, replacing what was there.

    For a single file all rows go to one task and are sorted there, so the file keeps
    the requested order; with ``one_task``, the rows are known to come from one task
    and stay in it. Without ``single_file`` every task writes what it has.
    """
    if single_file:
        lines = lines.coalesce(1) if one_task else lines.repartition(1)
    if order:
        lines = lines.sortWithinPartitions(*order)
    attempt = new_attempt(root)
    # Readers look for the end of a published attempt, so Spark's own success file is not needed.
    lines.select("value").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).text(attempt)
    publish(lines.sparkSession, attempt, batch_folder(root, batch_id))
    discard(lines.sparkSession, attempt)


def read_batch_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read result folders back: batch_id, pos (1-based line in its file), value, file."""
    reader = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
    files = published_files(spark, root)
    lines = number_lines(_raw_lines(reader.load(files) if files else reader.load(root).limit(0)))
    # Every written line ends with a newline, so each file also yields an empty
    # last line; result lines themselves are never empty.
    return lines.where(F.col("value") != "").select(
        F.regexp_extract("file_path", r"batch_id(?:=|%3D)(-?[0-9]+)", 1).cast("long").alias("batch_id"),
        F.col("line_no").alias("pos"),
        "value",
        F.col("file_path").alias("file"),
    )


def parse_pair_lines(lines: DataFrame, key: str = "name", key_type: str = "string") -> DataFrame:
    """Split ``(key,total)`` lines into ``key`` and ``total`` (BIGINT)."""
    return lines.withColumn(key, F.regexp_extract("value", _PAIR_LINE, 1).cast(key_type)).withColumn(
        "total", F.regexp_extract("value", _PAIR_LINE, 2).cast("long")
    )


def write_batches_lines(lines: DataFrame, root: str, batches: DataFrame | None = None, order: list[Column] | None = None) -> None:
    """Write many batches at once: ``value`` lines into ``<root>/batch_id=<n>/``.

    Rows are hash-partitioned by batch first, so every batch lands in one task
    and its folder holds a single file, in ``order`` if given. Each batch replaces its own earlier lines; those
    in ``batches`` (batch_id) do so even if they have no lines any more.
    """
    spark, attempt = lines.sparkSession, new_attempt(root)
    placed = lines.repartition("batch_id").sortWithinPartitions("batch_id", *(order or []))
    placed.select("batch_id", "value").write.partitionBy("batch_id").text(attempt)
    written = {int(path.split("/batch_id=")[1].split("/")[0]) for _, path in files_by_time(spark, attempt)}
    if batches is not None:
        written.update(r.batch_id for r in batches.select("batch_id").distinct().collect())
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda batch_id: publish(spark, batch_folder(attempt, batch_id), batch_folder(root, batch_id)), sorted(written)))
    discard(spark, attempt)
