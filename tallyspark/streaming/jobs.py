"""The stream operations and the complete streaming jobs built from them.

Per-batch operations (``countByName*``) aggregate inside ``foreachBatch``: each
micro-batch is one or more whole files and its result is that batch's sums only.
Cumulative operations (``top100*``, running totals) keep one running total per
name in Structured Streaming state (``complete`` mode hands every batch the full
state table) and rank it inside ``foreachBatch``, because streams refuse
``row_number`` and the file sink refuses ``complete`` mode.

Every job writes each batch as a single text file of ``(key,total)`` lines in
``<output>/batch_id=<n>/``; the ``read_*`` functions read such folders back.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.formatting import pair_line
from tallyspark.functions.hashing import name_bucket
from tallyspark.functions.parsing import parse_fields
from tallyspark.operators import ranking
from tallyspark.operators.totals import sum_by
from tallyspark.sources.files import (
    batch_folder,
    number_lines,
    parse_pair_lines,
    read_batch_lines,
    watch_line_files,
    write_batch_lines,
)
from tallyspark.streaming.accumulated import accumulate_backlog
from tallyspark.streaming.backlog import of_single_stream, read_backlog, refuse_backlog, watch_backlog
from tallyspark.streaming.runner import StreamPaths, in_one_task, run_stream
from tallyspark.streaming.settings import DEFAULT_PARTITIONS, StreamSettings, storage_level
from tallyspark.streaming.toplists import BucketLists

log = logging.getLogger(__name__)

# Partition count the partitioned top list spreads names over.
TOP_LIST_PARTITIONS = 10

# A per-batch operation maps one batch's parsed records to result rows
# (key, total, ...) and the order its single output file must follow.
BatchOperation = Callable[[DataFrame], tuple[DataFrame, list[Column] | None]]


def _records(lines: DataFrame) -> DataFrame:
    """Parsed records of a batch of feed lines (unparseable lines dropped)."""
    return parse_fields(lines, "value").where(F.col("reason").isNull()).drop("reason")


# --- per-batch operations ------------------------------------------------------------


def count_by_name(records: DataFrame) -> tuple[DataFrame, list[Column] | None]:
    return sum_by(records, ["name"]), None


def count_by_name_sorted(records: DataFrame) -> tuple[DataFrame, list[Column] | None]:
    return sum_by(records, ["name"]), [F.col("name").desc()]


def count_by_name_partition_sorted(n: int = DEFAULT_PARTITIONS) -> BatchOperation:
    def op(records: DataFrame) -> tuple[DataFrame, list[Column] | None]:
        totals = sum_by(records, ["name"]).withColumn("bucket", name_bucket("name", n))
        return totals, [F.col("bucket").asc(), F.col("name").asc()]

    return op


def count_by_name_by_total(records: DataFrame) -> tuple[DataFrame, list[Column] | None]:
    return sum_by(records, ["name"]), [F.col("total").desc(), F.col("name").asc()]


def count_by_key(key: str) -> BatchOperation:
    def op(records: DataFrame) -> tuple[DataFrame, list[Column] | None]:
        return sum_by(records, [key]).withColumnRenamed(key, "name"), None

    return op


def observed_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = 1, first_files: int | None = None, names: list[str] | None = None
) -> DataFrame:
    """The watched folder's lines, with the number of lines per micro-batch
    reported in the stream's progress (``observedMetrics.input.lines``): the
    source itself counts whole files. The line reader leaves out the empty line behind a
    final line break; with one file per batch it is counted too, because then the lines
    with their breaks are as long as the file."""
    lines = watch_line_files(spark, input_dir, files_per_batch, first_files, names)
    left_out = F.lit(0)
    if files_per_batch == 1:
        left_out = F.when(F.sum(F.octet_length("value") + 1) == F.max("_size"), 1).otherwise(0)
    return lines.observe("input", (F.count(F.lit(1)) + left_out).alias("lines"))


def per_batch_writer(
    operation: BatchOperation, output_dir: str, persistence: str = "NONE"
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler for parsed lines: keep the records at ``persistence``, run
    ``operation``, write the batch's single ordered file, release the records.

    Accepted and rejected line counts are observed during the same pass as the
    write (no extra job) and logged per batch."""
    level = storage_level(persistence)

    def handle(lines: DataFrame, batch_id: int) -> None:
        counts = Observation(f"lines_{batch_id}")
        parsed = lines.observe(
            counts,
            F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("accepted"),
            F.count("reason").alias("rejected"),
        )
        records = parsed.where(F.col("reason").isNull()).drop("reason")
        if level is not None:
            records = records.persist(level)
        try:
            result, order = operation(records)
            result = result.withColumn("value", pair_line("name", "total"))
            write_batch_lines(result, output_dir, batch_id, order, one_task=in_one_task(lines))
            try:
                seen = counts.get
            except Py4JJavaError:
                # Adaptive execution drops an empty result's plan, and the counts with it.
                seen = {"accepted": 0, "rejected": "all"}
            log.info("batch %d: %s accepted, %s rejected lines", batch_id, seen.get("accepted"), seen.get("rejected"))
        finally:
            if level is not None:
                records.unpersist()

    return handle


# --- cumulative operations --------------------------------------------------------------

# A cumulative operation maps the full running-totals table (name, total) to the
# rows to write, ordered by ``pos`` when it has one. Given a column as ``by``, it does so for
# each of its values, so the totals of many batches can be ranked at once.
CumulativeOperation = Callable[..., DataFrame]


def top_names(k: int = ranking.TOP_K) -> CumulativeOperation:
    return lambda totals, by=None: ranking.top_k(totals, k, by=by)


def top_names_partitioned(k: int = ranking.TOP_K, n: int = TOP_LIST_PARTITIONS) -> CumulativeOperation:
    return lambda totals, by=None: ranking.top_k_from_partitions(totals, k, n, by)


def bucket_head(k: int = ranking.TOP_K) -> CumulativeOperation:
    return lambda totals, by=None: ranking.bucket_head(totals, k, by)


def all_totals(totals: DataFrame) -> DataFrame:
    return totals


def cumulative_writer(
    operation: CumulativeOperation, output_dir: str, persistence: str = "NONE"
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler: keep the running totals at ``persistence`` while
    ``operation`` ranks them, and write its rows. A ranked list is one ordered file;
    the totals themselves are written by all tasks that hold some."""
    level = storage_level(persistence)

    def handle(totals: DataFrame, batch_id: int) -> None:
        if level is not None:
            totals = totals.persist(level)
        try:
            rows = operation(totals)
            order = [F.col("pos").asc()] if "pos" in rows.columns else None
            lines = rows.withColumn("value", pair_line("name", "total"))
            write_batch_lines(lines, output_dir, batch_id, order, single_file=order is not None)
        finally:
            if level is not None:
                totals.unpersist()

    return handle


def running_totals(records: DataFrame, key: str = "name") -> DataFrame:
    """Streaming running sum of number per key (state never evicted)."""
    return records.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(F.col("number").cast("long")).alias("total"))


# --- complete jobs ------------------------------------------------------------------------


def per_batch_job(
    spark: SparkSession,
    paths: StreamPaths,
    operation: BatchOperation,
    persistence: str = "NONE",
    interval_ms: int | None = None,
    timeout_ms: int | None = None,
    drain: bool = False,
    files_per_batch: int | None = 1,
    arrivals: Iterable | None = None,
) -> list[dict]:
    """Watch ``paths.input_dir`` and write each micro-batch's ``operation`` result.

    A run that takes what is there, one file per batch, reads it by several streams
    (``backlog``)."""
    handler = per_batch_writer(operation, paths.output_dir, persistence)

    def run(names: list[str] | None, checkpoint_dir: str, first_batch: int) -> list[dict]:
        lines = parse_fields(observed_lines(spark, paths.input_dir, files_per_batch, names=names))
        write = lambda batch, i: handler(batch, first_batch + i)
        return run_stream(lines, write, checkpoint_dir, "append", interval_ms, timeout_ms, drain, arrivals=arrivals)

    if interval_ms is None and arrivals is None and files_per_batch == 1:
        return read_backlog(spark, paths, run)
    refuse_backlog(spark, paths)
    return run(None, paths.checkpoint_dir, 0)


def cumulative_job(
    spark: SparkSession,
    paths: StreamPaths,
    operation: CumulativeOperation,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    interval_ms: int | None = None,
    timeout_ms: int | None = None,
    drain: bool = False,
    files_per_batch: int | None = 1,
    stop_after_batch: int | None = None,
    persistence: str = "NONE",
    arrivals: Iterable | None = None,
    query_name: str | None = None,
) -> list[dict]:
    """Watch ``paths.input_dir``, keep running totals per name, write ``operation``
    of the full totals after every micro-batch. ``keep`` filters parsed records;
    ``stop_after_batch`` ends the run with that batch of ``files_per_batch`` files."""
    first_files = None if stop_after_batch is None else (stop_after_batch + 1) * files_per_batch
    records = _records(observed_lines(spark, paths.input_dir, files_per_batch, first_files))
    if keep is not None:
        records = keep(records)
    totals = running_totals(records)
    handler = cumulative_writer(operation, paths.output_dir, persistence)
    return run_stream(
        totals,
        handler,
        paths.checkpoint_dir,
        "complete",
        interval_ms,
        timeout_ms,
        drain,
        query_name,
        arrivals=arrivals,
        keeps_state=True,
    )


def top_list_job(
    spark: SparkSession,
    paths: StreamPaths,
    operation: CumulativeOperation | None = None,
    order: list[Column] | None = None,
    k: int = ranking.TOP_K,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    persistence: str = "NONE",
    files_per_batch: int | None = 1,
    **bounds,
) -> list[dict]:
    """Watch ``paths.input_dir`` and write the first ``k`` running totals after every batch.

    The work for a batch follows the names in it, not all names ever seen (``toplists``).
    ``operation`` cuts the list and numbers it; ``order`` is its order, by default the
    largest first. ``keep`` filters parsed records, which stay at the storage level
    ``persistence`` while their batch runs. ``bounds`` are those of ``run_stream``. The
    totals belong to the checkpoint and are kept in its folder.

    A run without bounds that takes what is there, one file per batch, reads it by several
    streams (``accumulated``).
    """
    level, order, operation = storage_level(persistence), order or ranking.largest_first(), operation or top_names(k)
    if files_per_batch == 1 and not any(bounds.values()) and not of_single_stream(spark, paths):
        return accumulate_backlog(spark, paths, operation, order, k, keep, persistence)
    refuse_backlog(spark, paths)
    write = cumulative_writer(operation, paths.output_dir)
    lists: list[BucketLists] = []

    def handle(records: DataFrame, batch_id: int) -> None:
        if not lists:
            lists.append(BucketLists(records.sparkSession, f"{paths.checkpoint_dir}/totals", order, k))
        records = records if level is None else records.persist(level)
        try:
            write(lists[0].add(sum_by(records, ["name"]), batch_id), batch_id)
        finally:
            if level is not None:
                records.unpersist()

    records = _records(observed_lines(spark, paths.input_dir, files_per_batch))
    return run_stream(records if keep is None else keep(records), handle, paths.checkpoint_dir, **bounds)


def operation_job(
    spark: SparkSession, paths: StreamPaths, settings: StreamSettings, drain: bool = False, files_per_batch: int | None = 1, arrivals: Iterable | None = None
) -> list[dict]:
    """Run the operation a checked configuration names, with its interval, storage
    level, partition count and run length.

    With ``files_per_batch=None`` a batch takes every file that has arrived since the last."""
    common = dict(interval_ms=settings.interval_ms, timeout_ms=settings.timeout_ms, drain=drain, files_per_batch=files_per_batch, arrivals=arrivals)
    op = settings.operation
    if op == "countByName":
        return per_batch_job(spark, paths, count_by_name, settings.persistence, **common)
    if op == "countByNameSort":
        return per_batch_job(spark, paths, count_by_name_sorted, settings.persistence, **common)
    if op == "countByNameRepartitionedSort":
        operation = count_by_name_partition_sorted(settings.effective_partitions)
        return per_batch_job(spark, paths, operation, settings.persistence, **common)
    if op == "countByNameSortByNumber":
        return per_batch_job(spark, paths, count_by_name_by_total, settings.persistence, **common)
    if op == "top100Names":
        return top_list_job(spark, paths, persistence=settings.persistence, **common)
    if op == "top100NamesWithPartitionSort":
        return top_list_job(spark, paths, bucket_head(), ranking.last_digit_first(), persistence=settings.persistence, **common)
    raise ValueError(f"unknown operation {op!r}")


# --- reading results back --------------------------------------------------------------------


def read_totals(spark: SparkSession, output_dir: str, key: str = "name", key_type: str = "string") -> DataFrame:
    """Result folders as rows: batch_id, key, total, pos (line in the batch's file), value."""
    lines = read_batch_lines(spark, output_dir)
    return parse_pair_lines(lines, key, key_type).select("batch_id", key, "total", "pos", "value")


def with_bucket_positions(rows: DataFrame, n: int) -> DataFrame:
    """Add ``bucket`` and ``pos`` within (batch, bucket) from the file line order."""
    bucketed = rows.withColumn("bucket", name_bucket("name", n)).withColumnRenamed("pos", "_line")
    w = Window.partitionBy("batch_id", "bucket").orderBy("_line")
    return bucketed.withColumn("pos", F.row_number().over(w)).drop("_line")


def lines_capture_job(spark: SparkSession, paths: StreamPaths) -> list[dict]:
    """Watch the input folder and store every line as read, in the Parquet folder of
    the micro-batch that picked up its file."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        rows = number_lines(lines).select("file_name", "line_no", "value")
        rows.write.mode("overwrite").parquet(batch_folder(paths.output_dir, batch_id))

    return watch_backlog(spark, paths, handle)


def read_captured_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).select(
        F.col("batch_id").cast("long"), "file_name", "line_no", "value"
    )
