"""Starting, bounding and stopping a stream whose sink is a per-batch function.

Every job here writes through ``foreachBatch`` with a checkpoint, so a restart on
the same checkpoint resumes with the next unread file and a batch re-run after a
failure rewrites its own output. Runs are bounded in one of three ways:

* ``interval_ms=None``: ``availableNow`` - read everything present, then stop;
* ``interval_ms`` and ``timeout_ms``: a processing-time trigger for a fixed run
  length, like a production run;
* ``interval_ms`` and ``drain=True``: a processing-time trigger that stops once
  every file present has been processed (used to measure a configuration).

A run that is to end after a chosen batch watches only the files up to it, so it ends by
itself, however long the batch takes. Restarted on the same checkpoint, the stream
carries on with the next batch and the same input.

With ``arrivals``, files enter the watched folder step by step, and the stream takes all that
came in a step as one batch before the next step begins.

Most batches are one small file, so the fixed cost of a batch decides how fast a stream is. A
batch that one task reads is handed on as a single partition: sums, windows and joins
over it then need no shuffle. Larger batches are spread over tasks as usual. State is kept
in as many partitions as the cluster runs tasks at once, because every batch
commits each of them, with or without new rows.

The query is always stopped in ``finally`` and a failed batch fails the job.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.storage import file_system, numbered_folder, scratch_path

_RECORDS_KEPT = "spark.sql.streaming.numRecentProgressUpdates"
_PARTITIONS = "spark.sql.shuffle.partitions"
_FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
# On a local disk, Spark's default manager starts several shell commands for every checkpoint
# file, about fifty for a batch. This one also writes under another name and renames.
_LOCAL_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
# Streams may run side by side in one session, whose settings they share.
_settings_lock = threading.Lock()
_keeping: list[dict[str, str | None]] = []


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one stream job: watched input, results, checkpoint."""

    input_dir: str
    output_dir: str
    checkpoint_dir: str

    @classmethod
    def fresh(cls, spark: SparkSession, input_dir: str, label: str) -> StreamPaths:
        """New, empty result and checkpoint folders under the checkpoint folder."""
        root = scratch_path(spark, label)
        return cls(input_dir, f"{root}/output", f"{root}/checkpoint")

    @classmethod
    def continued(
        cls, spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str, clean_output: bool, clean_checkpoint: bool
    ) -> StreamPaths:
        """The folders of the last run below the given ones; each that is to be clean is a new one."""
        return cls(input_dir, numbered_folder(spark, output_dir, clean_output), numbered_folder(spark, checkpoint_dir, clean_checkpoint))

    def with_output(self, suffix: str) -> StreamPaths:
        return StreamPaths(self.input_dir, f"{self.output_dir}-{suffix}", f"{self.checkpoint_dir}-{suffix}")


def in_one_task(batch: DataFrame) -> bool:
    """Whether one task reads the whole batch. Starts no job."""
    return batch.rdd.getNumPartitions() == 1


def run_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    interval_ms: int | None = None,
    timeout_ms: int | None = None,
    drain: bool = False,
    query_name: str | None = None,
    arrivals: Iterable | None = None,
    keeps_state: bool = False,
) -> list[dict]:
    """Run ``stream`` into ``on_batch`` until its bound; return the progress records.

    ``keeps_state`` is for streams that aggregate over batches."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        on_batch(batch.coalesce(1) if in_one_task(batch) else batch, batch_id)

    writer = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode(output_mode)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if arrivals is not None:
        writer = writer.trigger(processingTime="0 seconds")
    elif interval_ms is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(interval_ms)} milliseconds")
    on_local_disk = file_system(spark, checkpoint_dir)[0].getScheme() == "file"
    # A stream keeps its last hundred progress records; a run that has an end keeps all.
    with _settings_lock:
        _keeping.append(_keeping[0] if _keeping else {key: spark.conf.get(key, None) for key in (_RECORDS_KEPT, _FILE_MANAGER)})
        if interval_ms is None or drain or timeout_ms is not None:
            spark.conf.set(_RECORDS_KEPT, str(2**31 - 1))
        if on_local_disk and _keeping[0][_FILE_MANAGER] is None:
            spark.conf.set(_FILE_MANAGER, _LOCAL_FILE_MANAGER)
    query = None
    try:
        with _settings_lock:
            partitions = spark.conf.get(_PARTITIONS)
            if keeps_state:
                spark.conf.set(_PARTITIONS, str(min(int(partitions), spark.sparkContext.defaultParallelism)))
            try:
                query = writer.start()  # the stream takes its own copy of the settings
            finally:
                spark.conf.set(_PARTITIONS, partitions)
        if arrivals is None:
            _await_bound(query, interval_ms, timeout_ms, drain)
        else:
            for _ in arrivals:
                query.processAllAvailable()
    except StreamingQueryException:
        pass  # the failure is examined below, after the query has ended
    finally:
        if query is not None and query.isActive:
            query.stop()
        with _settings_lock:
            kept = _keeping.pop()
            if not _keeping:
                for key, value in kept.items():
                    spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query_name or query.id} failed: {error}")
    return list(query.recentProgress)


def _await_bound(query, interval_ms: int | None, timeout_ms: int | None, drain: bool) -> None:
    if interval_ms is None:
        query.awaitTermination()
    elif drain:
        _await_done(query, timeout_ms)
    elif timeout_ms is not None:
        query.awaitTermination(timeout_ms / 1000.0)
    else:
        query.awaitTermination()


def _await_done(query, timeout_ms: int | None, poll_s: float = 0.1) -> None:
    """Wait until everything present is processed or the time is up."""
    deadline = None if timeout_ms is None else time.monotonic() + timeout_ms / 1000.0
    while query.isActive:
        if query.awaitTermination(poll_s):
            return
        status = query.status
        if query.lastProgress is not None and not status["isDataAvailable"] and not status["isTriggerActive"]:
            return
        if deadline is not None and time.monotonic() > deadline:
            return
