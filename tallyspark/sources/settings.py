"""Spark settings the jobs are designed for on a large cluster.

Apply them when building the session (``SparkSession.builder.config(map=...)``).
Shuffle partitions should be sized so one partition of the largest shuffle stays
within a task's memory; adaptive execution then coalesces small ones, splits
skewed join partitions and turns joins with a measured small side into broadcast
joins at runtime.
"""

from __future__ import annotations


def cluster_settings(shuffle_partitions: int = 4000, max_partition_bytes: str = "256m") -> dict[str, str]:
    """Session settings for runs over very large histories and feeds."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": max_partition_bytes,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
