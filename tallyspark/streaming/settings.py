"""Stream configurations: the named operations, storage levels and their checks.

A configuration row names an operation, a micro-batch interval, a storage level
for the parsed records of each batch, a hash-partition count for the repartitioned
sort, and a run length. A configuration is checked before any input is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The stream operations, spelled exactly as configurations name them.
OPERATIONS = (
    "countByName",
    "countByNameSort",
    "countByNameRepartitionedSort",
    "countByNameSortByNumber",
    "top100Names",
    "top100NamesWithPartitionSort",
)

# The one operation that a configuration's partition count is for.
PARTITIONED_OPERATION = "countByNameRepartitionedSort"

# Storage levels for the parsed records of a batch, spelled exactly.
STORAGE_LEVELS = {
    "NONE": None,
    "MEMORY_ONLY": StorageLevel.MEMORY_ONLY,
    "MEMORY_AND_DISK": StorageLevel.MEMORY_AND_DISK,
    "DISK_ONLY": StorageLevel.DISK_ONLY,
}

# Hash partitions of the repartitioned sort when a configuration leaves it unset.
DEFAULT_PARTITIONS = 12


def refusal_reason() -> Column:
    """First failing check of a run_settings row, null when the row is valid."""
    op_ok = F.col("operation").isin(*OPERATIONS)
    level_ok = F.col("persistence").isNotNull() & F.col("persistence").isin(*STORAGE_LEVELS)
    return (
        F.when(~F.coalesce(op_ok, F.lit(False)), F.lit("unknown_operation"))
        .when(~level_ok, F.lit("unknown_persistence"))
        .when(~F.coalesce(F.col("interval_ms") > 0, F.lit(False)), F.lit("bad_interval"))
        .when(F.col("partitions").isNotNull() & (F.col("partitions") <= 0), F.lit("bad_partitions"))
        .when(F.col("timeout_ms").isNotNull() & (F.col("timeout_ms") <= 0), F.lit("bad_timeout"))
    )


def validate_settings(settings: DataFrame) -> DataFrame:
    """One row per configuration: config, valid, reason (null when valid)."""
    checked = settings.select("config", refusal_reason().alias("reason"))
    return checked.select("config", F.col("reason").isNull().alias("valid"), "reason")


@dataclass(frozen=True)
class StreamSettings:
    """A checked configuration of one stream run."""

    config: str
    operation: str
    interval_ms: int
    persistence: str = "NONE"
    partitions: int | None = None
    timeout_ms: int | None = None
    checkpoint_clean: bool = True
    output_clean: bool = True

    def __post_init__(self) -> None:
        reason = self.refusal()
        if reason:
            raise ValueError(f"configuration {self.config!r} refused: {reason}")

    def refusal(self) -> str | None:
        if self.operation not in OPERATIONS:
            return "unknown_operation"
        if self.persistence not in STORAGE_LEVELS:
            return "unknown_persistence"
        if self.interval_ms is None or self.interval_ms <= 0:
            return "bad_interval"
        if self.partitions is not None and self.partitions <= 0:
            return "bad_partitions"
        if self.timeout_ms is not None and self.timeout_ms <= 0:
            return "bad_timeout"
        return None

    @property
    def effective_partitions(self) -> int:
        return self.partitions if self.partitions is not None else DEFAULT_PARTITIONS

    @classmethod
    def from_row(cls, row) -> StreamSettings:
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            config=d["config"],
            operation=d["operation"],
            interval_ms=d["interval_ms"],
            persistence=d.get("persistence"),
            partitions=d.get("partitions"),
            timeout_ms=d.get("timeout_ms"),
            checkpoint_clean=bool(d.get("checkpoint_clean", True)),
            output_clean=bool(d.get("output_clean", True)),
        )


def storage_level(name: str) -> StorageLevel | None:
    """The storage level named exactly ``name``; ``None`` for NONE; else ValueError."""
    if name not in STORAGE_LEVELS:
        raise ValueError(f"unknown storage level {name!r}; expected one of {sorted(STORAGE_LEVELS)}")
    return STORAGE_LEVELS[name]
