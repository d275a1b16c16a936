"""Weighted sums per key.

"Count" in this library always means the sum of the ``number`` weight, never a
row count. Sums are 64-bit (``BIGINT``), so totals past 2^31 - 1 never wrap.
Spark plans every sum here as a partial aggregate before the shuffle and a final
one after it, so a key holding a large share of the rows is combined inside each
input task and never sends its raw rows through a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    weight: str = "number",
    total: str = "total",
    require: Sequence[str] = (),
) -> DataFrame:
    """Sum ``weight`` per ``keys`` as BIGINT, ignoring rows where any of the keys,
    the weight, or a column in ``require`` is null."""
    needed = [*keys, weight, *require]
    cond = F.lit(True)
    for c in dict.fromkeys(needed):
        cond = cond & F.col(c).isNotNull()
    return (
        df.select(*dict.fromkeys(needed))
        .where(cond)
        .groupBy(*keys)
        .agg(F.sum(F.col(weight).cast("long")).alias(total))
    )


def name_totals(records: DataFrame) -> DataFrame:
    """One row per name (exact string, case and spaces kept): name, total."""
    return sum_by(records, ["name"])


def delivered_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Spread already-aggregated rows over ``n`` partitions by ``keys``.

    Meant for results, after the sum: repartitioning the raw input by a low-
    cardinality key instead would push every input row through a few tasks.
    """
    if n <= 0:
        raise ValueError(f"partition count must be positive, got {n}")
    return df.repartition(n, *keys)
