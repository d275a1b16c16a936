"""Orderings, top-k lists and the semi-join that keeps top names.

Ties are always broken by name ascending in binary UTF-8 order (Spark's default
string order), so every list here is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.hashing import name_bucket
from tallyspark.operators.positions import with_positions

# Default list length of the "most common" questions.
TOP_K = 100


def sorted_by_name_desc(totals: DataFrame) -> DataFrame:
    """All totals ordered by name descending, with their 1-based ``pos``."""
    return with_positions(totals, [F.col("name").desc()])


def sorted_by_total(totals: DataFrame) -> DataFrame:
    """All totals ordered by total descending, then name; ``pos`` is unique."""
    return with_positions(totals, [F.col("total").desc(), F.col("name").asc()])


def partition_sorted(totals: DataFrame, n: int = 12) -> DataFrame:
    """Totals hashed by name into ``n`` buckets (Java string hash, like a JVM
    ``HashPartitioner``), each bucket sorted by name ascending.

    Adds ``bucket`` and ``pos`` (rank within the bucket). Rows are delivered in
    ``n`` partitions, partition ``i`` holding bucket ``i`` sorted by name, so
    ``pos`` is simply the row's index inside its partition: no window, no
    second shuffle.
    """
    bucketed = totals.withColumn("bucket", name_bucket("name", n))
    placed = bucketed.repartitionById(n, F.col("bucket")).sortWithinPartitions("name")
    index = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return placed.withColumn("pos", (index + 1).cast("int"))


def first_k(totals: DataFrame, order: Sequence[Column], k: int, by: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``, of each ``by`` if given, with ``pos`` 1..k."""
    if by is not None:
        place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
        return totals.withColumn("pos", place).where(F.col("pos") <= k)
    return totals.orderBy(*order).limit(k).withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def top_k(totals: DataFrame, k: int = TOP_K, desc: bool = True, by: str | None = None) -> DataFrame:
    """The ``k`` largest totals (ties by name), of each ``by`` if given, with ``pos`` 1..k.

    Planned as ``TakeOrderedAndProject``: each task keeps its own best ``k`` and
    only those ``k`` rows per task meet in the final step, so no full sort runs.
    """
    return first_k(totals, [F.col("total").desc() if desc else F.col("total").asc(), F.col("name").asc()], k, by)


def top_k_per_group(df: DataFrame, group: str | list[str], k: int, rank_col: str = "rank") -> DataFrame:
    """Per ``group``, the ``k`` rows with the largest ``total`` (ties by name)."""
    w = Window.partitionBy(group).orderBy(F.col("total").desc(), F.col("name").asc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_from_partitions(totals: DataFrame, k: int = TOP_K, n: int = 10, by: str | None = None) -> DataFrame:
    """Top ``k``, of each ``by`` if given, assembled from per-partition top lists.

    Names are hashed into ``n`` partitions, each partition keeps its own top
    ``k`` (``WindowGroupLimit``), and the at most ``n * k`` survivors are merged.
    The result does not depend on ``n``: a name in the global top ``k`` is
    always in its own partition's top ``k``.
    """
    spread = totals.withColumn("_bucket", name_bucket("name", n))
    keys = [] if by is None else [by]
    local = top_k_per_group(spread, [*keys, "_bucket"], k, rank_col="_local_rank")
    return top_k(local.select(*keys, "name", "total"), k, by=by)


def largest_first() -> list[Column]:
    """The order of a top list."""
    return [F.col("total").desc(), F.col("name").asc()]


def last_digit_first() -> list[Column]:
    """The order of ``bucket_head``."""
    return [F.pmod(F.col("total"), F.lit(10)).asc(), F.col("total").asc(), F.col("name").asc()]


def bucket_head(totals: DataFrame, k: int = TOP_K, by: str | None = None) -> DataFrame:
    """First ``k`` totals, of each ``by`` if given, ordered by last digit (non-negative ``total mod 10``),
    then total ascending, then name - what a hash partition on the total read from
    partition 0 returns. Deliberately not a top list."""
    return first_k(totals, last_digit_first(), k, by)


def semi_join_top(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """Totals rows whose name is on the top-``k`` list; the list is at most ``k``
    rows, so broadcasting it is bounded by ``k``, never by the data."""
    keys = top_k(totals, k).select("name")
    return totals.join(F.broadcast(keys), "name", "left_semi")


def ranks_in_year(totals: DataFrame) -> DataFrame:
    """(year, total, rank) for each distinct total of a year: 1 + the names with a larger one."""
    sizes = totals.groupBy("year", "total").agg(F.count(F.lit(1)).alias("_names"))
    larger = Window.partitionBy("year").orderBy(F.col("total").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("year", "total", (F.coalesce(F.sum("_names").over(larger), F.lit(0)) + 1).cast("long").alias("rank"))
