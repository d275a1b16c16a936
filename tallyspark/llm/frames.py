"""Small DataFrame helpers the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.storage import ensure_reliable_checkpoints, scratch_path


def free_name(df: DataFrame, wish: str) -> str:
    """A column name close to ``wish`` that ``df`` does not use yet, in any case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    The lineage ends there, so a lost executor costs a re-read and never another
    computation of the steps before.
    """
    ensure_reliable_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    For wide rows of which later steps read a few columns each.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Keys of a lookup that are broadcast, at most.
COMMON_KEYS = 100_000


def lookup(rows: DataFrame, table: DataFrame, key: str, weight: str, most: int = COMMON_KEYS) -> DataFrame:
    """``rows`` that have their ``key`` in ``table``, with its columns.

    ``weight`` is the number of rows a key stands for, or in proportion to it. Keys with at
    least 1/``most`` of all weight are broadcast; there can be no more than ``most`` of them.
    The rows of the others are joined by a shuffle, in which no key is frequent.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    common = F.col(weight) * F.lit(most) >= F.lit(total)
    other = free_name(rows, "other_key")
    frequent = table.where(common).withColumnRenamed(key, other)
    near = rows.join(F.broadcast(frequent), rows[key] == frequent[other])
    far = rows.join(F.broadcast(frequent.select(other)), rows[key] == frequent[other], "left_anti")
    return near.drop(other).unionByName(far.join(table.where(~common), key))


def bucket_of(key: Column, n: int) -> Column:
    """``crc32`` of the key written as text, modulo ``n`` (a null key counts as empty text)."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % F.lit(n)
