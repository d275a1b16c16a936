"""Formatting of result rows as the text lines the sinks write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_line(key: str = "name", total: str = "total") -> Column:
    """``(key,total)`` - the tuple form each result line takes."""
    return F.concat(F.lit("("), F.col(key), F.lit(","), F.col(total).cast("string"), F.lit(")"))
