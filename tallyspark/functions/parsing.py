"""Parsing of raw count-report lines into typed records.

A line is ``state,gender,year,name,number`` with no quoting: it is split on every
comma, fields after the fifth are ignored, and each of the first five fields loses
leading and trailing characters U+0000-U+0020 (the same set ``String.trim`` strips
on the JVM). ``year`` and ``number`` must be an optional sign followed by ASCII
digits within the signed 32-bit range; empty strings are kept as values.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage codegen and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output columns of a parsed record, in order.
RECORD_COLUMNS = ["state", "gender", "year", "name", "number"]

# Reject reasons, in the order the checks run.
TOO_FEW_FIELDS = "too_few_fields"
BAD_YEAR = "bad_year"
BAD_NUMBER = "bad_number"
REJECT_REASONS = [TOO_FEW_FIELDS, BAD_YEAR, BAD_NUMBER]

# The characters U+0000-U+0020.
_CONTROLS = "".join(map(chr, range(0x21)))
# Optional sign and one or more ASCII digits, nothing else.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def strip_controls(col: Column) -> Column:
    """Remove leading and trailing characters U+0000-U+0020 (tabs and controls too)."""
    return F.btrim(col, F.lit(_CONTROLS))


def to_int32(col: Column) -> Column:
    """Signed ASCII-digit string -> INT; null when malformed or outside 32-bit range."""
    return F.when(col.rlike(_SIGNED_DIGITS), col.try_cast("int"))


def parse_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the five typed record columns and a ``reason`` column to ``df``.

    ``reason`` is null for a line that parses, otherwise the first failing check:
    ``too_few_fields``, ``bad_year`` or ``bad_number``. The record columns of a
    rejected line are meaningless. All original columns are kept.
    """
    parts = F.split(F.col(value), ",", -1)
    with_parts = df.withColumn("_fields", parts)
    field = [strip_controls(F.get(F.col("_fields"), i)) for i in range(5)]
    typed = with_parts.select(
        *df.columns,
        F.size("_fields").alias("_n_fields"),
        field[0].alias("state"),
        field[1].alias("gender"),
        to_int32(field[2]).alias("year"),
        field[3].alias("name"),
        to_int32(field[4]).alias("number"),
    )
    reason = (
        F.when(F.col("_n_fields") < 5, F.lit(TOO_FEW_FIELDS))
        .when(F.col("year").isNull(), F.lit(BAD_YEAR))
        .when(F.col("number").isNull(), F.lit(BAD_NUMBER))
    )
    return typed.withColumn("reason", reason).drop("_n_fields")


def parsed_records(df: DataFrame, value: str = "value") -> DataFrame:
    """Lines of ``df`` that parse, with the five record columns added."""
    return parse_fields(df, value).where(F.col("reason").isNull()).drop("reason")


def rejected_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Lines of ``df`` that do not parse, original columns plus ``reason``."""
    keep = [*df.columns, "reason"]
    return parse_fields(df, value).where(F.col("reason").isNotNull()).select(*keep)
