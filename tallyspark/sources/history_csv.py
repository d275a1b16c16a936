"""Batch load of the delimited count-report history files.

The files carry a header line; column names come from it and column types are
inferred. Inference reads the data an extra time, so on very large inputs pass a
``sampling_ratio`` below 1 (the types of this table are plain INT and STRING).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The writer puts nulls as unquoted empty fields and empty strings as "". The
# reader hands an unquoted empty field over as its null marker; a marker that no
# value can equal keeps a quoted "" an empty string instead of a null.
_READ_NULL_MARKER = "\u0000"


# Line breaks inside values would end a record of a splittable file, and a value that is
# just the null marker would come back as a null.
_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"), (_READ_NULL_MARKER, "%00"))


def _replaced(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    columns = {}
    for name, kind in df.dtypes:
        if kind == "string":
            value = F.col(name)
            for old, new in pairs:
                value = F.replace(value, F.lit(old), F.lit(new))
            columns[name] = value
    return df.withColumns(columns) if columns else df


def load_history_csv(
    spark: SparkSession, path: str | None, sampling_ratio: float = 1.0, escaped_breaks: bool = False
) -> DataFrame:
    """Read the history CSV at ``path`` with header names and inferred types.

    Raises ``ValueError`` when no source path is configured. Values are read as
    stored: surrounding spaces are kept and only unquoted empty fields are null.
    ``escaped_breaks`` restores what ``save_history_csv`` did to line breaks.
    """
    if not path:
        raise ValueError("no history source configured: pass the path of the delimited history files")
    records = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .option("nullValue", _READ_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", False)
        .csv(path)
    )
    return _replaced(records, [(new, old) for old, new in reversed(_ESCAPES)]) if escaped_breaks else records


def save_history_csv(records: DataFrame, path: str, escape_breaks: bool = False) -> None:
    """Write records as delimited history files with a header line.

    Empty strings are written quoted and nulls as empty fields, so a read with
    ``load_history_csv`` gives back both unchanged. ``escape_breaks`` writes line breaks
    inside values as ``%0A`` and ``%0D`` (U+0000 as ``%00``, and ``%`` as ``%25``), which
    keeps every record on one line.
    """
    records = _replaced(records, _ESCAPES) if escape_breaks else records
    (
        records.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode("errorifexists")
        .csv(path)
    )
