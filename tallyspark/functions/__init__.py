"""Column expressions shared by the batch and streaming jobs."""

from tallyspark.functions.formatting import pair_line
from tallyspark.functions.parsing import (
    RECORD_COLUMNS,
    parse_fields,
    strip_controls,
    to_int32,
)

__all__ = [
    "RECORD_COLUMNS",
    "pair_line",
    "parse_fields",
    "strip_controls",
    "to_int32",
]
