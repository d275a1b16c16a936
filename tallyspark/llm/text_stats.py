"""Per-document text statistics that the quality operators work on.

Words are runs of characters other than the ASCII white space U+0009-U+000D and
U+0020. All counts are taken over the whole text; a null text counts as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Length in words of the windows whose repetition is counted.
WINDOW = 8

COUNTS = (
    "n_words",  # words
    "word_chars",  # code points in words
    "n_symbols",  # characters of #*$%&|<>
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words inside windows that occur more than once
    "n_unique_words",  # distinct words
    "n_lines",  # lines with a word
    "n_upper",  # A-Z
    "n_digits",  # 0-9
    "n_punct",  # other ASCII punctuation than the symbols
)
SCHEMA = ", ".join(f"{name} long" for name in COUNTS)

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\r\x0b\x0c"))
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_LOWER = (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
_PUNCT = (_BYTES > 32) & (_BYTES < 127) & ~(_SYMBOL | _UPPER | _DIGIT | _LOWER)
# A code point has one byte that is no UTF-8 continuation byte.
_CODE_POINT = (_BYTES & 0xC0) != 0x80
_CLASSES = np.stack([_CODE_POINT & ~_SPACE, _SYMBOL, _UPPER, _DIGIT, _PUNCT], axis=1).astype(np.int64)

# Odd multipliers of the window hash, from the fractional part of the golden ratio.
_MULTIPLIERS = (np.arange(1, WINDOW + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def repeated_words(hashes: np.ndarray) -> int:
    """How many words lie in a window of ``WINDOW`` words that occurs at least twice."""
    n = len(hashes) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        windows += (hashes[k : k + n] ^ (hashes[k : k + n] >> np.uint64(29))) * _MULTIPLIERS[k]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(change)))


def text_counts(text: bytes) -> list[int]:
    """The values of ``COUNTS`` for one UTF-8 text."""
    words = text.split()
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    chars, symbols, upper, digits, punct = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return [
        len(words), int(chars), int(symbols), len(lines) - len(set(lines)), repeated_words(hashes),
        len(set(words)), len(lines), int(upper), int(digits), int(punct),
    ]


def _counts_of(texts: pa.Array) -> pa.Array:
    rows = np.array([text_counts(t.as_py() or b"") for t in texts.cast(pa.binary())], dtype=np.int64)
    columns = rows.reshape(-1, len(COUNTS)).T
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=list(COUNTS))


def text_stats(text: Column) -> Column:
    """A struct with one long field for each of ``COUNTS``."""

    @F.arrow_udf(SCHEMA)
    def stats(texts: pa.Array) -> pa.Array:
        return _counts_of(texts)

    # Otherwise a later filter on a count would run the function a second time.
    return stats.asNondeterministic()(text)
