"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the bytes of a text and looks back over the last 16. Of every
``REACH`` neighbouring word ends, the one with the smallest hash (the last of equal ones)
ends a chunk. So chunks hold five words on average and ``REACH`` at most, and their
borders depend on the nearby text only: words inserted elsewhere do not move them. Words end at white space; in scripts written without it,
every Chinese or Japanese character counts as a word, and so does about every fourth
letter of Thai, Lao, Khmer and Burmese. Chunks are compared by a 64-bit digest. The document with the smallest
id keeps a chunk, others lose it, provided that it lies in a run of repeated chunks of
at least ``MIN_WORDS`` words. Every passage of over 50 words holds such a run: its first 8 words at most
have hashes that depend on the text before it, and the first and last common border lie
within ``REACH`` words of what remains. A phrase or a short line that many documents
happen to share holds none.

Only distinct (digest, document) pairs are shuffled, counted before they are joined,
so a passage that most documents hold is never gathered in one task.

Edge cases: null and empty texts stay as they are; a passage repeated within one
document stays at its first place; rows repeating an id count as one document, and all
of them keep what it keeps; rows with a null id neither lose passages to others nor
make others lose any; a text of fewer than ``REACH`` words is one chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import free_name, saved

MIN_WORDS = 16
# A chunk has at most so many words, and (REACH + 1) / 2 on average.
REACH = 9

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\r\x0b\x0c"))
_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) & 0xFFFF for b in range(256)], dtype=np.uint16)
# By the first two bytes of a character: 1 if each ends a word, 4 if one in four does.
_UNSPACED = np.zeros(0x10000, dtype=np.uint8)
for _first, _last, _letters in (
    (0xE381, 0xE9BF, 1),  # kana and ideographs
    (0xEFA4, 0xEFAB, 1),  # compatibility ideographs
    (0xEFBD, 0xEFBE, 1),  # half-width kana
    (0xE0B8, 0xE0BB, 4),  # Thai and Lao
    (0xE180, 0xE181, 4),  # Burmese
    (0xE19E, 0xE19F, 4),  # Khmer
):
    _UNSPACED[_first : _last + 1] = _letters


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """h = 2·h + gear[byte] modulo 2^16 after every byte, by doubling the window."""
    h = _GEAR[data]
    for width in (1, 2, 4, 8):
        shifted = h[:-width] << np.uint16(width)
        h = h.copy()
        h[width:] += shifted
    return h


def word_ends(text: bytes) -> np.ndarray:
    """Byte offsets at which words end, after the first white-space character that follows."""
    data = np.frombuffer(text, np.uint8)
    space = _SPACE[data]
    inside = ~space
    ends = np.zeros(len(data), dtype=bool)
    if len(data) > 2 and data.max() >= 0xE0:
        letters = _UNSPACED[data[:-2].astype(np.uint16) << 8 | data[1:-1]]
        ends[2:] = (letters == 1) | ((letters == 4) & (data[2:] % 4 == 0))
        inside &= ~ends
    ends[1:] |= space[1:] & inside[:-1]
    if len(data) and inside[-1]:
        ends[-1] = True
    return np.flatnonzero(ends) + 1


def chunk_ends(text: bytes) -> list[int]:
    """Byte offsets at which the chunks of a text end; the last is its length."""
    if not text:
        return []
    words = word_ends(text)
    ends: list[int] = []
    if len(words) >= REACH:
        # The place, counted from the end, makes the last of equal hashes the smallest.
        places = np.arange(len(words), 0, -1)
        hashes = gear_hashes(np.frombuffer(text, np.uint8))[words - 1].astype(np.int64) << 40 | places
        smallest = np.lib.stride_tricks.sliding_window_view(hashes, REACH).min(axis=1)
        chosen = np.zeros(len(words), dtype=bool)
        chosen[len(words) - (smallest & (1 << 40) - 1)] = True
        ends = words[chosen].tolist()
    if not ends or ends[-1] != len(text):
        ends.append(len(text))
    return ends


def chunk_digests(text: bytes, ends: list[int]) -> list[int]:
    """A signed 64-bit digest for each chunk."""
    digests = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip([0, *ends][:-1], ends, strict=True)]
    return np.array(digests, dtype=np.uint64).view(np.int64).tolist()


def cut_repeats(text: bytes, elsewhere: set[int], min_words: int = MIN_WORDS) -> tuple[bytes, int, set[int]]:
    """The text without its repeated runs, the words cut, and the digests they had.

    ``elsewhere`` holds the digests that an earlier document keeps.
    """
    ends = chunk_ends(text)
    digests = chunk_digests(text, ends)
    if not elsewhere and len(set(digests)) == len(digests):
        return text, 0, set()
    n_words = np.diff(np.searchsorted(word_ends(text), [0, *ends], side="right")).tolist()
    seen, kept, run, n_cut, gone = set(), [], [], 0, set()

    def close() -> None:
        nonlocal n_cut
        if run:
            passage = text[run[0][0] : run[-1][1]]
            words = sum(n for _, _, _, n in run)
            if words >= min_words:
                n_cut += words
                gone.update(d for _, _, d, _ in run)
            else:
                kept.append(passage)
            run.clear()

    for a, b, digest, n in zip([0, *ends][:-1], ends, digests, n_words, strict=True):
        if digest in elsewhere or digest in seen:
            run.append((a, b, digest, n))
        else:
            close()
            kept.append(text[a:b])
        seen.add(digest)
    close()
    return (b"".join(kept), n_cut, gone) if n_cut else (text, 0, set())


def _repeats(docs: DataFrame) -> DataFrame:
    """(id_, marks): for each document the (digest, keeper) of chunks that another keeps."""

    @F.arrow_udf("array<long>")
    def digests(texts: pa.Array) -> pa.Array:
        found = []
        for t in texts.cast(pa.binary()):
            text = t.as_py() or b""
            found.append(list(set(chunk_digests(text, chunk_ends(text)))))
        return pa.array(found, pa.list_(pa.int64()))

    chunks = saved(docs.where("doc_id is not null").select(F.col("doc_id").alias("id_"), digests("text").alias("ds")))
    places = chunks.select("id_", F.explode("ds").alias("digest"))
    shared = places.groupBy("digest").agg(F.min("id_").alias("keeper"), F.max("id_").alias("last")).where("keeper < last")
    lost = places.join(shared, "digest").where("id_ > keeper")
    return lost.groupBy("id_").agg(F.collect_set(F.struct("digest", "keeper")).alias("marks"))


def deduplicate_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with a struct column ``dedup``: text, n_words_cut, kept_in.

    ``kept_in`` lists the ids of the documents that keep the passages cut here. Should
    ``docs`` have a column of that name, the new one gets an underscore at its end.
    """

    @F.arrow_udf("text string, n_words_cut long, kept_in array<long>")
    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out, n_words, kept_in = [], [], []
        for t, m in zip(texts.cast(pa.binary()), marks, strict=True):
            keepers = {x["digest"]: x["keeper"] for x in m.as_py() or ()}
            text, n, gone = (None, 0, set()) if not t.is_valid else cut_repeats(t.as_py(), set(keepers), min_words)
            out.append(text)
            n_words.append(n)
            kept_in.append(sorted({keepers[d] for d in gone if d in keepers}))
        columns = [pa.array(out, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(kept_in, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, names=["text", "n_words_cut", "kept_in"])

    marks = _repeats(docs)
    id_, marked = free_name(docs, "id_"), free_name(docs, "marks")
    marks = marks.select(F.col("id_").alias(id_), F.col("marks").alias(marked))
    joined = docs.join(marks, docs["doc_id"] == marks[id_], "left")
    return joined.withColumn(free_name(docs, "dedup"), cut.asNondeterministic()(docs["text"], F.col(marked))).drop(id_, marked)
