"""Packing of tokenised documents into sequences of fixed length by minimum bin slack.

Each task packs the documents it reads, a bounded buffer of tokens at a time; nothing
is shuffled. From a document that is longer than a sequence, full sequences are cut
first. What remains of all documents in the buffer is a multiset of lengths. Each
sequence starts with the longest piece left. For the window behind it, a subset-sum
table, kept as the bits of one integer, tells which fillings the other lengths can
reach; the fullest is taken, and walking back through the table gives how many pieces
of each length it uses. Where no subset fills the window, one more piece is cut to
close the gap. The last pieces of a task are cut into sequences
whose lengths are powers of two, which need no padding.

Edge cases: a null or empty text is a document of only the closing id; repeated rows
and equal lengths are packed one by one in the order read; an empty table gives no rows.
Sequence ids are unique over all tasks and rise within each; they are not consecutive.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE = 4096
# Tokens that a task holds before it packs them.
BUFFER_TOKENS = 4_000_000
# Distinct words whose ids a Python worker remembers.
CACHE_WORDS = 800_000
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of whole texts, for lower-casing vocabularies without tokens over white space.

    A text's ids are then those of its words, so each distinct word is encoded once and
    remembered, as little-endian 32-bit ids. Punctuation after a plain word is a token
    run of its own and is looked up apart. New words are encoded together, with a mark
    between them that is one token of its own.
    """

    MARK = b"\x00"
    PUNCTUATION = b".,:;!?*&$#%|"

    def __init__(self, path: str, cache_words: int = CACHE_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.cache: dict[bytes, bytes] = {}
        self.cache_words = cache_words
        self.mark_ids = self._ids(self.MARK)

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, words: list[bytes]) -> None:
        if len(self.mark_ids) == 1:
            ids = self._ids((b" " + self.MARK + b" ").join(words))
            ends = np.append(np.flatnonzero(ids == self.mark_ids[0]), len(ids)).tolist()
            if len(ends) == len(words):
                raw = ids.tobytes()
                self.cache.update({w: raw[4 * a : 4 * b] for w, a, b in zip(words, [0, *(e + 1 for e in ends[:-1])], ends, strict=True)})
                return
        # A word holds the mark itself.
        self.cache.update({w: self._ids(w).tobytes() for w in words})

    def _learn_all(self, words: set[bytes]) -> None:
        known, tails, others = self.cache, {}, set()
        for word in words:
            core = word.rstrip(self.PUNCTUATION)
            if len(core) < len(word) and core.isalpha():
                tails[word] = core, word[len(core) :]
        missing = words.difference(tails).union(*tails.values()).difference(known)
        for word in missing:
            if word.isalpha():  # for bytes: ASCII letters only, which the model sees as they are
                known[word] = pack(f"<{len(found := self.model.tokenize(word.decode()))}I", *[t.id for t in found])
            else:
                others.add(word)
        rest = list(others)
        for at in range(0, len(rest), 1000):
            self._learn(rest[at : at + 1000])
        for word, (core, tail) in tails.items():
            known[word] = known[core] + known[tail]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [t.lower().split() for t in texts]  # for bytes, both touch ASCII only
        known = self.cache
        words = set().union(*split)
        new = words.difference(known)
        if len(known) + len(new) > self.cache_words:
            known.clear()
            new = words
        if new:
            self._learn_all(new)
        near = {w: known[w] for w in words}  # small enough to stay in the processor's cache
        return [b"".join(map(near.__getitem__, words)) for words in split]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def fullest(lengths: list[int], counts: dict[int, list], capacity: int) -> dict[int, int]:
    """How many pieces of each length give the largest sum within ``capacity``.

    ``lengths`` is sorted; ``counts`` has the pieces of each. Longer ones are tried
    first, and the search ends once the capacity itself can be reached.
    """
    mask = (1 << (capacity + 1)) - 1
    reach, steps = 1, []
    for at in range(bisect_right(lengths, capacity) - 1, -1, -1):
        length = lengths[at]
        left, block = min(len(counts[length]), capacity // length), 1
        while left and not reach >> capacity:
            # Blocks of 1, 2, 4, ... pieces can make up any count.
            take = min(block, left)
            steps.append((length, take, reach))
            reach |= (reach << (take * length)) & mask
            left -= take
            block *= 2
        if reach >> capacity:
            break
    total, used = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= take * length
            used[length] = used.get(length, 0) + take
    return used


def plan(sizes: list[int], capacity: int = SEQUENCE, last: bool = True) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int]]]:
    """Sequences of (document, start, length) pieces, and (document, start) of what waits.

    Unless this is the ``last`` call, documents that would leave a sequence short wait
    for more; otherwise they end in sequences of power-of-two length.
    """
    sequences, rest = [], {}
    for doc, n in enumerate(sizes):
        full = n // capacity
        sequences += [[(doc, i * capacity, capacity)] for i in range(full)]
        if n > full * capacity:
            rest.setdefault(n - full * capacity, []).append((doc, full * capacity))
    total = sum(length * len(pieces) for length, pieces in rest.items())
    lengths = sorted(rest)

    def take(length: int) -> tuple[int, int]:
        piece = rest[length].pop()
        if not rest[length]:
            del rest[length], lengths[bisect_left(lengths, length)]
        return piece

    while total >= capacity:
        longest = lengths[-1]
        pieces, gap = [(*take(longest), longest)], capacity - longest
        for length, n in fullest(lengths, rest, gap).items():
            pieces += [(*take(length), length) for _ in range(n)]
            gap -= n * length
        if gap:
            # Every piece left is longer than the gap, or it would be in the window.
            length = lengths[-1]
            doc, start = take(length)
            pieces.append((doc, start, gap))
            if length - gap not in rest:
                insort(lengths, length - gap)
            rest.setdefault(length - gap, []).append((doc, start + gap))
        sequences.append(pieces)
        total -= capacity
    left = [(doc, start, length) for length, pieces in sorted(rest.items(), reverse=True) for doc, start in pieces]
    if not last:
        return sequences, [(doc, start) for doc, start, _ in left]
    for bit in reversed(range(total.bit_length())):
        size = total & (1 << bit)
        pieces = []
        while size:
            doc, start, length = left.pop(0)
            part = min(size, length)
            pieces.append((doc, start, part))
            if part < length:
                left.insert(0, (doc, start + part, length - part))
            size -= part
        if pieces:
            sequences.append(pieces)
    return sequences, []


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int, buffer_tokens: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    sequence = TaskContext.get().partitionId() << 33
    closing = np.array([end_id], dtype="<u4").tobytes()
    waiting: list[tuple[int | None, int, int, bytes]] = []  # doc_id, ids before, all its ids, ids as bytes
    held = 0

    def flush(last: bool) -> pa.RecordBatch:
        nonlocal sequence, waiting, held
        sequences, rest = plan([len(ids) // 4 for *_, ids in waiting], capacity, last)
        rows = []
        for pieces in sequences:
            offset = 0
            for doc, start, length in pieces:
                doc_id, before, n, ids = waiting[doc]
                rows.append((doc_id, before + start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), n, sequence, offset))
                offset += length
            sequence += 1
        waiting = [(waiting[d][0], waiting[d][1] + start, waiting[d][2], waiting[d][3][4 * start :]) for d, start in rest]
        held = sum(len(ids) // 4 for *_, ids in waiting)
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    encoder = shared_tokenizer(tokenizer)
    for batch in batches:
        ids_of, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())
        for at in range(0, len(ids_of), 256):
            part = encoder.encode([t or b"" for t in texts[at : at + 256].to_pylist()])
            for doc_id, ids in zip(ids_of[at : at + 256], part, strict=True):
                ids += closing
                waiting.append((doc_id, 0, len(ids) // 4, ids))
                held += len(ids) // 4
            if held >= buffer_tokens:
                yield flush(last=False)
    yield flush(last=True)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = SEQUENCE, buffer_tokens: int = BUFFER_TOKENS
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``tokenizer`` is the path of a tokenizer file that every executor can open;
    ``end_id`` closes each document.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(lambda batches: _pack(batches, tokenizer, end_id, capacity, buffer_tokens), SCHEMA)
