"""Byte-level BPE encoding and decoding with numpy matrices.

A text is cut by the vocabulary's split pattern, and each distinct piece is encoded
once. Pieces of similar length form the rows of a matrix of token ids, padded at the
end. In every round each row merges its leftmost pair of lowest rank: the pair's place
takes the new id, the ids behind it move up by one, and only the two ranks beside it are
looked up again, in a hash table over all mergeable pairs. Rows without a mergeable pair
leave the matrix. Pieces of over ``LONGEST_ROW`` bytes merge by a heap instead, in the
same order, because rounds over long rows would take quadratic time.

Token ids travel as binary columns of little-endian unsigned 32-bit numbers. A null or
empty text has no ids. Texts that look like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.llm.hash_table import HashTable

# The split pattern that the public rank files go with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONGEST_ROW = 256
# Cells of the largest matrix, and pieces that a Python worker remembers.
CELLS = 2_000_000
CACHE_PIECES = 400_000

_NONE = np.int32(2**31 - 1)


class PairTable:
    """Rank of the token that two neighbouring tokens make."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs, dtype=np.uint64, count=len(pairs))
        self.table = HashTable(keys, np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs)), _NONE)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks for arrays of ids; where a pair has none, or an id is negative, the largest int."""
        return self.table(left.astype(np.uint64) << np.uint64(32) | (right.astype(np.uint64) & np.uint64(0xFFFFFFFF)))


class ByteEncoder:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex

        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.cache: dict[str, bytes] = {}

    def _merge_rows(self, ids: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Merge each row of padded ``ids`` until no pair is left."""
        n, width = ids.shape
        done: list[np.ndarray] = [ids[0]] * n
        rows, columns = np.arange(n), np.arange(width)
        ranks = np.full((n, width), _NONE)
        ranks[:, :-1] = self.pairs(ids[:, :-1], ids[:, 1:])
        while True:
            at = ranks.argmin(axis=1)  # the first of equal ranks
            here = np.arange(len(ids))
            best = ranks[here, at]
            over = best == _NONE
            for i in np.flatnonzero(over):
                done[rows[i]] = ids[i, : lengths[i]].copy()
            if over.all():
                return done
            more = ~over
            ids, ranks, lengths, rows, at, best = ids[more], ranks[more], lengths[more], rows[more], at[more], best[more]
            here = np.arange(len(ids))
            # The id after the pair's first and all behind it move up by one place.
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, source, axis=1), np.take_along_axis(ranks, source, axis=1)
            ids[:, -1], ranks[:, -1] = -1, _NONE
            ids[here, at] = best
            lengths = lengths - 1
            after = np.minimum(at + 1, width - 1)
            ranks[here, at] = np.where(at + 1 < width, self.pairs(ids[here, at], ids[here, after]), _NONE)
            before = np.maximum(at - 1, 0)
            ranks[here, before] = np.where(at > 0, self.pairs(ids[here, before], ids[here, at]), ranks[here, before])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges in the same order for one long piece, by a heap of pairs."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tokens, ranks = self.tokens, self.ranks
        heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(self.pairs(np.array(ids[:-1]), np.array(ids[1:]))) if r != _NONE]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two has merged with another since
            k = after[j]
            ids[i], ids[j], after[i] = rank, -1, k
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n:
                    made = ranks.get(tokens[ids[a]] + tokens[ids[b]])
                    if made is not None:
                        heapq.heappush(heap, (made, a, ids[a], ids[b]))
        return np.array([x for x in ids if x >= 0])

    def _learn(self, pieces: list[str]) -> None:
        raw = [p.encode() for p in pieces]
        order = sorted(range(len(raw)), key=lambda i: len(raw[i]))
        at = 0
        while at < len(order):
            shortest = len(raw[order[at]])
            if shortest > LONGEST_ROW:
                self.cache.update({pieces[i]: self._merge_long(raw[i]).astype("<u4").tobytes() for i in order[at:]})
                return
            # Lengths up to a quarter more share a matrix.
            widest, end = shortest + shortest // 4, at
            while end < len(order) and len(raw[order[end]]) <= min(widest, LONGEST_ROW) and (end - at) * widest < CELLS:
                end += 1
            group = order[at:end]
            lengths = np.array([len(raw[i]) for i in group])
            ids = np.full((len(group), lengths.max()), -1, dtype=np.int32)
            ids[np.arange(lengths.max()) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join([raw[i] for i in group]), np.uint8)]
            for i, found in zip(group, self._merge_rows(ids, lengths), strict=True):
                self.cache[pieces[i]] = found.astype("<u4").tobytes()
            at = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as packed little-endian 32-bit numbers."""
        split = [self.split(t) for t in texts]
        pieces = set().union(*split)
        new = pieces.difference(self.cache)
        if len(self.cache) + len(new) > CACHE_PIECES:
            self.cache.clear()
            new = pieces
        whole = {p: self.ranks.get(p.encode()) for p in new}
        self.cache.update({p: rank.to_bytes(4, "little") for p, rank in whole.items() if rank is not None})
        self._learn([p for p, rank in whole.items() if rank is None])
        near = {p: self.cache[p] for p in pieces}  # small enough to stay in the processor's cache
        return [b"".join(map(near.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


_ENCODERS: dict[str, ByteEncoder] = {}


def shared_encoder(path: str) -> ByteEncoder:
    """One encoder for all tasks that a Python worker runs."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ByteEncoder(read_ranks(path))
    return _ENCODERS[path]


def encoded(text: Column, ranks: str, rows: int = 256) -> Column:
    """Packed token ids of a text; ``ranks`` is a file that every executor can open."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, out = shared_encoder(ranks), []
        for at in range(0, len(texts), rows):
            out += encoder.encode([t or "" for t in texts[at : at + rows].to_pylist()])
        return pa.array(out, pa.binary())

    return encode.asNondeterministic()(text)


def round_trip(text: Column, ranks: str, rows: int = 256) -> Column:
    """A struct of a text's packed token ids and the bytes ``decoded`` from them.

    One Python worker does both, where ``encoded`` and ``decoded`` in turn need two.
    """

    @F.arrow_udf("ids binary, decoded binary")
    def there_and_back(texts: pa.Array) -> pa.Array:
        encoder, ids, back = shared_encoder(ranks), [], []
        for at in range(0, len(texts), rows):
            part = encoder.encode([t or "" for t in texts[at : at + rows].to_pylist()])
            ids += part
            back += map(encoder.decode, part)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(back, pa.binary())], names=["ids", "decoded"])

    return there_and_back.asNondeterministic()(text)


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that a binary column of packed token ids stands for."""

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        encoder = shared_encoder(ranks)
        return pa.array([encoder.decode(x.as_py() or b"") for x in packed], pa.binary())

    return decode.asNondeterministic()(ids)
