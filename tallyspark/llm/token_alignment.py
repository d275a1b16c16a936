"""Which tokens of two tokenizers stand for the same characters of a document.

The first tokenizer is a byte-level BPE, the second a piece model that puts a space in
front of a text; the first is given that space too, so both cut the same bytes. Each text
is tokenised whole. Wherever both start a token with a space at the same byte, what lies
before ends in both; these places cut a text into windows of about a word. A window's
alignment depends on its token ids only and is remembered by them. In a window, tokens
are put in groups at the bytes where tokens of both end, and tokens whose bytes overlap
are linked.

``count_links`` compares each link with the whole corpus: in how many documents the
same two tokens are linked, and whether that makes the second token the commonest
partner of the first.

Edge cases: a text that is null or empty, or that one of the tokenizers changes (so that
its tokens' bytes are not those of the text), has no tokens, groups or links; special
tokens' strings are plain text; repeated rows count as documents of their own; texts
without spaces are one window, whatever their length; an empty table gives no rows.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.byte_bpe import PATTERN, ByteEncoder
from tallyspark.llm.frames import lookup, stored

# The fast encoder cannot split runs of white space that are many times longer.
_LONG_SPACE = re.compile(r"\s{100000}")
# Windows that a Python worker remembers, and the longest of them in tokens.
MEMORY_WINDOWS, MEMORY_TOKENS = 300_000, 24
# Characters of text that are tokenised together.
BATCH_CHARS = 500_000
SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>"


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers, the bytes of their tokens, and remembered windows."""

    def __init__(self, byte_level: str, pieces: str):
        import json

        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(byte_level, encoding="utf-8") as f:
            model = json.load(f)["model"]
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if alphabet.keys() >= set(token)}
        merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the ids in {byte_level} do not follow the order of its merges")
        self.a = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.ranks = ranks
        self.b = SentencePieceProcessor(model_file=pieces)
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        b_bytes = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            b_bytes.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode())
        self.bytes = a_bytes, b_bytes
        self.sizes = tuple(np.array([len(t) for t in tokens]) for tokens in self.bytes)
        self.spaced = tuple(np.array([t[:1] == b" " for t in tokens]) for tokens in self.bytes)
        # Id, its text and its size for each token.
        self.tokens = tuple([(i, str(i), len(t)) for i, t in enumerate(tokens)] for tokens in self.bytes)
        self.memory: dict[bytes, tuple[str, bytes]] = {}

    def align_window(self, ids: bytes) -> tuple[str, bytes]:
        """The groups of two token runs over the same bytes, as text, and their links.

        ``ids`` are those of the first tokenizer, -1, and those of the second, as 32-bit
        numbers. A link is a 64-bit number with the first token's id in its upper half.
        """
        both = array("i", ids)
        middle = both.index(-1)
        run_a, run_b = map(self.tokens[0].__getitem__, both[:middle]), map(self.tokens[1].__getitem__, both[middle + 1 :])
        groups, links = [], array("q")
        a, text_a, ahead = next(run_a)
        b, text_b, size = next(run_b)
        ahead -= size  # by how many bytes the first run has come further than the second
        while True:
            links.append(a << 32 | b)
            if ahead < 0:
                a, text, size = next(run_a)
                text_a += "," + text
                ahead += size
            elif ahead > 0:
                b, text, size = next(run_b)
                text_b += "," + text
                ahead -= size
            else:
                groups.append(text_a + "|" + text_b)
                a, text_a, ahead = next(run_a, (0, "", 0))
                if not text_a:
                    break
                b, text_b, size = next(run_b)
                ahead -= size
        found = ";".join(groups), links.tobytes()
        if len(both) <= MEMORY_TOKENS:
            if len(self.memory) >= MEMORY_WINDOWS:
                self.memory.clear()
            self.memory[ids] = found
        return found

    def _windows(self, a: list[int], b: list[int]) -> list[tuple[str, bytes]]:
        """The alignment of each window of a text, from the ids of its tokens."""
        ids = np.array(a, dtype=np.int32), np.array(b, dtype=np.int32)
        ends = [np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids, strict=True)]
        marked = [np.flatnonzero(spaced[i]) for spaced, i in zip(self.spaced, ids, strict=True)]
        starts = [np.append(0, e)[m] for e, m in zip(ends, marked, strict=True)]
        met = [np.zeros(int(ends[0][-1]), dtype=bool) for _ in ids]
        for at, start in zip(met, starts, strict=True):
            at[start] = True
        cuts = [np.append(m[other[start]], len(i)) for m, start, other, i in zip(marked, starts, met[::-1], ids, strict=True)]
        # All windows in a row, each as the first ids, -1, and the second ids.
        n, place = len(cuts[0]) - 1, np.arange(len(cuts[0]))
        windows = np.full(len(a) + len(b) + n, -1, dtype=np.int32)
        lengths = [np.diff(c) for c in cuts]
        windows[np.arange(len(a)) + np.repeat(cuts[1][:-1] + place[:-1], lengths[0])] = ids[0]
        windows[np.arange(len(b)) + np.repeat(cuts[0][1:] + place[1:], lengths[1])] = ids[1]
        raw, edges = windows.tobytes(), (4 * (cuts[0] + cuts[1] + place)).tolist()
        known, new = self.memory.get, self.align_window
        keys = [raw[i:j] for i, j in zip(edges, edges[1:])]
        return [known(key) or new(key) for key in keys]

    def _encode_a(self, text: str) -> list[int]:
        if _LONG_SPACE.search(text):
            return np.frombuffer(ByteEncoder(self.ranks).encode([text])[0], dtype="<u4").tolist()
        return self.a.encode_ordinary(text)

    def align(self, texts: list[str]) -> list[tuple]:
        """For each text n_a, n_b, n_groups, groups, distinct links and how often each occurs."""
        rows = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            whole = " " + text
            a = self._encode_a(whole)
            if not text or any(b"".join(map(t.__getitem__, ids)) != whole.encode() for t, ids in zip(self.bytes, (a, b), strict=True)):
                rows.append((0, 0, 0, "", [], []))
                continue
            windows = self._windows(a, b)
            groups = ";".join([w[0] for w in windows])
            links = np.sort(np.frombuffer(b"".join([w[1] for w in windows]), dtype=np.int64))
            first = np.flatnonzero(np.append(True, links[1:] != links[:-1]))
            rows.append((len(a), len(b), groups.count(";") + 1, groups, links[first], np.diff(first, append=len(links)).astype(np.int32)))
        return rows


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def _aligned(batches: Iterator[pa.RecordBatch], byte_level: str, pieces: str) -> Iterator[pa.RecordBatch]:
    key = byte_level, pieces
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(*key)
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        ends = np.cumsum([len(t) for t in texts]) // BATCH_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
        for start, stop in zip(cuts, cuts[1:]):
            columns = zip(*_ALIGNERS[key].align(texts[start:stop]), strict=True)
            arrays = [pa.array(c, t) for c, t in zip(columns, types[1:], strict=True)] if stop > start else [pa.array([], t) for t in types[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], *arrays], names=names)


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, groups, links, times.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``, with the ids of both tokenizers. ``links`` has each
    linked pair of ids once, the first in the upper 32 bits, and ``times`` how often it occurs.
    Both tokenizer files must be readable on every executor.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _aligned(batches, byte_level, pieces), SCHEMA)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum instead of links and times.

    A pair's count is the number of documents that hold it linked. ``count_sum`` adds up the
    counts of all of a document's links; ``n_best`` of these have the highest count that any
    pair with the same first token has.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()))
    each = rows.select("row", F.explode(F.arrays_zip("links", "times")).alias("x")).select("row", F.col("x.links").alias("link"), F.col("x.times").alias("times"))
    # A first token has at most as many partners as the second vocabulary has tokens.
    partners = Window.partitionBy(F.shiftright("link", 32))
    counts = each.groupBy("link").agg(F.count(F.lit(1)).alias("n_docs")).withColumn("best", F.col("n_docs") == F.max("n_docs").over(partners))
    met = lookup(each, stored(counts), "link", "n_docs")
    sums = met.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"), F.sum("times").alias("n_links")
    )
    found = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return rows.drop("links", "times").join(sums, "row", "left").select(*[c for c in aligned.columns if c not in ("links", "times")], *found)
