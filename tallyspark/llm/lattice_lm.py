"""Language-model scores of documents from all segmentations of their words.

The vocabulary is that of an existing subword tokenizer. A word may be cut into its
pieces in many ways; its probability is the sum over all of them, found by a forward
recursion in log space over the positions of the word. Pieces never cross words, so a
text's probability is the product over its words and one closing end.

Vocabularies of merge ranks carry no probabilities. The scores therefore start from the
ranks (Zipf's law) and take expected piece counts from the training words, in
``EM_PASSES`` passes over the table of distinct words, which grows with the corpus. Only
sums for each piece of the vocabulary reach the driver. A character outside the
vocabulary can always be spelled by its bytes.

For comparison every text gets a base score from add-one smoothed word counts. Words
that make up at least 1/``FREQUENT`` of all training tokens are at most that many; their
counts travel with the function. The others are looked up by a join, in which no key can
be hot.

Words are lower-cased (A-Z) and separated by ASCII white space. A null or empty text
consists of the end alone; repeated rows and ids are scored row by row; with no training
rows, all counts are 0 and the scores follow from the ranks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import bucket_of, saved
from tallyspark.llm.hash_table import HashTable

FOLDS, HELD_OUT_FOLD = 7, 2
EM_PASSES = 2
FREQUENT = 500_000
# Distinct words that a task counts or remembers at a time, and cells of a matrix.
MEMORY_WORDS = 500_000
CELLS = 400_000
WORD_START = "▁"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Ordinary pieces by rank, log scores from the ranks, and log scores of the 256 bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))
    ]
    pieces = [p for p in pieces if WORD_START not in p[1:]]
    weights = 1 / (np.arange(len(pieces)) + 10.0)
    rare = weights[-1]
    total = weights.sum() + 257 * rare
    return pieces, np.log(weights / total), np.full(256, np.log(rare / total))


class Lattice:
    """Sums over all ways to cut words into scored pieces."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        hashes = np.zeros(len(pieces), dtype=np.uint64)
        for i, piece in enumerate(pieces):
            h = 0
            for c in piece:
                h = (h * int(_FACTOR) + ord(c) + 1) % 2**64
            hashes[i] = h
        self.table = HashTable(hashes, np.arange(len(pieces)), len(pieces))

    def edges(self, chars: np.ndarray) -> list[np.ndarray]:
        """For each length k from 1: the piece that starts at each place, else the piece count."""
        found, h = [], np.zeros(chars.shape, dtype=np.uint64)
        for k in range(1, min(self.longest, chars.shape[1]) + 1):
            h = h[:, : chars.shape[1] - k + 1] * _FACTOR + chars[:, k - 1 :] + np.uint64(1)
            found.append(self.table(h))
        return found


def _sum_logs(terms: list[np.ndarray]) -> np.ndarray:
    stacked = np.stack(terms)
    top = stacked.max(axis=0)
    return top + np.log(np.exp(stacked - top).sum(axis=0))


@dataclass
class Scores:
    """Natural log probabilities of pieces, single bytes and the end of a text."""

    pieces: np.ndarray
    single: np.ndarray
    end: float


def _matrices(words: list[bytes]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Words of similar length as padded rows of code points: (places, chars, lengths)."""
    texts = [WORD_START + w.decode() for w in words]
    order, at = sorted(range(len(texts)), key=lambda i: len(texts[i])), 0
    while at < len(order):
        width, end = len(texts[order[at]]), at + 1
        while end < len(order) and len(texts[order[end]]) <= width + width // 8 and (end - at) * width < CELLS:
            end += 1
        group = order[at:end]
        lengths = np.array([len(texts[i]) for i in group])
        chars = np.zeros((len(group), lengths.max()), dtype=np.uint64)
        joined = "".join([texts[i] for i in group]).encode("utf-32-le")
        chars[np.arange(lengths.max()) < lengths[:, None]] = np.frombuffer(joined, "<u4")
        yield group, chars, lengths
        at = end


def _spelled(chars: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Log score of each character when spelled by its bytes."""
    distinct, where = np.unique(chars, return_inverse=True)
    scores = np.array([single[list(chr(int(c)).encode())].sum() for c in distinct])
    return scores[where].reshape(chars.shape)


def word_log_probabilities(lattice: Lattice, scores: Scores, words: list[bytes]) -> np.ndarray:
    """Natural log of each word's probability over all segmentations."""
    out = np.zeros(len(words))
    for group, chars, lengths in _matrices(words):
        forward, _ = _forward(lattice, scores, chars)
        out[group] = np.stack(forward, axis=1)[np.arange(len(group)), lengths]
    return out


def _forward(lattice: Lattice, scores: Scores, chars: np.ndarray) -> tuple[list[np.ndarray], tuple]:
    known = np.append(scores.pieces, -np.inf)
    found = lattice.edges(chars)
    weights, bytewise = [known[f] for f in found], _spelled(chars, scores.single)
    forward = [np.zeros(len(chars))]
    for j in range(1, chars.shape[1] + 1):
        terms = [forward[j - k] + weights[k - 1][:, j - k] for k in range(1, min(j, len(weights)) + 1)]
        forward.append(_sum_logs([*terms, forward[j - 1] + bytewise[:, j - 1]]))
    return forward, (found, weights, bytewise)


def expected_counts(lattice: Lattice, scores: Scores, words: list[bytes], times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each piece and each single byte is used, over all segmentations."""
    pieces, single = np.zeros(len(scores.pieces) + 1), np.zeros(256)
    for group, chars, lengths in _matrices(words):
        forward, (found, weights, bytewise) = _forward(lattice, scores, chars)
        n, width = chars.shape
        total = np.stack(forward, axis=1)[np.arange(n), lengths]
        backward = [np.full(n, -np.inf)] * (width + 1)
        amount = np.log(times[group])
        places, amounts = [], []
        for i in range(width, -1, -1):
            terms = [backward[i + k] + weights[k - 1][:, i] for k in range(1, min(width - i, len(weights)) + 1)]
            if i < width:
                terms.append(backward[i + 1] + bytewise[:, i])
            # The empty rest of a word has probability 1; nothing lies behind it.
            here = np.where(lengths == i, 0.0, -np.inf)
            if terms:
                top = np.maximum(np.stack(terms).max(axis=0), -1e300)
                here = np.where(lengths > i, top + np.log(np.maximum(np.exp(np.stack(terms) - top).sum(axis=0), 1e-300)), here)
            backward[i] = here
            base = forward[i] - total + amount
            for k in range(1, min(width - i, len(weights)) + 1):
                places.append(found[k - 1][:, i])
                amounts.append(base + weights[k - 1][:, i] + backward[i + k])
            if i < width:
                used = np.exp(np.minimum(base + bytewise[:, i] + backward[i + 1], 700))
                distinct, where = np.unique(chars[:, i], return_inverse=True)
                for c, x in zip(distinct, np.bincount(where, used), strict=True):
                    np.add.at(single, list(chr(int(c)).encode()), x)
        pieces += np.bincount(np.concatenate(places), np.exp(np.minimum(np.concatenate(amounts), 700)), len(pieces))
    return pieces[:-1], single


def _signed_hash(word: bytes) -> int:
    h = xxhash.xxh3_64_intdigest(word)
    return h - (1 << 64) if h >> 63 else h


def count_words(docs: DataFrame) -> DataFrame:
    """(hash, word, n) for the lower-cased words of ``docs.text`` and its ends (empty words).

    Tasks sum what they read before anything is shuffled.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            hashes = [_signed_hash(w) for w in counts]
            return pa.RecordBatch.from_arrays(
                [pa.array(hashes, pa.int64()), pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["hash", "word", "n"]
            )

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts.update((text.as_py() or b"").lower().split())
                counts[b""] += 1
                if len(counts) > MEMORY_WORDS:
                    yield table()
                    counts.clear()
        yield table()

    return docs.select("text").mapInArrow(counted, "hash long, word binary, n long").groupBy("hash", "word").agg(F.sum("n").alias("n"))


def fit_scores(words: DataFrame, vocabulary: str, passes: int = EM_PASSES) -> Scores:
    """Piece probabilities from expected counts over the table of training words."""
    pieces, ranked, single = read_pieces(vocabulary)
    scores = Scores(ranked, single, float(single[0]))
    ends = words.where(F.length("word") == 0).agg(F.sum("n")).first()[0] or 0
    for _ in range(passes):
        current = scores

        def expected(batches: Iterator[pa.RecordBatch], current: Scores = current) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(pieces), np.zeros(len(pieces) + 256)
            for batch in batches:
                found = expected_counts(lattice, current, batch.column(0).to_pylist(), batch.column(1).to_numpy().astype(float))
                total += np.concatenate(found)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

        sums = words.where(F.length("word") > 0).select("word", "n").mapInArrow(expected, "piece long, n double")
        counts = np.zeros(len(pieces) + 256)
        for row in sums.groupBy("piece").agg(F.sum("n").alias("n")).collect():  # one row for each piece at most
            counts[row.piece] = row.n
        # A tenth of an occurrence for what was never seen.
        log = np.log(counts + 0.1) - np.log(counts.sum() + ends + 0.1 * (len(counts) + 1))
        end = np.log(ends + 0.1) - np.log(counts.sum() + ends + 0.1 * (len(counts) + 1))
        scores = Scores(log[: len(pieces)], log[len(pieces) :], float(end))
    return scores


def score_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document with its tokens, base score and score in log10.

    ``vocabulary`` is the path of a subword model; its pieces are read on the driver.
    """
    held_out = bucket_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    words = saved(count_words(docs.where(~held_out)))
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("n").alias("distinct")).first()
    scores, pieces = fit_scores(words, vocabulary), read_pieces(vocabulary)[0]
    frequent = words.where(F.col("n") * FREQUENT >= sums.n).select("hash", "n").toPandas()  # at most FREQUENT rows
    hashes, counts = frequent["hash"].to_numpy(dtype=np.int64).view(np.uint64), frequent["n"].to_numpy(dtype=np.int64)

    schema = "n_tokens long, n_known long, log_counts double, score double, rare array<long>"

    def scored(batches: Iterator[tuple[pa.Array]]) -> Iterator[pa.Array]:
        lattice, table = Lattice(pieces), HashTable(hashes, np.arange(len(hashes)), len(hashes))
        log_count = np.append(np.log10(counts + 1.0), 0.0)
        place: dict[bytes, int] = {}
        columns = np.zeros(0), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)  # log10 P, hash, frequent place

        def learn(texts: list[list[bytes]]) -> None:
            nonlocal columns
            distinct = set().union(*texts) | {b""}
            new = list(distinct.difference(place))
            if len(place) + len(new) > MEMORY_WORDS:
                place.clear()
                columns = tuple(c[:0] for c in columns)
                new = list(distinct)
            place.update(zip(new, range(len(place), len(place) + len(new)), strict=True))
            log10 = word_log_probabilities(lattice, scores, new) / np.log(10)
            if b"" in new:
                log10[new.index(b"")] = scores.end / np.log(10)
            hashed = np.array([_signed_hash(w) for w in new], dtype=np.int64)
            columns = tuple(np.concatenate(pair) for pair in zip(columns, (log10, hashed, table(hashed.view(np.uint64))), strict=True))

        for texts in batches:
            rows = []
            for at in range(0, len(texts), 1024):
                split = [[*(t or b"").lower().split(), b""] for t in texts[at : at + 1024].cast(pa.binary()).to_pylist()]
                learn(split)
                near = {w: place[w] for w in set().union(*split)}  # small enough to stay in the processor's cache
                for tokens in split:
                    where = np.fromiter(map(near.__getitem__, tokens), dtype=np.int64, count=len(tokens))
                    common = columns[2][where]
                    rare = common == len(hashes)
                    rows.append((len(tokens), len(tokens) - int(rare.sum()), log_count[common].sum(), columns[0][where].sum(), columns[1][where[rare]]))
            types = pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())
            arrays = [pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, types, strict=True)]
            yield pa.StructArray.from_arrays(arrays, names=[f.split()[0] for f in schema.split(", ")])

    score = F.arrow_udf(scored_iterator(scored), schema).asNondeterministic()
    rows = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("s"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.explode("s.rare").alias("hash")).join(words.select("hash", "n"), "hash")
    found = rare.groupBy("row").agg(F.count(F.lit(1)).alias("n"), F.sum(F.log10(F.col("n") + 1)).alias("log_counts"))
    known = F.coalesce(found["n"], F.lit(0))
    each = float(np.log10(sums.n + sums.distinct + 1))
    return rows.join(found, "row", "left").select(
        "doc_id",
        "held_out",
        F.col("s.n_tokens").alias("n_tokens"),
        (F.col("s.n_known") + known).alias("n_known"),
        F.lit(sums.n).cast("long").alias("train_tokens"),
        (F.col("s.log_counts") + F.coalesce(found["log_counts"], F.lit(0.0)) - F.col("s.n_tokens") * each).alias("base_score"),
        F.col("s.score").alias("score"),
    )


def scored_iterator(function):
    """``function`` with the type hints by which Spark knows an iterator function."""

    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from function(batches)

    each.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return each
