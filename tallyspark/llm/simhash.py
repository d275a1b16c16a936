"""Near-duplicate documents by SimHash with covering locality-sensitive hashing.

A fingerprint has a bit set where over half of the text's shingle hashes have it set.
Documents whose fingerprints differ in at most ``radius`` bits are linked, and links
join documents into groups.

Candidates come from structured bit masks (Pagh, "CoveringLSH", 2016): each of the 64
bits gets a vector of ``radius + 1`` bits, and each non-zero vector v of that length
keeps the bits whose vector has an odd product with v. At most ``radius`` differing
bits cannot span all vectors, so some v is orthogonal to them all: in that table the
two fingerprints look the same. No pair within the radius is ever missed.

Equal fingerprints are one node throughout. The members of a bucket are compared in
one task, which returns a chain of links, not pairs. Buckets of over ``MAX_BUCKET``
fingerprints are handled exactly by another route: two fingerprints differ in at most
r bits exactly if both can be turned into one value by flipping at most r/2 (rounded up
for one of them), so each member is linked to every value in that reach. That work is
linear in the members and spreads over all tasks.

Edge cases: a text without words (null, empty, white space) has fingerprint 0 and is
linked like any other; one of fewer words than a shingle is hashed whole; repeated
rows share a group; a null id is in the group of its text but never names it, unless
all ids of the group are null.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.frames import free_name, saved

SHINGLE = 4
RADIUS = 4
SEED = 42
MAX_BUCKET = 20_000
BITS = 64
# Hashes whose bits are unpacked at a time, to bound memory for very long texts.
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of one UTF-8 text as an unsigned 64-bit number."""
    words = text.lower().split()  # for bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    n = max(len(words) - shingle + 1, 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1])
    stops = ends[-n:]
    digest = xxhash.xxh64_digest
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, _BLOCK):
        spans = zip(starts[at : at + _BLOCK].tolist(), stops[at : at + _BLOCK].tolist(), strict=True)
        hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in spans]), dtype=np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def simhash(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint as a signed long."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py() or b"", shingle) for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return prints.asNondeterministic()(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which one at least ignores any ``radius`` chosen bits."""
    vectors = 2 ** (radius + 1) - 1
    # The bits share the non-zero vectors evenly, so each mask keeps about half of them.
    given = [1 + bit % vectors for bit in range(BITS)]
    return [sum(1 << bit for bit in range(BITS) if (given[bit] & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (a, b) that connect whatever chains of near fingerprints connect."""
    rest, links = prints.view(np.uint64), []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        root = reached[0]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= radius
            if near.any():
                reached.extend(rest[near])
                links.extend((int(v), int(root)) for v in rest[near].view(np.int64))
                rest = rest[~near]
    return [(a, _signed(b)) for a, b in links]


def _reach(bits: int) -> list[int]:
    """All values with at most ``bits`` bits set."""
    return [_signed(sum(1 << i for i in c)) for k in range(bits + 1) for c in combinations(range(BITS), k)]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """(a, b) links among the distinct longs of column ``fp`` that connect the near ones."""
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    placed = prints.select("fp", F.posexplode(masks).alias("table", "mask")).select("fp", "table", F.col("fp").bitwiseAND(F.col("mask")).alias("key"))
    # Most buckets hold one fingerprint; only counts of them are shuffled.
    shared = placed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(placed.join(shared, ["table", "key"]).select("table", "key", "n", "fp"))

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def linked(buckets: pa.Array) -> pa.Array:
        links = [[{"a": a, "b": b} for a, b in near_links(x.values.to_numpy(), radius)] for x in buckets]
        return pa.array(links, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    small = members.where(F.col("n") <= max_bucket).groupBy("table", "key").agg(F.collect_list("fp").alias("fps"))
    links = small.select(F.explode(linked("fps")).alias("l")).select("l.a", "l.b")

    # For an odd radius one of the two sides may flip a bit more than the other.
    large = members.where(F.col("n") > max_bucket).select("fp").distinct()
    middle = _spots(large, radius // 2).groupBy("spot").agg(F.min("fp").alias("b"))
    hot = _spots(large, (radius + 1) // 2).join(middle, "spot").select(F.col("fp").alias("a"), "b")
    return links.union(hot.where("a <> b").distinct())


def _spots(prints: DataFrame, bits: int) -> DataFrame:
    """(fp, spot) for every value that flipping at most ``bits`` bits of fp can give."""
    flips = F.array(*[F.lit(x) for x in _reach(bits)])
    return prints.select("fp", F.explode(flips).alias("x")).select("fp", F.col("fp").bitwiseXOR(F.col("x")).alias("spot"))


def fingerprint_roots(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(fp, root) for each distinct ``prints.fp``: equal roots mean one group."""
    nodes = saved(prints.select("fp").distinct())
    roots = connected_components(fingerprint_links(nodes, radius)).withColumnRenamed("node", "fp")
    return nodes.join(roots, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"))


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per document: doc_id, fp (signed long), component_id (smallest id of its group)."""
    prints = saved(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fp")))
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("least")).join(fingerprint_roots(prints, radius), "fp")
    named = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = nodes.join(named, "root").select("fp", "component_id")
    return prints.join(by_print, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: each group keeps one of its rows.

    It is the row with the smallest id (null ids come last), and among rows that repeat
    this id the one with the smallest hash over all columns. Columns are unchanged.
    """
    whole = free_name(docs, "document")
    # 128 bits of hash stand for a row, whose id may be null or repeated.
    row = {"h1": F.xxhash64(*docs.columns), "h2": F.xxhash64(F.lit(1), *docs.columns)}
    prints = saved(docs.select("doc_id", *[h.alias(k) for k, h in row.items()], simhash(F.col("text"), shingle).alias("fp")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "h1", "h2")
    firsts = prints.groupBy("fp").agg(F.min(order).alias("first")).join(fingerprint_roots(prints, radius), "fp")
    keepers = firsts.groupBy("root").agg(F.min("first").alias("first")).select("first.h1", "first.h2")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias(whole), *[h.alias(k) for k, h in row.items()])
    return rows.join(keepers, ["h1", "h2"], "left_semi").groupBy("h1", "h2").agg(F.first(whole).alias(whole)).select(f"{whole}.*")
