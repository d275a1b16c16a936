"""Hard negatives for contrastive training, searched exactly in a hyperplane tree.

A hard negative has another label than its anchor and a score a little below that of one
of the anchor's positives. Scores are inner products of vectors whose components are
rounded down to multiples of 1/``SCALE``, so they are whole numbers and ties are real.

The tree follows Brin's geometric near-neighbour access tree (1995). A node has a few
split points, and each vector goes to the child of the nearest one, so hyperplanes part
the children. Each split point keeps the range of its distances to the vectors in every
child. A search asks for scores in a window. Since all vectors get one more component that
makes them equally long, a score window is an annulus around the anchor; a child whose
range does not meet the annulus, seen from any one split point, holds no answer. Leaves
left over are searched exactly.

Split points come from a bounded sample of the vectors. The ranges cover all vectors,
and only one row for each leaf reaches the driver. Leaves and the anchors sent to them
are cut into blocks, so any number of equal vectors is spread over tasks.

Edge cases: rows with a null id or label, a null or empty vector, a null or non-finite
component or another length than most vectors take no part; identical rows count once; rows that
share an id but differ are rows of their own; anchors without positives, or with a
positive of negative score, get no rows; scores beyond 2**53 lose exactness.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.frames import saved

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
# A negative scores at least this share, in percent, of its positive.
LOWEST_PERCENT = 80

SAMPLE = 8192
FANOUT, LEVELS = 4, 2
# Leaves are split further while they are expected to hold more vectors than this.
LEAF_VECTORS = 200_000
BLOCK, ANCHOR_BLOCK = 50_000, 4096


@dataclass
class Node:
    """Split points, one for each child; a leaf has none."""

    points: np.ndarray
    children: list[Node] = field(default_factory=list)
    leaf: int = -1
    # Least and greatest distance from each split point (rows) to each child's vectors.
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def spread_points(x: np.ndarray, n: int) -> np.ndarray:
    """n rows far from each other, chosen one by one."""
    chosen = [int(np.argmax(((x - x.mean(axis=0)) ** 2).sum(axis=1)))]
    nearest = ((x - x[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < n:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((x - x[chosen[-1]]) ** 2).sum(axis=1))
    return x[chosen]


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    squared = (x**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * x @ points.T
    return np.sqrt(np.maximum(squared, 0))


class Tree:
    """Split points from a sample; ``length`` is the squared length all vectors are brought to."""

    def __init__(self, sample: np.ndarray, n: int, length: float):
        self.length, self.n_leaves = length, 0
        self.root = self._grow(self.lifted(sample), n, 0)

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """Vectors with the component that makes them equally long."""
        return np.column_stack([x, np.sqrt(np.maximum(self.length - (x**2).sum(axis=1), 0))])

    def _grow(self, x: np.ndarray, n: float, level: int) -> Node:
        node = Node(np.zeros((0, x.shape[1])))
        if (level < LEVELS or n > LEAF_VECTORS) and len(np.unique(x[: 8 * FANOUT], axis=0)) > FANOUT:
            node.points = spread_points(x, FANOUT)
            child = distances(x, node.points).argmin(axis=1)
            node.children = [self._grow(x[child == i], n * np.mean(child == i), level + 1) for i in range(FANOUT)]
        else:
            node.leaf, self.n_leaves = self.n_leaves, self.n_leaves + 1
        return node

    def place(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The leaf of each vector, and its distances to the split points on the way there."""
        x = self.lifted(x)
        leaf, seen = np.zeros(len(x), dtype=np.int32), [np.zeros(0)] * len(x)

        def down(node: Node, rows: np.ndarray, before: np.ndarray) -> None:
            if not node.children:
                leaf[rows] = node.leaf
                for row, d in zip(rows, before, strict=True):
                    seen[row] = d
                return
            d = distances(x[rows], node.points)
            child = d.argmin(axis=1)
            for i, next_node in enumerate(node.children):
                at = child == i
                if at.any():
                    down(next_node, rows[at], np.hstack([before[at], d[at]]))

        down(self.root, np.arange(len(x)), np.zeros((len(x), 0)))
        return leaf, seen

    def set_ranges(self, ranges: dict[int, tuple[list[float], list[float]]]) -> None:
        """``ranges`` has for each leaf with vectors the extremes of what ``place`` has seen."""

        def up(node: Node, depth: int) -> tuple[np.ndarray, np.ndarray]:
            if not node.children:
                nothing = [np.inf] * depth, [-np.inf] * depth
                low, high = ranges.get(node.leaf, nothing)
                return np.array(low), np.array(high)
            low, high = (np.stack(r, axis=1) for r in zip(*[up(child, depth + FANOUT) for child in node.children], strict=True))
            node.low, node.high = low[depth:], high[depth:]
            return low[:depth].min(axis=1), high[:depth].max(axis=1)

        up(self.root, 0)

    def leaves(self, anchors: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> list[np.ndarray]:
        """For each anchor, the leaves that may hold vectors with scores from lowest to highest."""
        norms = (anchors**2).sum(axis=1)
        x = np.column_stack([anchors, np.zeros(len(anchors))])
        slack = 1e-6 * np.sqrt(norms + self.length) + 1e-6
        near = np.sqrt(np.maximum(norms + self.length - 2 * highest, 0)) - slack
        far = np.sqrt(np.maximum(norms + self.length - 2 * lowest, 0)) + slack
        open_to = np.zeros((len(anchors), self.n_leaves), dtype=bool)

        def down(node: Node, rows: np.ndarray) -> None:
            if not node.children:
                open_to[rows, node.leaf] = True
                return
            d = distances(x[rows], node.points)
            # By the triangle inequality, vectors in the annulus lie in these ranges around a split point.
            inner = np.maximum(d - far[rows, None], near[rows, None] - d)
            outer = d + far[rows, None]
            for i, child in enumerate(node.children):
                meets = ((inner <= node.high[:, i]) & (outer >= node.low[:, i])).all(axis=1)
                if meets.any():
                    down(child, rows[meets])

        down(self.root, np.arange(len(anchors)))
        return [np.flatnonzero(row).astype(np.int32) for row in open_to]


def first_places(scores: np.ndarray, ids: np.ndarray, fits: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores among those that fit, highest first, ties by id."""
    at = np.flatnonzero(fits)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Distinct (vec_id, label, x) that can take part; x has whole components."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size("embedding") > 0)
    good = vectors.select("vec_id", "label", "embedding").where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    usual = good.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    # Floor gives whole numbers, which double precision keeps.
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("double"))
    return good.where(F.size("embedding") == F.lit(usual)).select(F.col("vec_id").cast("long"), "label", whole.alias("x")).distinct()


def _blocks(rows: DataFrame, size: int, n_leaves: int) -> Column:
    """How many blocks each leaf needs; one number for each leaf comes to the driver."""
    counts = {r.leaf: r["count"] for r in rows.groupBy("leaf").count().collect()}
    return F.array(*[F.lit(1 + counts.get(leaf, 0) // size) for leaf in range(n_leaves)])[F.col("leaf")]


def _search(asked: DataFrame, placed: DataFrame, tree: Tree, k: int, same_label: bool) -> DataFrame:
    """(asked, vec_id, score, rank): the first k of the vectors in each asked window.

    ``asked`` has asked (a unique number), anchor (the row it is about), label, x, low, high.
    """

    @F.arrow_udf("array<int>")
    def leaves(x: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
        found = tree.leaves(_matrix(x), low.to_numpy(), high.to_numpy()) if len(x) else []
        return pa.array(found, pa.list_(pa.int32()))

    sent = saved(asked.select("*", F.explode(leaves("x", "low", "high")).alias("leaf")))
    blocks, asked_blocks = _blocks(placed, BLOCK, tree.n_leaves), _blocks(sent, ANCHOR_BLOCK, tree.n_leaves)

    def dealt(df: DataFrame, key: str, own: tuple[str, Column], other: tuple[str, Column]) -> DataFrame:
        """Each row in one block of its own kind, beside every block of the other kind."""
        every = F.explode(F.sequence(F.lit(0).cast("long"), other[1].cast("long") - 1))
        return df.withColumn(own[0], F.pmod(F.xxhash64(key), own[1])).withColumn(other[0], every)

    by = ("leaf", "block", "asked_block")
    left = dealt(sent, "asked", ("asked_block", asked_blocks), ("block", blocks)).groupBy(*by)
    right = dealt(placed, "row", ("block", blocks), ("asked_block", asked_blocks)).groupBy(*by)

    def matched(questions: pa.Table, vectors: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if questions.num_rows and vectors.num_rows:
            q, x = _matrix(questions["x"]), _matrix(vectors["x"])
            ids, row, labels = (vectors[c].to_numpy() for c in ("vec_id", "row", "label"))
            columns = [questions[c].to_numpy() for c in ("asked", "anchor", "label", "low", "high")]
            for vector, number, anchor, label, low, high in zip(q, *columns, strict=True):
                scores = x @ vector
                fits = (scores >= low) & (scores <= high) & ((labels == label) == same_label) & (row != anchor)
                rows += [(number, ids[i], scores[i]) for i in first_places(scores, ids, fits, k)]
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["asked", "vec_id", "score"])

    found = left.cogroup(right).applyInArrow(matched, "asked long, vec_id long, score double")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id. An
    anchor's positives are the other rows of its label with the highest scores. For each,
    the highest-scoring rows of other labels are returned whose scores are not above the
    positive's and at least ``LOWEST_PERCENT`` of it.
    """
    rows = saved(usable_vectors(vectors, scale).withColumn("row", F.monotonically_increasing_id()))
    length = F.aggregate("x", F.lit(0.0), lambda total, c: total + c * c)
    n, longest = rows.agg(F.count(F.lit(1)), F.max(length)).first()
    taken = rows.select("row", "label", "x").orderBy(F.xxhash64("x"), "row").limit(SAMPLE).toPandas()
    sample = np.array(taken["x"].tolist(), dtype=float).reshape(len(taken), -1) if n else np.zeros((0, 1))
    sample_rows, sample_labels = taken["row"].to_numpy(), taken["label"].to_numpy()
    tree = Tree(sample, n, longest or 0.0)

    @F.arrow_udf("leaf int, seen array<double>")
    def place(x: pa.Array) -> pa.Array:
        leaf, seen = tree.place(_matrix(x)) if len(x) else ([], [])
        return pa.StructArray.from_arrays([pa.array(leaf, pa.int32()), pa.array(seen, pa.list_(pa.float64()))], names=["leaf", "seen"])

    placed = saved(rows.select("*", place("x").alias("place")).select("row", "vec_id", "label", "x", "place.*"))
    extremes = placed.select("leaf", F.posexplode("seen").alias("at", "d")).groupBy("leaf", "at").agg(F.min("d").alias("low"), F.max("d").alias("high"))
    ranges: dict[int, tuple[list[float], list[float]]] = {}
    for r in extremes.orderBy("leaf", "at").collect():
        low, high = ranges.setdefault(r.leaf, ([], []))
        low.append(r.low)
        high.append(r.high)
    tree.set_ranges(ranges)
    placed = placed.drop("seen")

    @F.arrow_udf("double")
    def lowest_positive(x: pa.Array, row: pa.Array, label: pa.Array) -> pa.Array:
        """A score that the last positive reaches at least, because so many sampled vectors do."""
        lowest = []
        for vector, own, wanted in zip(_matrix(x) if len(x) else [], row.to_numpy(), label.to_numpy(), strict=True):
            scores = np.sort(sample[(sample_labels == wanted) & (sample_rows != own)] @ vector)
            lowest.append(scores[-positives] if len(scores) >= positives else -np.inf)
        return pa.array(lowest, pa.float64())

    anchors = rows.where(is_anchor).select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"), "label", "x")
    to_positives = anchors.select("*", F.col("anchor").alias("asked"), lowest_positive("x", "anchor", "label").alias("low"), F.lit(float("inf")).alias("high"))
    near = _search(to_positives, placed, tree, positives, same_label=True)
    near = near.select(F.col("asked").alias("anchor"), F.col("vec_id").alias("positive_id"), F.col("score").alias("high"))
    pairs = saved(near.join(anchors, "anchor").withColumn("asked", F.monotonically_increasing_id()))
    windows = pairs.where("high >= 0").withColumn("low", F.ceil(F.col("high") * LOWEST_PERCENT / 100).cast("double"))
    found = _search(windows, placed, tree, negatives, same_label=False)
    return found.join(pairs.select("asked", "anchor_id", "positive_id", "high"), "asked").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("high").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score")
    )
