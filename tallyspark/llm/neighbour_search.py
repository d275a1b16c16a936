"""Approximate nearest neighbours by learned partitions of a neighbour graph.

A bounded sample of vectors is linked to its nearest neighbours; the graph is cut into
parts of even size with few links between them, and a small neural classifier learns
which parts a vector's neighbours lie in (Dong et al., "Learning Space Partitions for
Nearest Neighbor Search", 2020). The classifier then places every vector of the table in
its most probable part, and sends each query to as many of its most probable parts as
the sample needs for a recall of ``TARGET``. There the exact inner products decide.
Clustered vectors are best cut into many parts, of which a query needs few. Vectors
without clusters have their neighbours in nearly all parts, so there few parts cost least;
the sample decides between several numbers of parts.

Equal vectors are searched once. Since ties go to the smaller id, only the smallest ids
of equal vectors can be in a result, so a vector with very many copies costs no more
than others. Parts are split into blocks of bounded size.

Vectors that are null or zero, hold null or non-finite numbers, or have another length
than most take no part, as candidate or query; neither do null ids. Repeated rows count
once. With fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.frames import saved

SAMPLE = 8192
# Numbers of parts to choose from, each at most one for so many vectors.
PARTS, VECTORS_PER_PART = (16, 64, 256), 1000
# Sorting and moving a result of a part costs as much as comparing so many vectors.
RESULT_COST = 100
TARGET = 0.97
GRAPH_NEIGHBOURS = 20
BLOCK, QUERY_BLOCK = 8192, 4096
# Products of a matrix differ from those of single rows by less than this share of the lengths.
ROUNDING = 1e-12


def nearest(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k points with the largest inner product for each query, in no order."""
    k = min(k, len(points))
    found = [np.argpartition(-(queries[at : at + 512] @ points.T), k - 1, axis=1)[:, :k] for at in range(0, len(queries), 512)]
    return np.concatenate(found) if found else np.zeros((0, k), dtype=np.int64)


def ranked_nearest(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the places of the k nearest points, ties to the smaller id, and their products.

    Every point that may tie with the last one is compared without the rounding of a matrix
    product, however many there are.
    """
    found, longest = [], np.sqrt((points**2).sum(axis=1).max())
    for at in range(0, len(queries), 512):
        block = queries[at : at + 512]
        products = block @ points.T
        last = np.partition(products, -k, axis=1)[:, -k] if k < len(points) else np.full(len(block), -np.inf)
        slack = ROUNDING * longest * np.sqrt((block**2).sum(axis=1))
        for query, row, edge in zip(block, products, last - slack, strict=True):
            near = np.flatnonzero(row >= edge)
            exact = (points[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            found.append((near[order], exact[order]))
    return found


def cut_graph(graph: np.ndarray, parts: int, passes: int = 8) -> np.ndarray:
    """A part for each node, of even size, such that neighbours tend to share one.

    Parts first grow one by one along the links; then nodes move to the part that most
    of their neighbours are in, as long as sizes stay within a tenth of even.
    """
    n = len(graph)
    around: list[list[int]] = [list(row) for row in graph.tolist()]
    for node, row in enumerate(graph.tolist()):
        for other in row:
            around[other].append(node)
    part, grown, size, queue, at = np.full(n, -1), 0, 0, [], 0
    for start in range(n):
        queue.append(start)
        while at < len(queue):
            node, at = queue[at], at + 1
            if part[node] < 0:
                part[node], size = grown, size + 1
                queue.extend(x for x in around[node] if part[x] < 0)
                if size * parts >= n and grown < parts - 1:
                    grown, size, queue, at = grown + 1, 0, queue[at : at + 1], 0
    sizes = np.bincount(part, minlength=parts)
    least, most = 0.9 * n / parts, 1.1 * n / parts
    for _ in range(passes):
        moved = 0
        for node in range(n):
            counts = np.bincount(part[around[node]], minlength=parts)
            new, old = int(counts.argmax()), part[node]
            if counts[new] > counts[old] and sizes[new] < most and sizes[old] > least:
                part[node], moved = new, moved + 1
                sizes[new] += 1
                sizes[old] -= 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """One hidden layer; gives a score for each part."""

    first: np.ndarray
    second: np.ndarray
    probes: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(np.column_stack([x, np.ones(len(x))]) @ self.first, 0) @ self.second


def train_router(x: np.ndarray, wanted: np.ndarray, hidden: int = 128, epochs: int = 30, rate: float = 3e-3) -> Router:
    """Fit to ``wanted``, the share of each vector's neighbours in each part, by Adam."""
    random = np.random.default_rng(0)
    x1 = np.column_stack([x, np.ones(len(x))])
    weights = [random.normal(0, np.sqrt(2 / x1.shape[1]), (x1.shape[1], hidden)), random.normal(0, np.sqrt(1 / hidden), (hidden, wanted.shape[1]))]
    mean, square, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(epochs):
        order = random.permutation(len(x1))
        for at in range(0, len(order), 256):
            rows = order[at : at + 256]
            inner = np.maximum(x1[rows] @ weights[0], 0)
            logits = inner @ weights[1]
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (p / p.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            step += 1
            for i, g in enumerate((x1[rows].T @ ((error @ weights[1].T) * (inner > 0)), inner.T @ error)):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                weights[i] = weights[i] - rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return Router(weights[0], weights[1], 1)


def fit_router(sample: np.ndarray, parts: int, k: int, target: float = TARGET) -> Router:
    """A router over ``parts`` parts whose ``probes`` reach the target on a held-out tenth."""
    if parts == 1 or len(sample) < 10 * parts:
        return Router(np.zeros((sample.shape[1] + 1, 1)), np.zeros((1, 1)), 1)
    held_out = np.arange(len(sample)) % 10 == 0
    points, queries = sample[~held_out], sample[held_out]
    graph = nearest(points, points, GRAPH_NEIGHBOURS + 1)
    part = cut_graph(graph, parts)
    wanted = np.stack([np.bincount(part[row], minlength=parts) for row in graph]) / graph.shape[1]
    router = train_router(points, wanted)
    placed = router.scores(points).argmax(axis=1)
    rank = np.argsort(np.argsort(-router.scores(queries), axis=1), axis=1)
    # In the sample, k neighbours reach further out than in the table.
    deepest = np.take_along_axis(rank, placed[nearest(queries, points, min(k, len(points)))], axis=1)
    router.probes = int(np.quantile(deepest, target, method="higher")) + 1
    return router


def cheapest_router(sample: np.ndarray, n: int, k: int) -> Router:
    """The router that reaches the target over n vectors with the least work for a query."""
    choices = sorted({int(np.clip(n // VECTORS_PER_PART, 1, parts)) for parts in PARTS})
    routers = [fit_router(sample, parts, k) for parts in choices]
    return min(routers, key=lambda r: r.probes * (n / r.second.shape[1] + RESULT_COST * (k + 1)))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) rows that can take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    good = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.coalesce(finite & some, F.lit(False)))
    usual = good.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    return good.where(F.size("embedding") == F.lit(usual)).distinct()


def _parts(router: Router, vector: Column, n: int) -> Column:
    """The n most probable parts of a vector."""

    @F.arrow_udf("array<int>")
    def placed(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        scores = router.scores(_matrix(vectors))
        return pa.array(list(np.argsort(-scores, axis=1, kind="stable")[:, :n].astype(np.int32)), pa.list_(pa.int32()))

    return placed(vector)


def _blocks(rows: DataFrame, size: int, parts: int) -> Column:
    """How many blocks each part needs; one number for each part comes to the driver."""
    counts = {r.part: r["count"] for r in rows.groupBy("part").count().collect()}
    return F.array(*[F.lit(1 + counts.get(p, 0) // size) for p in range(parts)])[F.col("part")]


def search(vectors: DataFrame, is_query: Column, k: int, sample: int = SAMPLE) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the largest inner products.

    ``is_query`` is a condition on vec_id; a query's own row is no candidate.
    """
    rows = saved(usable_vectors(vectors))
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    first_ids = rows.withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1)
    points = first_ids.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = saved(points.withColumn("point", F.monotonically_increasing_id()))
    n = points.count()
    taken = points.select("embedding").orderBy(F.xxhash64("embedding")).limit(sample).toPandas()["embedding"].tolist()
    width = len(taken[0]) if taken else 0
    router = cheapest_router(np.array(taken, dtype=np.float64).reshape(len(taken), width), n, k)
    parts = router.second.shape[1]

    asked = rows.where(is_query).join(points.select("embedding", "point"), "embedding").select("vec_id", "point", "embedding")
    asked = saved(asked)
    placed = saved(points.select("point", F.col("ids")[0].alias("first_id"), "embedding", _parts(router, F.col("embedding"), 1)[0].alias("part")))
    sent = asked.select("point", "embedding").dropDuplicates(["point"])
    sent = saved(sent.select("point", "embedding", F.explode(_parts(router, F.col("embedding"), router.probes)).alias("part")))
    blocks, query_blocks = _blocks(placed, BLOCK, parts), _blocks(sent, QUERY_BLOCK, parts)

    def spread(df: DataFrame, own: Column, own_name: str, other: Column, other_name: str) -> DataFrame:
        """Each row in one block of its own kind, beside every block of the other kind."""
        return df.withColumn(own_name, F.pmod(F.xxhash64("point"), own)).withColumn(other_name, F.explode(F.sequence(F.lit(0).cast("long"), (other - 1).cast("long"))))

    by = ("part", "block", "query_block")
    left = spread(sent, query_blocks, "query_block", blocks, "block").groupBy(*by)
    right = spread(placed, blocks, "block", query_blocks, "query_block").groupBy(*by)

    def ranked(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        names = ["query", "found", "first_id", "score"]
        if not queries.num_rows or not candidates.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.float64())], names=names)
        q, c = _matrix(queries["embedding"]), _matrix(candidates["embedding"])
        ids, first = candidates["point"].to_numpy(), candidates["first_id"].to_numpy()
        near, exact = zip(*ranked_nearest(q, c, first, k + 1), strict=True)
        asked, near = np.repeat(queries["point"].to_numpy(), [len(n) for n in near]), np.concatenate(near)
        return pa.table([asked, ids[near], first[near], np.concatenate(exact)], names=names)

    found = left.cogroup(right).applyInArrow(ranked, "query long, found long, first_id long, score double")
    # The best of all parts are chosen before their ids are looked up.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first_id")
    near = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).select("query", "found", "score")
    near = near.join(points.select(F.col("point").alias("found"), "ids"), "found").select("query", "score", F.explode("ids").alias("id"))
    results = near.groupBy("query").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))), 1, k + 1).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    answered = asked.select(F.col("vec_id").alias("query_id"), F.col("point").alias("query")).join(results, "query")
    return answered.select("query_id", F.posexplode(others).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias("vec_id"), (-F.col("x.minus")).alias("score")
    )
