"""Quality rules with a robust multivariate outlier test.

A document fails the base rule when it has fewer than 20 words or when over 30 % of
its words lie in repeated 8-word windows. Of the others, each (language, source)
group gets a minimum-covariance-determinant estimate: the mean and covariance of the
three quarters of its documents that lie closest together. They are sought from several
starts by concentration steps, each of which takes the documents closest to the last
estimate, until determinants stop falling; the smallest one wins (Hubert, Rousseeuw and
Verdonck, "A Deterministic Algorithm for Robust Location and Scatter", 2012). A document
whose squared Mahalanobis distance from its group exceeds a chi-square quantile is rejected.

Every step covers all documents. Groups are only ever aggregated (partial sums and
percentile sketches), never gathered in a task, so one group may hold most rows.

Edge cases: a null text has no words and fails; null languages and sources form
groups of their own; in a group of few documents, or one in which most documents
agree, the spread has a lower bound, so ordinary variation is never an outlier;
repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import free_name, saved
from tallyspark.llm.text_stats import text_stats

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Share of a group's documents that its mean and covariance are taken from.
COVERAGE = 0.75
# Concentration steps end here at the latest; few groups need more than five.
MOST_STEPS = 12
# Share of a normal population beyond the rejection distance.
TAIL = 1e-9
# Words by which ratios of short texts are drawn towards ordinary prose.
PRIOR_WORDS = 30
# Standard deviation that each feature is granted at least.
FLOOR = 0.06
# Weight, in documents, of that least spread in a group's covariance.
FLOOR_WEIGHT = 30


def features(s: Column) -> list[Column]:
    """Transformed statistics, each close to normal over ordinary prose."""
    words = s["n_words"] + F.lit(PRIOR_WORDS)
    chars = s["word_chars"] + F.lit(5 * PRIOR_WORDS)
    return [
        F.log(chars / words),
        F.sqrt(s["n_symbols"] / words),
        F.sqrt((s["n_upper"] + F.lit(PRIOR_WORDS / 8)) / chars),
        F.sqrt((s["n_punct"] + F.lit(PRIOR_WORDS / 8)) / chars),
        F.sqrt(s["n_digits"] / chars),
        F.sqrt(s["n_dup_lines"] / (s["n_lines"] + F.lit(PRIOR_WORDS))),
    ]


N_FEATURES = 6


def base_failed(s: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


def chi_square_cdf(x: float, df: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(df // 2))


def chi_square_quantile(p: float, df: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, df) < p else (low, mid)
    return low


def _distance(x: Column, mean: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance; ``precision`` is the flattened inverse covariance."""
    delta = [x[i] - mean[i] for i in range(N_FEATURES)]
    total = F.lit(0.0)
    for i in range(N_FEATURES):
        row = F.lit(0.0)
        for j in range(N_FEATURES):
            row = row + precision[i * N_FEATURES + j] * delta[j]
        total = total + delta[i] * row
    return total


def _estimate(n: float, first: list[float], second: list[float], widen: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance from sums of x and x·x', with the least spread mixed in."""
    least = np.eye(N_FEATURES) * FLOOR**2
    mean = np.asarray(first, dtype=float) / n
    core = np.asarray(second, dtype=float).reshape(N_FEATURES, N_FEATURES) / n - np.outer(mean, mean)
    return mean, (n * widen * core + FLOOR_WEIGHT * least) / (n + FLOOR_WEIGHT) + least


def _row(g: dict, start: int, mean: np.ndarray, covariance: np.ndarray) -> tuple:
    return g["lang_"], g["source_"], start, mean.tolist(), np.linalg.inv(covariance).ravel().tolist(), float(np.linalg.slogdet(covariance)[1])


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["lang_", "source_", "start", "mean", "precision", "log_det"])


def _starts(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Three first estimates for each group: equal spreads around the median, those of its
    quartiles, and the plain mean and covariance."""
    for batch in groups:
        rows = []
        for g in batch.to_dict("records"):
            low, middle, high = np.array([list(q) for q in g["quartiles"]], dtype=float).T
            rows.append(_row(g, 0, middle, np.eye(N_FEATURES) * (2 * FLOOR) ** 2))
            rows.append(_row(g, 1, middle, np.diag(np.maximum((high - low) / 1.349, FLOOR) ** 2)))
            rows.append(_row(g, 2, *_estimate(g["n"], g["first"], g["second"], 1.0)))
        yield _frame(rows)


def _concentrated(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """New estimates from sums over each group's core."""
    # A core of the closest documents spreads less than the whole; this undoes it.
    cut = chi_square_quantile(COVERAGE, N_FEATURES)
    widen = COVERAGE / chi_square_cdf(cut, N_FEATURES + 2)
    for batch in groups:
        yield _frame([_row(g, g["start"], *_estimate(g["n"], g["first"], g["second"], widen)) for g in batch.to_dict("records")])


def _joined(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the columns of their group, and of their start if they have one; the
    small side is Spark's to broadcast."""
    keys = [c for c in ("lang_", "source_", "start") if c in rows.columns]
    other = groups.withColumnsRenamed({c: f"{c}_" for c in keys})
    match = F.lit(True)
    for c in keys:
        match = match & rows[c].eqNullSafe(other[f"{c}_"])
    return rows.join(other, match, "left").drop(*[f"{c}_" for c in keys])


def _sums() -> list[Column]:
    x, places = F.col("x"), range(N_FEATURES)
    return [
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(x[i]) for i in places]).alias("first"),
        F.array(*[F.sum(x[min(i, j)] * x[max(i, j)]) for i in places for j in places]).alias("second"),
    ]


def fit_groups(stats: DataFrame) -> DataFrame:
    """One row (lang_, source_, mean, precision) for each group of ``stats``.

    ``stats`` has lang_, source_ and x, an array of ``N_FEATURES`` doubles.
    """
    by = ("lang_", "source_")
    schema = stats.select(*by).schema.simpleString()[7:-1].replace(":", " ") + ", start int, mean array<double>, precision array<double>, log_det double"
    quartiles = F.array(*[F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000) for i in range(N_FEATURES)])
    params = saved(stats.groupBy(*by).agg(*_sums(), quartiles.alias("quartiles")).mapInPandas(_starts, schema))
    before = math.inf
    for _ in range(MOST_STEPS):
        placed = _joined(stats, params).select(*by, "start", "x", _distance(F.col("x"), F.col("mean"), F.col("precision")).alias("d"))
        cuts = placed.groupBy(*by, "start").agg(F.percentile_approx("d", COVERAGE, 1000).alias("cut"))
        core = _joined(placed, cuts).where(F.col("d") <= F.col("cut"))
        params = saved(core.groupBy(*by, "start").agg(*_sums()).mapInPandas(_concentrated, schema))
        now = params.agg(F.sum("log_det")).first()[0]
        if now is None or now > before - 1e-3:
            break
        before = now
    best = F.min_by(F.struct("mean", "precision"), F.struct("log_det", "start"))
    return params.groupBy(*by).agg(best.alias("best")).select(*by, "best.*")


def with_verdict(stats: DataFrame, params: DataFrame) -> DataFrame:
    """``stats`` (lang_, source_, x, base_failed) with ``distance`` and ``kept``."""
    limit = chi_square_quantile(1 - TAIL, N_FEATURES)
    placed = _joined(stats, params)
    distance = F.coalesce(_distance(F.col("x"), F.col("mean"), F.col("precision")), F.lit(0.0))
    return placed.withColumn("distance", distance).drop("mean", "precision").withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= limit)
    )


def document_stats(docs: DataFrame) -> DataFrame:
    """doc_id, lang_, source_, the counts ``s``, features ``x`` and ``base_failed``."""
    counted = docs.select("doc_id", F.col("lang").alias("lang_"), F.col("source").alias("source_"), text_stats(F.col("text")).alias("s"))
    s = F.col("s")
    return counted.withColumns({"x": F.array(*features(s)), "base_failed": base_failed(s)})


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts ``s``, base_failed, distance, kept."""
    stats = saved(document_stats(docs))
    params = fit_groups(stats.where(~F.col("base_failed")).select("lang_", "source_", "x"))
    return with_verdict(stats, params).select("doc_id", "s", "base_failed", "distance", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    The texts are counted a second time instead of being moved to meet their verdict.
    """
    stats = saved(document_stats(docs).where(~F.col("base_failed")).select("lang_", "source_", "x"))
    params = fit_groups(stats)
    whole = free_name(docs, "document")
    counted = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias(whole), F.col("lang").alias("lang_"), F.col("source").alias("source_"), text_stats(F.col("text")).alias("s")
    )
    s = F.col("s")
    judged = with_verdict(counted.withColumns({"x": F.array(*features(s)), "base_failed": base_failed(s)}), params)
    return judged.where("kept").select(f"{whole}.*")
