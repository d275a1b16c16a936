"""Quality score of documents from boosted trees over their text statistics.

The trees are fitted on the driver from at most ``MAX_ROWS`` labelled documents, those
with the smallest hash of their id, so the fit needs the same memory at any corpus
size. Every document is then scored where it lies, without a shuffle.

Only the text decides a score. A null or empty text gets the score of its all-zero
statistics; repeated rows score alike; labels other than 0 and 1 and null ids are no
training rows; if an id carries both labels it trains with both; without labelled rows
every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import boosted_trees
from tallyspark.llm.frames import bucket_of, free_name
from tallyspark.llm.text_stats import COUNTS, text_counts

MAX_ROWS = 20_000
HELD_OUT_FOLDS = 5
THRESHOLD = 0.3


def features(counts: np.ndarray) -> np.ndarray:
    """One row of ratios for each row of text counts, in the order of ``COUNTS``."""
    c = dict(zip(COUNTS, np.asarray(counts, dtype=float).reshape(-1, len(COUNTS)).T, strict=True))
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack(
        [
            np.log1p(c["n_words"]), chars / words, c["n_symbols"] / words, c["n_dup_lines"] / lines,
            c["n_repeat_words"] / words, np.log(words / np.maximum(c["n_unique_words"], 1)) / np.log(words + 2), c["n_upper"] / chars,
            c["n_digits"] / chars, c["n_punct"] / chars, lines / words,
        ],
        axis=1,
    )


N_FEATURES = features(np.zeros(len(COUNTS))).shape[1]


def _feature_rows(texts: pa.Array) -> np.ndarray:
    return features(np.array([text_counts(t.as_py() or b"") for t in texts.cast(pa.binary())]))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> boosted_trees.Forest:
    """Trees for ``labels.quality``, learned from the rows whose id is not held out."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(_feature_rows(texts)), pa.list_(pa.float64()))

    known = labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1) & (bucket_of(F.col("doc_id"), HELD_OUT_FOLDS) != 0)).distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # A repeated id could bring more rows than were chosen.
    sample = rows.select("quality", measured("text").alias("x")).limit(2 * max_rows).toPandas()
    x = np.array(sample["x"].tolist(), dtype=float).reshape(len(sample), N_FEATURES)
    return boosted_trees.fit(x, sample["quality"].to_numpy(dtype=float))


def quality_score(forest: boosted_trees.Forest, text: Column) -> Column:
    """Probability that the text is of good quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(forest.probability(_feature_rows(texts)))

    return score.asNondeterministic()(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted."""
    forest = fit_quality(docs, labels)
    scored = docs.select(
        "doc_id", (bucket_of(F.col("doc_id"), HELD_OUT_FOLDS) == 0).alias("held_out"), quality_score(forest, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least ``THRESHOLD``, with their columns unchanged."""
    score = free_name(docs, "quality_score")
    forest = fit_quality(docs, labels)
    return docs.withColumn(score, quality_score(forest, docs["text"])).where(F.col(score) >= THRESHOLD).drop(score)
