"""Operators against plain versions where ties, rare rows or missing labels matter. All rows are made up."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm import frames, license_scan, neighbour_search, quality_model, quality_rules, url_filter
from tests.llm.test_operators import ODD_TEXTS, documents, prose, tokenizer


def plain_score(taught, url):
    """Length-normalised log-likelihood ratio of one url from counts in plain Python."""
    order, weight = url_filter.ORDER, url_filter.BACK_OFF
    counts = {True: Counter(), False: Counter()}
    for text, accepted in taught:
        padded = " " * order + text
        counts[accepted].update(padded[end - k : end] for end in range(order + 1, len(padded) + 1) for k in range(1, order + 2))
    known = counts[True] | counts[False]
    contexts = {side: Counter() for side in counts}
    for side, own in counts.items():
        for string, n in own.items():
            contexts[side][string[:-1], len(string)] += n
    total, padded = 0.0, " " * order + url
    for end in range(order + 1, len(padded) + 1):
        p = {True: 1 / 256, False: 1 / 256}
        ratio = 0.0
        for k in range(1, order + 2):
            string = padded[end - k : end]
            if string not in known:
                break
            p = {side: (counts[side][string] + weight * p[side]) / (contexts[side][string[:-1], k] + weight) for side in p}
            ratio = math.log(p[True] / p[False])
        total += ratio
    return total / max(len(url), 1)


@pytest.mark.parametrize("common_keys", [5, 100_000], ids=["shuffled", "broadcast"])
def test_url_scores_use_every_string(spark, monkeypatch, common_keys):
    monkeypatch.setattr(frames.lookup, "__defaults__", (common_keys,))
    taught = [(f"h{i}.com/{'fr' if i % 2 else 'de'}/{i * 7919 % 1000}", bool(i % 2)) for i in range(60)]
    asked = ["", "h1.com/fr/919", "zz.net/rare/q", "h2.com/de/838", "é/"]
    gains = url_filter.fit_characters(spark.createDataFrame(taught, "text string, accepted boolean"))
    found = url_filter._scored(spark.createDataFrame([(u, u) for u in asked], "text string, url string"), gains, "url").collect()
    assert {r.url: pytest.approx(r.score, abs=1e-9) for r in found} == {u: plain_score(taught, u) for u in asked}


def test_ties_go_to_the_smallest_ids(spark):
    # Different vectors with the same product with the query (1, 0).
    rows = [(0, [1.0, 0.0])] + [(i, [0.5, i / 1000]) for i in range(1, 300)]
    found = neighbour_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, 20)
    assert [(r.rank, r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(i, i, 0.5) for i in range(1, 21)]


def test_ranked_nearest_equals_a_full_sort():
    random = np.random.default_rng(1)
    points = random.integers(-2, 3, size=(500, 4)).astype(float)
    ids = random.permutation(500)
    for query, (near, scores) in zip(points[:20], neighbour_search.ranked_nearest(points[:20], points, ids, 30), strict=True):
        order = np.lexsort((ids, -(points @ query)))[:30]
        assert near.tolist() == order.tolist() and scores.tolist() == (points @ query)[order].tolist()


@pytest.mark.parametrize("seed", range(3))
def test_the_smallest_determinant_of_all_subsets_is_found(spark, seed):
    random = np.random.default_rng(seed)
    n, size = 16, quality_rules.N_FEATURES
    x = random.normal(size=(n, size))
    x[:4] += 30 * random.normal(size=size)  # a small group of its own, which the median half avoids
    core = math.ceil(quality_rules.COVERAGE * n)
    best = min(combinations(range(n), core), key=lambda rows: np.linalg.slogdet(np.cov(x[list(rows)].T))[1])
    rows = [("en", None, v.tolist()) for v in x]
    found = quality_rules.fit_groups(spark.createDataFrame(rows, "lang_ string, source_ string, x array<double>")).collect()
    assert len(found) == 1 and found[0].source_ is None
    assert found[0].mean == pytest.approx(x[list(best)].mean(axis=0).tolist())


def test_without_labels_every_text_scores_a_half(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents(spark, ODD_TEXTS)
    assert {r.score for r in quality_model.score_documents(docs, labels).collect()} == {0.5}
    assert quality_model.score_documents(docs.limit(0), labels).collect() == []


@pytest.mark.parametrize("n", [0, 40], ids=["empty", "some"])
def test_every_stage_keeps_clashing_columns(spark, tmp_path, n):
    tokenizer("word_bpe_49k.json")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    taken = ("dedup", "marks", "id_", "row", "quality_score", "document", "fp", "s", "x", "kept", "part")
    docs = documents(spark, [prose(i, 60 + i) for i in range(n)]).withColumns({c: F.lit("own") for c in taken})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert len(rows) == n and all(r[c] == "own" for r in rows for c in taken), name
    assert (corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() > 0) == (n > 0)


def test_notice_spans_end_with_their_words(spark):
    notice = dict(license_scan.NOTICES)["bsd"].split()
    for missing in (4, 10, 17):
        text = " ".join(["before", "it", "comes", *notice[:missing], *notice[missing + 1 :], "after"])
        spans = license_scan.scan_licences(documents(spark, [text])).first().spans
        assert [(s.label, s.first, s.last) for s in spans] == [("bsd", 3, len(notice) + 1)]
