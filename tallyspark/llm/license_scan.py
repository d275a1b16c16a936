"""Licence texts in documents, found by diagonal voting.

Templates are known phrases and notices. Wherever k neighbouring words of a document are
k neighbouring words of a template, this is a vote for the offset between the two, their
diagonal. Short phrases count where one diagonal has the votes of the whole phrase, so
all their words stand there in order. For longer notices, votes of neighbouring
diagonals are merged, because added or missing words move the offset a little, and a
span is accepted if the votes cover ``COVERAGE`` of the notice's words.

Words are runs of a-z, 0-9 and non-ASCII characters after A-Z are lower-cased. The word
windows are compared by codes made of word numbers, which are exact. Windows with a word
that no template has cannot match and are dropped before the join; templates are a
parameter and small, so they are broadcast.

Edge cases: a null or empty text has no words and no labels; repeated rows are scanned one
by one; overlapping and repeated places all count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Phrases that count at every place where their words stand in order: (label, phrase).
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

# Notices that are recognised with small changes: (label, text).
NOTICES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl-notice", "this work is licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
)

WINDOW = 3
COVERAGE = 0.8
# Diagonals that lie at most so far apart are merged.
DRIFT = 2

_KEEP = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _KEEP else 0x20 for b in range(256))


def licence_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text."""
    return text.translate(_FOLD).split()


class Templates:
    """Word windows of all templates, coded by the numbers of their words."""

    def __init__(self, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]):
        self.numbers: dict[bytes, int] = {}
        self.rows: list[tuple[int, int, int, int, str, int, int]] = []
        texts = [(label, text, True) for label, text in phrases] + [(label, text, False) for label, text in notices]
        for template, (label, text, exact) in enumerate(texts):
            words = licence_words(text.encode())
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words])
            k = min(WINDOW, len(words))
            codes = self.codes(ids, k)
            self.rows += [(k, int(code), template, place, label, len(words), int(exact)) for place, code in enumerate(codes)]
        self.by_size = {k: np.unique([r[1] for r in self.rows if r[0] == k]) for k in {r[0] for r in self.rows}}
        self.shortest = min(self.by_size, default=0)

    @staticmethod
    def codes(ids: np.ndarray, k: int) -> np.ndarray:
        """A number for each window of k words; it has 20 bits for each word."""
        n = max(len(ids) - k + 1, 0)
        code = np.zeros(n, dtype=np.int64)
        for i in range(k):
            code = code << 20 | ids[i : i + n]
        return code

    def votes(self, text: bytes) -> tuple[int, list[dict]]:
        """Word count, and the windows that some template has."""
        words = licence_words(text)
        ids = np.fromiter(map(self.numbers.get, words, [0] * len(words)), dtype=np.int64, count=len(words))
        found = []
        if np.count_nonzero(ids) >= self.shortest:
            for k, known in self.by_size.items():
                codes = self.codes(ids, k)
                found += [{"k": k, "code": int(codes[i]), "place": int(i)} for i in np.flatnonzero(np.isin(codes, known))]
        return len(words), found


def scan_licences(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words, spans.

    ``spans`` is an array of (label, first, last, coverage, exact): the words covered, and
    whether the span is a place of one of the ``phrases``.
    """
    templates = Templates(phrases, notices)

    @F.arrow_udf("n_words long, votes array<struct<k: int, code: long, place: long>>")
    def voted(texts: pa.Array) -> pa.Array:
        rows = [templates.votes(t.as_py() or b"") for t in texts.cast(pa.binary())]
        vote = pa.struct([("k", pa.int32()), ("code", pa.int64()), ("place", pa.int64())])
        return pa.StructArray.from_arrays([pa.array([n for n, _ in rows], pa.int64()), pa.array([v for _, v in rows], pa.list_(vote))], names=["n_words", "votes"])

    spark = docs.sparkSession
    known = spark.createDataFrame(templates.rows, "k int, code long, template int, at long, label string, size int, exact int")
    rows = docs.select("doc_id", voted.asNondeterministic()("text").alias("v")).withColumn("row", F.monotonically_increasing_id())
    votes = rows.select("row", "doc_id", F.col("v.n_words").alias("n_words"), F.explode_outer("v.votes").alias("vote"))
    votes = votes.select("row", "doc_id", "n_words", "vote.*").join(F.broadcast(known), ["k", "code"], "left")

    by = ("row", "doc_id", "n_words", "template", "label", "size", "exact")
    diagonals = votes.groupBy(*by, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("ats"), F.first("k").alias("k"), F.min("place").alias("low"), F.max("place").alias("high")
    )
    # Neighbouring diagonals of a notice share a number; those of a phrase never do.
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > DRIFT, F.lit(True)) | (F.col("exact") == 1)
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_order)).groupBy(*by, "span").agg(
        F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"), F.first("k").alias("k"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("ats", lambda at: F.sequence(at, at + F.col("k") - 1))))) / F.col("size")
    spans = merged.withColumn("coverage", covered).withColumn("ok", F.col("coverage") >= F.when(F.col("exact") == 1, 1.0).otherwise(COVERAGE))
    span = F.struct(
        "label",
        F.col("low").alias("first"),
        (F.col("high") + F.col("k") - 1).alias("last"),
        "coverage",
        (F.col("exact") == 1).alias("exact"),
    )
    return spans.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.sort_array(F.collect_list(F.when(F.col("ok"), span))).alias("spans")
    ).drop("row")
