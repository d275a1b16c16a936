"""The operators applied to whole stored tables, as ``(spark, data_dir) -> DataFrame``.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (
    byte_bpe,
    chat_examples,
    chunk_dedup,
    lattice_lm,
    license_scan,
    neighbour_search,
    packing,
    quality_model,
    quality_rules,
    simhash,
    token_alignment,
    url_filter,
)
from tallyspark.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages", "page_id", "url"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    spans, exact = F.col("spans"), F.filter("spans", lambda s: s["exact"])
    scanned = license_scan.scan_licences(read_table(spark, data_dir, "documents", "doc_id", "text"))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda s: s["label"]))), ",")
    places = F.transform(exact, lambda s: s["first"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(spans).alias("labels"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return lattice_lm.score_documents(docs, tokenizer_file("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return neighbour_search.search(vectors, F.col("vec_id") % 20 == 0, 20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    coded = docs.select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_model.score_documents(read_table(spark, data_dir, "documents", "doc_id", "text"), read_table(spark, data_dir, "labels"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(read_table(spark, data_dir, "documents", "doc_id", "text", "lang", "source"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[F.col(f"s.{c}").alias(c) for c in counts], "base_failed", "kept", "distance")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document keeps."""
    cut = chunk_dedup.deduplicate_passages(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", F.col("dedup.text").alias("text"), F.col("dedup.n_words_cut").alias("n_words_cut"), F.col("dedup.kept_in").alias("kept_in"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Turn counts, lengths and digests of every conversation, read back from its training examples."""
    text, role_and_text = F.col("text"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    examples = chat_examples.expand_replies(turns).select(
        "conv_id",
        "example",
        F.length(text).cast("long").alias("n_chars"),
        chat_examples.trained_text(text, F.col("loss_start"), F.col("loss_length")).alias("reply"),
        F.when(F.col("last"), F.transform(chat_examples.read_turns(text), role_and_text)).alias("turns"),
    )
    replies = F.transform(F.array_sort(F.collect_list(F.struct("example", "reply"))), lambda r: r["reply"])
    read = examples.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.first("turns", ignorenulls=True).alias("turns"),
        F.sum(F.length("reply").cast("long")).alias("loss_chars"),
        F.array_join(replies, "").alias("loss"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual their links are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_documents(read_table(spark, data_dir, "documents", "doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return token_alignment.count_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links", "times"))
