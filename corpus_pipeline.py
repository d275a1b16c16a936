"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), works on all rows that the stage before has
kept, and returns a DataFrame. All but the last return the columns of ``documents``.
``run`` writes what a stage returns as Parquet below the shared checkpoint folder and
reads it again for the next, so a failure never reaches back past one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import chunk_dedup, packing, quality_model, quality_rules, simhash
from tallyspark.llm.frames import free_name
from tallyspark.llm.queries import tokenizer_file
from tallyspark.sources.storage import scratch_path
from tallyspark.sources.tables import read_table


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_model.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their texts without passages that another one keeps.

    A document of which nothing is left is dropped; ``n_chars`` follows the text.
    """
    cut = chunk_dedup.deduplicate_passages(docs)
    text, n_cut = (F.col(f"{free_name(docs, 'dedup')}.{field}") for field in ("text", "n_words_cut"))
    columns = {"text": text, "n_chars": F.when(n_cut > 0, F.length(text)).otherwise(F.col("n_chars"))}
    return cut.where((n_cut == 0) | (F.trim(text) != "")).select(*[columns.get(c, F.col(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_rule_breakers),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
