"""Prepares documents for training: reject, deduplicate, mix and tokenize.

Every stage takes (spark, docs, data_dir) and returns a DataFrame that is
written before the next stage reads it. All but the last keep the columns of
``documents``, whatever further ones these have. Texts are read whole, however
long. A null text has no words: such documents resemble no others, lose no
passages, are repeated no more often than their language and get no tokens.
Rows that share an id count as one document and stay or go together. An
empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import jaccard_join, mixing, quality_classifier, substring_dedup
from pricelens.llm.bpe import BpeCodec
from pricelens.llm.jobs import KEPT_QUALITY
from pricelens.session import work_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scores = quality_classifier.quality_scores(docs, labels).filter(F.col("score") < KEPT_QUALITY)
    return docs.join(scores.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate component."""
    found = jaccard_join.near_duplicates(docs).filter("component_id < doc_id")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return substring_dedup.remove_repeats(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small languages until tokens meet the tempered weights."""
    rates = mixing.mixing_rates(docs, docs).filter("copies > 1").dropDuplicates(["doc_id"])
    rates = rates.select(F.col("doc_id").alias("id"), "copies")
    # The whole row travels as one column, so no name in it can clash.
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("row")).join(rates, "id", "left")
    copies = F.sequence(F.lit(1), F.coalesce("copies", F.lit(1)))
    return rows.select("row", F.explode(copies)).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    codec = BpeCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return docs.select("doc_id", "lang", "source", codec.encode(F.col("text")).alias("token_ids"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_languages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the tokenized corpus."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = work_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
