"""Whole-table jobs of (spark, data_dir) over the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (jaccard_join, language_id, mixing, neighbours, quality_classifier,
                           quality_rules, substring_dedup, toxicity, vector_dedup, warc, whitening)
from pricelens.llm.bpe import BpeCodec
from pricelens.session import materialize, work_path

KEPT_QUALITY = 0.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and decoded text."""
    codec = BpeCodec(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"],
                                                      "byte_bpe_50k.json"))
    ids = _table(spark, data_dir, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                      F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document by word shingles."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one has the passage too."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    short = materialize(substring_dedup.shortened_documents(docs).select(
        "doc_id", "n_removed", F.sha2("kept", 256).alias("short_sha256")))
    whole = docs.select("doc_id", substring_dedup.cut(
        "text", F.lit(None).cast("array<binary>")).alias("c"))
    whole = whole.select("doc_id", "c.n_words", F.sha2("c.kept", 256).alias("whole_sha256"))
    return whole.join(short, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("short_sha256", "whole_sha256").alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector, within its label."""
    return vector_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and the verdict by distribution divergence for every document."""
    return quality_rules.quality_verdicts(_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files into the session's shared folder and read them back."""
    folder = work_path(spark, "warc")
    warc.write_warc(_table(spark, data_dir, "pages"), folder, "2025-01-06T00:00:00Z")
    return warc.read_warc(spark, folder, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def _part(modulus: int):
    """Remainder of the checksum that splits documents into training and held-out ones."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.train_language_model(docs.filter(_part(5) != 0))
    return docs.select("doc_id", (_part(5) == 0).alias("held_out"),
                       model.predict(F.col("text"), spark).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").filter(_part(3) != 1).select("doc_id", "toxic")
    scores = toxicity.toxicity_scores(docs, docs.join(labels.dropDuplicates(["doc_id"]), "doc_id"))
    return scores.select("doc_id", (_part(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by co-training, and whether it is kept."""
    scores = quality_classifier.quality_scores(_table(spark, data_dir, "documents"),
                                               _table(spark, data_dir, "labels"))
    return scores.select("doc_id", "score", (F.col("score") >= KEPT_QUALITY).alias("kept"))


def document_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to read every document so that languages get tempered token weights."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mixing_rates(docs, docs)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on its leading principal components, with the exact deviation from the mean."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def similar_embeddings(spark: SparkSession, data_dir: str, every: int = 20) -> DataFrame:
    """The 20 vectors with the largest inner product, for every vector whose id ``every`` divides."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % every == 0))
