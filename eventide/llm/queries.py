"""The training-data operators applied to whole tables, with production parameters.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, embedding_dedup, html_text, lattice_lm, packing, passage_dedup, secrets, simhash, source_divergence, token_counts
from eventide.llm.common import fold
from eventide.llm.quality import quality_model
from eventide.llm.toxicity import toxicity_model

QUALITY_FROM, TOXIC_FROM = 0.3, 0.5  # scores from which a document counts as good, as toxic


def held_out() -> Column:
    """Marks the documents whose labels no model learns from."""
    return fold("doc_id", 5) == 0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_dir() -> str:
    """Folder of the tokenizer files, on every machine."""
    return os.environ["TOKENIZER_DIR"]


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs = table(spark, folder, "documents")
    score = quality_model(docs, table(spark, folder, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= QUALITY_FROM).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = table(spark, folder, "documents")
    score = toxicity_model(docs, table(spark, folder, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of ten benchmark words, how much of them, and of which items (digest)."""
    found = decontamination.decontaminate(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "near_items")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.token_counts(table(spark, folder, "documents"), os.path.join(tokenizer_dir(), "piece_bpe_32k.model"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and survivor of every embedding, within equal labels at a cosine of 0.93."""
    return embedding_dedup.near_duplicates(table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, their spans as text, and how many look live or copied."""
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda of: F.size(F.filter("spans", of)).cast("long")
    return secrets.find_secrets(table(spark, folder, "documents")).select(
        "doc_id", count(lambda s: s["kind"] == 0).alias("n_assign"), count(lambda s: s["kind"] == 1).alias("n_access"),
        count(lambda s: s["kind"] == 2).alias("n_hex"), F.sha2(secrets.listed(base), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_copied"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences of up to 1024 tokens, one row per piece, with a checksum of its ids."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_dir())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under models learned from nine tenths of them."""
    return lattice_lm.score_texts(table(spark, folder, "documents"), fold("doc_id", 10) == 0,
                                  os.path.join(tokenizer_dir(), "piece_bpe_32k.model"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many go because an earlier passage of 20 words has them, and a digest of the rest."""
    kept = passage_dedup.remove_repeats(table(spark, folder, "documents"))
    gone = F.aggregate("removed", F.lit(0), lambda n, run: n + run["end"] - run["start"])
    return kept.select("doc_id", "n_words", gone.cast("long").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence.audit(table(spark, folder, "documents"))
