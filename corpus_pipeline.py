"""Turn a table of documents into training sequences, stage by stage.

Each stage takes the documents that the one before it kept and is written out as
Parquet, so a failed run loses one stage at most and no lineage grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import remove_scratch, scratch_path, scratch_scope
from eventide.llm import decontamination, packing, secrets, simhash
from eventide.llm.common import keyed, looked_up, save
from eventide.llm.queries import TOXIC_FROM, held_out, table, tokenizer_dir
from eventide.llm.toxicity import toxicity_model


def without(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose ``key`` is in the only column of ``dropped``, and without the key."""
    return rows.join(looked_up(save(dropped.toDF(key))), key, "left_anti").drop(key)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    score = toxicity_model(docs, table(spark, folder, "labels").where(~held_out()))
    return docs.where(score("text") < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or any if none has an id."""
    rows, key = keyed(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key"))
    groups = simhash.near_duplicates(rows.select(place.alias("doc_id"), "text"))
    return without(rows, key, groups.where("doc_id.key != component_id.key").select("doc_id.key"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    rows, key = keyed(docs)
    found = decontamination.decontaminate(rows.withColumn("doc_id", F.col(key)), table(spark, folder, "benchmark"))
    return without(rows, key, found.where("n_hit > 0").select("doc_id"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with live secrets masked and their length kept right."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences with their token ids."""
    return packing.pack(docs, tokenizer_dir())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the training sequences."""
    root, docs = scratch_path(spark, "corpus_pipeline"), table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        with scratch_scope(spark):
            stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
        if number:
            remove_scratch(spark, within=f"{root}/{number - 1}")
    return docs
