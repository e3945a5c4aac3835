"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.config import checkpoint_root, scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Byte table that lower-cases A-Z only; every other byte stays, so UTF-8 text stays valid.
ASCII_LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


def fold(key: str, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of the key as text, a null key counting as empty."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def save(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def keyed(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` stored with a unique number for every row, and the name of that column.

    Ids can be null or repeated; the number tells such rows apart in every later read.
    """
    key, path = free_name(df, "row_key"), scratch_path(df.sparkSession, "keyed_rows")
    df.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path), key


def by_bytes(texts: Iterable[str], limit: int) -> Iterator[list[str]]:
    """Group texts into lists of about ``limit`` characters; a longer text is a list of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def logistic(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def looked_up(table: DataFrame, rows: int = 100_000) -> DataFrame:
    """``table`` to join to a larger one: broadcast if it is counted to be small, else left to a shuffle join."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores, so that no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hashed_sample(df: DataFrame, key: Column, total: int, rows: int) -> DataFrame:
    """About ``rows`` of the ``total`` rows of ``df``, the same ones every time: those whose key hashes low."""
    low = F.pmod(F.xxhash64(key), F.lit(2**40)) < int(2**40 * rows / max(total, 1))
    return df if total <= rows else df.where(low)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, each: int) -> DataFrame:
    """(text, label, weight): about ``each`` labelled documents of either class, picked by a hash of their id.

    Weights restore the ratio of the classes among all labels; their mean is about 1. Labels other than 0 and 1, and labels without a document, are ignored.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    size = dict(rows.groupBy("label").count().collect())
    key = F.col("doc_id").cast("string")
    mean = max(1, sum(size.values())) / max(1, sum(min(n, each) for n in size.values()))
    picked = [hashed_sample(rows.where(F.col("label") == k), key, n, each).withColumn("weight", F.lit(max(1.0, n / each) / mean))
              for k, n in ((0, size.get(0, 0)), (1, size.get(1, 0)))]
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("text", "label", "weight"))
