"""Redistribution of rows over partitions, with the partition each row landed in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.config import input_bytes

PARTITION = "partition_no"
HELD_BYTES = 2**26  # stored input per held partition from which whole file parts fill the partitions evenly


def _tag(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, F.spark_partition_id())


def partition_by_key(df: DataFrame, n: int = 4, key: str = "sensor_id") -> DataFrame:
    """Hash partitioning: all rows of a key land in one partition."""
    return _tag(df.repartition(n, key))


def partition_random(df: DataFrame, n: int = 4, order: str = "seq", seed: int = 42) -> DataFrame:
    """Pseudo-random placement from a seeded hash of a unique column.

    Unlike ``rand()``, the placement is the same when a task is retried.
    """
    return _tag(df.repartition(n, F.xxhash64(F.col(order), F.lit(seed))))


def partition_rebalance(df: DataFrame, n: int = 4) -> DataFrame:
    """Round-robin placement: even partition sizes whatever the key skew."""
    return _tag(df.repartition(n))


def partition_rescale(df: DataFrame, start: int = 2, target: int = 4) -> DataFrame:
    """Held in ``start`` partitions, then rescaled to ``target``.

    Large stored tables are read straight into the held partitions, without an exchange;
    smaller ones have too few file parts for that and are dealt row by row.
    Growing fans each partition out over its own share of the new ones, chosen by a
    hash of the row, so a retried task places rows the same way. Shrinking merges
    partitions without an exchange (``coalesce``).
    """
    held = df.coalesce(start) if input_bytes(df) >= start * HELD_BYTES else df.repartition(start)
    if target <= start:
        return _tag(held.coalesce(target))
    share = F.pmod(F.xxhash64(*df.columns), F.ceil((F.lit(target) - F.spark_partition_id()) / start))
    return _tag(held.withColumn("_to", (F.spark_partition_id() + start * share).cast("int")).repartitionById(target, "_to").drop("_to"))
