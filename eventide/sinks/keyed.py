"""Idempotent per-key writes: key-value stores and search indexes.

The latest row per key is chosen in Spark (``max_by`` on the arrival stamp,
a partial aggregate), so each key is written once per run and retries or
reruns leave the same final store. Clients are created per task by a
caller-supplied factory; hosts and credentials never live in the library.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import reading_json


class KeyValueClient(Protocol):
    def set_many(self, items: list[tuple[str, str]]) -> None: ...
    def close(self) -> None: ...


class IndexClient(Protocol):
    def bulk_index(self, index: str, docs: list[tuple[str, str]]) -> None: ...
    def close(self) -> None: ...


def latest_per_key(df: DataFrame, key: str = "sensor_id", order: str = "seq") -> DataFrame:
    """The row with the largest ``order`` per key, whole."""
    rest = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_r")).select(key, "_r.*")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Store entries: ``sensor_id, ts, vc, seq, value`` of each sensor's last arrival."""
    last = latest_per_key(readings.select("sensor_id", "ts", "vc", "seq"))
    return last.withColumn("value", reading_json())


def _each_partition(df: DataFrame, write: Callable[[Iterable[Any]], None]) -> None:
    df.foreachPartition(write)


def upsert_key_values(entries: DataFrame, connect: Callable[[], KeyValueClient], key: str = "sensor_id",
                      value: str = "value", batch: int = 500) -> None:
    """``SET key value`` for every entry, pipelined in batches, one client per task."""
    def write(rows: Iterable[Any]) -> None:
        client = connect()
        try:
            buf: list[tuple[str, str]] = []
            for r in rows:
                buf.append((r[key], r[value]))
                if len(buf) >= batch:
                    client.set_many(buf)
                    buf = []
            if buf:
                client.set_many(buf)
        finally:
            client.close()

    _each_partition(entries.select(key, value), write)


def index_documents(entries: DataFrame, connect: Callable[[], IndexClient], index: str = "sensor",
                    doc_id: str = "sensor_id", source: str = "value", batch: int = 500) -> None:
    """Index one document per id with bulk requests, one client per task."""
    def write(rows: Iterable[Any]) -> None:
        client = connect()
        try:
            buf: list[tuple[str, str]] = []
            for r in rows:
                buf.append((r[doc_id], r[source]))
                if len(buf) >= batch:
                    client.bulk_index(index, buf)
                    buf = []
            if buf:
                client.bulk_index(index, buf)
        finally:
            client.close()

    _each_partition(entries.select(doc_id, source), write)
