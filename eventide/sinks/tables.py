"""Result tables on files, replaced per run or appended per micro-batch."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing what the previous run wrote there."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to its own folder; a replayed batch overwrites itself,
    so the table stays exactly-once under restarts."""
    df.write.mode("overwrite").format(fmt).save(os.path.join(path, f"batch_id={batch_id}"))
