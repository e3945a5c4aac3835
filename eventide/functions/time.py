"""Epoch-integer time helpers. Times stay epoch integers in the unit of the column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# seq stamps carry the arrival time in milliseconds times this factor.
ARRIVAL_FACTOR = 100000


def arrival_ms(seq: str = "seq") -> Column:
    """Arrival (processing) time in epoch milliseconds, encoded in the arrival stamp."""
    return F.expr(f"`{seq}` div {ARRIVAL_FACTOR}")  # as doubles, large stamps would round


def tumble_start(t: Column, size: int, offset: int = 0) -> Column:
    """Start of the epoch-aligned tumbling window of ``size`` holding ``t`` (floor division)."""
    return (F.floor((t - F.lit(offset)) / F.lit(size)) * F.lit(size) + F.lit(offset)).cast("bigint")


def event_time(col: str | Column, unit: str = "ms") -> Column:
    """An epoch integer in ``unit`` ('s' or 'ms') as a timestamp, for watermarks and windows."""
    c = F.col(col) if isinstance(col, str) else col
    if unit == "s":
        return F.timestamp_seconds(c)
    if unit == "ms":
        return F.timestamp_millis(c)
    raise ValueError(f"unknown time unit {unit}")


def epoch(ts: str | Column, unit: str = "ms") -> Column:
    """A timestamp back to an epoch integer in ``unit``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c) if unit == "s" else F.unix_millis(c)
