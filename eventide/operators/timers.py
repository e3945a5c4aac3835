"""Timer firings replayed over a stored log.

A bounded input ends with the watermark at its maximum, so every registered
event-time timer fires exactly once; equal (key, time) timers coalesce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import arrival_ms


def timer_event(df: DataFrame, delay: int = 5000, key: str = "sensor_id") -> DataFrame:
    """One firing per distinct (key, ts + delay)."""
    rows = df.where(F.col("vc").isNotNull())
    return rows.select(key, (F.col("ts") + delay).alias("timer_ts")).distinct()


def timer_recurring(df: DataFrame, step: int = 200, horizon: int = 1000, key: str = "sensor_id") -> DataFrame:
    """Heartbeats every ``step`` ms after each arrival, up to ``horizon``; equal firings coalesce."""
    if step <= 0 or horizon < step:
        raise ValueError("need 0 < step <= horizon")
    rows = df.where(F.col("vc").isNotNull()).select(key, arrival_ms("seq").alias("a"))
    beats = F.sequence(F.col("a") + step, F.col("a") + horizon, F.lit(step).cast("bigint"))
    return rows.select(key, F.explode(beats).alias("timer_ts")).distinct()
