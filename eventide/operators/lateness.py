"""Event-time watermarks and late data, replayed exactly over a stored log.

The watermark a row meets is derived from what arrived before it: ``M`` is
the largest event time among rows with a smaller arrival stamp (any key), and
the watermark is ``M - delay``. ``M`` is a global prefix maximum, computed by
a parallel chunked scan (:func:`eventide.plans.global_prefix_max`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import tumble_start
from eventide.plans import global_prefix_max


def _check_delay(delay: int) -> None:
    if delay < 0:
        raise ValueError(f"watermark delay must not be negative, got {delay}")


def with_max_seen(df: DataFrame, time: str = "ts", order: str = "seq", name: str = "max_seen",
                  partitions: int | None = None) -> DataFrame:
    """Add the largest ``time`` among rows that arrived before each row (null for the first)."""
    return global_prefix_max(df, time, order, name, partitions)


def watermark_audit(df: DataFrame, delay: int = 2000, partitions: int | None = None) -> DataFrame:
    """Per reading: the watermark in force at arrival (``M - delay - 1``) and whether it was late."""
    _check_delay(delay)
    m = with_max_seen(df.where(F.col("vc").isNotNull()), partitions=partitions)
    wm = F.col("max_seen") - F.lit(delay) - 1
    return m.select(
        "seq", "sensor_id", "ts", wm.alias("watermark"),
        F.coalesce(F.col("ts") <= wm, F.lit(False)).alias("is_late"),
    )


def _windows(df: DataFrame, size: int, delay: int, partitions: int | None) -> DataFrame:
    m = with_max_seen(df.where(F.col("vc").isNotNull()), partitions=partitions)
    return m.withColumn("window_start", tumble_start(F.col("ts"), size)).withColumn(
        "_wm", F.col("max_seen") - F.lit(delay)
    )


def window_counts_with_watermark(df: DataFrame, size: int = 5000, delay: int = 0,
                                 partitions: int | None = None) -> DataFrame:
    """Counts per (sensor, event-time window); rows whose window closed before they arrived
    (window end at most ``M - delay``) are dropped. End of input closes every window."""
    _check_delay(delay)
    w = _windows(df, size, delay, partitions)
    kept = w.where(F.col("_wm").isNull() | (F.col("window_start") + size > F.col("_wm")))
    return kept.groupBy("sensor_id", "window_start").agg(F.count(F.lit(1)).alias("cnt")).select(
        "sensor_id", "window_start", (F.col("window_start") + size).alias("window_end"), "cnt"
    )


def allowed_lateness(df: DataFrame, size: int = 5000, delay: int = 2000, lateness: int = 3000,
                     partitions: int | None = None) -> DataFrame:
    """Firings of event-time windows with allowed lateness.

    A row is on time if its window end ``e > W`` (W = M - delay), allowed-late
    if ``e <= W < e + lateness``, dropped otherwise. On-time rows all arrive
    before the first allowed-late row of their window (W never goes back), so
    a window with ``c`` on-time rows fires once with ``c`` and then, for its
    j-th allowed-late row, fires again with ``c + j``.
    """
    _check_delay(delay)
    w = _windows(df, size, delay, partitions)
    end = F.col("window_start") + size
    on_time = w.where(F.col("_wm").isNull() | (end > F.col("_wm")))
    late = w.where((end <= F.col("_wm")) & (F.col("_wm") < end + lateness))
    keys = ["sensor_id", "window_start"]
    base = on_time.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    late_n = late.select(*keys, F.row_number().over(Window.partitionBy(*keys).orderBy("seq")).alias("_j"))
    late_fire = late_n.join(base, keys, "left").select(
        *keys,
        (F.col("_j") + F.when(F.col("_c").isNotNull(), 1).otherwise(0)).cast("int").alias("firing"),
        (F.coalesce("_c", F.lit(0)) + F.col("_j")).alias("cnt"),
    )
    first_fire = base.select(*keys, F.lit(1).alias("firing"), F.col("_c").alias("cnt"))
    return first_fire.unionByName(late_fire)


def late_side_output(df: DataFrame, size: int = 5000, delay: int = 2000, lateness: int = 3000,
                     partitions: int | None = None) -> DataFrame:
    """Rows that arrive after their window's allowed lateness ended (``e + lateness <= W``)."""
    _check_delay(delay)
    w = _windows(df, size, delay, partitions)
    diverted = w.where(F.col("window_start") + size + lateness <= F.col("_wm"))
    return diverted.select("seq", "sensor_id", "ts", "window_start")
