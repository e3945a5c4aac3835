"""Time, session and count windows over sensor readings.

Time windows are half-open ``[start, end)`` on epoch integers (milliseconds),
aligned to the epoch. Window aggregates are hash aggregates with a partial
phase; session and count windows need each key's rows in order and use the
chunked scan of :mod:`eventide.plans.ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import arrival_ms, tumble_start
from eventide.plans import KeyedScan


def levels(df: DataFrame, value: str = "vc") -> DataFrame:
    return df.where(F.col(value).isNotNull())


def with_arrival(df: DataFrame, name: str = "a") -> DataFrame:
    """Processing time ``a`` (epoch ms) taken from the arrival stamp."""
    return df.withColumn(name, arrival_ms("seq"))


def tumbling(df: DataFrame, time: Column, size: int) -> DataFrame:
    return df.withColumn("window_start", tumble_start(time, size))


def window_tumbling(df: DataFrame, size: int = 5000, key: str = "sensor_id") -> DataFrame:
    """Count and 64-bit sum of levels per key and processing-time window."""
    t = tumbling(with_arrival(levels(df)), F.col("a"), size)
    return t.groupBy(key, "window_start").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
    ).select(key, "window_start", (F.col("window_start") + size).alias("window_end"), "cnt", "vc_sum")


def window_tumbling_event(df: DataFrame, size: int = 5000, key: str = "sensor_id") -> DataFrame:
    """Count per key and event-time window, the input read as complete."""
    t = tumbling(levels(df), F.col("ts"), size)
    return t.groupBy(key, "window_start").agg(F.count(F.lit(1)).alias("cnt")).select(
        key, "window_start", (F.col("window_start") + size).alias("window_end"), "cnt"
    )


def window_sliding(df: DataFrame, size: int = 6000, slide: int = 2000, key: str = "sensor_id") -> DataFrame:
    """Count and sum per key over windows ``[k*slide, k*slide + size)``; a row lies in size/slide windows."""
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    per_row = size // slide
    t = with_arrival(levels(df))
    last = tumble_start(F.col("a"), slide)
    starts = F.transform(F.sequence(F.lit(0), F.lit(per_row - 1)), lambda i: last - i * slide)
    t = t.withColumn("window_start", F.explode(starts))
    return t.groupBy(key, "window_start").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")
    ).select(key, "window_start", (F.col("window_start") + size).alias("window_end"), "cnt", "vc_sum")


def window_sum_record(df: DataFrame, size: int = 5000, key: str = "sensor_id") -> DataFrame:
    """Summed level per window; the other fields come from the window's first reading."""
    t = tumbling(with_arrival(levels(df)), F.col("a"), size)
    return t.groupBy(key, "window_start").agg(
        F.min_by("ts", "seq").alias("ts"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")
    )


def window_reduce(df: DataFrame, size: int = 5000, key: str = "sensor_id") -> DataFrame:
    """Summed level per window; the time comes from the window's last reading."""
    t = tumbling(with_arrival(levels(df)), F.col("a"), size)
    return t.groupBy(key, "window_start").agg(
        F.max_by("ts", "seq").alias("ts"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")
    )


def window_aggregate(df: DataFrame, size: int = 5000, key: str = "sensor_id") -> DataFrame:
    """Level sum per window from a mergeable accumulator starting at zero.

    Spark's sum is that accumulator: partial sums per task, merged by the
    final aggregate, so the result does not depend on how rows are split.
    """
    t = tumbling(with_arrival(levels(df)), F.col("a"), size)
    return t.groupBy(key, "window_start").agg(
        (F.lit(0).cast("bigint") + F.sum(F.col("vc").cast("bigint"))).alias("vc_sum")
    )


def window_session(df: DataFrame, gap: int = 5000, key: str = "sensor_id", partitions: int | None = None) -> DataFrame:
    """Processing-time sessions: a new session starts after more than ``gap`` ms of silence."""
    t = with_arrival(levels(df)).select(key, "a", "seq")
    scan = KeyedScan(t, [key], ["a", "seq"], partitions)
    w = scan.window()
    local = scan.data.withColumn("_prev", F.lag("a").over(w)).withColumn("_lrn", F.row_number().over(w))
    local = scan.carry(local, {"_clast": F.max("a")}, {"_clast": F.max}, source=scan.data)
    prev = F.coalesce("_prev", F.when(F.col("_lrn") == 1, F.col("_clast")))
    starts = local.withColumn("_new", F.when(prev.isNull() | (F.col("a") - prev > gap), 1).otherwise(0))
    sessions = _session_ids(scan, starts)
    return sessions.groupBy(key, "_session").agg(
        F.min("a").alias("window_start"), (F.max("a") + gap).alias("window_end"), F.count(F.lit(1)).alias("cnt")
    ).drop("_session")


def _session_ids(scan: KeyedScan, starts: DataFrame) -> DataFrame:
    """Number sessions per key by counting session starts, across chunks."""
    local = starts.withColumn("_ls", F.sum("_new").over(scan.running()))
    out = scan.carry(local, {"_cs": F.sum("_new")}, {"_cs": F.sum})
    return out.withColumn("_session", F.coalesce("_cs", F.lit(0)) + F.col("_ls"))


def window_session_dynamic(df: DataFrame, key: str = "sensor_id", partitions: int | None = None) -> DataFrame:
    """Sessions where each reading spans ``[a, a + vc s)``; touching or overlapping spans merge."""
    t = with_arrival(df.where(F.col("vc") > 0)).withColumn("_end", F.col("a") + F.col("vc").cast("bigint") * 1000)
    scan = KeyedScan(t.select(key, "a", "seq", "vc", "_end"), [key], ["a", "seq"], partitions)
    w = scan.window().rowsBetween(Window.unboundedPreceding, -1)
    local = scan.data.withColumn("_reach", F.max("_end").over(w))
    local = scan.carry(local, {"_creach": F.max("_end")}, {"_creach": F.max}, source=scan.data)
    reach = F.greatest("_reach", "_creach")
    starts = local.withColumn("_new", F.when(reach.isNull() | (F.col("a") > reach), 1).otherwise(0))
    sessions = _session_ids(scan, starts)
    return sessions.groupBy(key, "_session").agg(
        F.min("a").alias("window_start"), F.max("_end").alias("window_end"),
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
    ).drop("_session")


def _numbered(df: DataFrame, key: str, partitions: int | None) -> tuple[KeyedScan, DataFrame]:
    scan = KeyedScan(levels(df).select(key, "seq", "vc"), [key], ["seq"], partitions)
    return scan, scan.row_number(scan.data, "n")


def window_count_tumbling(df: DataFrame, size: int = 5, key: str = "sensor_id",
                          partitions: int | None = None) -> DataFrame:
    """Sum per complete block of ``size`` consecutive readings of a key."""
    _, num = _numbered(df, key, partitions)
    blocks = num.withColumn("window_no", F.floor((F.col("n") - 1) / size).cast("bigint") + 1)
    agg = blocks.groupBy(key, "window_no").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("seq").alias("first_seq"),
        F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
    )
    return agg.where(F.col("_rows") == size).drop("_rows")


def window_count_sliding(df: DataFrame, size: int = 5, slide: int = 2, key: str = "sensor_id",
                         partitions: int | None = None) -> DataFrame:
    """At every ``slide``-th reading of a key, the sum of its last ``size`` readings."""
    scan, num = _numbered(df, key, partitions)
    w = scan.window()
    v = F.col("vc").cast("bigint")
    local = num.withColumn("_lrn", F.row_number().over(w)).withColumn(
        "_lsum", F.sum(v).over(w.rowsBetween(-(size - 1), 0))
    ).withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy(*scan.part_cols)))
    # The last size-1 levels of earlier chunks complete the first frames of a chunk.
    tail = F.collect_list(F.when(F.col("_lrn") > F.col("_m") - (size - 1), F.struct("seq", v.alias("v"))))
    out = scan.carry(
        local, {"_tail": tail},
        {"_tail": lambda c: F.collect_list(c)}, frame=(-(size - 1), -1),
    )
    flat = F.transform(F.array_sort(F.flatten(F.coalesce("_tail", F.array()))), lambda x: x["v"])
    need = F.greatest(F.lit(0), F.lit(size) - F.col("_lrn"))
    tail_vals = F.when(need > 0, F.slice(flat, -1 * F.least(need, F.size(flat)), F.least(need, F.size(flat))))
    extra = F.aggregate(F.coalesce(tail_vals, F.array().cast("array<bigint>")), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + x)
    fired = out.where(F.col("n") % slide == 0)
    return fired.select(
        key, F.col("n").cast("bigint"), F.least(F.col("n"), F.lit(size)).cast("int").alias("rows"),
        (F.col("_lsum") + F.when(F.size(flat) > 0, extra).otherwise(0)).alias("vc_sum"),
    )


def window_process(df: DataFrame, size: int = 5000, key: str = "sensor_id", partitions: int | None = None) -> DataFrame:
    """Counter over a key's readings ordered by (window end, seq), never reset between windows."""
    t = tumbling(with_arrival(levels(df)), F.col("a"), size).select(key, "seq", "window_start")
    scan = KeyedScan(t, [key], ["window_start", "seq"], partitions)
    out = scan.row_number(scan.data, "counter")
    return out.select("seq", key, "window_start", F.col("counter").cast("bigint"))


def window_apply(df: DataFrame, size: int = 5000, key: str = "sensor_id") -> DataFrame:
    """Numbers 1..n of the readings inside each (key, window), in arrival order."""
    t = tumbling(with_arrival(levels(df)), F.col("a"), size).select(key, "seq", "window_start")
    n = F.row_number().over(Window.partitionBy(key, "window_start").orderBy("seq"))
    return t.select("seq", key, "window_start", n.cast("bigint").alias("n_in_window"))
