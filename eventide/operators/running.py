"""Per-key running aggregates in arrival order: one output row per input row.

Every operator here scans each key's rows in ``order`` through
:class:`eventide.plans.KeyedScan`, so a hot key is split over many tasks and
its earlier chunks are folded into a bounded carry table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.plans import CHUNK, KeyedScan


def _levels(df: DataFrame, value: str, *cols: str) -> DataFrame:
    """Rows with a value, projected to the columns the scan needs."""
    return df.where(F.col(value).isNotNull()).select(*dict.fromkeys(cols + (value,)))


def running_sum(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "vc",
                partitions: int | None = None) -> DataFrame:
    """``vc_sum``: 64-bit sum of the key's values up to and including each row."""
    scan = KeyedScan(_levels(df, value, key, order), [key], [order], partitions)
    v = F.col(value).cast("bigint")
    local = scan.data.withColumn("_s", F.sum(v).over(scan.running()))
    out = scan.carry(local, {"_cs": F.sum(v)}, {"_cs": F.sum})
    return out.select(order, key, (F.coalesce("_cs", F.lit(0)) + F.col("_s")).alias("vc_sum"))


def running_avg(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "vc",
                partitions: int | None = None) -> DataFrame:
    """``vc_avg``: mean of the key's values so far, from a (sum, count) accumulator."""
    scan = KeyedScan(_levels(df, value, key, order), [key], [order], partitions)
    v = F.col(value).cast("bigint")
    w = scan.running()
    local = scan.data.withColumn("_s", F.sum(v).over(w)).withColumn("_n", F.count(v).over(w))
    out = scan.carry(local, {"_cs": F.sum(v), "_cn": F.count(v)}, {"_cs": F.sum, "_cn": F.sum})
    total = F.coalesce("_cs", F.lit(0)) + F.col("_s")
    count = F.coalesce("_cn", F.lit(0)) + F.col("_n")
    return out.select(order, key, (total.cast("double") / count).alias("vc_avg"))


def running_max_by(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "vc",
                   time: str = "ts", partitions: int | None = None) -> DataFrame:
    """The whole record with the highest value so far; on a tie the later row wins."""
    scan = KeyedScan(_levels(df, value, key, order, time), [key], [order], partitions)
    best = F.struct(F.col(value).alias("v"), F.col(order).alias("o"), F.col(time).alias("t"))
    local = scan.data.withColumn("_best", F.max(best).over(scan.running()))
    out = scan.carry(local, {"_cbest": F.max(best)}, {"_cbest": F.max})
    win = F.greatest("_best", "_cbest")
    return out.select(
        order, key,
        win["o"].alias("max_seq"), win["t"].alias("max_ts"), win["v"].alias("max_vc"),
    )


def running_reduce(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "vc",
                   time: str = "ts", partitions: int | None = None) -> DataFrame:
    """Fold to (summed value, time): the key's first row keeps its time, later rows
    take the processing time in epoch milliseconds."""
    scan = KeyedScan(_levels(df, value, key, order, time), [key], [order], partitions)
    v = F.col(value).cast("bigint")
    w = scan.running()
    local = scan.data.withColumn("_s", F.sum(v).over(w)).withColumn("_n", F.count(F.lit(1)).over(w))
    out = scan.carry(local, {"_cs": F.sum(v), "_cn": F.count(F.lit(1))}, {"_cs": F.sum, "_cn": F.sum})
    first = (F.coalesce("_cn", F.lit(0)) + F.col("_n")) == 1
    now_ms = F.unix_millis(F.current_timestamp())
    return out.select(
        order, key,
        (F.coalesce("_cs", F.lit(0)) + F.col("_s")).alias("vc_sum"),
        F.when(first, F.col(time)).otherwise(now_ms).alias(time),
    )


def previous_value(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "vc",
                   partitions: int | None = None) -> DataFrame:
    """``prev_vc``: the key's value before each row, null for its first."""
    scan = KeyedScan(_levels(df, value, key, order), [key], [order], partitions)
    local = scan.data.withColumn("_lag", F.lag(value).over(scan.window()))
    out = scan.carry(local, {"_clast": F.max_by(value, order)}, {"_clast": F.last}, frame=(-1, -1))
    return out.select(order, key, value, F.coalesce("_lag", "_clast").cast("int").alias("prev_vc"))


def jumps(rows: DataFrame, threshold: int = 10, value: str = "vc") -> DataFrame:
    """Rows that differ from ``prev_vc`` by more than ``threshold``; a missing one counts as 0."""
    res = rows.withColumn("prev_vc", F.coalesce("prev_vc", F.lit(0)))
    return res.where(F.abs(F.col(value).cast("bigint") - F.col("prev_vc")) > threshold)


def jump_alert(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "vc",
               threshold: int = 10, partitions: int | None = None) -> DataFrame:
    """Rows whose value differs from the key's previous value by more than ``threshold``.

    The first value of a key is compared with 0.
    """
    return jumps(previous_value(df, key, order, value, partitions), threshold, value)


def _with_top_k(scan: KeyedScan, cur: DataFrame, k: int, value: str) -> DataFrame:
    """Add ``top{k}`` to ``cur``, the scan's rows.

    Inserting v into a sorted top list gives ``t1' = max(t1, v)`` and
    ``t_m' = max(t_m, min(v, t_{m-1}))``; unrolled, every level is a running
    maximum: ``t_m(i) = max over j <= i of min(v_j, t_{m-1}(j-1))``. So the
    top k is k running-max windows, each reading the level above it one row
    back, all in the JVM. A chunk starts from the top k of the key's earlier
    chunks (a bounded carry).
    """
    key = scan.keys[0]
    # Top k of each (key, chunk): a per-group limit, planned as WindowGroupLimit.
    rank = F.row_number().over(Window.partitionBy(*scan.part_cols).orderBy(F.col(value).desc()))
    tops = scan.data.withColumn("_r", rank).where(F.col("_r") <= k)
    summ = scan.spanning(tops.groupBy(*scan.part_cols).agg(F.collect_list(value).alias("_top")))
    w = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = summ.select(
        *scan.part_cols,
        F.slice(F.sort_array(F.flatten(F.collect_list("_top").over(w)), asc=False), 1, k).alias("_carry"),
    ).where(F.size("_carry") > 0)
    cur = cur.join(F.broadcast(carried), on=scan.part_cols, how="left")
    win, run = scan.window(), scan.running()
    v = F.col(value)
    for m in range(1, k + 1):
        start = F.get(F.col("_carry"), m - 1)
        if m == 1:
            x = v
        else:
            above = F.coalesce(F.lag(f"_t{m - 1}").over(win), F.get(F.col("_carry"), m - 2))
            x = F.when(above.isNotNull(), F.least(v, above))
        cur = cur.withColumn(f"_x{m}", x).withColumn(f"_t{m}", F.greatest(F.max(f"_x{m}").over(run), start))
    top = F.filter(F.array(*[F.col(f"_t{m}") for m in range(1, k + 1)]), lambda t: t.isNotNull())
    return cur.withColumn(f"top{k}", top.cast("array<int>"))


def running_top_k(df: DataFrame, k: int = 3, key: str = "sensor_id", order: str = "seq",
                  value: str = "vc", partitions: int | None = None) -> DataFrame:
    """After each row, the key's ``k`` highest values so far, descending, ties kept."""
    scan = KeyedScan(_levels(df, value, key, order), [key], [order], partitions)
    return _with_top_k(scan, scan.data, k, value).select(order, key, f"top{k}")


def running_stats(df: DataFrame, k: int = 3, key: str = "sensor_id", order: str = "seq",
                  value: str = "vc", partitions: int | None = None) -> DataFrame:
    """After each row, the key's value count ``n``, ``vc_sum`` and ``k`` highest values so far, in one scan."""
    scan = KeyedScan(_levels(df, value, key, order), [key], [order], partitions)
    v = F.col(value).cast("bigint")
    w = scan.running()
    local = scan.data.withColumn("_s", F.sum(v).over(w)).withColumn("_n", F.count(v).over(w))
    out = scan.carry(local, {"_cs": F.sum(v), "_cn": F.count(v)}, {"_cs": F.sum, "_cn": F.sum}, source=scan.data)
    return _with_top_k(scan, out, k, value).select(
        order, key,
        (F.coalesce("_cn", F.lit(0)) + F.col("_n")).alias("n"),
        (F.coalesce("_cs", F.lit(0)) + F.col("_s")).alias("vc_sum"),
        f"top{k}",
    )


def dedup_first(df: DataFrame, keys: tuple[str, ...] = ("sensor_id", "vc"), order: str = "seq") -> DataFrame:
    """The whole first-arriving row of each key combination (null is its own key).

    ``min_by`` is a partial aggregate, so a hot key is reduced on the map side.
    """
    rest = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, "_first.*")
