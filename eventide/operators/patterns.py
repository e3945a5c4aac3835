"""Event-sequence pattern matching (CEP) over sensor readings.

Input handling shared by every pattern: rows with a null level are removed,
then late rows - a row is late when ``ts < M - 5000``, with ``M`` the largest
event time among earlier arrivals of any sensor. Each sensor's remaining rows
are taken in ``(ts, seq)`` order. Every match is emitted, overlapping ones
included, as ``sensor_id, seqs``.

Stage predicates are boolean ``Column`` expressions; the default ones are
``HIGH`` (A: ``vc >= 50``), ``LOW`` (B: ``vc < 20``), ``NEAR_50`` (N) and
``OVERFLOW`` (stop: ``vc >= 150``).

Plans: sensor order comes from :class:`eventide.plans.KeyedScan`, so a busy
sensor is split over chunks. Patterns bounded by a count (the previous k
rows, the next row) carry that many rows across chunk boundaries. Patterns
bounded by time (``within``) copy a halo of rows - those closer than
``within`` to the next chunk's first row - into that chunk, so each chunk
sees every row a match ending in it can start from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.plans import BUCKET, CHUNK, KeyedScan, global_prefix_max

# Stage predicates as SQL conditions (a Column or a condition string is accepted).
HIGH = "vc >= 50"
LOW = "vc < 20"
NEAR_50 = "vc >= 48 AND vc <= 52"
OVERFLOW = "vc >= 150"

Cond = Column | str


def _c(cond: Cond) -> Column:
    return F.expr(cond) if isinstance(cond, str) else cond

KEY = "sensor_id"
ORDER = ["ts", "seq"]


def on_time_readings(df: DataFrame, delay: int = 5000, partitions: int | None = None) -> DataFrame:
    """Readings that are neither null-level nor late for an event-time watermark of ``delay`` ms."""
    rows = df.where(F.col("vc").isNotNull()).select(KEY, "ts", "vc", "seq")
    m = global_prefix_max(rows, "ts", "seq", "_m", partitions)
    return m.where(F.col("_m").isNull() | (F.col("ts") >= F.col("_m") - delay)).drop("_m")


def _matches(df: DataFrame, seqs: Column) -> DataFrame:
    return df.select(KEY, seqs.cast("array<bigint>").alias("seqs"))


def single(df: DataFrame, cond: Cond = HIGH) -> DataFrame:
    """One-row pattern: every row meeting ``cond``."""
    return _matches(on_time_readings(df).where(_c(cond)), F.array("seq"))


def previous_rows(scan: KeyedScan, df: DataFrame, k: int, fields: list[str], name: str,
                  source: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the key's previous ``k`` rows of ``df`` (oldest first) as structs of ``fields``.

    ``df`` must be rows of ``scan.data`` (possibly filtered); earlier chunks
    contribute their last rows through the carry table. Give the same rows as
    stored in ``source`` if ``df`` has derived columns: they are then not computed twice.
    """
    w = scan.window()

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_lrn", F.row_number().over(w)).withColumn(
            "_m", F.count(F.lit(1)).over(Window.partitionBy(*scan.part_cols)))

    item = F.struct(*[F.col(c) for c in scan.order + [f for f in fields if f not in scan.order]])
    local = numbered(df.withColumn("_loc", F.collect_list(item).over(w.rowsBetween(-k, -1))))
    tail = F.collect_list(F.when(F.col("_lrn") > F.col("_m") - k, item))
    out = scan.carry(local, {"_tail": tail}, {"_tail": lambda c: F.collect_list(c)}, frame=(-k, -1),
                     source=numbered(df if source is None else source))
    carried = F.array_sort(F.flatten(F.coalesce("_tail", F.array())))
    merged = F.when(F.col("_lrn") <= k, F.concat(carried, F.col("_loc"))).otherwise(F.col("_loc"))
    clipped = F.when(F.size(merged) > k, F.slice(merged, -k, k)).otherwise(merged)
    return out.withColumn(name, clipped).drop("_loc", "_lrn", "_m", "_tail")


def next_row(scan: KeyedScan, df: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Add ``name``: the key's next row of ``df`` in scan order (null for the last), as a struct."""
    w = scan.window()
    item = F.struct(*[F.col(c) for c in scan.order + [f for f in fields if f not in scan.order]])
    local = df.withColumn("_lead", F.lead(item).over(w)).withColumn(
        "_lrn_desc", F.row_number().over(Window.partitionBy(*scan.part_cols).orderBy(
            *[F.col(c).desc() for c in scan.order]))
    )
    out = scan.carry(local, {"_next_chunk_row": F.min(item)}, {"_next_chunk_row": F.last}, frame=(1, 1), source=df)
    nxt = F.coalesce("_lead", F.when(F.col("_lrn_desc") == 1, F.col("_next_chunk_row")))
    return out.withColumn(name, nxt).drop("_lead", "_lrn_desc", "_next_chunk_row")


def with_halo(scan: KeyedScan, df: DataFrame, within: int, time: str = "ts") -> DataFrame:
    """``df`` plus copies (``_halo`` true) of rows within ``within`` of a later chunk's first row.

    A row of chunk c is copied into each later chunk c' of its key whose first
    time is less than ``time + within``; those chunks are consecutive after c
    and found from a summary of at most two rows per chunk.
    """
    keys = scan.keys
    bounds = df.groupBy(*scan.part_cols).agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
    # Keys spanning several chunks are each chunk's first or last key: <= 2 rows per chunk.
    spans = scan.spanning(bounds)
    a = spans.alias("a")
    b = spans.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [
        F.col(f"b.{CHUNK}") > F.col(f"a.{CHUNK}"),
        F.col(f"b._first") < F.col("a._last") + within,
    ]
    targets = a.join(b, cond).groupBy(*[F.col(f"a.{k}").alias(k) for k in keys], F.col(f"a.{CHUNK}").alias(CHUNK)).agg(
        F.collect_list(F.struct(F.col(f"b.{CHUNK}").alias("c"), F.col("b._first").alias("f"))).alias("_targets")
    )
    tagged = df.join(F.broadcast(targets), keys + [CHUNK], "left")
    reach = F.filter(F.coalesce("_targets", F.array()), lambda x: x["f"] < F.col(time) + within)
    copies = (
        tagged.withColumn("_t", F.explode(reach)).withColumn(CHUNK, F.col("_t.c"))
        .withColumn(BUCKET, scan.bucket_for(F.col(CHUNK))).drop("_t", "_targets")
    )
    base = tagged.drop("_targets")
    return base.withColumn("_halo", F.lit(False)).unionByName(copies.withColumn("_halo", F.lit(True)))


def _before_within(scan: KeyedScan, df: DataFrame, within: int, name: str,
                   same: str | None = None, of: Column | None = None) -> DataFrame:
    """Add ``name``: structs (ts, seq) of the key's rows before each row, in order, whose
    time is less than ``within`` earlier; with ``same``, only rows with an equal ``same``,
    and with ``of``, only rows that meet it."""
    halo = with_halo(scan, df, within)
    fields = [F.col("ts"), F.col("seq")] + ([F.col(same).alias("g")] if same else [])
    item = F.struct(*fields) if of is None else F.when(of, F.struct(*fields))
    w = Window.partitionBy(*scan.part_cols).orderBy("ts").rangeBetween(-(within - 1), 0)
    listed = halo.withColumn("_cands", F.collect_list(item).over(w))

    def keep(x: Column) -> Column:
        earlier = (x["ts"] < F.col("ts")) | ((x["ts"] == F.col("ts")) & (x["seq"] < F.col("seq")))
        cond = earlier & (F.col("ts") - x["ts"] < within)
        if same:
            cond = cond & (x["g"] == F.col(same))
        return cond
    picked = F.array_sort(F.filter("_cands", keep))
    return listed.where(~F.col("_halo")).withColumn(name, picked).drop("_cands", "_halo")


def _scan(rows: DataFrame, partitions: int | None) -> KeyedScan:
    return KeyedScan(rows, [KEY], ORDER, partitions)


def times(df: DataFrame, n: int = 2, cond: Cond = HIGH, partitions: int | None = None) -> DataFrame:
    """Exactly ``n`` successive ``cond`` rows (other rows between them skipped)."""
    return times_range(df, n, n, cond, partitions)


def _lengths(low: int, high: int, have: Column) -> Column:
    """Match lengths in [low, high] for which ``have`` earlier rows are enough."""
    return F.filter(F.sequence(F.lit(low), F.lit(high)), lambda n: have >= n - 1)


def _last(arr: str, n: Column) -> Column:
    """The last ``n`` elements of an array column (empty for n = 0)."""
    return F.when(n > 0, F.slice(arr, -n, n)).otherwise(F.slice(arr, 1, 0))


def times_range(df: DataFrame, low: int = 2, high: int = 3, cond: Cond = HIGH,
                partitions: int | None = None) -> DataFrame:
    """Every run of ``low`` to ``high`` successive ``cond`` rows (one pass for all lengths)."""
    scan = _scan(on_time_readings(df, partitions=partitions).where(_c(cond)), partitions)
    prev = previous_rows(scan, scan.data, high - 1, ORDER, "_prev")
    ex = prev.withColumn("_len", F.explode(_lengths(low, high, F.size("_prev"))))
    seqs = F.concat(F.transform(_last("_prev", F.col("_len") - 1), lambda x: x["seq"]), F.array("seq"))
    return _matches(ex, seqs)


def runs_within(df: DataFrame, min_len: int = 1, within: int = 10000, cond: Cond = HIGH,
                stop: Cond | None = None, partitions: int | None = None) -> DataFrame:
    """Every run of at least ``min_len`` successive ``cond`` rows spanning less than ``within`` ms.

    With ``stop``, stop rows split each sensor's rows into segments, belong to
    no match, and a run never crosses one.
    """
    rows = on_time_readings(df, partitions=partitions)
    cond = _c(cond)
    if stop is not None:
        stop = _c(stop)
        scan_all = _scan(rows, partitions)
        stops = scan_all.data.withColumn("_is_stop", F.when(stop, 1).otherwise(0))
        loc = stops.withColumn("_ls", F.sum("_is_stop").over(scan_all.running()))
        seg = scan_all.carry(loc, {"_cs": F.sum("_is_stop")}, {"_cs": F.sum})
        seg = seg.withColumn("_segment", F.coalesce("_cs", F.lit(0)) + F.col("_ls"))
        cands = seg.where(cond & ~stop).select(KEY, "ts", "vc", "seq", "_segment")
        scan = _scan(cands, partitions)
        before = _before_within(scan, scan.data, within, "_before", same="_segment")
    else:
        scan = _scan(rows.where(cond), partitions)
        before = _before_within(scan, scan.data, within, "_before")
    seqs = F.concat(F.transform("_before", lambda x: x["seq"]), F.array("seq"))
    with_seqs = before.withColumn("_all", seqs)
    # Runs ending at this row start at any of its candidates (suffixes of the list).
    starts = F.sequence(F.lit(1), F.greatest(F.size("_all") - min_len + 1, F.lit(0)))
    exploded = with_seqs.withColumn("_start", F.explode(
        F.when(F.size("_all") >= min_len, starts).otherwise(F.array().cast("array<int>"))))
    run = F.slice("_all", F.col("_start"), F.size("_all") - F.col("_start") + 1)
    return _matches(exploded, run)


def pairs_within(df: DataFrame, first: Cond = HIGH, second: Cond = HIGH, within: int = 10000,
                 partitions: int | None = None) -> DataFrame:
    """Every ordered pair (a ``first`` row, a later ``second`` row) less than ``within`` ms apart."""
    rows = on_time_readings(df, partitions=partitions)
    first, second = _c(first), _c(second)
    cands = rows.where(first | second).withColumn("_first", first).withColumn("_second", second)
    scan = _scan(cands, partitions)
    before = _before_within(scan, scan.data, within, "_before", of=F.col("_first"))
    ex = before.where("_second").withColumn("_p", F.explode("_before"))
    return _matches(ex, F.array(F.col("_p.seq"), F.col("seq")))


def followed_by(df: DataFrame, first: Cond = HIGH, then: Cond = LOW, partitions: int | None = None,
                keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Each ``first`` row with the first later ``then`` row of its series (no time limit).

    A series is a sensor, or with no ``keys`` all sensors merged in (ts, seq) order.
    """
    rows = on_time_readings(df, partitions=partitions)
    scan = KeyedScan(rows.withColumn("_then", _c(then)).withColumn("_first", _c(first)), list(keys), ORDER, partitions)
    w = Window.partitionBy(*scan.part_cols).orderBy(*[F.col(c).desc() for c in ORDER]).rowsBetween(
        Window.unboundedPreceding, -1)
    local = scan.data.withColumn("_nb", F.last(F.when(F.col("_then"), F.col("seq")), ignorenulls=True).over(w))
    first_then = F.min_by(F.when(F.col("_then"), F.col("seq")), F.when(F.col("_then"), F.struct(*ORDER)))
    out = scan.carry(local, {"_cnb": first_then},
                     {"_cnb": lambda c: F.last(c, ignorenulls=True)}, frame=(1, Window.unboundedFollowing))
    nb = F.coalesce("_nb", "_cnb")
    return _matches(out.where(F.col("_first") & nb.isNotNull()), F.array("seq", nb))


def loop_then_next(df: DataFrame, low: int = 2, high: int = 3, loop: Cond = HIGH, nxt: Cond = NEAR_50,
                   next_excludes_loop: bool = False, partitions: int | None = None) -> DataFrame:
    """``low``..``high`` successive ``loop`` rows, then the sensor's very next row meeting ``nxt``.

    With ``next_excludes_loop`` (greedy loop) the next row may not meet ``loop``.
    Adds ``_loop_vc`` and ``_next_vc`` for projections of the stages.
    """
    rows = on_time_readings(df, partitions=partitions)
    scan = _scan(rows.withColumn("_loop", _c(loop)).withColumn("_nxt", _c(nxt)), partitions)
    with_next = next_row(scan, scan.data, ["vc", "_loop", "_nxt"], "_next")
    loops = with_next.where("_loop")
    ok = F.col("_next._nxt")
    if next_excludes_loop:
        ok = ok & ~F.col("_next._loop")
    loops = previous_rows(scan, loops, high - 1, ["vc"], "_prev", source=scan.data.where("_loop"))
    ends = loops.where(F.col("_next").isNotNull() & ok)
    ex = ends.withColumn("_len", F.explode(_lengths(low, high, F.size("_prev"))))
    prev = _last("_prev", F.col("_len") - 1)
    seqs = F.concat(F.transform(prev, lambda x: x["seq"]), F.array("seq"), F.array(F.col("_next.seq")))
    vcs = F.concat(F.transform(prev, lambda x: x["vc"]), F.array("vc"))
    return ex.select(
        KEY, seqs.cast("array<bigint>").alias("seqs"),
        vcs.cast("array<int>").alias("_loop_vc"), F.col("_next.vc").cast("int").alias("_next_vc"))


def not_followed_then(df: DataFrame, first: Cond = HIGH, absent: Cond = LOW, then: Cond = HIGH,
                      partitions: int | None = None) -> DataFrame:
    """A ``first`` row whose very next row meets ``then`` and not ``absent``."""
    rows = on_time_readings(df, partitions=partitions)
    scan = _scan(rows.withColumn("_a", _c(first)).withColumn("_ok", _c(then) & ~_c(absent)), partitions)
    with_next = next_row(scan, scan.data, ["_ok"], "_next")
    hit = with_next.where(F.col("_a") & F.col("_next._ok"))
    return _matches(hit, F.array("seq", F.col("_next.seq")))
