"""Results that depend on a key's earlier rows, on a stream, with the state in Spark's own store.

Each micro-batch hands a key's new rows, in order, to a fold together with what the key
left behind; results are appended and the new state is committed with the batch, so a
restarted stream neither loses nor repeats anything. A key's rows of one micro-batch
are in one task: bound a micro-batch with ``replay(slices=...)`` or the source's own limits.
Small keys that grow in number with the log, such as transactions, are dealt to ``PARTS``
groups, and a fold handles all keys of a group at once.

Batches must follow each other in arrival order; ``eventide.streaming.replay`` feeds a
stored log that way.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

import eventide
from eventide.config import scratch_scope
from eventide.functions import arrival_ms, event_time, tumble_start
from eventide.operators.reconcile import payments, receipts_with_id
from eventide.plans import global_prefix_max
from eventide.plans.ordered import chunk_count
from eventide.sinks.topic import alert_messages
from eventide.streaming.jobs import ingest_feed
from eventide.streaming.runner import run_available
from eventide.streaming.sinks import BatchTable, UpsertTable

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS = "spark.sql.shuffle.partitions"
MISSING = -2**63  # stands for a null number inside folds, so that columns stay whole numbers
PARTS = 1024  # groups of small keys; a checkpoint holds for one number only
ROWS = 20_000  # rows of a key that a fold takes at once
CHUNK_ROWS = 500_000  # rows of a micro-batch from which its ordered scan gets more chunks than the session has cores

# Takes the key, its state (None at first), its rows in order and a time up to which no earlier
# row can come any more; returns results, the new state (None to forget the key) and the
# time at which to call again without rows (None for never).
Fold = Callable[[tuple, tuple | None, pd.DataFrame, int], tuple[pd.DataFrame, tuple | None, int | None]]


class PerKey(StatefulProcessor):
    """One value of state per key, changed by a fold over the key's rows."""

    def __init__(self, schema: str, fold: Fold, columns: list[str], order: list[str]) -> None:
        self.schema, self.fold, self.columns, self.order = schema, fold, columns, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getValueState("held", self.schema)

    def _steps(self, key: tuple, rows: pd.DataFrame, passed: int) -> Iterator[pd.DataFrame]:
        before = after = tuple(self.held.get()) if self.held.exists() else None
        for at in range(0, max(len(rows), 1), ROWS):
            last = at + ROWS >= len(rows)  # the time has passed only when all rows are in
            found, after, wake = self.fold(key, after, rows.iloc[at:at + ROWS].reset_index(drop=True), passed if last else 0)
            if len(found):
                yield found
        if after is None and before is not None:
            self.held.clear()
        elif after is not before:
            self.held.update(after)
        if wake is not None:
            self.handle.registerTimer(max(wake, passed + 1))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        whole = pd.concat([r[self.columns] for r in rows], ignore_index=True).sort_values(self.order, ignore_index=True)
        yield from self._steps(key, whole, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._steps(key, pd.DataFrame(columns=self.columns), timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """What a stateful query takes over when it is defined and started.

    That is the store that keyed state needs, a state partition per core, and this package's place for the
    Python process that prepares the query beside Spark's driver: files shipped to executors don't reach it.
    """
    new = {STORE: ROCKS, PARTITIONS: str(min(int(spark.conf.get(PARTITIONS)), max(2, spark.sparkContext.defaultParallelism)))}
    old = {name: spark.conf.get(name) for name in new}
    environment = spark.sparkContext.environment
    search = environment.get("PYTHONPATH")
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, [os.path.dirname(os.path.dirname(eventide.__file__)), search]))
    try:
        for name, value in new.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
        environment.pop("PYTHONPATH")
        if search is not None:
            environment["PYTHONPATH"] = search


def run_fold(rows: DataFrame, keys: list[str], order: list[str], fold: Fold, state: str, schema: str,
             out: str | Callable[[DataFrame, int], None], checkpoint: str, timers: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that appends a fold's results to ``out``, or hands each batch of them to it.

    With ``timers``, ``rows`` must have a watermark on event_time.
    """
    processor = PerKey(state, fold, [c for c in rows.columns if c != "event_time"], order)
    with state_settings(rows.sparkSession):
        found = rows.groupBy(*keys).transformWithStateInPandas(processor, schema, "append", "eventTime" if timers else "none")
        query = found.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
        return query.foreachBatch(out).start() if callable(out) else query.format("parquet").start(out)


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with the group, ``part``, that a small key shares with others."""
    return rows.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(PARTS)))


def lists(rows: list[tuple]) -> tuple | None:
    """Rows of state as one list per column, or None if there are none."""
    return tuple(map(list, zip(*rows))) or None


def jump_alerts(readings: DataFrame, out: str, checkpoint: str, threshold: int = 10, **kw) -> StreamingQuery:
    """Readings whose level differs from the sensor's previous one by more than ``threshold``; the first is compared with 0."""
    def fold(key, state, rows, passed):
        levels = rows["vc"].to_numpy("int64")
        before = np.concatenate([[state[0] if state else 0], levels[:-1]])
        found = rows.assign(prev_vc=before)[np.abs(levels - before) > threshold]
        return found[["seq", "sensor_id", "vc", "prev_vc"]], (int(levels[-1]),), None

    return run_fold(readings.where("vc IS NOT NULL").select("sensor_id", "vc", "seq"), ["sensor_id"], ["seq"], fold, "vc int",
                    "seq long, sensor_id string, vc int, prev_vc int", out, checkpoint, **kw)


def feed_alerts(lines: DataFrame, send: Callable[[DataFrame, int], None], store: str, checkpoint: str, threshold: int = 10,
                trigger: dict | None = None) -> StreamingQuery:
    """Watch landed feed lines and publish a message for every level that differs from the sensor's last by more than ``threshold``.

    Lines are taken in order of file name and line number, so files must land in order of their names. What has
    landed is parsed first: readings and the quarantine of invalid lines are kept in ``store``. A sensor's
    first level is compared with 0. ``send`` gets the messages (key, value) of a micro-batch with its number, and
    the same ones under the same number if the batch is repeated after a failure.
    """
    def fold(key, state, rows, passed):
        levels = rows["vc"].to_numpy("int64")
        before = np.concatenate([[state[0] if state else 0], levels[:-1]])
        return rows.assign(prev_vc=before)[np.abs(levels - before) > threshold], (int(levels[-1]),), None

    spark, good = lines.sparkSession, f"{store}/readings"
    run_available(ingest_feed(lines, good, f"{store}/quarantine", f"{checkpoint}_lines"))
    schema = "file_name string, line_no int, sensor_id string, ts long, vc int"
    readings = spark.readStream.schema(schema).parquet(f"{good}/batch_id=*")
    return run_fold(readings, ["sensor_id"], ["file_name", "line_no"], fold, "vc int", f"{schema}, prev_vc int",
                    lambda alerts, batch_id: send(alert_messages(alerts), batch_id), checkpoint, trigger=trigger)


def running_highest(levels: np.ndarray, before: list[int], k: int) -> list[list[int]]:
    """After each level, the ``k`` highest so far, highest first, where ``before`` are the highest of earlier rows."""
    low, entering, columns = np.iinfo(np.int64).min, levels, []
    for held in [*before, *[low] * k][:k]:
        top = np.maximum.accumulate(np.concatenate([[held], entering]))
        entering = np.minimum(entering, top[:-1])  # what each level pushes down to the next place
        columns.append(top[1:])
    return [[v for v in row if v != low] for row in np.stack(columns, axis=1).tolist()]


def running_stats(readings: DataFrame, out: str, checkpoint: str, k: int = 3, **kw) -> StreamingQuery:
    """After each reading, the sensor's level sum, mean and ``k`` highest levels so far."""
    def fold(key, state, rows, passed):
        n, total, highest = state or (0, 0, [])
        levels = rows["vc"].to_numpy("int64")
        sums, tops = total + np.cumsum(levels), running_highest(levels, list(highest), k)
        counts = n + np.arange(1, len(levels) + 1)
        found = pd.DataFrame({"seq": rows["seq"], "sensor_id": key[0], "vc_sum": sums, "vc_avg": sums / counts, f"top{k}": tops})
        return found, (int(counts[-1]), int(sums[-1]), tops[-1]), None

    return run_fold(readings.where("vc IS NOT NULL").select("sensor_id", "vc", "seq"), ["sensor_id"], ["seq"], fold,
                    "n long, total long, highest array<long>", f"seq long, sensor_id string, vc_sum long, vc_avg double, top{k} array<int>",
                    out, checkpoint, **kw)


def first_per_group(readings: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """First reading of each sensor and level, emitted once and never again; a missing level (null) is a level like any other."""
    def fold(part, state, rows, passed):
        seen = set(zip(*state or ()))
        first = rows.drop_duplicates(["sensor_id", "level"])
        groups = list(zip(first["sensor_id"], first["level"]))
        first = first[[group not in seen for group in groups]]
        found = pd.DataFrame({"sensor_id": first["sensor_id"], "ts": first["ts"], "vc": [int(v) if v else None for v in first["level"]],
                              "seq": first["seq"]}).astype({"vc": "Int64"})
        return found, lists(list(seen.union(groups))) if len(found) else state, None

    rows = readings.select("sensor_id", F.coalesce(F.col("vc").cast("string"), F.lit("")).alias("level"), "ts", "seq")
    return run_fold(dealt(rows, "sensor_id", "level"), ["part"], ["seq"], fold, "sensor_id array<string>, level array<string>",
                    "sensor_id string, ts long, vc int, seq long", out, checkpoint, **kw)


def sliding_counts(readings: DataFrame, out: str, checkpoint: str, size: int = 5, slide: int = 2, **kw) -> StreamingQuery:
    """At every ``slide``-th reading of a sensor, the sum of its last ``size`` levels."""
    def fold(key, state, rows, passed):
        n, last = state or (0, [])
        levels = np.concatenate([np.array(last, np.int64), rows["vc"].to_numpy("int64")])
        sums, held = np.concatenate([[0], np.cumsum(levels)]), len(last)
        ends = np.arange(held + 1, len(levels) + 1)
        numbers = n + ends - held
        fires = numbers % slide == 0
        ends, numbers = ends[fires], numbers[fires]
        width = np.minimum(numbers, size)
        found = pd.DataFrame({"sensor_id": key[0], "n": numbers, "rows": width, "vc_sum": sums[ends] - sums[ends - width]})
        return found, (n + len(rows), levels[-size:].tolist()), None

    return run_fold(readings.where("vc IS NOT NULL").select("sensor_id", "vc", "seq"), ["sensor_id"], ["seq"], fold,
                    "n long, last array<long>", "sensor_id string, n long, rows int, vc_sum long", out, checkpoint, **kw)


def match_once(orders: DataFrame, receipts: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Payments and receipts matched over one waiting place per transaction, which both streams share.

    A row matches the waiting one if that is from the other stream, and both are used up;
    otherwise it takes the place. Rows come by time, payments before receipts.
    """
    free = -1

    def fold(part, state, rows, passed):
        places = {tx: place for tx, *place in zip(*state)} if state else {}
        found = []
        for tx, now_side, now_order, now in zip(*(rows[c].tolist() for c in ("tx_id", "side", "order_id", "ts"))):
            side, order, at, matches = places.get(tx, (free, 0, 0, 0))
            if side in (free, now_side):
                places[tx] = now_side, now_order, now, matches
                continue
            paid, received = ((order, at), now) if side == 0 else ((now_order, now), at)
            found.append((tx, matches + 1, None if paid[0] == MISSING else paid[0], paid[1], received))
            places[tx] = free, 0, 0, matches + 1
        frame = pd.DataFrame(found, columns=["tx_id", "match_no", "order_id", "order_ts", "receipt_ts"], dtype=object)
        return frame, lists([(tx, *place) for tx, place in places.items()]), None

    missing = F.lit(MISSING).cast("long")
    both = payments(orders).select("tx_id", F.lit(0).alias("side"), F.coalesce("order_id", missing).alias("order_id"), "ts").unionAll(
        receipts_with_id(receipts).select("tx_id", F.lit(1), missing, "ts"))
    return run_fold(dealt(both, "tx_id"), ["part"], ["ts", "side", "order_id"], fold,
                    "tx_id array<string>, side array<int>, order_id array<long>, ts array<long>, matches array<int>",
                    "tx_id string, match_no int, order_id long, order_ts long, receipt_ts long", out, checkpoint, **kw)


def batch_chunks(rows: DataFrame) -> int:
    """Chunks for an ordered scan of a micro-batch: one per core, more if it is large. A small batch spends its time on starting tasks."""
    cores = max(2, rows.sparkSession.sparkContext.defaultParallelism)
    return min(chunk_count(rows), max(cores, -(-rows.count() // CHUNK_ROWS)))


def split_late(readings: DataFrame, on_time: str, late: str, checkpoint: str, allowed: int, size: int | None = None,
               trigger: dict | None = None) -> StreamingQuery:
    """Divert late readings to a side table before any watermark can drop them, and pass all others on.

    A reading is late if its time (or, given ``size``, the end of its window) is ``allowed`` ms or more
    behind the latest time that any sensor had reported before; without ``size``, more than that. That
    latest time is kept in a table of one row per batch, so it outlives a restart. Both outputs carry it as ``reached``.
    Readings without a level are ignored.
    """
    good, bad, marks = BatchTable(on_time), BatchTable(late), UpsertTable(on_time.rstrip("/") + "_reached", [])

    def batch(df: DataFrame, batch_id: int) -> None:
        with scratch_scope(df.sparkSession):
            before = marks.read(df.sparkSession, "reached long", before=batch_id).first()
            before = F.lit(before.reached if before else None).cast("long")
            rows = df.where("vc IS NOT NULL").select("sensor_id", "ts", "vc", "seq")
            rows = global_prefix_max(rows, "ts", "seq", "reached", batch_chunks(rows))
            rows = rows.withColumn("reached", F.greatest("reached", before)).persist()
            ends = F.col("ts") if size is None else tumble_start(F.col("ts"), size) + size
            behind = F.col("reached") - ends
            is_late = F.coalesce(behind > allowed if size is None else behind >= allowed, F.lit(False))
            good.write(rows.where(~is_late), batch_id)
            bad.write(rows.where(is_late), batch_id)
            marks.write(rows.agg(F.greatest(F.max("ts"), before).alias("reached")), batch_id)
            rows.unpersist()

    return readings.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).foreachBatch(batch).start()


def _on_time(readings: DataFrame, out: str, checkpoint: str, allowed: int, size: int | None = None) -> DataFrame:
    """Stream of the readings that are not late. What has landed is split first; late ones are in ``out`` + _late."""
    spark, good = readings.sparkSession, out.rstrip("/") + "_on_time"
    run_available(split_late(readings, good, out.rstrip("/") + "_late", checkpoint.rstrip("/") + "_split", allowed, size))
    rows = spark.readStream.schema("sensor_id string, ts long, vc int, seq long, reached long").parquet(f"{good}/batch_id=*")
    # The latest time of any sensor once the row has arrived never goes back, so no row is late for it.
    return rows.withColumnRenamed("reached", "before").withColumn("reached", F.greatest("before", "ts"))


def allowed_lateness(readings: DataFrame, out: str, checkpoint: str, size: int = 5000, delay: int = 2000, lateness: int = 3000, **kw) -> StreamingQuery:
    """Counts per sensor and window, fired when the watermark passes the window and again for each allowed late row.

    The watermark is ``delay`` ms behind the latest time of any sensor. Rows later than ``lateness`` after it
    are in ``out`` + _late. A window stays in state until its lateness is over.
    """
    def fold(part, state, rows, passed):
        passed = max([passed, *(rows["reached"].tail(1) - delay).tolist()])
        windows = {(sensor, start): (count, fired) for sensor, start, count, fired in zip(*state or ())}
        sensors = rows["sensor_id"].astype(object).where(rows["sensor_id"].notna(), None)
        new = Counter(zip(sensors, rows["window_start"].tolist(), (rows["behind"] >= 0).tolist()))
        found, left = [], []
        for sensor, start in windows | dict.fromkeys(key[:2] for key in new):
            count, fired = windows.get((sensor, start), (0, 0))
            count, late, end = count + new[sensor, start, False], new[sensor, start, True], start + size
            if count and not fired and (late or end <= passed):
                fired = 1
                found.append((sensor, start, fired, count))
            found += [(sensor, start, fired + n, count + n) for n in range(1, late + 1)]
            if end + lateness > passed:
                left.append((sensor, start, count + late, fired + late))
        frame = pd.DataFrame(found, columns=["sensor_id", "window_start", "firing", "cnt"])
        wake = min((start + size + (lateness if fired else 0) for _, start, _, fired in left), default=None)
        return frame, lists(left), wake

    keys = ["sensor_id", "window_start"]
    rows = _on_time(readings, out, checkpoint, delay + lateness, size)
    start = tumble_start(F.col("ts"), size)
    # A row's own arrival can't have closed its window, so only rows that came before it count.
    behind = F.coalesce(F.col("before") - delay - start - size, F.lit(-1)).alias("behind")
    rows = rows.select("sensor_id", start.alias("window_start"), "seq", behind, "reached",
                       event_time("reached").alias("event_time")).withWatermark("event_time", f"{delay} milliseconds")
    return run_fold(dealt(rows, *keys), ["part"], ["seq"], fold,
                    "sensor_id array<string>, window_start array<long>, count array<long>, fired array<long>",
                    "sensor_id string, window_start long, firing int, cnt long", out, checkpoint, timers=True, **kw)


# Takes the latest high readings as (ts, seq), whether the reading just before was high, and a reading
# (ts, seq, level); returns the matches that it ends, as lists of seq, and the two for the next reading.
Step = Callable[[list, bool, tuple[int, int, int]], tuple[list[list[int]], list, bool]]


def _next_step(run: list, after_high: bool, row: tuple[int, int, int]) -> tuple[list[list[int]], list, bool]:
    ts, seq, level = row
    found = [[s for _, s in run[-n:]] + [seq] for n in (2, 3) if after_high and 48 <= level <= 52 and len(run) >= n]
    high = level >= 50
    return found, [*run, (ts, seq)][-3:] if high else run, high


def _until_step(run: list, after_high: bool, row: tuple[int, int, int]) -> tuple[list[list[int]], list, bool]:
    ts, seq, level = row
    if level >= 150:
        return [], [], False
    if level < 50:
        return [], run, False
    run = [r for r in run if ts - r[0] < 10_000] + [(ts, seq)]
    return [[s for _, s in run[at:]] for at in range(len(run) - 1)], run, True


def pattern_matches(readings: DataFrame, out: str, checkpoint: str, step: Step, delay: int = 5000, **kw) -> StreamingQuery:
    """Matches of a pattern over each sensor's readings in order of time, each emitted once.

    A reading waits in state until no earlier one can come any more: until some sensor is more
    than ``delay`` ms ahead of it. Readings later than that are in ``out`` + _late.
    """
    def fold(key, state, rows, passed):
        *waiting, run_ts, run_seq, high = state or ([], [], [], [], [], False)
        run, found = list(zip(run_ts, run_seq)), []
        waiting = sorted([*zip(*waiting), *zip(*(rows[c].tolist() for c in ("ts", "seq", "vc")))])
        passed = max([passed, *(rows["reached"] - delay - 1).tolist()])
        ready = bisect_right(waiting, passed, key=lambda r: r[0])
        for row in waiting[:ready]:
            ended, run, high = step(run, high, row)
            found += ended
        rest = waiting[ready:]
        after = (*([r[i] for r in rest] for i in range(3)), [r[0] for r in run], [r[1] for r in run], high)
        return pd.DataFrame({"sensor_id": key[0], "seqs": pd.Series(found, dtype=object)}), after, rest[0][0] if rest else None

    rows = _on_time(readings, out, checkpoint, delay).select(
        "sensor_id", "ts", "seq", "vc", "reached", event_time("reached").alias("event_time")).withWatermark("event_time", f"{delay + 1} milliseconds")
    return run_fold(rows, ["sensor_id"], ["seq"], fold,
                    "ts array<long>, seq array<long>, vc array<int>, run_ts array<long>, run_seq array<long>, high boolean",
                    "sensor_id string, seqs array<long>", out, checkpoint, timers=True, **kw)


def next_matches(readings: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Two or three high readings in a row, other readings between them aside, directly followed by one near level 50."""
    return pattern_matches(readings, out, checkpoint, _next_step, **kw)


def until_matches(readings: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Runs of at least two high readings within ten seconds that no overflow reading interrupts."""
    return pattern_matches(readings, out, checkpoint, _until_step, **kw)


def dynamic_sessions(readings: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Sessions of each sensor by arrival time, where a reading keeps its session open for as many seconds as its level."""
    def fold(key, state, rows, passed):
        begin, end, count, total = state or (None, None, 0, 0)
        found = []
        for at, level in zip(rows["at"].tolist(), rows["vc"].tolist()):
            if count and at > end:
                found.append((key[0], begin, end, count, total))
                count = total = 0
            begin, end = (begin, max(end, at + level * 1000)) if count else (at, at + level * 1000)
            count, total = count + 1, total + level
        if count and passed > end:
            found.append((key[0], begin, end, count, total))
            count = 0
        frame = pd.DataFrame(found, columns=["sensor_id", "window_start", "window_end", "cnt", "vc_sum"])
        return frame, (begin, end, count, total) if count else None, end + 1 if count else None

    rows = readings.where("vc > 0").select("sensor_id", "seq", arrival_ms("seq").alias("at"), "vc").withColumn(
        "event_time", event_time("at")).withWatermark("event_time", "1 millisecond")
    return run_fold(rows, ["sensor_id"], ["seq"], fold, "begin long, end long, count long, total long",
                    "sensor_id string, window_start long, window_end long, cnt long, vc_sum long", out, checkpoint, timers=True, **kw)


def timers_after(readings: DataFrame, out: str, checkpoint: str, delay: int = 5000, lateness: int = 1_800_000, **kw) -> StreamingQuery:
    """A timer ``delay`` ms after each reading's time; equal timers of a sensor fire once, also when a late reading sets one again.

    Fired timers are remembered for ``lateness`` ms. Readings later than that set none and are in ``out`` + _late.
    """
    def fold(key, state, rows, passed):
        passed = max([passed, *rows["reached"].tail(1).tolist()])
        waiting, fired = map(set, state or ((), ()))
        waiting |= set((rows["ts"] + delay).tolist()) - fired
        due = sorted(t for t in waiting if t <= passed)
        waiting -= set(due)
        fired = {t for t in fired.union(due) if t >= passed - lateness}
        wake = min(waiting) if waiting else max(fired) + lateness + 1 if fired else None
        frame = pd.DataFrame({"sensor_id": key[0], "timer_ts": np.array(due, np.int64)})
        return frame, (sorted(waiting), sorted(fired)) if waiting or fired else None, wake

    rows = _on_time(readings, out, checkpoint, lateness).select("sensor_id", "ts", "seq", "reached", event_time("reached").alias("event_time"))
    return run_fold(rows.withWatermark("event_time", "1 millisecond"), ["sensor_id"], ["seq"], fold, "waiting array<long>, fired array<long>",
                    "sensor_id string, timer_ts long", out, checkpoint, timers=True, **kw)


def heartbeats(readings: DataFrame, out: str, checkpoint: str, step: int = 200, horizon: int = 1000, **kw) -> StreamingQuery:
    """Beats every ``step`` ms of arrival time after each reading, up to ``horizon``; equal beats of a sensor are one."""
    def fold(key, state, rows, passed):
        passed = max([passed, *rows["at"].tail(1).tolist()])  # later readings only set later beats
        new = rows["at"].to_numpy("int64")[:, None] + np.arange(step, horizon + 1, step)
        beats = np.unique(np.concatenate([np.array(state[0] if state else [], np.int64), new.ravel()]))
        due = np.searchsorted(beats, passed, "right")
        left = beats[due:].tolist()
        return pd.DataFrame({"sensor_id": key[0], "timer_ts": beats[:due]}), (left,) if left else None, left[0] if left else None

    rows = readings.where("vc IS NOT NULL").select("sensor_id", arrival_ms("seq").alias("at")).withColumn("event_time", event_time("at"))
    return run_fold(rows.withWatermark("event_time", "1 millisecond"), ["sensor_id"], ["at"], fold, "beats array<long>",
                    "sensor_id string, timer_ts long", out, checkpoint, timers=True, **kw)


def outages(readings: DataFrame, out: str, checkpoint: str, silence: int = 60_000, trigger: dict | None = None) -> StreamingQuery:
    """Sensors silent for more than ``silence`` ms of arrival time: one timer per sensor, set anew by every reading.

    An outage is reported while the sensor is still silent, and gets ``back_at`` once it reports again:
    ``out`` is an upsert table by sensor_id and last_seen.
    """
    def fold(key, state, rows, passed):
        last, reported = state or (None, False)
        times = [t for t in [last] if t is not None] + rows["at"].tolist()
        found = [(key[0], a, a + silence, b) for a, b in zip(times, times[1:]) if b - a > silence]
        reported = reported and len(times) == 1
        last = times[-1]
        if not reported and passed >= last + silence:
            found.append((key[0], last, last + silence, None))
            reported = True
        frame = pd.DataFrame(found, columns=["sensor_id", "last_seen", "alert_ts", "back_at"]).astype({"back_at": "Int64"})
        return frame, (last, reported), None if reported else last + silence

    rows = readings.select("sensor_id", "seq", arrival_ms("seq").alias("at")).withColumn(
        "event_time", event_time("at")).withWatermark("event_time", "1 millisecond")
    table = UpsertTable(out, ["sensor_id", "last_seen"])
    return run_fold(rows, ["sensor_id"], ["seq"], fold, "last long, reported boolean",
                    "sensor_id string, last_seen long, alert_ts long, back_at long", table.write, checkpoint, timers=True, trigger=trigger)


def unmatched(orders: DataFrame, receipts: DataFrame, out: str, checkpoint: str, within: int = 3600, **kw) -> StreamingQuery:
    """Payments without a receipt and receipts without a payment, reported once no counterpart within ``within`` seconds can come.

    Repeats add nothing, and a row is forgotten when its time is over.
    """
    def fold(part, state, rows, passed):
        held: dict[str, dict[tuple, bool]] = {}
        for tx, side, order, ts, paired in zip(*state or ()):
            held.setdefault(tx, {})[side, order, ts] = paired
        for tx, *row in zip(*(rows[c].tolist() for c in ("tx_id", "side", "order_id", "ts"))):
            own, row = held.setdefault(tx, {}), tuple(row)
            near = [other for other in own if other[0] != row[0] and abs(other[2] - row[2]) <= within]
            own[row] = own.get(row, False) or bool(near)
            own |= dict.fromkeys(near, True)
        # Rows come in order of time, so the last one tells how far it has passed.
        passed = max([passed, *(rows["ts"].tail(1) * 1000).tolist()])
        found, left = [], []
        for tx, own in held.items():
            for (side, order, ts), paired in own.items():
                if (ts + within) * 1000 >= passed:
                    left.append((tx, side, order, ts, paired))
                elif not paired:
                    found.append(("receipt" if side else "order", tx, None if order == MISSING else order, ts))
        frame = pd.DataFrame(found, columns=["side", "tx_id", "order_id", "ts"], dtype=object)
        return frame, lists(left), (min(r[3] for r in left) + within) * 1000 + 1 if left else None

    missing, none = F.lit(MISSING).cast("long"), F.array().cast("array<int>")
    both = (orders.select("tx_id", F.when((F.col("event_type") == "pay") & (F.col("tx_id") != ""), F.array(F.lit(0))).otherwise(none).alias("sides"),
                          F.coalesce("order_id", missing).alias("order_id"), "ts")
            .unionAll(receipts.select("tx_id", F.when(F.col("tx_id") != "", F.array(F.lit(1))).otherwise(none), missing, "ts")))
    # Every row moves the time on. Those of neither side go only after the watermark has seen them: a filter would run before it.
    rows = both.withColumn("event_time", event_time("ts", "s")).withWatermark("event_time", "1 millisecond").select(
        "tx_id", F.explode("sides").alias("side"), "order_id", "ts", "event_time")
    return run_fold(dealt(rows, "tx_id"), ["part"], ["ts"], fold,
                    "tx_id array<string>, side array<int>, order_id array<long>, ts array<long>, paired array<boolean>",
                    "side string, tx_id string, order_id long, ts long", out, checkpoint, timers=True, **kw)
