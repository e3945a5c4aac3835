"""Streaming jobs. Each takes streaming DataFrames and output locations and
returns the started query; progress and state live in ``checkpoint``, so a
stopped query restarts where it left off without loss or double counting."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions import arrival_ms, epoch, event_time, split_words
from eventide.operators.reconcile import payments, receipts_with_id
from eventide.sources.feed import parse_messages, split_feed
from eventide.sources.tables import number_lines
from eventide.streaming.sinks import BatchTable, UpsertTable


def _start(df: DataFrame, checkpoint: str, mode: str, batch_fn=None, path: str | None = None,
           trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    return w.format("parquet").option("path", path).start()


def upsert_counts(counts: DataFrame, out: str, checkpoint: str, keys: Sequence[str], **kw) -> StreamingQuery:
    """Stateful counts in update mode, merged into an upsert table per key."""
    table = UpsertTable(out, keys)
    return _start(counts, checkpoint, "update", lambda df, bid: table.write(df, bid), **kw)


def word_counts(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(split_words("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"))


def group_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def distinct_page_viewers(behaviour: DataFrame) -> DataFrame:
    """Exact distinct page-viewing users: seen users are kept in de-duplication state."""
    pv = behaviour.where(F.col("behavior") == "pv").select("user_id").dropDuplicates(["user_id"])
    return pv.groupBy().agg(F.count(F.lit(1)).alias("uv"))


def reconcile_stream(orders: DataFrame, receipts: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Stream-stream join on tx_id with no time bound; unmatched rows of both sides stay
    in state. Each side is de-duplicated first, so repeats add nothing."""
    pays = payments(orders).select("order_id", "tx_id").dropDuplicates(["order_id", "tx_id"])
    recs = receipts_with_id(receipts).select(F.col("tx_id").alias("r_tx")).dropDuplicates(["r_tx"])
    matched = pays.join(recs, F.col("tx_id") == F.col("r_tx")).select("order_id", "tx_id")
    return _start(matched, checkpoint, "append", path=out, **kw)


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """Each sensor's row with the largest seq seen so far (order of arrival does not matter)."""
    best = F.max_by(F.struct("ts", "vc", "seq"), F.col("seq"))
    return readings.groupBy("sensor_id").agg(best.alias("_r")).select("sensor_id", "_r.*")


def rising_alerts(readings: DataFrame, out: str, checkpoint: str, delay: int = 5000, **kw) -> StreamingQuery:
    """Per-sensor rising-level alerts with state (last level, pending deadline) and an
    event-time timer on the arrival clock: a deadline fires when a later reading of the
    sensor arrives at or after it, or when the arrival watermark passes it. The watermark
    stays 1 ms behind, so rows of the millisecond in which a batch was cut are not late.
    Batches must follow each other in arrival order."""
    rows = readings.where(F.col("vc").isNotNull()).withColumn("a", arrival_ms("seq")).withColumn(
        "arrival", event_time("a")).withWatermark("arrival", "0 seconds")

    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, deadline = state.get if state.exists else (None, None)
        fired: list[int] = []
        if state.hasTimedOut:
            if deadline is not None:
                fired.append(int(deadline))
            deadline = None
        else:
            # Rows of a key come in any order; only these three numbers a row are held.
            parts = [p[["seq", "a", "vc"]].to_numpy("int64") for p in pdfs]
            rows = np.concatenate(parts)
            for _, a, vc in rows[rows[:, 0].argsort(kind="stable")]:
                a, vc = int(a), int(vc)
                if deadline is not None and deadline <= a:
                    fired.append(int(deadline))
                    deadline = None
                if last is None or vc > last:
                    if deadline is None:
                        deadline = a + delay
                else:
                    deadline = None
                last = vc
        state.update((last, deadline))
        if deadline is not None:
            state.setTimeoutTimestamp(int(deadline))
        if fired:
            yield pd.DataFrame({"sensor_id": [key[0]] * len(fired), "alert_ts": fired})

    alerts = rows.groupBy("sensor_id").applyInPandasWithState(
        fn, "sensor_id string, alert_ts bigint", "last int, deadline bigint", "append",
        GroupStateTimeout.EventTimeTimeout)
    return _start(alerts, checkpoint, "append", path=out, **kw)


def window_counts(readings: DataFrame, out: str, checkpoint: str, size: str = "5 seconds",
                  delay: str = "2 seconds", **kw) -> StreamingQuery:
    """Counts per sensor and event-time window, each emitted once when the watermark closes it."""
    t = readings.where(F.col("vc").isNotNull()).withColumn("event_time", event_time("ts"))
    counts = t.withWatermark("event_time", delay).groupBy("sensor_id", F.window("event_time", size)).agg(
        F.count(F.lit(1)).alias("cnt"))
    flat = counts.select("sensor_id", epoch(F.col("window.start")).alias("window_start"),
                         epoch(F.col("window.end")).alias("window_end"), "cnt")
    return _start(flat, checkpoint, "append", path=out, **kw)


def followed_by_stream(readings: DataFrame, out: str, checkpoint: str, delay_ms: int = 5000,
                       first: str = "vc >= 50", then: str = "vc < 20", **kw) -> StreamingQuery:
    """Per sensor, each ``first`` reading paired with the first later ``then`` reading.

    Rows wait in state until the event-time watermark (delay ``delay_ms``)
    passes them and are then matched in (ts, seq) order, so disorder within
    the delay does not change the pairs; later rows are dropped as late.
    """
    rows = readings.where(F.col("vc").isNotNull()).withColumn("_f", F.expr(first)).withColumn(
        "_t", F.expr(then)).withColumn("event_time", event_time("ts")).withWatermark(
        "event_time", f"{delay_ms} milliseconds")

    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Waiting rows, one array a column: time, seq and whether a row starts or ends a match.
        *waiting, pending = state.get if state.exists else ([], [], [], [], [])
        buf = [tuple(r) for r in zip(*waiting)]
        if not state.hasTimedOut:
            for p in pdfs:
                buf += zip(*(p[c].tolist() for c in ("ts", "seq", "_f", "_t")))
        wm = state.getCurrentWatermarkMs()
        buf.sort()
        split = bisect_right(buf, wm, key=lambda r: r[0])
        pending, out_a, out_b = list(pending), [], []
        for _, seq, is_first, is_then in buf[:split]:
            if is_then:
                out_a += pending
                out_b += [seq] * len(pending)
                pending = []
            if is_first:
                pending.append(seq)
        # Rows that neither start nor end a match never reach the function, so the state holds none.
        buf = buf[split:]
        state.update((*([r[i] for r in buf] for i in range(4)), pending))
        if buf:
            state.setTimeoutTimestamp(max(buf[0][0] + 1, wm + 1))
        if out_a:
            yield pd.DataFrame({"sensor_id": [key[0]] * len(out_a),
                                "seqs": [[a, b] for a, b in zip(out_a, out_b)]})

    matches = rows.where("_f OR _t").select("sensor_id", "ts", "seq", "_f", "_t", "event_time").groupBy(
        "sensor_id").applyInPandasWithState(
        fn, "sensor_id string, seqs array<bigint>",
        "ts array<bigint>, seq array<bigint>, first array<boolean>, then array<boolean>, pending array<bigint>",
        "append", GroupStateTimeout.EventTimeTimeout)
    return _start(matches, checkpoint, "append", path=out, **kw)


def ingest_feed(lines: DataFrame, readings_out: str, quarantine_out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Parse and validate landed feed lines; append readings, quarantine the rest.

    ``lines`` has file_name, line_no and value, or comes from ``stream_lines``. Both outputs are
    written per batch id, so a replayed batch replaces itself: no line is lost or written twice
    across restarts.
    """
    good, bad = BatchTable(readings_out), BatchTable(quarantine_out)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = (number_lines(df) if "block" in df.columns else df).persist()
        valid, invalid = split_feed(df)
        good.write(valid, batch_id)
        bad.write(invalid, batch_id)
        df.unpersist()

    return _start(lines, checkpoint, "append", batch, **kw)


def ingest_messages(messages: DataFrame, readings_out: str, quarantine_out: str, checkpoint: str,
                    **kw) -> StreamingQuery:
    """Parse topic messages into readings; offsets are tracked in the checkpoint."""
    good, bad = BatchTable(readings_out), BatchTable(quarantine_out)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        valid, invalid = parse_messages(df)
        good.write(valid, batch_id)
        bad.write(invalid, batch_id)
        df.unpersist()

    return _start(messages, checkpoint, "append", batch, **kw)
