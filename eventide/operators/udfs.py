"""Escape hatches for user logic, on the vectorised (Arrow) Python paths.

Built-in operators use column expressions; these wrappers are for logic that
has none. Each is shown with a small example function over sensor readings.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from typing import Any, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.udtf import UserDefinedTableFunction


# -- scalar mapper, predicate and key selector ------------------------------

@pandas_udf(LongType())
def doubled_level(vc: pd.Series) -> pd.Series:
    """Example mapper: the level times two (null stays null)."""
    return vc.astype("Int64") * 2


@pandas_udf(BooleanType())
def is_high(vc: pd.Series) -> pd.Series:
    """Example predicate: level above 5 (null is not)."""
    return (vc > 5).fillna(False).astype(bool)


@pandas_udf(IntegerType())
def level_parity(vc: pd.Series) -> pd.Series:
    """Example key selector: 0 for even levels, 1 for odd, null for null."""
    return (vc % 2).astype("Int32")


def apply_scalar(df: DataFrame) -> DataFrame:
    """Mapper, predicate and key selector applied to every reading (Arrow batches)."""
    return df.select(
        "seq", "sensor_id", doubled_level("vc").alias("mapped"),
        is_high("vc").alias("kept"), level_parity("vc").alias("key"),
    )


# -- zero or more rows per input row -----------------------------------------

_ITEM = StructType([StructField("item", StringType()), StructField("pos", IntegerType())])

@udtf(returnType=_ITEM, useArrow=True)
class LineWords:
    """Each word of a line with its position; an all-space line gives none."""

    def eval(self, line: str):
        if line is None:
            return
        words = line.split(" ")
        while words and words[-1] == "" and len(words) > 1:
            words.pop()
        if words == [""] and line != "":
            return
        for i, w in enumerate(words, start=1):
            yield w, i


@udtf(returnType=_ITEM, useArrow=True)
class HighReadings:
    """One row for a reading above 50, none otherwise."""

    def eval(self, sensor_id: str, vc: int):
        if vc is not None and vc > 50:
            yield f"{sensor_id}:{vc}", 1


def emit_rows(df: DataFrame, key: str, function: UserDefinedTableFunction, *columns: str) -> DataFrame:
    """``key, item, pos``: what a table function emits for each row, called over whole Arrow batches."""
    handler = function.func

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = handler()
        for b in batches:
            keys, *values = (c.to_pylist() for c in b.columns)
            found = [(k, *row) for k, *row_values in zip(keys, *values) for row in own.eval(*row_values)]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.string(), pa.int32()))],
                                             ["key", "item", "pos"])

    return df.select(F.col(key).cast("long"), *columns).mapInArrow(run, "key long, item string, pos int")


def emit_many(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """``source, key, item, pos``: words of every line and high readings, via table functions."""
    words = emit_rows(lines, "line_id", LineWords, "value").select(F.lit("word_lines").alias("source"), "*")
    highs = emit_rows(readings, "seq", HighReadings, "sensor_id", "vc").select(F.lit("sensor_readings").alias("source"), "*")
    return words.unionByName(highs)


# -- per-task set-up and tear-down -------------------------------------------

def with_task_lifecycle(df: DataFrame, setup: Callable[[int, int], Any],
                        process: Callable[[Any, pd.DataFrame], pd.DataFrame],
                        teardown: Callable[[Any], None], schema: str | StructType) -> DataFrame:
    """Run ``process`` over a task's Arrow batches between ``setup(partition, attempt)``
    and ``teardown(resource)``; tear-down also runs when the task fails."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        resource = setup(ctx.partitionId(), ctx.attemptNumber())
        try:
            for b in batches:
                yield process(resource, b)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


def tagged_by_task(readings: DataFrame) -> DataFrame:
    """Example: every reading tagged with the task that processed it."""
    def setup(partition: int, attempt: int) -> dict:
        return {"partition": partition, "attempt": attempt, "rows": 0}

    def process(res: dict, b: pd.DataFrame) -> pd.DataFrame:
        res["rows"] += len(b)
        return pd.DataFrame({
            "seq": b["seq"], "sensor_id": b["sensor_id"],
            "task_partition": res["partition"], "task_attempt": res["attempt"],
        })

    return with_task_lifecycle(readings.select("seq", "sensor_id"), setup, process, lambda r: None,
                               "seq bigint, sensor_id string, task_partition int, task_attempt int")


# -- user-defined accumulator -------------------------------------------------

class Accumulator(Protocol):
    def create(self) -> Any: ...
    def add(self, acc: Any, values: pd.Series) -> Any: ...
    def merge(self, a: Any, b: Any) -> Any: ...
    def finish(self, acc: Any) -> Any: ...


class MeanAccumulator:
    """Example accumulator: (sum, count) to a mean."""

    def create(self):
        return (0, 0)

    def add(self, acc, values: pd.Series):
        v = values.dropna()
        return (acc[0] + int(v.sum()), acc[1] + int(v.count()))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def finish(self, acc):
        return acc[0] / acc[1] if acc[1] else None


def accumulate(df: DataFrame, key: str, value: str, acc: Accumulator, result_type: str) -> DataFrame:
    """Aggregate ``value`` per ``key`` with a user accumulator.

    Each task folds its rows into one partial per key (``mapInPandas``); only
    partials are shuffled, and ``applyInPandas`` merges them per key, so a hot
    key arrives as at most one partial per input partition.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[Any, Any] = {}
        for b in batches:
            for k, g in b.groupby(key, dropna=False, sort=False):
                states[k] = acc.add(states.get(k, acc.create()), g[value])
        yield pd.DataFrame({key: list(states.keys()), "_state": [pickle.dumps(s) for s in states.values()]})

    key_type = df.schema[key].dataType.simpleString()
    parts = df.select(key, value).mapInPandas(partial, f"{key} {key_type}, _state binary")

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        state = acc.create()
        for s in pdf["_state"]:
            state = acc.merge(state, pickle.loads(s))
        return pd.DataFrame({key: [pdf[key].iloc[0]], "result": [acc.finish(state)]})

    return parts.groupBy(key).applyInPandas(merge, f"{key} {key_type}, result {result_type}")


# -- windows and keyed processes ---------------------------------------------

def per_window(df: DataFrame, keys: list[str], fn: Callable[[tuple, dict[str, np.ndarray]], list[tuple]],
               schema: str) -> DataFrame:
    """Run ``fn(key, rows)`` over each window group (``keys`` include the window start).

    ``rows`` has an array per column, and ``fn`` returns result rows in the order of ``schema``.
    Groups are hash-partitioned on all keys (a busy sensor's windows spread
    over tasks) and sorted, then each task walks its Arrow batches and calls
    ``fn`` once per group; a group cut by a batch boundary is carried over.
    """
    def results(b: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        """One call for each group of ``b``; the last one ends with it."""
        firsts = b[keys].iloc[starts].astype(object)
        names = zip(*(firsts[k].where(firsts[k].notna(), None).tolist() for k in keys))
        columns = {c: b[c].to_numpy() for c in b}
        bounds = zip(starts.tolist(), [*starts[1:].tolist(), len(b)])
        return pd.DataFrame([row for name, (at, end) in zip(names, bounds) for row in fn(name, {c: v[at:end] for c, v in columns.items()})])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry: pd.DataFrame | None = None
        for b in batches:
            if carry is not None:
                b = pd.concat([carry, b], ignore_index=True)
            if b.empty:
                continue
            before = b[keys].shift()
            changed = ((b[keys] != before) & ~(b[keys].isna() & before.isna())).any(axis=1).to_numpy()
            changed[0] = True
            starts = np.flatnonzero(changed)
            carry = b.iloc[starts[-1]:]
            if len(starts) > 1 and len(out := results(b.iloc[:starts[-1]], starts[:-1])):
                yield out
        if carry is not None and len(out := results(carry, np.array([0]))):
            yield out

    ordered = df.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInPandas(run, schema)


def window_summary(key: tuple, rows: dict[str, np.ndarray]) -> list[tuple]:
    """Example window function: bounds, row count and highest level of one window."""
    sensor, start = key
    return [(sensor, start, None if start is None else start + 5000, len(rows["vc"]), rows["vc"].max())]


class KeyedProcess(Protocol):
    """A user process over one key's rows in order, with state and timers.

    ``init(key)`` gives the starting state, ``process(key, state, rows)`` is
    called per batch of rows in order and returns ``(output, state)``, and
    ``finish(key, state)`` runs at end of input (e.g. to fire pending timers).
    """

    def init(self, key: Any) -> Any: ...
    def process(self, key: Any, state: Any, rows: pd.DataFrame) -> tuple[pd.DataFrame, Any]: ...
    def finish(self, key: Any, state: Any) -> pd.DataFrame: ...


def keyed_process(df: DataFrame, key: str, order: str, proc: KeyedProcess, schema: str) -> DataFrame:
    """Run ``proc`` over each key's rows sorted by ``order``.

    Rows are clustered by key and sorted by (key, order) before grouping, so
    each key's rows reach the function in order, as a stream of Arrow
    batches: memory per task stays bounded by a batch plus the user's state.
    A user state machine is sequential per key, so a key is one task; the
    built-in stateful operators use chunked scans instead.
    """
    def run(k: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = proc.init(k[0])
        for b in batches:
            out, state = proc.process(k[0], state, b)
            if len(out):
                yield out
        tail = proc.finish(k[0], state)
        if len(tail):
            yield tail

    ordered = df.repartition(key).sortWithinPartitions(key, order)
    return ordered.groupBy(key).applyInPandas(run, schema)


class TimerAfterEach:
    """Example keyed process: a per-key counter (state) and an event-time timer ``delay`` ms after each reading.

    A timer fires when a later reading's time passes it; those still waiting at end of input fire then.
    One output row per firing. Equal timers are one, even if set again after firing: timers are
    remembered until the latest reading is ``memory`` ms past them.
    """

    def __init__(self, delay: int = 5000, memory: int = 6 * 3_600_000) -> None:
        self.delay, self.memory = delay, memory

    def init(self, key):
        return {"count": 0, "pending": [], "known": set(), "oldest": [], "latest": None}

    def process(self, key, state, rows):
        fired_ts, fired_at, counts = [], [], []
        pending, known, oldest = state["pending"], state["known"], state["oldest"]
        for ts in rows["ts"].tolist():
            state["count"] += 1
            state["latest"] = ts if state["latest"] is None else max(ts, state["latest"])
            while pending and pending[0] <= ts:
                fired_ts.append(heappop(pending))
                fired_at.append(ts)
                counts.append(state["count"])
            timer = ts + self.delay
            if timer not in known:
                known.add(timer)
                heappush(pending, timer)
                heappush(oldest, timer)
            while oldest and oldest[0] < state["latest"] - self.memory:
                known.discard(heappop(oldest))
        return self._rows(key, fired_ts, fired_at, counts), state

    def finish(self, key, state):
        due = sorted(state["pending"])
        return self._rows(key, due, [None] * len(due), [state["count"]] * len(due))

    @staticmethod
    def _rows(key, timer_ts, fired_at, counts):
        return pd.DataFrame({
            "sensor_id": pd.Series([key] * len(timer_ts), dtype=object),
            "timer_ts": pd.Series(timer_ts, dtype="int64"),
            "fired_at": pd.Series(fired_at, dtype="Int64"),
            "readings_so_far": pd.Series(counts, dtype="int64"),
        })
