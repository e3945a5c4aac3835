"""Streams with state per key equal their batch forms, wherever the log is cut and the stream restarted.

All readings, payments and receipts here are made up for the tests.
"""

import random

import pytest

from eventide.operators import lateness, patterns, reconcile, running, timers, windows
from eventide.streaming import stateful
from eventide.streaming.replay import replay, replay_together

READINGS = "sensor_id string, ts long, vc int, seq long"
BASE = 1_709_510_400_000


@pytest.fixture(scope="module")
def log(spark):
    """Two sensors with pauses, late rows, equal times, missing levels and overflows, in arrival order by seq."""
    draw, rows, now = random.Random(8), [], BASE
    for n in range(160):
        now += draw.choice([0, 300, 700, 900, 2500, 9000])
        late = draw.choice([0] * 6 + [1500, 4000, 6000, 9000, 30_000])
        rows.append((draw.choice("aab"), now - late, draw.choice([None, 3, 12, 48, 50, 51, 60, 75, 160]), now * 100_000 + n))
    return spark.createDataFrame(rows[::-1], READINGS).repartition(3)


@pytest.fixture(scope="module")
def end(spark):
    """A far later reading of another sensor: it moves the watermark past everything."""
    return spark.createDataFrame([("end", BASE + 10**9, 1, (BASE + 10**9) * 100_000)], READINGS)


def check(spark, tmp_path, log, job, want, end=None):
    out, ck, landing = (str(tmp_path / n) for n in ("out", "ck", "landing"))
    replay(log, landing, lambda rows: job(rows, out, ck), slices=2)
    if end is not None:
        replay(end, landing, lambda rows: job(rows, out, ck), slices=1)
    got = spark.read.parquet(out).where("sensor_id != 'end'").select(want.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) != []


def test_jump_alerts(spark, tmp_path, log):
    check(spark, tmp_path, log, stateful.jump_alerts, running.jump_alert(log))


def test_running_stats(spark, tmp_path, log):
    want = running.running_sum(log).join(running.running_avg(log), ["seq", "sensor_id"]).join(running.running_top_k(log), ["seq", "sensor_id"])
    check(spark, tmp_path, log, stateful.running_stats, want)


def test_sliding_counts(spark, tmp_path, log):
    check(spark, tmp_path, log, stateful.sliding_counts, windows.window_count_sliding(log))


def test_first_per_group(spark, tmp_path, log):
    check(spark, tmp_path, log, stateful.first_per_group, running.dedup_first(log))


def test_allowed_lateness_and_late_rows(spark, tmp_path, log, end):
    check(spark, tmp_path, log, stateful.allowed_lateness, lateness.allowed_lateness(log), end)
    want = lateness.late_side_output(log).select("seq", "sensor_id", "ts")
    late = spark.read.parquet(str(tmp_path / "out_late")).select("seq", "sensor_id", "ts")
    assert sorted(late.collect()) == sorted(want.collect()) != []


def test_a_small_batch_is_split_in_a_chunk_per_core(spark, tmp_path, log):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        replay(log, str(tmp_path / "landing"), lambda rows: stateful.split_late(
            rows, str(tmp_path / "good"), str(tmp_path / "late"), str(tmp_path / "ck"), 5000, 5000), slices=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert 0 < len(list(tmp_path.glob("good/batch_id=0/*.parquet"))) <= spark.sparkContext.defaultParallelism


def test_timers(spark, tmp_path, log, end):
    check(spark, tmp_path, log, stateful.timers_after, timers.timer_event(log), end)


def test_heartbeats(spark, tmp_path, log, end):
    check(spark, tmp_path, log, stateful.heartbeats, timers.timer_recurring(log), end)


def test_next_matches(spark, tmp_path, log, end):
    check(spark, tmp_path, log, stateful.next_matches, patterns.loop_then_next(log).select("sensor_id", "seqs"), end)


def test_until_matches(spark, tmp_path, log, end):
    check(spark, tmp_path, log, stateful.until_matches, patterns.runs_within(log, 2, 10_000, stop=patterns.OVERFLOW), end)


def test_dynamic_sessions(spark, tmp_path, log, end):
    check(spark, tmp_path, log, stateful.dynamic_sessions, windows.window_session_dynamic(log), end)


def test_match_once(spark, tmp_path):
    draw = random.Random(4)
    orders = spark.createDataFrame([(draw.choice([n, n, None]), draw.choice(["pay", "pay", "create"]), draw.choice(["x", "y", "z", ""]), draw.randint(1, 40))
                                    for n in range(60)], "order_id long, event_type string, tx_id string, ts long")
    receipts = spark.createDataFrame([(draw.choice(["x", "y", "q", None, ""]), draw.randint(1, 40)) for _ in range(50)], "tx_id string, ts long")
    want = reconcile.order_match_once(orders, receipts)
    out, ck, landing = (str(tmp_path / n) for n in ("out", "ck", "landing"))
    replay_together([orders, receipts], landing, lambda o, r: stateful.match_once(o, r, out, ck), slices=3)
    assert sorted(map(repr, spark.read.parquet(out).collect())) == sorted(map(repr, want.collect())) != []
