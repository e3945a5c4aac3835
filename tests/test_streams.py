"""Streams restarted from their checkpoint lose nothing and count nothing twice."""

import os
import shutil

from eventide.operators.aggregates import word_count
from eventide.sources import stream_table
from eventide.streaming import jobs as sj
from eventide.streaming.replay import replay
from eventide.streaming.runner import run_available


def _land(spark, df, landing, name, part):
    staged = os.path.join(landing, f"_staged_{part}")
    df.coalesce(1).write.parquet(staged)
    target = os.path.join(landing, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(staged, f), os.path.join(target, f"part-{part:05d}.parquet"))


def test_rising_alert_stream_matches_batch_example(spark, tmp_path):
    from eventide.functions.time import ARRIVAL_FACTOR

    # Arrival times start at a realistic instant: stateful streams treat a row at the
    # initial watermark (the epoch) as late.
    base = 1_709_510_400_000
    pairs = [(0, 10), (2, 20), (6, 30), (8, 25), (9, 26)]
    rows = [("s", 0, vc, (base + t * 1000) * ARRIVAL_FACTOR + i) for i, (t, vc) in enumerate(pairs)]
    # A far-later reading of another sensor marks the end of input and moves the watermark.
    end = [("end", 0, 0, (base + 10**6) * ARRIVAL_FACTOR)]
    schema = "sensor_id string, ts long, vc int, seq long"
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    _land(spark, spark.createDataFrame(rows, schema), landing, "sensor_readings", 0)
    run_available(sj.rising_alerts(stream_table(spark, landing, "sensor_readings"), out, ck))
    _land(spark, spark.createDataFrame(end, schema), landing, "sensor_readings", 1)
    run_available(sj.rising_alerts(stream_table(spark, landing, "sensor_readings"), out, ck))
    got = sorted(r.alert_ts for r in spark.read.parquet(out).where("sensor_id = 's'").collect())
    assert got == [base + 5000, base + 14000]


def test_followed_by_stream_equals_batch_in_any_cut(spark, tmp_path):
    # Made-up levels one second apart, then a far-later reading that moves the watermark.
    base = 1_709_510_400_000
    levels = [60, 55, 30, 10, 15, 70, 19, 80]
    rows = [("s", base + i * 1000, vc, i) for i, vc in enumerate(levels)] + [("end", base + 10**8, 0, 99)]
    df = spark.createDataFrame(rows, "sensor_id string, ts long, vc int, seq long")
    for slices in (1, 3):
        out, ck, landing = (str(tmp_path / f"{n}{slices}") for n in ("out", "ck", "landing"))
        for part in (df.where("seq < 99"), df.where("seq = 99")):
            replay(part, landing, lambda r: sj.followed_by_stream(r, out, ck), slices=slices)
        got = sorted(r.seqs for r in spark.read.parquet(out).collect())
        assert got == [[0, 3], [1, 3], [5, 6]]
