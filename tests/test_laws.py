"""Laws for jobs whose output is not fixed by the input (time stamps, estimates, projections)."""

import datetime as dt
import os

import pytest

from eventide.jobs import patterns, sensors, traffic, udfs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_processing_time_within_job(spark, folder):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    rows = sensors.processing_time(spark, folder).collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert rows and all(r.proc_time is not None and start <= r.proc_time <= end for r in rows)
    assert len(rows) == spark.read.parquet(os.path.join(folder, "sensor_readings.parquet")).count()


def test_approx_visitors_within_five_percent(spark, folder):
    exact = traffic.unique_visitors(spark, folder).first().uv
    est = traffic.unique_visitors_approx(spark, folder).first().uv_est
    assert abs(est - exact) <= 0.05 * exact
    hourly = {r.hour_start: r.uv for r in traffic.unique_visitors_hourly(spark, folder).collect()}
    approx = {r.hour_start: r.uv_est for r in traffic.unique_visitors_hourly_approx(spark, folder).collect()}
    assert set(hourly) == set(approx)
    assert all(abs(approx[h] - hourly[h]) <= 0.05 * hourly[h] for h in hourly)


def test_running_reduce_first_row_keeps_time(spark, folder):
    red = {r.seq: r for r in sensors.running_reduce(spark, folder).collect()}
    sums = {r.seq: r.vc_sum for r in sensors.running_sum(spark, folder).collect()}
    assert {s: r.vc_sum for s, r in red.items()} == sums
    firsts = spark.read.parquet(os.path.join(folder, "sensor_readings.parquet")).where("vc IS NOT NULL") \
        .groupBy("sensor_id").agg({"seq": "min"}).collect()
    src = {r.seq: r.ts for r in spark.read.parquet(os.path.join(folder, "sensor_readings.parquet")).collect()}
    for f in firsts:
        s = f["min(seq)"]
        assert red[s].ts == src[s]


def test_select_projects_next_matches(spark, folder):
    sel = patterns.cep_select(spark, folder).collect()
    nxt = sorted(tuple(r.seqs) for r in patterns.cep_next(spark, folder).collect())
    assert sorted(tuple(r.seqs) for r in sel) == nxt
    assert all(len(r.stages["loop"]) == len(r.seqs) - 1 and len(r.stages["next"]) == 1 for r in sel)
    assert all(all(v >= 50 for v in r.stages["loop"]) and 48 <= r.stages["next"][0] <= 52 for r in sel)


def test_keyed_process_fires_equal_timers_once_in_order(spark, folder):
    out = udfs.udf_keyed_process(spark, folder)
    src = spark.read.parquet(os.path.join(folder, "sensor_readings.parquet")).where("vc IS NOT NULL")
    # Every reading arms a timer at ts + 5 s, equal ones are one, and each fires exactly once (end of input fires the rest).
    got = sorted((r.sensor_id, r.timer_ts) for r in out.collect())
    exp = sorted({(r.sensor_id, r.ts + 5000) for r in src.collect()})
    assert got == exp
    # Timers fired by a reading fire at or after their time; the counter reaches each sensor's row count.
    assert out.where("fired_at IS NOT NULL AND fired_at < timer_ts").count() == 0
    per = {r.sensor_id: r["max(readings_so_far)"] for r in out.groupBy("sensor_id").agg({"readings_so_far": "max"}).collect()}
    exp_n = {r.sensor_id: r["count"] for r in src.groupBy("sensor_id").count().collect()}
    assert per == exp_n
