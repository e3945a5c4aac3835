import pytest

from eventide.functions.time import ARRIVAL_FACTOR
from eventide.operators import alerts, lateness, timers
from tests.conftest import readings

# One sensor, times in seconds, in arrival order.
ARRIVALS = [1, 4, 7, 2, 9, 3, 10, 4]


def late_example(spark):
    return readings(spark, [("s", t * 1000, 1, i) for i, t in enumerate(ARRIVALS, start=1)])


def test_allowed_lateness_firings(spark):
    got = sorted((r.window_start, r.firing, r.cnt) for r in lateness.allowed_lateness(late_example(spark)).collect())
    assert got == [(0, 1, 2), (0, 2, 3), (0, 3, 4), (5000, 1, 2), (10000, 1, 1)]


def test_late_side_output_diverts_last_row(spark):
    got = [r.seq for r in lateness.late_side_output(late_example(spark)).collect()]
    assert got == [8]


def test_bounded_watermark_closes_at_seven_seconds(spark):
    df = readings(spark, [("s", 1000, 1, 1), ("s", 7000, 1, 2), ("s", 2000, 1, 3)])
    got = sorted((r.window_start, r.cnt) for r in lateness.window_counts_with_watermark(df, 5000, 2000).collect())
    assert got == [(0, 1), (5000, 1)]


def test_negative_delay_rejected(spark):
    with pytest.raises(ValueError):
        lateness.watermark_audit(late_example(spark), -1)


def test_event_timers_coalesce(spark):
    df = readings(spark, [("s", 1000, 1, 1), ("s", 1000, 1, 2), ("s", 20000, 1, 3)])
    assert sorted(r.timer_ts for r in timers.timer_event(df).collect()) == [6000, 25000]


def test_recurring_timers(spark):
    df = readings(spark, [("s", 0, 1, 0), ("s", 0, 1, 300 * ARRIVAL_FACTOR)])
    got = sorted(r.timer_ts for r in timers.timer_recurring(df).collect())
    assert got == [200, 400, 500, 600, 700, 800, 900, 1000, 1100, 1300]


def alert_run(spark, pairs, keys=("sensor_id",)):
    rows = [("s", 0, vc, t * 1000 * ARRIVAL_FACTOR + i) for i, (t, vc) in enumerate(pairs)]
    return sorted(r.alert_ts for r in alerts.rising_alert(readings(spark, rows), keys=keys, partitions=2).collect())


def test_rising_alert_examples(spark):
    assert alert_run(spark, [(0, 10)]) == [5000]
    assert alert_run(spark, [(0, 10), (2, 10)]) == []
    assert alert_run(spark, [(0, 10), (2, 20), (6, 30), (8, 25), (9, 26)]) == [5000, 14000]
    assert alert_run(spark, [(0, 10), (2, 20), (6, 30), (8, 25), (9, 26)], keys=()) == [5000, 14000]
