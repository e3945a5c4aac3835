from eventide.functions.time import ARRIVAL_FACTOR
from eventide.operators import windows as W
from tests.conftest import readings


def arrivals(spark, pairs, key="s"):
    """Readings whose arrival time (ms) is encoded in seq, one per (arrival_ms, vc)."""
    rows = [(key, a, vc, a * ARRIVAL_FACTOR + i) for i, (a, vc) in enumerate(pairs)]
    return readings(spark, rows)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_event_time_tumbling(spark):
    df = readings(spark, [("s", 0, 1, 1), ("s", 4000, 1, 2), ("s", 5000, 1, 3)])
    assert rows_of(W.window_tumbling_event(df), "window_start", "window_end", "cnt") == [(0, 5000, 2), (5000, 10000, 1)]


def test_sliding_row_in_three_windows(spark):
    df = arrivals(spark, [(1000, 7)])
    got = rows_of(W.window_sliding(df), "window_start", "window_end")
    assert got == [(-4000, 2000), (-2000, 4000), (0, 6000)]


def test_session_gap_touching_rows_merge(spark):
    df = arrivals(spark, [(0, 1), (5000, 1), (11000, 1)])
    assert rows_of(W.window_session(df, partitions=2), "window_start", "window_end", "cnt") == [
        (0, 10000, 2), (11000, 16000, 1)]


def test_dynamic_session(spark):
    df = arrivals(spark, [(0, 10), (2000, 1), (8000, 1), (30000, 2)])
    got = rows_of(W.window_session_dynamic(df, partitions=2), "window_start", "window_end", "cnt")
    assert got == [(0, 10000, 3), (30000, 32000, 1)]


def test_count_windows(spark):
    twelve = arrivals(spark, [(i, 1) for i in range(12)])
    assert rows_of(W.window_count_tumbling(twelve, partitions=3), "window_no", "vc_sum") == [(1, 5), (2, 5)]
    eight = arrivals(spark, [(i, 1) for i in range(8)])
    assert rows_of(W.window_count_sliding(eight, partitions=3), "n", "rows", "vc_sum") == [
        (2, 2, 2), (4, 4, 4), (6, 5, 5), (8, 5, 5)]
    levels = arrivals(spark, [(1, 10), (2, 20), (3, 40), (4, 60)])
    assert rows_of(W.window_count_sliding(levels, partitions=2), "vc_sum") == [(30,), (130,)]


def test_window_process_and_apply(spark):
    df = arrivals(spark, [(0, 1), (1000, 1), (6000, 1), (7000, 1)])
    assert rows_of(W.window_process(df, partitions=2), "counter") == [(1,), (2,), (3,), (4,)]
    assert rows_of(W.window_apply(df), "window_start", "n_in_window") == [
        (0, 1), (0, 2), (5000, 1), (5000, 2)]
