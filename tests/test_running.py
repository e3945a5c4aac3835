import itertools
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.operators import running as R
from tests.conftest import readings

# The sample sensor file: positions 1..6, sensor 1 at 1,2,4,6 and sensor 2 at 3,5.
SENSOR = [("sensor_1", 1, 10, 1), ("sensor_1", 2, 20, 2), ("sensor_2", 3, 30, 3),
          ("sensor_1", 4, 40, 4), ("sensor_2", 5, 50, 5), ("sensor_1", 6, 60, 6)]


def by_seq(df, col):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_running_sum_avg_fixture(spark):
    df = readings(spark, SENSOR)
    assert by_seq(R.running_sum(df, partitions=3), "vc_sum") == [10, 30, 30, 70, 80, 130]
    avg = by_seq(R.running_avg(df, partitions=3), "vc_avg")
    assert [round(a, 3) for a in avg] == [10, 15, 30, 23.333, 40, 32.5]


def test_jump_alert_fixture(spark):
    got = R.jump_alert(readings(spark, SENSOR), partitions=3).orderBy("seq").collect()
    assert [r.seq for r in got] == [3, 4, 5, 6]


def test_top3_fixture_and_ties(spark):
    got = by_seq(R.running_top_k(readings(spark, SENSOR), 3, partitions=3), "top3")
    assert got == [[10], [20, 10], [30], [40, 20, 10], [50, 30], [60, 40, 20]]
    fives = readings(spark, [("s", i, 5, i) for i in range(1, 5)])
    assert by_seq(R.running_top_k(fives, 3), "top3")[-1] == [5, 5, 5]


def test_max_by_tie_goes_to_later_row(spark):
    df = readings(spark, [("s", 1, 5, 1), ("s", 2, 5, 2), ("s", 3, 4, 3)])
    assert by_seq(R.running_max_by(df), "max_seq") == [1, 2, 2]


def test_dedup_first(spark):
    df = readings(spark, [("s", 1, 5, 1), ("s", 2, 7, 2), ("s", 3, 5, 3), ("s", 4, None, 4), ("s", 5, None, 5)])
    got = sorted(r.seq for r in R.dedup_first(df).collect())
    assert got == [1, 2, 4]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 60)), min_size=1, max_size=60))
def test_running_ops_match_sequential_model(spark, rows):
    """Chunked scans equal a per-key sequential fold, however the keys split over chunks."""
    data = [(k, i, v, i) for i, (k, v) in enumerate(rows, start=1)]
    random.Random(len(data)).shuffle(data)
    df = readings(spark, data)
    by_key = {}
    for k, _, v, s in sorted(data, key=lambda r: r[3]):
        by_key.setdefault(k, []).append((s, v))
    exp_sum, exp_top, exp_jump = {}, {}, set()
    for vals in by_key.values():
        levels = [v for _, v in vals]
        for (s, v), acc, i in zip(vals, itertools.accumulate(levels), range(len(vals))):
            exp_sum[s] = acc
            exp_top[s] = sorted(levels[: i + 1], reverse=True)[:3]
            prev = levels[i - 1] if i else 0
            if abs(v - prev) > 10:
                exp_jump.add(s)
    got_sum = {r.seq: r.vc_sum for r in R.running_sum(df, partitions=3).collect()}
    got_top = {r.seq: r.top3 for r in R.running_top_k(df, 3, partitions=3).collect()}
    got_jump = {r.seq for r in R.jump_alert(df, partitions=3).collect()}
    assert got_sum == exp_sum
    assert got_top == exp_top
    assert got_jump == exp_jump
