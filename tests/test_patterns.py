from eventide.operators import patterns as P
from tests.conftest import readings


def positions(spark, spec):
    """Rows of one sensor by position; A rows get level 60, B rows 10, others as given."""
    return readings(spark, [("s", i * 1000, vc, i) for i, vc in enumerate(spec, start=1)])


# A at 1, 2, 4, 6; B at 3, 5.
SENSOR = [60, 60, 10, 60, 10, 60]
# A at 1, 2, 3, 5; N (48..52) only at 3 and 4.
SENSOR2 = [60, 60, 50, 49, 60, 10, 10]


def matches(df):
    return sorted(tuple(r.seqs) for r in df.collect())


def test_single_and_conditions(spark):
    df = positions(spark, SENSOR)
    assert matches(P.single(df)) == [(1,), (2,), (4,), (6,)]
    assert matches(P.single(df, "(vc >= 50 AND vc > 30) OR vc < 20")) == [(i,) for i in range(1, 7)]


def test_loops(spark):
    df = positions(spark, SENSOR)
    assert matches(P.times(df, 2, partitions=3)) == [(1, 2), (2, 4), (4, 6)]
    assert matches(P.times_range(df, 2, 3, partitions=3)) == [(1, 2), (1, 2, 4), (2, 4), (2, 4, 6), (4, 6)]
    six = [(1, 2), (1, 2, 4), (1, 2, 4, 6), (2, 4), (2, 4, 6), (4, 6)]
    assert matches(P.runs_within(df, 2, partitions=3)) == six
    assert matches(P.runs_within(df, 1, partitions=3)) == sorted(six + [(1,), (2,), (4,), (6,)])
    assert matches(P.runs_within(df, 2, stop="seq = 4", partitions=3)) == [(1, 2)]
    assert matches(P.pairs_within(df, partitions=3)) == [(1, 2), (1, 4), (1, 6), (2, 4), (2, 6), (4, 6)]


def test_within_limits_span(spark):
    df = readings(spark, [("s", 0, 60, 1), ("s", 9999, 60, 2), ("s", 10000, 60, 3)])
    assert matches(P.runs_within(df, 2, 10000, partitions=2)) == [(1, 2), (2, 3)]


def test_followed_and_not_followed(spark):
    df = positions(spark, SENSOR)
    assert matches(P.followed_by(df, partitions=3)) == [(1, 3), (2, 3), (4, 5)]
    assert matches(P.pairs_within(df, P.HIGH, P.LOW, partitions=3)) == [(1, 3), (1, 5), (2, 3), (2, 5), (4, 5)]
    assert matches(P.not_followed_then(df, partitions=3)) == [(1, 2)]


def test_next_and_greedy(spark):
    df = positions(spark, SENSOR2)
    assert matches(P.loop_then_next(df, partitions=3)) == [(1, 2, 3), (1, 2, 3, 4), (2, 3, 4)]
    assert matches(P.loop_then_next(df, next_excludes_loop=True, partitions=3)) == [(1, 2, 3, 4), (2, 3, 4)]


def test_late_rows_removed(spark):
    # The third row is more than 5 s older than what arrived before it.
    df = readings(spark, [("s", 10000, 60, 1), ("s", 20000, 60, 2), ("s", 1000, 60, 3)])
    assert matches(P.single(df)) == [(1,), (2,)]
