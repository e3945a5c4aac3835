"""How streams group keys and what they keep in state. All rows here are made up for the tests."""

import pandas as pd
import pytest

from eventide.streaming import stateful

READINGS = "sensor_id string, ts long, vc int, seq long"


@pytest.fixture
def defined(monkeypatch):
    """What a stream groups and folds, taken over stored rows instead of starting it."""
    def define(job, *logs):
        taken = []
        monkeypatch.setattr(stateful, "run_fold", lambda rows, keys, order, fold, *rest, **kw: taken.append((rows, keys, fold)))
        monkeypatch.setattr(stateful, "_on_time", lambda rows, *rest: rows.selectExpr("*", "ts AS before", "ts AS reached"))
        job(*logs, "out", "checkpoint")
        return taken[0]

    return define


def groups(defined, job, *logs):
    rows, keys, _ = defined(job, *logs)
    return rows.select(*keys).distinct().count()


@pytest.fixture
def payments_and_receipts(spark):
    """Three thousand transactions, each with a payment and a receipt."""
    orders = spark.range(3000).selectExpr("id AS order_id", "'pay' AS event_type", "concat('t', id) AS tx_id", "id AS ts")
    return orders, orders.select("tx_id", "ts")


def test_transactions_share_groups_for_matching(defined, payments_and_receipts):
    assert groups(defined, stateful.match_once, *payments_and_receipts) <= stateful.PARTS


def test_transactions_share_groups_for_unmatched_rows(defined, payments_and_receipts):
    assert groups(defined, stateful.unmatched, *payments_and_receipts) <= stateful.PARTS


@pytest.fixture
def readings(spark):
    """One sensor, three thousand windows and levels."""
    return spark.range(3000).selectExpr("'a' AS sensor_id", "id * 5000 AS ts", "int(id) AS vc", "id AS seq")


def test_windows_share_groups(defined, readings):
    assert groups(defined, stateful.allowed_lateness, readings) <= stateful.PARTS


def test_timers_passed_by_later_readings_fire_at_once(defined, readings):
    *_, fold = defined(stateful.timers_after, readings)
    times = pd.Series(range(0, 10**8, 10_000))
    fired, (waiting, remembered), _ = fold(("a",), None, pd.DataFrame({"ts": times, "reached": times}), 0)
    assert len(fired) == len(times) - 1 and len(waiting) == 1 and len(remembered) < 200


def test_beats_passed_by_later_readings_are_not_kept(defined, readings):
    *_, fold = defined(stateful.heartbeats, readings)
    beats, (left,), _ = fold(("a",), None, pd.DataFrame({"at": range(0, 10**8, 10_000)}), 0)
    assert len(beats) == 5 * 9_999 and len(left) == 5


def test_levels_share_groups(defined, readings):
    assert groups(defined, stateful.first_per_group, readings) <= stateful.PARTS


def test_a_fold_takes_a_busy_key_in_pieces():
    class Held:
        def exists(self):
            return False

        def update(self, value):
            self.value = value

    sizes = []

    def fold(key, state, rows, passed):
        sizes.append((len(rows), passed))
        return rows, ((state or (0,))[0] + len(rows),), None

    step = stateful.PerKey("n long", fold, ["seq"], ["seq"])
    step.held = Held()
    rows = pd.DataFrame({"seq": range(stateful.ROWS * 2 + 5)})
    assert sum(map(len, step._steps(("a",), rows, 7))) == len(rows)
    assert sizes == [(stateful.ROWS, 0), (stateful.ROWS, 0), (5, 7)] and step.held.value == (len(rows),)


def test_windows_share_timers(defined, readings):
    """A call handles every window that is due and asks to be woken once, for the next one."""
    *_, fold = defined(stateful.allowed_lateness, readings)
    starts = pd.Series(range(0, 500_000, 5000))
    rows = pd.DataFrame({"sensor_id": "a", "window_start": starts, "behind": -1, "reached": starts})
    fired, state, wake = fold((0,), None, rows, 0)
    assert len(fired) == 98 and state[1] == [490_000, 495_000] and wake == 495_000
    fired, state, wake = fold((0,), state, rows[:0], 10**6)
    assert fired["window_start"].tolist() == [490_000, 495_000] and state is None and wake is None
