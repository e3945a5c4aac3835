import json
import os

from eventide.operators import udfs
from eventide.sinks.keyed import latest_readings, upsert_key_values
from tests.conftest import readings


def test_accumulator_matches_mean(spark):
    rows = [("hot", i, i % 9, i) for i in range(200)] + [("b", 1, 4, 500), ("b", 2, None, 501)]
    df = readings(spark, rows).repartition(5)
    got = {r.sensor_id: r.result for r in udfs.accumulate(df, "sensor_id", "vc", udfs.MeanAccumulator(), "double").collect()}
    assert got["b"] == 4.0
    assert abs(got["hot"] - sum(i % 9 for i in range(200)) / 200) < 1e-9


def test_task_lifecycle_tags_every_row(spark):
    df = readings(spark, [("s", i, i, i) for i in range(50)]).repartition(3)
    out = udfs.tagged_by_task(df).collect()
    assert len(out) == 50 and {r.task_partition for r in out} <= {0, 1, 2}


def test_table_functions(spark):
    lines = spark.createDataFrame([(1, "a  b "), (2, "  ")], "line_id long, value string")
    rs = readings(spark, [("s", 1, 60, 1), ("s", 2, 10, 2)])
    got = sorted((r.source, r.key, r.item, r.pos) for r in udfs.emit_many(lines, rs).collect())
    assert got == [("sensor_readings", 1, "s:60", 1), ("word_lines", 1, "", 2), ("word_lines", 1, "a", 1),
                   ("word_lines", 1, "b", 3)]


class DirStore:
    """Made-up key-value store for the test: one file per key."""

    def __init__(self, folder):
        self.folder = folder

    def set_many(self, items):
        for k, v in items:
            with open(os.path.join(self.folder, k), "w") as f:
                f.write(v)

    def close(self):
        pass


def test_key_value_upsert_is_idempotent(spark, tmp_path):
    df = readings(spark, [("a", 1, 5, 1), ("a", 2, None, 3), ("b", 3, 7, 2)])
    entries = latest_readings(df)
    for _ in range(2):
        upsert_key_values(entries, lambda: DirStore(str(tmp_path)))
    stored = {k: json.loads(open(tmp_path / k).read()) for k in os.listdir(tmp_path)}
    assert stored == {"a": {"id": "a", "ts": 2}, "b": {"id": "b", "ts": 3, "vc": 7}}


class CountingConnection:
    """Made-up connection for the test: records rows per task in a file named by the task."""

    def __init__(self, folder, partition, attempt):
        self.path = os.path.join(folder, f"{partition}-{attempt}")
        self.rows = []

    def insert(self, row):
        self.rows.append(row)

    def close(self, failed):
        with open(self.path, "w") as f:
            json.dump(self.rows, f)


class OrderCheck:
    """Test process: reports whether each key's rows arrived in ascending order."""

    def init(self, key):
        return {"last": None, "ok": True, "n": 0}

    def process(self, key, state, rows):
        import pandas as pd

        for s in rows["seq"].to_numpy():
            if state["last"] is not None and s < state["last"]:
                state["ok"] = False
            state["last"] = int(s)
            state["n"] += 1
        return pd.DataFrame({"k": [], "ok": [], "n": []}), state

    def finish(self, key, state):
        import pandas as pd

        return pd.DataFrame({"k": [key], "ok": [state["ok"]], "n": [state["n"]]})


def test_keyed_process_sees_rows_in_order(spark):
    rows = [("hot" if i % 4 else "cold", i, i % 7, (i * 7919) % 30011) for i in range(30000)]
    df = readings(spark, rows).repartition(6)
    out = udfs.keyed_process(df, "sensor_id", "seq", OrderCheck(), "k string, ok boolean, n long").collect()
    assert {r.k: (r.ok, r.n) for r in out} == {"hot": (True, 22500), "cold": (True, 7500)}


def test_timers_of_a_keyed_process_are_forgotten():
    import pandas as pd

    process, state = udfs.TimerAfterEach(delay=5, memory=100), None
    state, fired = process.init("s"), []
    for start in range(0, 3000, 300):
        rows, state = process.process("s", state, pd.DataFrame({"ts": [t for t in range(start, start + 300) for _ in (0, 1)]}))
        fired += rows["timer_ts"].tolist()
    fired += process.finish("s", state)["timer_ts"].tolist()
    assert fired == list(range(5, 3005)) and len(state["known"]) < 120


def test_table_functions_take_whole_batches(spark):
    lines = spark.createDataFrame([(1, "a b"), (2, None)], "line_id long, value string")
    rows = spark.createDataFrame([("s", 1, 51, 7), ("s", 2, None, 8)], "sensor_id string, ts long, vc int, seq long")
    found = udfs.emit_many(lines, rows)
    assert sorted(map(tuple, found.collect())) == [("sensor_readings", 7, "s:51", 1), ("word_lines", 1, "a", 1), ("word_lines", 1, "b", 2)]
    assert "MapInArrow" in found._jdf.queryExecution().toString()


def test_window_functions_get_arrays_of_whole_windows(spark):
    """Windows longer than an Arrow batch still reach the function in one call."""
    rows = spark.range(25_000).selectExpr("if(id < 24000, 'a', null) AS sensor_id", "id div 12000 AS window_start", "int(id) AS vc")
    found = udfs.per_window(rows, ["sensor_id", "window_start"], lambda key, own: [(*key, len(own["vc"]), int(own["vc"].max()))],
                            "sensor_id string, window_start long, cnt long, top int")
    assert {tuple(r) for r in found.collect()} == {("a", 0, 12_000, 11_999), ("a", 1, 12_000, 23_999), (None, 2, 1000, 24_999)}
