"""Tables and streams addressed by URI or stored as folders, sources across restarts, and the job runner."""

import os

import pytest

from eventide import cli
from eventide.config import build_session, folders, remove_scratch, scratch_path
from eventide.functions import arrival_ms
from eventide.operators import udfs
from eventide.sources import custom
from eventide.streaming.runner import run_available
from tests.conftest import readings


def test_custom_source_reads_files_that_sort_first_once(spark, tmp_path):
    custom.register(spark)
    (tmp_path / "in").mkdir()

    def land(name, seq):
        readings(spark, [("s", 1, 1, seq)]).toPandas().to_parquet(tmp_path / "in" / f"{name}.parquet")
        run_available(spark.readStream.format("sensor_readings").load(str(tmp_path / "in")).writeStream.format("parquet")
                      .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())

    land("b", 1)
    land("a", 2)
    land("c", 3)
    assert sorted(r.seq for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 2, 3]


def test_custom_source_reads_a_folder_table_by_uri(spark, tmp_path):
    custom.register(spark)
    uri = (tmp_path / "in.parquet").as_uri()
    readings(spark, [("s", 1, 1, n) for n in range(5)]).repartition(3).write.parquet(uri)
    assert sorted(r.seq for r in spark.read.format("sensor_readings").load(uri).collect()) == list(range(5))


def test_arrival_time_of_large_stamps(spark):
    got = readings(spark, [("s", 1, 1, 170951040000099990)]).select(arrival_ms().alias("a")).first().a
    assert got == 1709510400000


def test_window_function_keeps_null_keys(spark):
    rows = spark.createDataFrame([(None, 0, 3), (None, 0, 5), ("a", 0, 1)], "sensor_id string, window_start long, vc int")
    out = udfs.per_window(rows, ["sensor_id", "window_start"], udfs.window_summary,
                          "sensor_id string, window_start long, window_end long, cnt long, max_vc int").collect()
    assert sorted((r.sensor_id or "", r.cnt, r.max_vc) for r in out) == [("", 2, 5), ("a", 1, 1)]


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Run a job as from the command line, in the tests' session."""
    monkeypatch.setattr(cli, "build_session", lambda *a, **k: build_session())
    monkeypatch.setattr(type(spark), "stop", lambda self: None)

    def go(job, source, *more):
        cli.main([job, "--input", str(source), "--output", str(tmp_path / job), "--side-output", str(tmp_path / f"{job}-side"), *more])
        side = tmp_path / f"{job}-side"
        return spark.read.parquet(str(tmp_path / job)), spark.read.parquet(str(side)) if side.exists() else None

    return go


def test_word_count_over_text_files_replaces_the_previous_run(run, tmp_path):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "one.txt").write_text("a b\na\n")
    assert {r.word: r.cnt for r in run("word_count", tmp_path / "text", "--text")[0].collect()} == {"a": 2, "b": 1}
    (tmp_path / "text" / "two.txt").write_text("a\n")
    assert {r.word: r.cnt for r in run("word_count", tmp_path / "text", "--text")[0].collect()} == {"a": 3, "b": 1}


@pytest.mark.parametrize("job,side", [("high_level_side_output", lambda r: r.vc > 5), ("late_side_output", None), ("rising_alert", None)])
def test_side_outputs(spark, run, data_dir, job, side):
    from eventide.jobs import sensors

    folder = os.path.join(data_dir, "sf0.001")
    main, diverted = run(job, folder)
    readings_in = spark.read.parquet(f"{folder}/sensor_readings.parquet")
    if side is None:
        expected = getattr(sensors, job)(spark, folder)
    else:
        expected = readings_in.where("vc > 5")
        assert main.count() == readings_in.count()
    assert expected.count() > 0 and expected.exceptAll(diverted.select(expected.columns)).count() == 0 and diverted.count() == expected.count()


def test_nothing_is_left_after_a_job(spark, run, data_dir):
    root = scratch_path(spark, "ordered_chunks").rsplit("/", 1)[0]
    before = set(folders(spark, f"{root}/*"))
    assert run("running_sum", os.path.join(data_dir, "sf0.001"))[0].count() > 0
    assert set(folders(spark, f"{root}/*")) <= before and not [t for t in spark.catalog.listTables() if t.name.startswith("eventide_chunks_")]
    with pytest.raises(ValueError):
        remove_scratch(spark, within=data_dir)


def test_stream_output_holds_current_rows_only(spark, tmp_path):
    # Made-up lines landing between two runs of the same job.
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    schema = "line_id long, value string"
    for rows, want in (([(1, "a b a")], {"a": 2, "b": 1}), ([(2, "a c")], {"a": 3, "b": 1, "c": 1})):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{landing}/word_lines.parquet")
        cli.main(["word_count_stream", "--input", landing, "--output", out])
        assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(want.items())
