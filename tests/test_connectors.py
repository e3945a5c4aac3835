"""Connectors against in-process targets (no server is started)."""

import os
import uuid
from eventide.sources import custom, read_lines, stream_table, table_path
from eventide.streaming.runner import run_available

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_custom_source_batch_and_stream(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    custom.register(spark)
    path = table_path(folder, "sensor_readings")
    batch = spark.read.format("sensor_readings").load(path)
    src = spark.read.parquet(path)
    assert batch.exceptAll(src.select(*batch.columns)).count() == 0 and batch.count() == src.count()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = (spark.readStream.format("sensor_readings").load(path).writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", ck).trigger(availableNow=True).start())
    run_available(q)
    assert spark.read.parquet(out).count() == src.count()


def test_read_lines_numbers_lines(spark, tmp_path):
    # Made-up feed file with a carriage return, an empty line and a final newline.
    (tmp_path / "batch-1.txt").write_text("s1,1,2\r\n\ns2,3,4\n")
    rows = sorted((r.line_no, r.value) for r in read_lines(spark, str(tmp_path)).collect())
    assert rows == [(1, "s1,1,2\r"), (2, ""), (3, "s2,3,4")]


def test_stream_table_reads_landed_folder(spark, data_dir):
    s = stream_table(spark, os.path.join(data_dir, "sf0.001"), "word_lines")
    assert s.isStreaming and s.columns == ["line_id", "value"]
