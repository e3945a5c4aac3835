"""Streaming jobs run over the logs landed in a folder.

Each function starts the stream with an ``availableNow`` trigger, so it
processes everything landed and stops; its checkpoint and output go to a new
folder under the shared checkpoint root. Run again with the same locations
(``eventide.cli``) it resumes from the checkpoint. The returned DataFrame is
the output table after the run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import scratch_path
from eventide.functions import tumble_start
from eventide.sources import read_table, stream_table
from eventide.streaming import jobs as sj, stateful
from eventide.streaming.replay import replay, replay_together
from eventide.streaming.runner import run_available
from eventide.streaming.sinks import BatchTable, UpsertTable


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts kept in streaming state and upserted per word."""
    out, ck = _paths(spark, "word_count_stream")
    lines = stream_table(spark, folder, "word_lines")
    run_available(sj.upsert_counts(sj.word_counts(lines), out, ck, ["word"]))
    return UpsertTable(out, ["word"]).read(spark, "word string, cnt bigint")


def ad_clicks_by_province_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "ad_clicks_by_province_stream")
    clicks = stream_table(spark, folder, "ad_click_log")
    run_available(sj.upsert_counts(sj.group_counts(clicks, "province", "ad_id"), out, ck, ["province", "ad_id"]))
    return UpsertTable(out, ["province", "ad_id"]).read(spark, "province string, ad_id bigint, cnt bigint")


def marketing_by_channel_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "marketing_by_channel_stream")
    events = stream_table(spark, folder, "marketing_events")
    run_available(sj.upsert_counts(sj.group_counts(events, "channel", "behavior"), out, ck, ["channel", "behavior"]))
    return UpsertTable(out, ["channel", "behavior"]).read(spark, "channel string, behavior string, cnt bigint")


def unique_visitors_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "unique_visitors_stream")
    behaviour = stream_table(spark, folder, "user_behavior")
    run_available(sj.upsert_counts(sj.distinct_page_viewers(behaviour), out, ck, []))
    return UpsertTable(out, []).read(spark, "uv bigint")


def latest_reading_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "latest_reading_upsert_stream")
    readings = stream_table(spark, folder, "sensor_readings")
    run_available(sj.upsert_counts(sj.latest_per_sensor(readings), out, ck, ["sensor_id"]))
    return UpsertTable(out, ["sensor_id"]).read(spark, "sensor_id string, ts bigint, vc int, seq bigint")


def order_reconcile_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "order_reconcile_stream")
    orders = stream_table(spark, folder, "order_log")
    receipts = stream_table(spark, folder, "receipt_log")
    run_available(sj.reconcile_stream(orders, receipts, out, ck))
    return spark.read.parquet(out).select("order_id", "tx_id").distinct()


def _replayed(spark: SparkSession, folder: str, name: str, job) -> DataFrame:
    """Results of a per-key stream over the readings, fed in arrival order and stopped once on the way."""
    root = scratch_path(spark, name)
    out, ck = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    replay(read_table(spark, folder, "sensor_readings"), os.path.join(root, "landing"),
           lambda readings: job(readings, out, ck), slices=2)
    return spark.read.parquet(out)


def dedup_first_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The first reading of each sensor and level, emitted when it arrives."""
    return _replayed(spark, folder, "dedup_first_stream", stateful.first_per_group)


def jump_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Level jumps of more than 10, against the last level kept per sensor."""
    return _replayed(spark, folder, "jump_alert_stream", stateful.jump_alerts)


def running_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Level sum, mean and three highest levels of the sensor after every reading."""
    return _replayed(spark, folder, "running_stats_stream", stateful.running_stats)


def window_count_sliding_stream(spark: SparkSession, folder: str) -> DataFrame:
    """At every second reading of a sensor, the sum of its last five."""
    return _replayed(spark, folder, "window_count_sliding_stream", stateful.sliding_counts)


def late_side_output_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrive after their window's allowed lateness; all others go on to the window counts."""
    root = scratch_path(spark, "late_side_output_stream")
    out, ck = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    replay(read_table(spark, folder, "sensor_readings"), os.path.join(root, "landing"),
           lambda readings: stateful.allowed_lateness(readings, out, ck), slices=2)
    late = BatchTable(f"{out}_late").read_all(spark)
    return late.select("seq", "sensor_id", "ts", tumble_start(F.col("ts"), 5000).alias("window_start"))


def order_match_once_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and receipts matched one to one, over a waiting place per transaction."""
    root = scratch_path(spark, "order_match_once_stream")
    out, ck = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    logs = [read_table(spark, folder, name) for name in ("order_log", "receipt_log")]
    replay_together(logs, os.path.join(root, "landing"), lambda orders, receipts: stateful.match_once(orders, receipts, out, ck), slices=2)
    return spark.read.parquet(out)


# Neighbouring arrivals of a sensor more than a minute apart, and sensors whose last one is that long before the log's end.
SENSOR_OUTAGES_SQL = """
WITH r AS (SELECT sensor_id, seq // 100000 AS a, lead(seq // 100000) OVER (PARTITION BY sensor_id ORDER BY seq) AS b,
             max(seq // 100000) OVER () AS m FROM sensor_readings)
SELECT sensor_id, a AS last_seen, a + 60000 AS alert_ts, b AS back_at FROM r WHERE coalesce(b, m) - a > 60000
"""

ORDER_UNMATCHED_STREAM_SQL = """
WITH r AS (SELECT DISTINCT 'order' AS side, tx_id, order_id, ts FROM order_log WHERE event_type = 'pay' AND tx_id <> ''
           UNION SELECT 'receipt', tx_id, NULL, ts FROM receipt_log WHERE tx_id <> ''),
m AS (SELECT greatest((SELECT max(ts) FROM order_log), (SELECT max(ts) FROM receipt_log)) AS m)
SELECT r.* FROM r, m WHERE m > ts + 3600 AND NOT EXISTS (
  SELECT 1 FROM r o WHERE o.tx_id = r.tx_id AND o.side <> r.side AND o.ts BETWEEN r.ts - 3600 AND r.ts + 3600)
"""


def sensor_outages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of more than a minute, and when the sensor came back."""
    root = scratch_path(spark, "sensor_outages_stream")
    out, ck = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    replay(read_table(spark, folder, "sensor_readings"), os.path.join(root, "landing"), lambda readings: stateful.outages(readings, out, ck), slices=2)
    return UpsertTable(out, ["sensor_id", "last_seen"]).read(spark)


def order_unmatched_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and receipts without a counterpart within an hour, reported once the hour is over."""
    root = scratch_path(spark, "order_unmatched_stream")
    out, ck = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    logs = [read_table(spark, folder, name) for name in ("order_log", "receipt_log")]
    replay_together(logs, os.path.join(root, "landing"), lambda orders, receipts: stateful.unmatched(orders, receipts, out, ck), slices=2)
    return spark.read.parquet(out)


def sensor_feed_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "sensor_feed_ingest_stream")
    good, bad = os.path.join(root, "readings"), os.path.join(root, "quarantine")
    lines = stream_table(spark, folder, "sensor_feed_lines")
    run_available(sj.ingest_feed(lines, good, bad, os.path.join(root, "checkpoint")))
    return BatchTable(good).read_all(
        spark, "file_name string, line_no int, sensor_id string, ts bigint, vc int")
