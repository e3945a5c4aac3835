"""Sensor reading jobs: transforms, redistribution, running aggregates and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.jobs.feeds import SENSOR_FEED_PARSE_SQL
from eventide.operators import alerts, lateness, running, timers, windows
from eventide.operators import partitioning as parts
from eventide.operators import transforms as tf
from eventide.sources import read_table

_LEVELS = "(SELECT * FROM sensor_readings WHERE vc IS NOT NULL)"
_ARRIVAL = "CAST(floor(seq / 100000) AS BIGINT)"
_W5 = f"CAST(floor({_ARRIVAL} / 5000) * 5000 AS BIGINT)"

MAP_PROJECT_SQL = "SELECT seq, sensor_id, CAST(vc AS BIGINT) * 2 AS vc2 FROM sensor_readings"
FILTER_ROWS_SQL = "SELECT seq, sensor_id, ts, vc FROM sensor_readings WHERE vc > 5"
HIGH_LEVEL_SIDE_OUTPUT_SQL = "SELECT seq, sensor_id, ts, vc FROM sensor_readings"
RUNNING_SUM_SQL = f"""
SELECT seq, sensor_id, sum(CAST(vc AS BIGINT)) OVER (PARTITION BY sensor_id ORDER BY seq) AS vc_sum FROM {_LEVELS}
"""
RUNNING_AVG_SQL = f"""
SELECT seq, sensor_id, avg(CAST(vc AS DOUBLE)) OVER (PARTITION BY sensor_id ORDER BY seq) AS vc_avg FROM {_LEVELS}
"""
RUNNING_MAX_BY_SQL = f"""
SELECT seq, sensor_id, best.s AS max_seq, best.t AS max_ts, best.v AS max_vc FROM (
  SELECT seq, sensor_id,
         max({{'v': vc, 's': seq, 't': ts}}) OVER (PARTITION BY sensor_id ORDER BY seq) AS best
  FROM {_LEVELS})
"""
JUMP_ALERT_SQL = f"""
SELECT seq, sensor_id, vc, prev_vc FROM (
  SELECT seq, sensor_id, vc, CAST(lag(vc, 1, 0) OVER (PARTITION BY sensor_id ORDER BY seq) AS INTEGER) AS prev_vc
  FROM {_LEVELS}) WHERE abs(CAST(vc AS BIGINT) - prev_vc) > 10
"""
RUNNING_TOP3_SQL = f"""
SELECT seq, sensor_id,
       list_slice(list_sort(list(vc) OVER (PARTITION BY sensor_id ORDER BY seq), 'DESC'), 1, 3) AS top3
FROM {_LEVELS}
"""
RUNNING_STATS_SQL = f"""
SELECT seq, sensor_id, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum, avg(CAST(vc AS DOUBLE)) OVER w AS vc_avg,
       list_slice(list_sort(list(vc) OVER w, 'DESC'), 1, 3) AS top3
FROM {_LEVELS} WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)
"""
DEDUP_FIRST_SQL = """
SELECT sensor_id, arg_min(ts, seq) AS ts, vc, min(seq) AS seq FROM sensor_readings GROUP BY sensor_id, vc
"""
UNION_ALL_SQL = f"""
SELECT sensor_id, ts, vc, 'readings' AS source FROM sensor_readings
UNION ALL
SELECT sensor_id, ts * 1000, vc, 'feed' FROM ({SENSOR_FEED_PARSE_SQL})
"""
TIMER_EVENT_SQL = f"SELECT DISTINCT sensor_id, ts + 5000 AS timer_ts FROM {_LEVELS}"
TIMER_RECURRING_SQL = f"""
SELECT DISTINCT sensor_id, {_ARRIVAL} + 200 * k AS timer_ts FROM {_LEVELS}, range(1, 6) r(k)
"""
WINDOW_TUMBLING_SQL = f"""
SELECT sensor_id, {_W5} AS window_start, {_W5} + 5000 AS window_end, count(*) AS cnt,
       sum(CAST(vc AS BIGINT)) AS vc_sum FROM {_LEVELS} GROUP BY sensor_id, window_start
"""
WINDOW_TUMBLING_EVENT_SQL = f"""
SELECT sensor_id, CAST(floor(ts / 5000) * 5000 AS BIGINT) AS window_start,
       CAST(floor(ts / 5000) * 5000 AS BIGINT) + 5000 AS window_end, count(*) AS cnt
FROM {_LEVELS} GROUP BY sensor_id, window_start
"""
WINDOW_SLIDING_SQL = f"""
SELECT sensor_id, window_start, window_start + 6000 AS window_end, count(*) AS cnt,
       sum(CAST(vc AS BIGINT)) AS vc_sum
FROM (SELECT sensor_id, vc, CAST(floor({_ARRIVAL} / 2000) * 2000 AS BIGINT) - 2000 * k AS window_start
      FROM {_LEVELS}, range(0, 3) r(k))
GROUP BY sensor_id, window_start
"""
WINDOW_SUM_RECORD_SQL = f"""
SELECT sensor_id, {_W5} AS window_start, arg_min(ts, seq) AS ts, sum(CAST(vc AS BIGINT)) AS vc_sum
FROM {_LEVELS} GROUP BY sensor_id, window_start
"""
WINDOW_REDUCE_SQL = f"""
SELECT sensor_id, {_W5} AS window_start, arg_max(ts, seq) AS ts, sum(CAST(vc AS BIGINT)) AS vc_sum
FROM {_LEVELS} GROUP BY sensor_id, window_start
"""
WINDOW_AGGREGATE_SQL = f"""
SELECT sensor_id, {_W5} AS window_start, sum(CAST(vc AS BIGINT)) AS vc_sum
FROM {_LEVELS} GROUP BY sensor_id, window_start
"""
WINDOW_SESSION_SQL = f"""
WITH a AS (SELECT sensor_id, seq, {_ARRIVAL} AS a FROM {_LEVELS}),
g AS (SELECT *, CASE WHEN a - lag(a) OVER (PARTITION BY sensor_id ORDER BY a, seq) <= 5000 THEN 0 ELSE 1 END AS new
      FROM a),
s AS (SELECT *, sum(new) OVER (PARTITION BY sensor_id ORDER BY a, seq) AS sid FROM g)
SELECT sensor_id, min(a) AS window_start, max(a) + 5000 AS window_end, count(*) AS cnt
FROM s GROUP BY sensor_id, sid
"""
WINDOW_SESSION_DYNAMIC_SQL = f"""
WITH a AS (SELECT sensor_id, seq, vc, {_ARRIVAL} AS a, {_ARRIVAL} + CAST(vc AS BIGINT) * 1000 AS e
           FROM sensor_readings WHERE vc > 0),
g AS (SELECT *, max(e) OVER (PARTITION BY sensor_id ORDER BY a, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM a),
s AS (SELECT *, sum(CASE WHEN reach IS NULL OR a > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY sensor_id ORDER BY a, seq) AS sid FROM g)
SELECT sensor_id, min(a) AS window_start, max(e) AS window_end, count(*) AS cnt,
       sum(CAST(vc AS BIGINT)) AS vc_sum FROM s GROUP BY sensor_id, sid
"""
WINDOW_COUNT_TUMBLING_SQL = f"""
SELECT sensor_id, window_no, min(seq) AS first_seq, sum(CAST(vc AS BIGINT)) AS vc_sum FROM (
  SELECT sensor_id, seq, vc,
         CAST((row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 5 + 1 AS BIGINT) AS window_no
  FROM {_LEVELS}) GROUP BY sensor_id, window_no HAVING count(*) = 5
"""
WINDOW_COUNT_SLIDING_SQL = f"""
SELECT sensor_id, n, CAST(least(n, 5) AS INTEGER) AS rows, vc_sum FROM (
  SELECT sensor_id, row_number() OVER w AS n,
         sum(CAST(vc AS BIGINT)) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS vc_sum
  FROM {_LEVELS} WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)) WHERE n % 2 = 0
"""
WINDOW_PROCESS_SQL = f"""
SELECT seq, sensor_id, {_W5} AS window_start,
       row_number() OVER (PARTITION BY sensor_id ORDER BY {_W5}, seq) AS counter FROM {_LEVELS}
"""
WINDOW_APPLY_SQL = f"""
SELECT seq, sensor_id, {_W5} AS window_start,
       row_number() OVER (PARTITION BY sensor_id, {_W5} ORDER BY seq) AS n_in_window FROM {_LEVELS}
"""
_MAX_SEEN = f"""(SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM {_LEVELS})"""
WATERMARK_AUDIT_SQL = f"""
SELECT seq, sensor_id, ts, m - 2001 AS watermark, coalesce(ts <= m - 2001, false) AS is_late FROM {_MAX_SEEN}
"""


def _watermark_counts_sql(delay: int) -> str:
    return f"""
SELECT sensor_id, CAST(floor(ts / 5000) * 5000 AS BIGINT) AS window_start,
       CAST(floor(ts / 5000) * 5000 AS BIGINT) + 5000 AS window_end, count(*) AS cnt
FROM {_MAX_SEEN} WHERE m IS NULL OR floor(ts / 5000) * 5000 + 5000 > m - {delay}
GROUP BY sensor_id, window_start
"""


WATERMARK_MONOTONIC_SQL = _watermark_counts_sql(0)
WATERMARK_BOUNDED_SQL = _watermark_counts_sql(2000)
_LATENESS = f"""(SELECT *, CAST(floor(ts / 5000) * 5000 AS BIGINT) AS ws, m - 2000 AS wm FROM {_MAX_SEEN})"""
ALLOWED_LATENESS_SQL = f"""
WITH l AS {_LATENESS},
base AS (SELECT sensor_id, ws, count(*) AS c FROM l WHERE wm IS NULL OR ws + 5000 > wm GROUP BY sensor_id, ws),
late AS (SELECT sensor_id, ws, row_number() OVER (PARTITION BY sensor_id, ws ORDER BY seq) AS j
         FROM l WHERE ws + 5000 <= wm AND wm < ws + 8000)
SELECT sensor_id, ws AS window_start, 1 AS firing, c AS cnt FROM base
UNION ALL
SELECT late.sensor_id, late.ws, CAST(j + CASE WHEN c IS NULL THEN 0 ELSE 1 END AS INTEGER), coalesce(c, 0) + j
FROM late LEFT JOIN base ON late.sensor_id = base.sensor_id AND late.ws = base.ws
"""
LATE_SIDE_OUTPUT_SQL = f"""
SELECT seq, sensor_id, ts, ws AS window_start FROM {_LATENESS} WHERE ws + 8000 <= wm
"""
LATEST_READING_PER_SENSOR_SQL = """
SELECT sensor_id, arg_max(ts, seq) AS ts, arg_max(vc, seq) AS vc, max(seq) AS seq,
       arg_max(CASE WHEN vc IS NULL THEN json_object('id', sensor_id, 'ts', ts)
                    ELSE json_object('id', sensor_id, 'ts', ts, 'vc', vc) END, seq)::VARCHAR AS value
FROM sensor_readings GROUP BY sensor_id
"""
READINGS_INDEX_BY_SENSOR_SQL = """
SELECT sensor_id AS doc_id, arg_max(ts, seq) AS ts, arg_max(vc, seq) AS vc, max(seq) AS seq
FROM sensor_readings GROUP BY sensor_id
"""
READINGS_TO_TOPIC_SQL = """
SELECT (CASE WHEN vc IS NULL THEN json_object('id', sensor_id, 'ts', ts)
             ELSE json_object('id', sensor_id, 'ts', ts, 'vc', vc) END)::VARCHAR AS value FROM sensor_readings
"""
LATEST_READING_UPSERT_SQL = """
SELECT sensor_id, arg_max(ts, seq) AS ts, arg_max(vc, seq) AS vc, max(seq) AS seq FROM sensor_readings GROUP BY sensor_id
"""
READINGS_APPEND_SQL = "SELECT sensor_id AS id, ts, vc FROM sensor_readings"


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def map_project(spark: SparkSession, folder: str) -> DataFrame:
    return tf.map_project(_readings(spark, folder))


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    return tf.filter_rows(_readings(spark, folder))


def high_level_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Main output: every reading unchanged. The ``high_level`` route copies rows with vc > 5
    (the job entry point writes it to a side table)."""
    return _readings(spark, folder).select("seq", "sensor_id", "ts", "vc")


def high_level_routes(df: DataFrame) -> dict[str, DataFrame]:
    return tf.route(df, {"high_level": F.col("vc") > 5})


def processing_time(spark: SparkSession, folder: str) -> DataFrame:
    return tf.with_processing_time(_readings(spark, folder).select("seq", "sensor_id", "ts", "vc"))


def partition_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return parts.partition_by_key(_readings(spark, folder), 4)


def partition_random(spark: SparkSession, folder: str) -> DataFrame:
    return parts.partition_random(_readings(spark, folder), 4)


def partition_rebalance(spark: SparkSession, folder: str) -> DataFrame:
    return parts.partition_rebalance(_readings(spark, folder), 4)


def partition_rescale(spark: SparkSession, folder: str) -> DataFrame:
    return parts.partition_rescale(_readings(spark, folder), 2, 4)


def running_max_by(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_max_by(_readings(spark, folder))


def running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_reduce(_readings(spark, folder))


def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_sum(_readings(spark, folder))


def running_avg(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_avg(_readings(spark, folder))


def jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    return running.jump_alert(_readings(spark, folder))


def running_top3(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_top_k(_readings(spark, folder), 3)


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    return running.dedup_first(_readings(spark, folder)).select("sensor_id", "ts", "vc", "seq")


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered readings and parsed feed lines as one stream of one type."""
    feed = tf.parse_readings(read_table(spark, folder, "sensor_feed_lines")).where("valid")
    return tf.union_readings(_readings(spark, folder), feed)


def window_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_tumbling(_readings(spark, folder))


def window_tumbling_event(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_tumbling_event(_readings(spark, folder))


def window_sliding(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_sliding(_readings(spark, folder))


def window_session(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_session(_readings(spark, folder))


def window_session_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_session_dynamic(_readings(spark, folder))


def window_count_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_count_tumbling(_readings(spark, folder))


def window_count_sliding(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_count_sliding(_readings(spark, folder))


def window_sum_record(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_sum_record(_readings(spark, folder))


def window_reduce(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_reduce(_readings(spark, folder))


def window_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_aggregate(_readings(spark, folder))


def window_process(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_process(_readings(spark, folder))


def window_apply(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_apply(_readings(spark, folder))


def watermark_monotonic(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.window_counts_with_watermark(_readings(spark, folder), 5000, 0)


def watermark_bounded(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.window_counts_with_watermark(_readings(spark, folder), 5000, 2000)


def watermark_audit(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.watermark_audit(_readings(spark, folder), 2000)


def allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.allowed_lateness(_readings(spark, folder))


def late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.late_side_output(_readings(spark, folder))


def timer_event(spark: SparkSession, folder: str) -> DataFrame:
    return timers.timer_event(_readings(spark, folder))


def timer_recurring(spark: SparkSession, folder: str) -> DataFrame:
    return timers.timer_recurring(_readings(spark, folder))


def rising_alert(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.rising_alert(_readings(spark, folder)).select("sensor_id", "alert_ts")


def rising_alert_global(spark: SparkSession, folder: str) -> DataFrame:
    out = alerts.rising_alert(_readings(spark, folder), keys=())
    return out.select("alert_ts", F.col("setter").alias("sensor_id"))
