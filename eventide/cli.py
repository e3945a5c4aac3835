"""Run one job: ``python -m eventide.cli JOB --input FOLDER --output PATH [options]``.

Batch jobs read the logs under ``--input`` and replace the table at
``--output``. Jobs with a second output (quarantine, side output) write it to
``--side-output`` (default: the output path with a ``_side`` suffix).
Stream jobs (``*_stream``) process what has landed under ``--input`` and
keep their progress in ``--checkpoint``; rerun with the same locations they
resume where they stopped. Streams over a sensor's earlier readings expect files to land in arrival
order; ``allowed_lateness_stream`` and the pattern streams write late rows to ``--output`` + _late. Streams that update one row per key replace ``--output``
with the current rows and keep their history beside the checkpoint.
``sensor_feed_alerts_stream`` watches text files under ``--input`` and publishes to topic
``sensor_alerts``, or writes the messages to ``--output`` without ``--servers``. Connector jobs take their target through
``--servers`` (topic), ``--jdbc-url`` (database) or ``--client``
(``module:factory`` returning a key-value or index client).
"""

from __future__ import annotations

import argparse
import importlib
import os

from pyspark.sql import DataFrame, SparkSession

from eventide.config import build_session, remove_scratch
from eventide.jobs import feeds, orders, patterns, reports, sensors, traffic, udfs
from eventide.operators import aggregates
from eventide.operators.reports import hourly_levels
from eventide.sinks import database, keyed, topic
from eventide.sinks.tables import write_table
from eventide.sources import read_table, stream_table
from eventide.sources.tables import read_text, stream_lines
from eventide.sources.feed import split_feed
from eventide.sources.topic import read_topic
from eventide.streaming import jobs as sj, stateful
from eventide.streaming.runner import run_available
from eventide.streaming.sinks import BatchTable, UpsertTable

BATCH = {
    **{n: getattr(traffic, n) for n in (
        "word_count", "word_count_running", "page_views", "unique_visitors", "unique_visitors_approx",
        "page_views_hourly", "unique_visitors_hourly", "unique_visitors_hourly_approx", "marketing_by_channel",
        "marketing_by_behavior", "ad_clicks_by_province", "top3_ads_per_province",
        "marketing_by_channel_running", "ad_clicks_by_province_running", "hot_items")},
    **{n: getattr(reports, n) for n in ("daily_platform_report", "ad_purchase_attribution", "purchase_funnel", "visitor_retention")},
    **{n: getattr(orders, n) for n in ("order_reconcile", "order_match_once", "order_unmatched", "order_timeouts", "connect_streams")},
    **{n: getattr(sensors, n) for n in (
        "map_project", "filter_rows", "processing_time", "partition_by_key", "partition_random",
        "partition_rebalance", "partition_rescale", "running_max_by", "running_reduce", "running_sum",
        "running_avg", "jump_alert", "running_top3", "dedup_first", "union_all", "window_tumbling",
        "window_tumbling_event", "window_sliding", "window_session", "window_session_dynamic",
        "window_count_tumbling", "window_count_sliding", "window_sum_record", "window_reduce",
        "window_aggregate", "window_process", "window_apply", "watermark_monotonic", "watermark_bounded",
        "watermark_audit", "allowed_lateness", "timer_event", "timer_recurring")},
    **{n: getattr(patterns, n) for n in dir(patterns) if n.startswith("cep_")},
    **{n: getattr(udfs, n) for n in (
        "udf_scalar", "udtf_process", "udf_rich_lifecycle", "udaf_accumulator", "udf_window", "udf_keyed_process")},
    "custom_source_read": feeds.custom_source_read,
}


def _all_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


# Jobs whose result goes to the side output, with what passes on to the main one.
DIVERTED = {
    "late_side_output": (sensors.late_side_output, sensors.allowed_lateness),
    "rising_alert": (sensors.rising_alert, _all_readings),
    "rising_alert_global": (sensors.rising_alert_global, _all_readings),
}

# Streams whose results depend on a sensor's earlier readings: files must land in arrival order.
IN_ORDER = {
    "dedup_first_stream": stateful.first_per_group,
    "jump_alert_stream": stateful.jump_alerts,
    "running_stats_stream": stateful.running_stats,
    "window_count_sliding_stream": stateful.sliding_counts,
    "window_session_dynamic_stream": stateful.dynamic_sessions,
    "allowed_lateness_stream": stateful.allowed_lateness,
    "timer_event_stream": stateful.timers_after,
    "timer_recurring_stream": stateful.heartbeats,
    "cep_next_stream": stateful.next_matches,
    "cep_until_stream": stateful.until_matches,
}

# Jobs that hand the readings to another system.
CONNECTORS = ("readings_to_topic", "readings_append_database", "latest_reading_per_sensor",
              "readings_index_by_sensor", "readings_partition_writer")


def _factory(spec: str):
    module, name = spec.split(":")
    return getattr(importlib.import_module(module), name)


def run(spark: SparkSession, job: str, args: argparse.Namespace) -> None:
    side = args.side_output or args.output.rstrip("/") + "_side"
    if job == "word_count" and args.text:
        write_table(aggregates.word_count(read_text(spark, args.input)), args.output)
        return
    if job in BATCH:
        write_table(BATCH[job](spark, args.input), args.output)
        return
    if job in DIVERTED:
        diverted, main = DIVERTED[job]
        write_table(main(spark, args.input), args.output)
        write_table(diverted(spark, args.input), side)
        return
    if job == "high_level_side_output":
        main = sensors.high_level_side_output(spark, args.input)
        write_table(main, args.output)
        write_table(sensors.high_level_routes(main)["high_level"], side)
        return
    if job in ("sensor_feed_parse", "sensor_hourly_report"):
        good, bad = split_feed(read_table(spark, args.input, "sensor_feed_lines"))
        write_table(good if job == "sensor_feed_parse" else hourly_levels(good), args.output)
        write_table(bad, side)
        return
    if job not in CONNECTORS:
        run_stream(spark, job, args, side)
        return
    readings = read_table(spark, args.input, "sensor_readings")
    if job == "readings_to_topic":
        topic.publish(topic.reading_messages(readings), args.servers, "topic_sensor")
        return
    if job == "readings_append_database":
        database.append_jdbc(database.sensor_rows(readings), args.jdbc_url, "sensor")
        return
    if job == "latest_reading_per_sensor":
        keyed.upsert_key_values(keyed.latest_readings(readings), _factory(args.client))
        return
    if job == "readings_index_by_sensor":
        keyed.index_documents(keyed.latest_readings(readings), _factory(args.client), index="sensor")
        return
    if job == "readings_partition_writer":
        database.write_partitions(database.sensor_rows(readings), _factory(args.client))


def run_stream(spark: SparkSession, job: str, args: argparse.Namespace, side: str) -> None:
    ck = args.checkpoint or os.path.join(args.output.rstrip("/") + "_checkpoint")

    def s(name: str) -> DataFrame:
        return stream_table(spark, args.input, name)

    upserts = {
        "word_count_stream": (["word"], lambda: sj.word_counts(stream_lines(spark, args.input) if args.text else s("word_lines"))),
        "ad_clicks_by_province_stream": (
            ["province", "ad_id"], lambda: sj.group_counts(s("ad_click_log"), "province", "ad_id")),
        "marketing_by_channel_stream": (
            ["channel", "behavior"], lambda: sj.group_counts(s("marketing_events"), "channel", "behavior")),
        "unique_visitors_stream": ([], lambda: sj.distinct_page_viewers(s("user_behavior"))),
        "latest_reading_upsert_stream": (["sensor_id"], lambda: sj.latest_per_sensor(s("sensor_readings"))),
    }
    if job in upserts:
        keys, rows = upserts[job]
        log = ck.rstrip("/") + "_upserts"
        run_available(sj.upsert_counts(rows(), log, ck, keys), args.timeout)
        write_table(UpsertTable(log, keys).read(spark), args.output)
        return
    starts = {
        "order_reconcile_stream": lambda: sj.reconcile_stream(s("order_log"), s("receipt_log"), args.output, ck),
        **{name: lambda job=job: job(s("sensor_readings"), args.output, ck) for name, job in IN_ORDER.items()},
        "order_unmatched_stream": lambda: stateful.unmatched(s("order_log"), s("receipt_log"), args.output, ck),
        "order_match_once_stream": lambda: stateful.match_once(s("order_log"), s("receipt_log"), args.output, ck),
        "rising_alert_stream": lambda: sj.rising_alerts(s("sensor_readings"), args.output, ck),
        "sensor_window_counts_stream": lambda: sj.window_counts(s("sensor_readings"), args.output, ck),
        "cep_followed_by_stream": lambda: sj.followed_by_stream(s("sensor_readings"), args.output, ck),
        "sensor_feed_ingest_stream": lambda: sj.ingest_feed(s("sensor_feed_lines"), args.output, side, ck),
        "sensor_feed_alerts_stream": lambda: stateful.feed_alerts(
            stream_lines(spark, args.input), lambda alerts, batch: topic.publish(alerts, args.servers, "sensor_alerts")
            if args.servers else BatchTable(args.output).write(alerts, batch), side, ck),
        "readings_partition_writer_stream": lambda: database.write_batches(
            database.sensor_rows(s("sensor_readings")), _factory(args.client)(), ck),
        "sensor_topic_ingest": lambda: sj.ingest_messages(
            read_topic(spark, args.servers, "sensor"), args.output, side, ck),
    }
    if job not in starts:
        raise SystemExit(f"unknown job {job}")
    run_available(starts[job](), args.timeout)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="eventide", description=__doc__.split("\n")[0])
    p.add_argument("job")
    p.add_argument("--input", required=True, help="folder holding the <table>.parquet logs")
    p.add_argument("--output", required=True)
    p.add_argument("--side-output")
    p.add_argument("--text", action="store_true", help="word_count, word_count_stream: the input folder holds text files")
    p.add_argument("--checkpoint")
    p.add_argument("--servers", help="topic bootstrap servers")
    p.add_argument("--jdbc-url")
    p.add_argument("--client", help="module:factory for key-value, index or per-task writers")
    p.add_argument("--timeout", type=float, help="stop a stream after so many seconds (default: no limit)")
    p.add_argument("--master")
    args = p.parse_args(argv)
    spark = build_session(f"eventide-{args.job}", master=args.master)
    try:
        run(spark, args.job, args)
    finally:
        remove_scratch(spark)


if __name__ == "__main__":
    main()
