"""User-function jobs over sensor readings and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import tumble_start
from eventide.functions.time import arrival_ms
from eventide.operators import udfs
from eventide.sources import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def udf_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """A vectorised mapper, predicate and key selector over every reading."""
    return udfs.apply_scalar(_readings(spark, folder))


def udtf_process(spark: SparkSession, folder: str) -> DataFrame:
    """Table functions emitting zero or more rows per input row (words, high readings)."""
    return udfs.emit_many(read_table(spark, folder, "word_lines"), _readings(spark, folder))


def udf_rich_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per-task set-up and tear-down, every reading tagged with its task's identity."""
    return udfs.tagged_by_task(_readings(spark, folder))


def udaf_accumulator(spark: SparkSession, folder: str) -> DataFrame:
    """Mean level per sensor from a user accumulator (partials per task, merged per key)."""
    return udfs.accumulate(_readings(spark, folder), "sensor_id", "vc", udfs.MeanAccumulator(), "double")


def udf_window(spark: SparkSession, folder: str) -> DataFrame:
    """A user function over each (sensor, 5 s processing-time window) with its rows."""
    r = _readings(spark, folder).where("vc IS NOT NULL").withColumn(
        "window_start", tumble_start(arrival_ms("seq"), 5000))
    return udfs.per_window(r.select("sensor_id", "window_start", "vc"), ["sensor_id", "window_start"],
                           udfs.window_summary,
                           "sensor_id string, window_start bigint, window_end bigint, cnt bigint, max_vc int")


def udf_keyed_process(spark: SparkSession, folder: str) -> DataFrame:
    """A user keyed process (reading counter, a timer 5 s after each reading) per sensor in arrival order."""
    r = _readings(spark, folder).where(F.col("vc").isNotNull()).select("sensor_id", "seq", "ts")
    return udfs.keyed_process(r, "sensor_id", "seq", udfs.TimerAfterEach(5000),
                              "sensor_id string, timer_ts bigint, fired_at bigint, readings_so_far bigint")
