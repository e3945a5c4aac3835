"""Publish records as JSON messages to a topic (Kafka protocol)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import reading_json


def reading_messages(readings: DataFrame) -> DataFrame:
    """One unkeyed message per reading; value is the JSON object {id, ts, vc}."""
    return readings.select(reading_json().alias("value"))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """One message per level alert, keyed by its sensor; value is a JSON object of all columns."""
    return alerts.select(F.col("sensor_id").alias("key"), F.to_json(F.struct(*alerts.columns)).alias("value"))


def publish(messages: DataFrame, servers: str, topic: str = "topic_sensor") -> None:
    """Write the ``value`` column of every row as one message (at least once on retry)."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
