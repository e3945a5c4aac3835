"""Message-topic input (Kafka protocol) as a stream of text values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_topic(spark: SparkSession, servers: str, topic: str = "sensor",
               starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Stream of a topic's messages. Offsets live in the query's checkpoint, so a
    restarted query resumes after the last processed offset; ``startingOffsets``
    only applies to the first start. Needs the Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
