"""Read the event logs with their fixed schemas, as batch or as stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.config import folders
from eventide.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One event log as a DataFrame with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An event log as a stream of parquet files landing in ``folder``, with its declared schema.

    Files named like the table (``<name>.parquet``, or parts inside a
    ``<name>.parquet`` folder) are picked up as they land; each file is read
    once, and the progress lives in the query's checkpoint.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if folders(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``, with file name and 1-based line number.

    Line numbers need each file read in order, so a file is the unit of work:
    landed feed files are bounded batches, and many files spread over tasks.
    A final newline ends the last line rather than starting an empty one.
    """
    whole = spark.read.text(path, wholetext=True)
    body = F.regexp_replace(F.col("value"), "\n$", "")
    return whole.select(
        F.input_file_name().alias("file_name"),
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "value"),
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files that land under ``path``, as a stream: file_name (below ``path``), block, value.

    Only a newline ends a line. Large files are split over tasks; ``block`` says where in the
    file a line's split begins, from which ``number_lines`` finds line numbers in each micro-batch.
    """
    reader = spark.readStream.option("recursiveFileLookup", True).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    root = spark._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath().rstrip("/") + "/"
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    name = F.substring(full, F.locate(root, full) + len(root), F.length(full))
    return reader.text(path).select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"), "value")


def number_lines(batch: DataFrame) -> DataFrame:
    """(file_name, line_no, value) of a micro-batch of ``stream_lines``, whose files are all whole.

    A split's lines have running row numbers, so only its first one and its size are
    gathered, not the lines themselves.
    """
    rows = batch.withColumn("at", F.monotonically_increasing_id())
    splits = rows.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("block")) - F.col("n")
    splits = splits.select("file_name", "block", (before - F.col("first") + 1).alias("shift"))
    return rows.join(splits, ["file_name", "block"]).select("file_name", (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "value")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path`` (splittable, no line numbers)."""
    return spark.read.text(path)
