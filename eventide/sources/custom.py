"""A user-defined, partitioned source of sensor readings (Python Data Source API).

Partitions are the row groups of the parquet files under a path, read by the
executors with pyarrow; the driver only lists files and footers. A stream's
offset names the files read so far, so a file is read once wherever its name sorts;
stopping the query cancels it - no new fragments are planned and Spark kills
the running tasks - and a restart resumes from the checkpointed offset.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

SCHEMA = "sensor_id string, ts bigint, vc int, seq bigint"
COLUMNS = ["sensor_id", "ts", "vc", "seq"]


@dataclass
class Fragment(InputPartition):
    source: str
    file: str
    row_group: int


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path or URI names, and the path on it."""
    return fs.FileSystem.from_uri(path) if re.match(r"[A-Za-z][\w+.-]+:/", path) else (fs.LocalFileSystem(), path)


def _files(source: str) -> list[str]:
    store, path = _store(source)
    if store.get_file_info(path).type != fs.FileType.Directory:
        return [path]
    found = store.get_file_info(fs.FileSelector(path, recursive=True))
    return sorted(f.path for f in found if f.is_file and f.path.endswith(".parquet"))


def _opened(source: str, file: str) -> pq.ParquetFile:
    return pq.ParquetFile(_store(source)[0].open_input_file(file))


def _row_groups(source: str, file: str) -> list[Fragment]:
    return [Fragment(source, file, group) for group in range(_opened(source, file).metadata.num_row_groups)]


def _read_fragment(part: Fragment):
    yield from _opened(part.source, part.file).read_row_group(part.row_group, columns=COLUMNS).to_batches()


class _Reader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path = path

    def partitions(self):
        return [part for file in _files(self.path) for part in _row_groups(self.path, file)]

    def read(self, partition):
        yield from _read_fragment(partition)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, path: str) -> None:
        self.path = path
        self.stopped = False

    def initialOffset(self):
        return {"files": []}

    def latestOffset(self):
        return {"files": _files(self.path)}

    def partitions(self, start, end):
        read = set(start["files"])
        return [part for file in end["files"] if file not in read for part in _row_groups(self.path, file)]

    def read(self, partition):
        yield from _read_fragment(partition)

    def commit(self, end):
        pass

    def stop(self):
        self.stopped = True


class SensorReadingsSource(DataSource):
    """``spark.read.format("sensor_readings").load(path)``."""

    @classmethod
    def name(cls) -> str:
        return "sensor_readings"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return _Reader(self.options["path"])

    def streamReader(self, schema):
        return _StreamReader(self.options["path"])


def register(spark) -> None:
    spark.dataSource.register(SensorReadingsSource)
