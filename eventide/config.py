"""Session-level settings shared by the operators."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app: str = "eventide", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the library relies on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


# Temporary roots made for local-mode sessions, by application id.
_LOCAL_ROOTS: dict[str, str] = {}
# Folders that scratch_path has named in this process, by application id.
_MADE: dict[str, list[str]] = {}
# Folders named inside the current thread's scratch_scope, if it is in one.
_SCOPE = threading.local()
CHUNK_TABLE = "eventide_chunks_"  # tables of ordered scans: this and the name of their folder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local-mode session without either gets a fresh temporary folder; a
    cluster session must name one, because a machine-local folder is not
    visible to every executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    root = sc.getConf().get(CHECKPOINT_KEY) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root and current.isDefined():
        root = current.get()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder on this cluster")
        root = _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="eventide-ckpt-")
    if not current.isDefined():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    path = "/".join([checkpoint_root(spark).rstrip("/"), name, uuid.uuid4().hex])
    _MADE.setdefault(spark.sparkContext.applicationId, []).append(path)
    if getattr(_SCOPE, "paths", None) is not None:
        _SCOPE.paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that this thread makes inside the block when it ends.

    A long stream wraps each micro-batch in it, so nothing piles up between restarts.
    """
    outer, _SCOPE.paths = getattr(_SCOPE, "paths", None), []
    try:
        yield
    finally:
        inner, _SCOPE.paths = _SCOPE.paths, outer
        for path in inner:
            _remove(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    """Drop a folder that scratch_path named, and the table stored in it."""
    spark.sql(f"DROP TABLE IF EXISTS {CHUNK_TABLE}{path.rsplit('/', 1)[1]}")
    _MADE[spark.sparkContext.applicationId].remove(path)
    _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def remove_scratch(spark: SparkSession, within: str | None = None) -> None:
    """Remove the intermediate tables and folders that this process made for the session.

    Call it once results are written: DataFrames that still read them fail afterwards.
    ``within`` removes one part of such a folder only; any other path is refused.
    """
    made = _MADE.get(spark.sparkContext.applicationId, [])
    if within is not None and not any(within.startswith(path + "/") for path in made):
        raise ValueError(f"not made by this process: {within}")
    if within is not None:
        _delete(spark, within)
        return
    for path in list(made):
        _remove(spark, path)


def _matching(spark: SparkSession, pattern: str, folder: bool) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [f.getPath().toString() for f in found if f.isDirectory() == folder]


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a path or glob on whatever file system it names."""
    return _matching(spark, pattern, True)


def files(spark: SparkSession, pattern: str) -> list[str]:
    """Files that match a path or glob on whatever file system it names."""
    return _matching(spark, pattern, False)


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def input_bytes(df: DataFrame) -> int:
    """Size of the stored tables that ``df`` reads, by Spark's own estimate; unknown sources count as nothing."""
    unknown = 2**63 - 1
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return sum(s for s in sizes if s < unknown)
