"""Ordered scans per key that do not put a hot key into one task.

Running aggregates, count windows, sessions and sequence patterns need each
key's rows in order. ``Window.partitionBy(key)`` sends all rows of a key to one
task, so a key holding a third of the data would serialise the job. Instead:

1. ``repartitionByRange(n, *keys, *order)`` splits the data into ``n`` chunks
   that are contiguous ranges of (key, order). A hot key spans many chunks;
   the range partitioner samples the keys, so chunks stay balanced whatever
   the distribution. The tagged rows are written once, as a parquet table
   in the shared checkpoint folder: every later branch (windows, summaries)
   must see the same chunk bounds, which a re-sampled range exchange would
   not guarantee. The written table also cuts the lineage, so a lost
   executor does not replay the scan, and summaries read only their columns.
   The table is bucketed on a per-chunk bucket key chosen so that chunk c
   lands in bucket c: reading it back is already hash-partitioned, so the
   per-(key, chunk) windows and summaries need no second shuffle, and each
   task holds exactly one chunk.
2. Windows run per ``(key, chunk)``, in parallel.
3. Each operator states what it needs from the key's earlier (or later)
   chunks as aggregates over a per-(key, chunk) summary. A key can continue
   from an earlier chunk only as the first key of a chunk, so the carry table
   holds at most one row per chunk: its size is bounded by ``n`` and it is
   broadcast back without shuffling the data.

With no keys the same plan gives a global scan (one series over all rows).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.config import CHUNK_TABLE, default_partitions, input_bytes, scratch_path

CHUNK = "_chunk"
BUCKET = "_bucket"
CHUNK_BYTES = 4 * 2**30  # stored input per chunk, at most; a task sorts one chunk's needed columns

Combine = Callable[[Column], Column]


_BUCKET_KEYS: dict[int, list[int]] = {}


def bucket_keys(spark, n: int) -> list[int]:
    """For each bucket b in [0, n), an int whose bucket hash (Murmur3, as bucketing and
    hash partitioning use) is b. Found once per n from a small generated range."""
    if n in _BUCKET_KEYS:
        return _BUCKET_KEYS[n]
    size = 16 * n + 1024
    while True:
        cand = spark.range(0, size).select(F.col("id").cast("int").alias("x"))
        found = cand.groupBy(F.pmod(F.hash("x"), F.lit(n)).alias("b")).agg(F.min("x").alias("x")).collect()
        table = {r.b: r.x for r in found}
        if len(table) == n:
            _BUCKET_KEYS[n] = [table[b] for b in range(n)]
            return _BUCKET_KEYS[n]
        size *= 4


def chunk_count(df: DataFrame) -> int:
    """Chunks for a scan of ``df``: the shuffle partitions of the session, and more where the input is large."""
    most = int(df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(most, max(default_partitions(df.sparkSession), -(-input_bytes(df) // CHUNK_BYTES)))


def _nth(values: Sequence[int], at: Column) -> Column:
    """The value at a 1-based place. One literal holds them all, so thousands of chunks keep the plan small."""
    return F.element_at(F.split(F.lit(",".join(map(str, values))), ","), at).cast("int")


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


class KeyedScan:
    """Rows of ``df`` split into ordered chunks per key (see the module doc)."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        partitions: int | None = None,
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        n = partitions or chunk_count(df)
        self.partitions = n
        spark = df.sparkSession
        self.spark = spark
        self.bucket_of = bucket_keys(spark, n)
        tagged = (
            df.repartitionByRange(n, *_cols(self.keys + self.order))
            .withColumn(CHUNK, F.spark_partition_id())
            .withColumn(BUCKET, _nth(self.bucket_of, F.col(CHUNK) + 1))
        )
        self.data = self._store(tagged)

    def _store(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self.spark, "ordered_chunks")
        name = CHUNK_TABLE + path.rsplit("/", 1)[1]
        df.write.bucketBy(self.partitions, BUCKET).option("path", path).saveAsTable(name)
        return self.spark.table(name)

    @property
    def part_cols(self) -> list[str]:
        return self.keys + [BUCKET, CHUNK]

    def bucket_for(self, chunk: Column) -> Column:
        """The bucket key of a chunk number (for rows moved to another chunk)."""
        return _nth(self.bucket_of, chunk + 1)

    def window(self) -> Window:
        """Window over a key's rows in one chunk, in scan order."""
        return Window.partitionBy(*self.part_cols).orderBy(*_cols(self.order))

    def running(self) -> Window:
        return self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def carry(
        self,
        df: DataFrame,
        summary: Mapping[str, Column],
        combine: Mapping[str, Combine],
        frame: tuple[int, int] = (Window.unboundedPreceding, -1),
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Join onto ``df`` what each (key, chunk) inherits from the key's other chunks.

        ``summary`` aggregates each (key, chunk) of ``df``; ``combine`` turns a
        summary column into a window aggregate over the chunk rows in ``frame``
        (default: all earlier chunks of the key; ``(1, unboundedFollowing)``
        looks at later chunks, nearest first). Rows of a chunk with no such
        neighbour get nulls. ``source`` (default ``df``) is what the summary
        aggregates: pass the stored scan rows when the summary needs no
        derived column, so the summary does not recompute ``df``.
        """
        base = df if source is None else source
        summ = self.spanning(base.groupBy(*self.part_cols).agg(*[e.alias(n) for n, e in summary.items()]))
        if frame[0] > 0:
            # Later chunks: scan the summary backwards with a preceding frame,
            # which Spark evaluates incrementally.
            w = Window.partitionBy(*self.keys).orderBy(F.col(CHUNK).desc()).rowsBetween(-frame[1], -frame[0])
        else:
            w = Window.partitionBy(*self.keys).orderBy(CHUNK).rowsBetween(*frame)
        carried = summ.select(
            *self.part_cols,
            *[combine[n](F.col(n)).over(w).alias(n) for n in summary],
            F.count(F.lit(1)).over(w).alias("_neighbours"),
        ).where("_neighbours > 0").drop("_neighbours")
        # One row at most per chunk: only a chunk's first key has earlier
        # chunks (its last key, later ones), so this side is bounded by n.
        renamed = carried.select(
            *[F.col(k).alias(f"_c_{k}") for k in self.keys],
            F.col(CHUNK).alias("_c_chunk"),
            *[F.col(n) for n in summary],
        )
        cond = [df[CHUNK] == renamed["_c_chunk"]] + [
            df[k].eqNullSafe(renamed[f"_c_{k}"]) for k in self.keys
        ]
        joined = df.join(F.broadcast(renamed), on=cond, how="left")
        return joined.drop("_c_chunk", *[f"_c_{k}" for k in self.keys])

    def spanning(self, summ: DataFrame) -> DataFrame:
        """Rows of a per-(key, chunk) table whose key is its chunk's first or last key.

        Only those keys can continue across a chunk boundary, so the result
        has at most two rows per chunk whatever the number of keys.
        """
        if not self.keys:
            return summ
        k = F.struct(*[F.col(c) for c in self.keys])
        per_chunk = Window.partitionBy(BUCKET, CHUNK)
        ends = summ.withColumn("_lo", F.min(k).over(per_chunk)).withColumn("_hi", F.max(k).over(per_chunk))
        return ends.where(k.eqNullSafe(F.col("_lo")) | k.eqNullSafe(F.col("_hi"))).drop("_lo", "_hi")

    def row_number(self, df: DataFrame, name: str = "rn") -> DataFrame:
        """1-based position of each row among its key's rows, over all chunks."""
        local = df.withColumn("_local_rn", F.row_number().over(self.window()))
        out = self.carry(local, {"_rows_before": F.count(F.lit(1))}, {"_rows_before": F.sum})
        return out.withColumn(name, F.coalesce(F.col("_rows_before"), F.lit(0)) + F.col("_local_rn")).drop(
            "_rows_before", "_local_rn"
        )


def global_prefix_max(
    df: DataFrame,
    value: str,
    order: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows strictly earlier in ``order`` (null for the first).

    One series over all rows (no key), scanned in parallel chunks; the carry
    from earlier chunks is one row per chunk.
    """
    scan = KeyedScan(df, [], [order], partitions)
    w = scan.window().rowsBetween(Window.unboundedPreceding, -1)
    local = scan.data.withColumn("_local_max", F.max(value).over(w))
    out = scan.carry(local, {"_carry_max": F.max(value)}, {"_carry_max": F.max})
    return out.withColumn(name, F.greatest("_local_max", "_carry_max")).drop(
        "_local_max", "_carry_max", CHUNK, BUCKET)
