"""A hot key is split over chunks, and what is broadcast stays bounded by the chunk count."""

from collections import Counter

from pyspark.sql import functions as F

from eventide.plans import CHUNK, KeyedScan, ordered
from tests.conftest import readings


def test_hot_key_spans_chunks_evenly(spark):
    rows = [("hot" if i % 10 else f"k{i % 50}", i, 1, i) for i in range(20000)]
    scan = KeyedScan(readings(spark, rows), ["sensor_id"], ["seq"], partitions=8)
    hot = Counter(r[CHUNK] for r in scan.data.where("sensor_id = 'hot'").select(CHUNK).collect())
    sizes = Counter(r[CHUNK] for r in scan.data.select(CHUNK).collect())
    assert len(hot) >= 6
    assert max(sizes.values()) <= 2 * (20000 / 8)


def test_carry_table_bounded_by_chunks(spark):
    # Many small keys plus one hot key: the carry joined back has at most one row per chunk.
    rows = [("hot" if i % 3 == 0 else f"k{i}", i, i % 5, i) for i in range(6000)]
    scan = KeyedScan(readings(spark, rows), ["sensor_id"], ["seq"], partitions=8)
    summ = scan.spanning(scan.data.groupBy(*scan.part_cols).agg(F.sum("vc").alias("s")))
    assert summ.count() <= 2 * 8
    carried = scan.carry(scan.data, {"s": F.sum("vc")}, {"s": F.sum})
    with_carry = carried.where(F.col("s").isNotNull()).select("sensor_id", CHUNK).distinct()
    assert with_carry.count() <= 8


def test_large_inputs_get_more_chunks(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    spark.range(100_000).write.parquet(path)
    df = spark.read.parquet(path).where("id > 5")
    assert ordered.chunk_count(df) == 4  # the session's shuffle partitions
    monkeypatch.setattr(ordered, "CHUNK_BYTES", ordered.input_bytes(df) // 9)
    assert ordered.chunk_count(df) in (9, 10)
