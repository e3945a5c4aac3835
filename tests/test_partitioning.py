from collections import Counter

from pyspark.sql import functions as F

from eventide.operators import partitioning as P
from tests.conftest import readings


def _data(spark):
    # One hot sensor and a few others.
    rows = [("hot" if i % 3 else f"s{i % 7}", i, i % 50, i) for i in range(400)]
    return readings(spark, rows)


def test_by_key_colocates(spark):
    out = P.partition_by_key(_data(spark), 4).collect()
    where = {}
    for r in out:
        where.setdefault(r.sensor_id, set()).add(r.partition_no)
    assert all(len(v) == 1 for v in where.values()) and len(out) == 400


def test_random_is_repeatable_and_spread(spark):
    a = {r.seq: r.partition_no for r in P.partition_random(_data(spark), 4).collect()}
    b = {r.seq: r.partition_no for r in P.partition_random(_data(spark), 4).collect()}
    assert a == b and len(a) == 400
    hot = {a[i] for i in range(400) if i % 3}
    assert hot == {0, 1, 2, 3}


def test_rebalance_even(spark):
    sizes = Counter(r.partition_no for r in P.partition_rebalance(_data(spark), 4).collect())
    assert sorted(sizes) == [0, 1, 2, 3] and max(sizes.values()) - min(sizes.values()) <= 1


def test_rescale_keeps_rows(spark):
    out = P.partition_rescale(_data(spark), 2, 4)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2  # held in 2, then in 4
    rows = out.collect()
    assert sorted(r.seq for r in rows) == list(range(400))
    assert {r.partition_no for r in rows} == {0, 1, 2, 3}
    # Each partition spreads over its own share only: 0 over 0 and 2, 1 over 1 and 3.
    held = {r.seq: r.part for r in _data(spark).repartition(2).withColumn("part", F.spark_partition_id()).collect()}
    assert all(r.partition_no % 2 == held[r.seq] for r in rows)
    back = P.partition_rescale(out.drop("partition_no"), 4, 2).collect()
    assert sorted(r.seq for r in back) == list(range(400))
    assert {r.partition_no for r in back} == {0, 1}


def test_rescale_reads_a_large_table_into_its_partitions(spark, tmp_path, monkeypatch):
    """Eight files stand for a large table: one exchange only, and each held partition spreads over its own share."""
    _data(spark).repartition(8).write.parquet(str(tmp_path / "log"))
    monkeypatch.setattr(P, "HELD_BYTES", 1, raising=False)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1)
    try:
        log = spark.read.parquet(str(tmp_path / "log"))
        out = P.partition_rescale(log, 2, 4)
        assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        rows = out.collect()
        held = {r.seq: r.part for r in log.coalesce(2).withColumn("part", F.spark_partition_id()).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.seq for r in rows) == list(range(400))
    assert {r.partition_no for r in rows} == {0, 1, 2, 3} and all(r.partition_no % 2 == held[r.seq] for r in rows)
