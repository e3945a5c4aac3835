"""Rising-level alerts driven by processing-time timers, replayed over a log.

State per series: the last level (initially below every value) and one
pending deadline. Per row at arrival time ``a``: a pending deadline at or
before ``a`` fires and clears; then a rise arms ``a + delay`` if none is
pending, and a level equal or lower clears the deadline. End of input fires
what is pending.

Decomposition used here: a row that does not rise clears the timer, so the
series splits into segments, each a non-rising row (or the series start)
followed by rising rows. Within a segment the deadlines form a greedy chain
over the rising rows' arrival times; the chain's last deadline fires if the
next segment's first row arrives at or after it, or if the input ends. Rises
and segment numbers come from the chunked scan, and each segment folds its
own chain, so segments of one hot sensor run in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import arrival_ms
from eventide.plans import KeyedScan


def rising_alert(df: DataFrame, delay: int = 5000, keys: tuple[str, ...] = ("sensor_id",),
                 partitions: int | None = None) -> DataFrame:
    """Alerts ``(keys..., alert_ts, setter)`` where ``setter`` is the sensor of the arming row.

    ``keys=()`` runs one shared series over all sensors.
    """
    keys = list(keys)
    rows = df.where(F.col("vc").isNotNull()).select("sensor_id", "seq", "vc", arrival_ms("seq").alias("a"))
    scan = KeyedScan(rows, keys, ["seq"], partitions)
    w = scan.window()
    local = (
        scan.data.withColumn("_lag", F.lag("vc").over(w))
        .withColumn("_lead_a", F.lead("a").over(w))
        .withColumn("_lrn", F.row_number().over(w))
        .withColumn("_lrn_desc", F.row_number().over(scan.window().orderBy(F.col("seq").desc())))
    )
    local = scan.carry(local, {"_clast": F.max_by("vc", "seq")}, {"_clast": F.last}, frame=(-1, -1),
                       source=scan.data)
    local = scan.carry(local, {"_cnext": F.min_by("a", "seq")}, {"_cnext": F.first}, frame=(1, 1),
                       source=scan.data)
    prev = F.coalesce("_lag", F.when(F.col("_lrn") == 1, F.col("_clast")))
    nxt = F.coalesce("_lead_a", F.when(F.col("_lrn_desc") == 1, F.col("_cnext")))
    flagged = local.withColumn("_rise", prev.isNull() | (F.col("vc") > prev)).withColumn("_next_a", nxt)
    flagged = flagged.withColumn("_new", F.when(~F.col("_rise"), 1).otherwise(0))
    seg_local = flagged.withColumn("_ls", F.sum("_new").over(scan.running()))
    segs = scan.carry(seg_local, {"_cs": F.sum("_new")}, {"_cs": F.sum})
    segs = segs.withColumn("_segment", F.coalesce("_cs", F.lit(0)) + F.col("_ls"))

    # Each segment's rising rows, in arrival order, and the arrival of the row after them.
    per_segment = segs.where("_rise").groupBy(*keys, "_segment").agg(
        F.array_sort(F.collect_list(F.struct("a", "seq", "sensor_id"))).alias("_rows"),
        F.max_by("_next_a", "seq").alias("_term"),
    )
    first = F.col("_rows")[0]
    fired_type = "array<struct<alert_ts:bigint,setter:string>>"
    init = F.struct(
        (first["a"] + delay).alias("d"), first["sensor_id"].alias("setter"),
        F.array().cast(fired_type).alias("fired"),
    )

    def step(acc, x):
        due = x["a"] >= acc["d"]
        return F.when(due, F.struct(
            (x["a"] + delay).alias("d"), x["sensor_id"].alias("setter"),
            F.array_append(acc["fired"], F.struct(acc["d"].alias("alert_ts"), acc["setter"].alias("setter")))
            .alias("fired"),
        )).otherwise(acc)

    chain = F.aggregate(F.slice("_rows", 2, F.size("_rows")), init, step)
    last_fires = F.col("_term").isNull() | (F.col("_term") >= F.col("_chain.d"))
    last = F.struct(F.col("_chain.d").alias("alert_ts"), F.col("_chain.setter").alias("setter"))
    fired = F.when(last_fires, F.array_append("_chain.fired", last)).otherwise(F.col("_chain.fired"))
    out = per_segment.withColumn("_chain", chain).select(*keys, F.explode(fired).alias("_f"))
    return out.select(*keys, F.col("_f.alert_ts").alias("alert_ts"), F.col("_f.setter").alias("setter"))
