"""Order / receipt reconciliation on transaction id.

Both sides are reduced to distinct keys before they meet, so repeated rows
and a hot transaction id never multiply in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def payments(orders: DataFrame) -> DataFrame:
    """Pay events with a non-empty transaction id (the order side)."""
    return orders.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))


def receipts_with_id(receipts: DataFrame) -> DataFrame:
    return receipts.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))


def order_reconcile(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Distinct (order_id, tx_id) of pay rows confirmed by at least one receipt."""
    pays = payments(orders).select("order_id", "tx_id").distinct()
    paid_tx = receipts_with_id(receipts).select("tx_id").distinct()
    return pays.join(paid_tx, "tx_id", "left_semi").select("order_id", "tx_id")


def order_unmatched(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pay rows with no receipt (side 'order') and receipts with no pay row (side 'receipt')."""
    pays = payments(orders).select("tx_id", "order_id").distinct()
    recs = receipts_with_id(receipts).select("tx_id").distinct()
    no_receipt = pays.join(recs, "tx_id", "left_anti").select(
        F.lit("order").alias("side"), "tx_id", "order_id"
    )
    no_order = recs.join(pays.select("tx_id"), "tx_id", "left_anti").select(
        F.lit("receipt").alias("side"), "tx_id", F.lit(None).cast("bigint").alias("order_id")
    )
    return no_receipt.unionByName(no_order)


def order_timeouts(orders: DataFrame, seconds: int = 900) -> DataFrame:
    """Created orders not paid within ``seconds``: paid later, or never (``pay_ts`` null)."""
    created = F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("create_ts")
    paid = F.min(F.when((F.col("event_type") == "pay") & (F.col("tx_id") != ""), F.col("ts"))).alias("pay_ts")
    return orders.groupBy("order_id").agg(created, paid).where(
        F.col("create_ts").isNotNull() & (F.col("pay_ts").isNull() | (F.col("pay_ts") > F.col("create_ts") + seconds)))


def order_match_once(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Replay matching with one waiting slot per transaction id.

    Per tx_id, in (ts, order side first, order_id) order, a row matches the
    waiting row when their sides differ; otherwise it replaces it. The waiting
    row is always the previous row, so row k matches row k-1 exactly when k
    sits at an even position of its alternating run (a run restarts wherever
    a row has the same side as its predecessor).
    """
    o = payments(orders).select(
        "tx_id", F.lit(0).alias("side"), "order_id", F.col("ts").alias("order_ts"),
        F.lit(None).cast("bigint").alias("receipt_ts"), F.col("ts").alias("t"),
    )
    r = receipts_with_id(receipts).select(
        "tx_id", F.lit(1).alias("side"), F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("bigint").alias("order_ts"), F.col("ts").alias("receipt_ts"), F.col("ts").alias("t"),
    )
    both = o.unionByName(r)
    # A transaction has a handful of rows, so one shuffle by its id and plain windows are enough.
    w = Window.partitionBy("tx_id").orderBy("t", "side", "order_id")
    rows = (both.withColumn("_k", F.row_number().over(w))
            .withColumn("_prev", F.lag(F.struct("side", "order_id", "order_ts", "receipt_ts")).over(w))
            .withColumn("_start", F.when(F.coalesce(F.col("_prev.side") == F.col("side"), F.lit(True)), F.col("_k")))
            .withColumn("_run", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    matched = rows.where((F.col("_k") - F.col("_run")) % 2 == 1)
    pick = lambda c: F.coalesce(c, F.col(f"_prev.{c}")).alias(c)
    return matched.select("tx_id", F.row_number().over(Window.partitionBy("tx_id").orderBy("_k")).alias("match_no"),
                          pick("order_id"), pick("order_ts"), pick("receipt_ts"))
