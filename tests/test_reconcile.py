from eventide.operators import reconcile


def frames(spark, orders, receipts):
    o = spark.createDataFrame(orders, "order_id long, event_type string, tx_id string, ts long")
    r = spark.createDataFrame(receipts, "tx_id string, pay_channel string, ts long")
    return o, r


def test_match_once_example(spark):
    o, r = frames(spark, [(1, "pay", "t", 1), (2, "pay", "t", 2), (3, "pay", "t", 5)],
                  [("t", "bank_card", 3), ("t", "bank_card", 4)])
    got = sorted((m.match_no, m.order_id, m.receipt_ts) for m in reconcile.order_match_once(o, r).collect())
    assert got == [(1, 2, 3), (2, 3, 4)]


def test_reconcile_and_unmatched(spark):
    o, r = frames(spark, [(1, "create", "", 0), (1, "pay", "a", 1), (1, "pay", "a", 1), (2, "pay", "b", 2),
                          (3, "pay", "", 3)],
                  [("a", "quickpay", 5), ("a", "quickpay", 5), ("z", None, 6)])
    assert [tuple(x) for x in reconcile.order_reconcile(o, r).collect()] == [(1, "a")]
    got = sorted(tuple(x) for x in reconcile.order_unmatched(o, r).collect())
    assert got == [("order", "b", 2), ("receipt", "z", None)]
