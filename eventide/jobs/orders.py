"""Payment reconciliation jobs over the order and receipt logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import reconcile
from eventide.operators.transforms import connect_streams as _connect
from eventide.sources import read_table

_PAYS = "SELECT DISTINCT order_id, tx_id FROM order_log WHERE event_type = 'pay' AND tx_id <> ''"
_RECEIPTS = "SELECT DISTINCT tx_id FROM receipt_log WHERE tx_id IS NOT NULL AND tx_id <> ''"

ORDER_RECONCILE_SQL = f"""
SELECT p.order_id, p.tx_id FROM ({_PAYS}) p WHERE p.tx_id IN ({_RECEIPTS})
"""

ORDER_UNMATCHED_SQL = f"""
SELECT 'order' AS side, p.tx_id, p.order_id FROM ({_PAYS}) p WHERE p.tx_id NOT IN ({_RECEIPTS})
UNION ALL
SELECT 'receipt' AS side, r.tx_id, CAST(NULL AS BIGINT) AS order_id FROM ({_RECEIPTS}) r
WHERE r.tx_id NOT IN (SELECT tx_id FROM ({_PAYS}))
"""

CONNECT_STREAMS_SQL = """
SELECT 'order' AS side, tx_id,
       {'order_id': order_id, 'event_type': event_type, 'tx_id': tx_id, 'ts': ts} AS order_event,
       CAST(NULL AS STRUCT(tx_id VARCHAR, pay_channel VARCHAR, ts BIGINT)) AS receipt
FROM order_log
UNION ALL
SELECT 'receipt', tx_id,
       CAST(NULL AS STRUCT(order_id BIGINT, event_type VARCHAR, tx_id VARCHAR, ts BIGINT)),
       {'tx_id': tx_id, 'pay_channel': pay_channel, 'ts': ts}
FROM receipt_log
"""

ORDER_MATCH_ONCE_SQL = """
WITH rows AS (
  SELECT tx_id, 0 AS side, order_id, ts AS order_ts, CAST(NULL AS BIGINT) AS receipt_ts, ts AS t
  FROM order_log WHERE event_type = 'pay' AND tx_id <> ''
  UNION ALL
  SELECT tx_id, 1, NULL, NULL, ts, ts FROM receipt_log WHERE tx_id IS NOT NULL AND tx_id <> ''
), k AS (
  SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY t, side, order_id) AS k,
         lag(side) OVER (PARTITION BY tx_id ORDER BY t, side, order_id) AS prev_side,
         lag(order_id) OVER (PARTITION BY tx_id ORDER BY t, side, order_id) AS prev_order,
         lag(order_ts) OVER (PARTITION BY tx_id ORDER BY t, side, order_id) AS prev_order_ts,
         lag(receipt_ts) OVER (PARTITION BY tx_id ORDER BY t, side, order_id) AS prev_receipt_ts
  FROM rows
), r AS (
  SELECT *, max(CASE WHEN prev_side IS NULL OR prev_side = side THEN k END)
              OVER (PARTITION BY tx_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS run_start
  FROM k
)
SELECT tx_id, CAST(row_number() OVER (PARTITION BY tx_id ORDER BY k) AS INTEGER) AS match_no,
       CASE WHEN side = 0 THEN order_id ELSE prev_order END AS order_id,
       CASE WHEN side = 0 THEN order_ts ELSE prev_order_ts END AS order_ts,
       CASE WHEN side = 1 THEN receipt_ts ELSE prev_receipt_ts END AS receipt_ts
FROM r WHERE (k - run_start + 1) % 2 = 0
"""


def order_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """(order_id, tx_id) of payments confirmed by a receipt."""
    return reconcile.order_reconcile(read_table(spark, folder, "order_log"), read_table(spark, folder, "receipt_log"))


def order_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Payments without receipt and receipts without payment."""
    return reconcile.order_unmatched(read_table(spark, folder, "order_log"), read_table(spark, folder, "receipt_log"))


def order_match_once(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation replayed with one waiting slot per transaction id."""
    return reconcile.order_match_once(read_table(spark, folder, "order_log"), read_table(spark, folder, "receipt_log"))


def connect_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and receipts carried through one stream, each side's fields kept."""
    return _connect(read_table(spark, folder, "order_log"), read_table(spark, folder, "receipt_log"))


ORDER_TIMEOUTS_SQL = """
SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts, min(ts) FILTER (event_type = 'pay' AND tx_id <> '') AS pay_ts
FROM order_log GROUP BY order_id HAVING create_ts IS NOT NULL AND (pay_ts IS NULL OR pay_ts > create_ts + 900)
"""


def order_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders not paid within 15 minutes of their creation."""
    return reconcile.order_timeouts(read_table(spark, folder, "order_log"))
