"""Fixed schemas of the event logs the jobs read."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


USER_BEHAVIOR = _schema(
    ("user_id", LongType()), ("item_id", LongType()), ("category_id", IntegerType()),
    ("behavior", StringType()), ("ts", LongType()),
)
SENSOR_READINGS = _schema(
    ("sensor_id", StringType()), ("ts", LongType()), ("vc", IntegerType()), ("seq", LongType()),
)
SENSOR_FEED_LINES = _schema(
    ("file_name", StringType()), ("line_no", IntegerType()), ("value", StringType()),
)
WORD_LINES = _schema(("line_id", LongType()), ("value", StringType()))
MARKETING_EVENTS = _schema(
    ("user_id", LongType()), ("behavior", StringType()), ("channel", StringType()), ("ts", LongType()),
)
AD_CLICK_LOG = _schema(
    ("user_id", LongType()), ("ad_id", LongType()), ("province", StringType()),
    ("city", StringType()), ("ts", LongType()),
)
ORDER_LOG = _schema(
    ("order_id", LongType()), ("event_type", StringType()), ("tx_id", StringType()), ("ts", LongType()),
)
RECEIPT_LOG = _schema(("tx_id", StringType()), ("pay_channel", StringType()), ("ts", LongType()))
# A parsed sensor reading: id, event time, water level.
READING = _schema(("sensor_id", StringType()), ("ts", LongType()), ("vc", IntegerType()))

TABLES = {
    "user_behavior": USER_BEHAVIOR,
    "sensor_readings": SENSOR_READINGS,
    "sensor_feed_lines": SENSOR_FEED_LINES,
    "word_lines": WORD_LINES,
    "marketing_events": MARKETING_EVENTS,
    "ad_click_log": AD_CLICK_LOG,
    "order_log": ORDER_LOG,
    "receipt_log": RECEIPT_LOG,
}
