"""Shop traffic, word counts, marketing and ad-click jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import aggregates as agg
from eventide.operators import reports
from eventide.sources import read_table

# Words of a line: split at single spaces, trailing empty words dropped,
# an all-space line gives none and an empty line gives the empty word.
_WORDS = (
    "CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({_WORDS}) AS word FROM word_lines)
GROUP BY word
"""

WORD_COUNT_RUNNING_SQL = f"""
WITH w AS (SELECT line_id, {_WORDS} AS arr FROM word_lines),
t AS (SELECT line_id, generate_subscripts(arr, 1) AS pos, unnest(arr) AS word FROM w)
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt
FROM t
"""

PAGE_VIEWS_SQL = "SELECT count(*) AS pv FROM user_behavior WHERE behavior = 'pv'"
UNIQUE_VISITORS_SQL = "SELECT count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv'"
PAGE_VIEWS_HOURLY_SQL = """
SELECT CAST(floor(ts / 3600) * 3600 AS BIGINT) AS hour_start, count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""
UNIQUE_VISITORS_HOURLY_SQL = """
SELECT CAST(floor(ts / 3600) * 3600 AS BIGINT) AS hour_start, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""
PAGE_VIEWS_RUNNING_SQL = """
SELECT ts, sum(n) OVER (ORDER BY ts) AS pv
FROM (SELECT ts, count(*) AS n FROM user_behavior WHERE behavior = 'pv' GROUP BY ts)
"""
UNIQUE_VISITORS_RUNNING_SQL = """
WITH pv AS (SELECT user_id, ts FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT min(ts) AS ts, user_id FROM pv GROUP BY user_id),
s AS (SELECT DISTINCT ts FROM pv)
SELECT s.ts, sum(count(f.user_id)) OVER (ORDER BY s.ts) AS uv
FROM s LEFT JOIN f ON s.ts = f.ts GROUP BY s.ts
"""
MARKETING_BY_CHANNEL_SQL = "SELECT channel, behavior, count(*) AS cnt FROM marketing_events GROUP BY channel, behavior"
MARKETING_BY_BEHAVIOR_SQL = "SELECT behavior, count(*) AS cnt FROM marketing_events GROUP BY behavior"
AD_CLICKS_BY_PROVINCE_SQL = "SELECT province, ad_id, count(*) AS cnt FROM ad_click_log GROUP BY province, ad_id"
TOP3_ADS_PER_PROVINCE_SQL = """
SELECT province, CAST(rnk AS INTEGER) AS rnk, ad_id, cnt FROM (
  SELECT province, ad_id, cnt,
         row_number() OVER (PARTITION BY province ORDER BY cnt DESC, ad_id) AS rnk
  FROM (SELECT province, ad_id, count(*) AS cnt FROM ad_click_log GROUP BY province, ad_id)
) WHERE rnk <= 3
"""


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word occurs over all lines (exact comparison, no normalisation)."""
    return agg.word_count(read_table(spark, folder, "word_lines"))


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """For every occurrence in line order, the word's count so far."""
    return agg.word_count_running(read_table(spark, folder, "word_lines"))


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    return agg.page_views(read_table(spark, folder, "user_behavior"))


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return agg.unique_visitors(read_table(spark, folder, "user_behavior"))


def page_views_running(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative page views at each second of event time."""
    return agg.page_views_running(read_table(spark, folder, "user_behavior"))


def unique_visitors_running(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative distinct page-viewing users at each second of event time."""
    return agg.unique_visitors_running(read_table(spark, folder, "user_behavior"))


def unique_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    return agg.unique_visitors_approx(read_table(spark, folder, "user_behavior"))


def page_views_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return agg.page_views_hourly(read_table(spark, folder, "user_behavior"))


def unique_visitors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return agg.unique_visitors_hourly(read_table(spark, folder, "user_behavior"))


def unique_visitors_hourly_approx(spark: SparkSession, folder: str) -> DataFrame:
    return agg.unique_visitors_hourly_approx(read_table(spark, folder, "user_behavior"))


def marketing_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return agg.marketing_by_channel(read_table(spark, folder, "marketing_events"))


def marketing_by_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return agg.marketing_by_behavior(read_table(spark, folder, "marketing_events"))


def ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return agg.ad_clicks_by_province(read_table(spark, folder, "ad_click_log"))


def top3_ads_per_province(spark: SparkSession, folder: str) -> DataFrame:
    return agg.top_ads_per_province(read_table(spark, folder, "ad_click_log"), 3)


MARKETING_BY_CHANNEL_RUNNING_SQL = """
SELECT channel, behavior, ts, row_number() OVER (PARTITION BY channel, behavior ORDER BY ts) AS cnt FROM marketing_events
"""
AD_CLICKS_BY_PROVINCE_RUNNING_SQL = """
SELECT province, ad_id, ts, row_number() OVER (PARTITION BY province, ad_id ORDER BY ts) AS cnt FROM ad_click_log
"""
HOT_ITEMS_SQL = """
WITH v AS (SELECT (ts // 300 - k) * 300 AS w, item_id FROM user_behavior, range(12) r(k) WHERE behavior = 'pv' AND item_id IS NOT NULL),
c AS (SELECT w, item_id, count(*) AS views FROM v GROUP BY ALL)
SELECT w AS window_start, w + 3600 AS window_end, CAST(row_number() OVER (PARTITION BY w ORDER BY views DESC, item_id) AS INTEGER) AS rnk,
       item_id, views FROM c QUALIFY rnk <= 3
"""


def marketing_by_channel_running(spark: SparkSession, folder: str) -> DataFrame:
    """Each marketing action with the number of its kind in its channel so far."""
    return agg.running_count(read_table(spark, folder, "marketing_events"), "channel", "behavior")


def ad_clicks_by_province_running(spark: SparkSession, folder: str) -> DataFrame:
    """Each ad click with the number of clicks of its ad in its province so far."""
    return agg.running_count(read_table(spark, folder, "ad_click_log"), "province", "ad_id")


def hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """The three most viewed items of the past hour, every five minutes."""
    return reports.hot_items(read_table(spark, folder, "user_behavior"))
