"""Counting jobs: words, page views, visitors, marketing actions and ad clicks.

All of them are hash aggregates with a partial (map-side) phase, so a hot key
such as a crawler account or a promoted ad is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import split_words, tumble_start
from eventide.plans import KeyedScan

PAGE_VIEW = "pv"


def page_view_rows(df: DataFrame, behavior: str = "behavior") -> DataFrame:
    """Rows whose behaviour is exactly ``pv`` (case and white space matter)."""
    return df.where(F.col(behavior) == F.lit(PAGE_VIEW))


def word_tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per word occurrence, with its 1-based position in the line."""
    return lines.select(
        *[c for c in lines.columns if c != value],
        F.posexplode(split_words(value)).alias("pos", "word"),
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """``word, cnt`` over all lines; words are compared exactly."""
    words = lines.select(F.explode(split_words(value)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_running(lines: DataFrame, line_id: str = "line_id", value: str = "value",
                       partitions: int | None = None) -> DataFrame:
    """For each occurrence in line order, how often its word has occurred so far."""
    tokens = word_tokens(lines.select(line_id, value), value)
    scan = KeyedScan(tokens, ["word"], [line_id, "pos"], partitions)
    out = scan.row_number(scan.data, "cnt")
    return out.select(line_id, "pos", "word", F.col("cnt").cast("bigint"))


def running_count(df: DataFrame, *keys: str, ts: str = "ts", partitions: int | None = None) -> DataFrame:
    """Every row with its position ``cnt`` in its exact key combination, by time.

    A busy key is numbered in chunks; rows with equal times come in any order.
    """
    scan = KeyedScan(df.select(*keys, ts), keys, [ts], partitions)
    return scan.row_number(scan.data, "cnt").select(*keys, ts, F.col("cnt").cast("bigint"))


def _running_total(per_second: DataFrame, value: str, name: str, partitions: int | None) -> DataFrame:
    """Cumulative sum of ``value`` over seconds, as one series scanned in parallel chunks."""
    scan = KeyedScan(per_second, [], ["ts"], partitions)
    local = scan.data.withColumn("_run", F.sum(value).over(scan.running()))
    out = scan.carry(local, {"_before": F.sum(value)}, {"_before": F.sum})
    return out.select("ts", (F.coalesce("_before", F.lit(0)) + F.col("_run")).alias(name))


def page_views_running(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Page views so far at each second of event time holding a page view."""
    per_second = page_view_rows(df).groupBy("ts").agg(F.count(F.lit(1)).alias("_n"))
    return _running_total(per_second, "_n", "pv", partitions)


def unique_visitors_running(df: DataFrame, user: str = "user_id", partitions: int | None = None) -> DataFrame:
    """Distinct page-viewing users so far at each second of event time holding a page view.

    A user counts from the first second they viewed a page: first-seen seconds
    come from a partial ``min`` per user, then new users per second are summed
    over time.
    """
    pv = page_view_rows(df)
    first = pv.groupBy(user).agg(F.min("ts").alias("ts")).groupBy("ts").agg(F.count(F.lit(1)).alias("_new"))
    seconds = pv.select("ts").distinct()
    per_second = seconds.join(first, "ts", "left").fillna(0, ["_new"])
    return _running_total(per_second, "_new", "uv", partitions)


def page_views(df: DataFrame) -> DataFrame:
    return page_view_rows(df).agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors(df: DataFrame, user: str = "user_id") -> DataFrame:
    """Exact distinct users among page views (planned as a two-level distinct aggregate)."""
    return page_view_rows(df).agg(F.count_distinct(user).alias("uv"))


def unique_visitors_approx(df: DataFrame, user: str = "user_id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct page-viewing users; memory is fixed by ``rsd``."""
    return page_view_rows(df).agg(F.approx_count_distinct(user, rsd).cast("double").alias("uv_est"))


def _hour(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn("hour_start", tumble_start(F.col(ts), 3600))


def page_views_hourly(df: DataFrame, ts: str = "ts") -> DataFrame:
    return _hour(page_view_rows(df), ts).groupBy("hour_start").agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors_hourly(df: DataFrame, ts: str = "ts", user: str = "user_id") -> DataFrame:
    return _hour(page_view_rows(df), ts).groupBy("hour_start").agg(F.count_distinct(user).alias("uv"))


def unique_visitors_hourly_approx(df: DataFrame, ts: str = "ts", user: str = "user_id",
                                  rsd: float = 0.01) -> DataFrame:
    return _hour(page_view_rows(df), ts).groupBy("hour_start").agg(
        F.approx_count_distinct(user, rsd).cast("double").alias("uv_est")
    )


def count_by(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """Rows per exact key combination; a null key value is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def marketing_by_channel(df: DataFrame) -> DataFrame:
    return count_by(df, "channel", "behavior")


def marketing_by_behavior(df: DataFrame) -> DataFrame:
    return count_by(df, "behavior")


def ad_clicks_by_province(df: DataFrame) -> DataFrame:
    return count_by(df, "province", "ad_id")


def top_ads_per_province(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads per province; ties go to the smaller ad id.

    Ranking runs over the aggregated (province, ad) counts; the rank filter is
    planned as a per-partition group limit before the shuffle.
    """
    counts = ad_clicks_by_province(df)
    w = Window.partitionBy("province").orderBy(F.col("cnt").desc(), F.col("ad_id").asc())
    ranked = counts.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= k)
    return ranked.select("province", F.col("rnk").cast("int"), "ad_id", "cnt")


__all__ = [
    "ad_clicks_by_province", "count_by", "marketing_by_behavior", "marketing_by_channel",
    "page_view_rows", "page_views", "page_views_hourly", "page_views_running", "unique_visitors_running", "top_ads_per_province", "unique_visitors",
    "unique_visitors_approx", "unique_visitors_hourly", "unique_visitors_hourly_approx", "word_count",
    "word_count_running", "word_tokens",
]
