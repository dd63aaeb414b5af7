"""Windowed traffic metrics: views, clicks, PV/UV, sums, means and medians.

All of them are built-in aggregates with partial aggregation before the
shuffle.  Exact distinct counts shuffle on (window, user) first, which splits
a busy window across tasks; the approximate forms keep one small sketch per
window instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.windows import END, START, assign_tumbling, window_aggregate


def url_views(clicks: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """``url, window_start_ms, window_end_ms, views``; null urls and times left out."""
    kept = clicks.where(F.col("url").isNotNull())
    return window_aggregate(kept, ["url"], "ts_ms", size_ms,
                            [F.count(F.lit(1)).alias("views")]).select("url", START, END, "views")


def user_mean_time(clicks: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """``user_key, window bounds, n, mean_ts_ms``: floor of the mean event time.

    The sum is taken over offsets from the window start, which are small, and
    divided as integers, so it is exact however many rows a window holds.
    """
    kept = clicks.where(F.col("user_key").isNotNull() & F.col("ts_ms").isNotNull())
    offsets = assign_tumbling(kept, "ts_ms", size_ms).withColumn(
        "_off", F.col("ts_ms") - F.col(START))
    agg = offsets.groupBy("user_key", START, END).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_off").alias("_sum"))
    mean = F.col(START) + F.expr("_sum div n")
    return agg.select("user_key", START, END, "n", mean.alias("mean_ts_ms"))


def page_views(clicks: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """``window bounds, pv``: all clicks per window, null users and urls included."""
    return window_aggregate(clicks, [], "ts_ms", size_ms, [F.count(F.lit(1)).alias("pv")])


def unique_visitors(clicks: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """``window bounds, uv``: exact distinct non-null users per window."""
    return window_aggregate(clicks, [], "ts_ms", size_ms,
                            [F.count_distinct("user_key").alias("uv")])


def views_per_visitor(clicks: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """``window bounds, pv, uv, ratio``; ratio is null when uv is 0."""
    agg = window_aggregate(clicks, [], "ts_ms", size_ms,
                           [F.count(F.lit(1)).alias("pv"),
                            F.count_distinct("user_key").alias("uv")])
    ratio = F.when(F.col("uv") > 0, F.col("pv").cast("double") / F.col("uv").cast("double"))
    return agg.select(START, END, "pv", "uv", ratio.alias("ratio"))


def approx_unique_visitors(clicks: DataFrame, size_ms: int = 3_600_000,
                           rsd: float = 0.01) -> DataFrame:
    """``window bounds, pv, uv_est``: HyperLogLog++ distinct users (relative sd ``rsd``)."""
    return window_aggregate(clicks, [], "ts_ms", size_ms,
                            [F.count(F.lit(1)).alias("pv"),
                             F.approx_count_distinct("user_key", rsd).alias("uv_est")])


def visitor_summaries(clicks: DataFrame, size_ms: int = 10_000, lg_size: int = 14) -> DataFrame:
    """``window bounds, pv, visitors``: clicks and a sketch of the distinct users, for ``merge_visitors``.

    A sketch takes a few bytes for each user until it has ``2 ** lg_size`` registers.
    """
    return window_aggregate(clicks, [], "ts_ms", size_ms, [
        F.count(F.lit(1)).alias("pv"), F.hll_sketch_agg("user_key", lg_size).alias("visitors")])


def merge_visitors(summaries: DataFrame, size_ms: int) -> DataFrame:
    """``window bounds, pv, uv_est`` of longer windows, from stored summaries alone.

    A user in many summaries counts once.  ``size_ms`` must be a multiple of theirs.
    """
    merged = window_aggregate(summaries.withColumn("_at", F.col(START)).drop(START, END), [], "_at", size_ms, [
        F.sum("pv").alias("pv"), F.hll_union_agg("visitors").alias("_all")])
    return merged.select(START, END, "pv", F.coalesce(F.hll_sketch_estimate("_all"), F.lit(0)).alias("uv_est"))


def window_sum(numbers: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """``window bounds, n, total``: 64-bit sum of the readings."""
    kept = numbers.where(F.col("num").isNotNull())
    return window_aggregate(kept, [], "ts_ms", size_ms,
                            [F.count(F.lit(1)).alias("n"),
                             F.sum(F.col("num").cast("bigint")).alias("total")])


def window_median(numbers: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """``window bounds, nums, median``: sorted readings and their exact median.

    A window's list is one row, so its size grows with the readings of one
    window, not with the table.
    """
    kept = numbers.where(F.col("num").isNotNull())
    return window_aggregate(kept, [], "ts_ms", size_ms,
                            [F.sort_array(F.collect_list("num")).alias("nums"),
                             F.median("num").cast("double").alias("median")])


def approx_window_median(numbers: DataFrame, size_ms: int = 3_600_000,
                         accuracy: int = 10_000) -> DataFrame:
    """``window bounds, n, median_est``: a reading within ``n / accuracy`` ranks of the middle."""
    kept = numbers.where(F.col("num").isNotNull())
    return window_aggregate(kept, [], "ts_ms", size_ms,
                            [F.count(F.lit(1)).alias("n"),
                             F.percentile_approx("num", 0.5, accuracy).alias("median_est")])


def traffic_summary(clicks: DataFrame, orders: DataFrame, size_ms: int = 3_600_000) -> DataFrame:
    """Per window: ``pv, uv, ratio`` of clicks and ``orders`` (distinct order ids).

    Each side is aggregated to one row per window before the two are joined,
    so the join is between two tables of one row per hour.
    """
    click_side = window_aggregate(clicks, [], "ts_ms", size_ms,
                                  [F.count(F.lit(1)).alias("pv"),
                                   F.count_distinct("user_key").alias("uv")])
    order_side = window_aggregate(orders, [], "ts_ms", size_ms,
                                  [F.count_distinct("order_id").alias("orders")])
    joined = click_side.join(order_side, on=[START, END], how="full_outer")
    pv = F.coalesce(F.col("pv"), F.lit(0)).cast("bigint")
    uv = F.coalesce(F.col("uv"), F.lit(0)).cast("bigint")
    ratio = F.when(uv > 0, pv.cast("double") / uv.cast("double"))
    return joined.select(START, END, pv.alias("pv"), uv.alias("uv"), ratio.alias("ratio"),
                         F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"))
