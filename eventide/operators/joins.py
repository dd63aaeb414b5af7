"""Two-input operators: window join, interval join, co-group and range counts.

The interval join adds a time bucket to the equi-join key: clicks are keyed
by ``(user, bucket)``, and each order probes the one or two buckets its range
covers.  A hot user's history is then split into bucket-sized groups instead
of one group holding all of that user's rows on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import window_start
from eventide.operators.scan import Agg, running
from eventide.operators.windows import END, START

ORDER_COLS = ["order_id", "user_key", "ts_ms"]


def _kept(df: DataFrame, *cols: str) -> DataFrame:
    for c in cols:
        df = df.where(F.col(c).isNotNull())
    return df


def window_join(orders: DataFrame, clicks: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """Every (order, click) pair of one user in the same tumbling window."""
    left = _kept(orders, "user_key", "ts_ms").select(
        "order_id", "user_key", F.col("ts_ms").alias("order_ts_ms"),
        window_start("ts_ms", size_ms).alias(START))
    right = _kept(clicks, "user_key", "ts_ms").select(
        "user_key", F.col("seq").alias("click_seq"), "url", F.col("ts_ms").alias("click_ts_ms"),
        window_start("ts_ms", size_ms).alias(START))
    return left.join(right, on=["user_key", START], how="inner").select(
        "order_id", "user_key", "order_ts_ms", "click_seq", "url", "click_ts_ms", START)


def interval_join(orders: DataFrame, clicks: DataFrame, lower_ms: int = -5_000,
                  upper_ms: int = 10_000, bucket_ms: int | None = None) -> DataFrame:
    """Pairs of one user with ``order_ts + lower <= click_ts <= order_ts + upper``.

    ``bucket_ms`` (default: the range width plus one) is the time bucket added
    to the join key; an order probes at most two buckets.
    """
    if upper_ms < lower_ms:
        raise ValueError("upper bound below lower bound")
    bucket = bucket_ms or (upper_ms - lower_ms + 1)
    left = _kept(orders, "user_key", "ts_ms").select(
        "order_id", "user_key", F.col("ts_ms").alias("order_ts_ms"))
    lo_b = F.floor((F.col("order_ts_ms") + F.lit(lower_ms)) / F.lit(bucket)).cast("bigint")
    hi_b = F.floor((F.col("order_ts_ms") + F.lit(upper_ms)) / F.lit(bucket)).cast("bigint")
    left = left.withColumn("_b", F.explode(F.sequence(lo_b, hi_b)))
    right = _kept(clicks, "user_key", "ts_ms").select(
        "user_key", F.col("seq").alias("click_seq"), "url", F.col("ts_ms").alias("click_ts_ms"),
        F.floor(F.col("ts_ms") / F.lit(bucket)).cast("bigint").alias("_b"))
    in_range = ((F.col("click_ts_ms") >= F.col("order_ts_ms") + F.lit(lower_ms))
                & (F.col("click_ts_ms") <= F.col("order_ts_ms") + F.lit(upper_ms)))
    return (left.join(right, on=["user_key", "_b"], how="inner").where(in_range)
            .select("order_id", "user_key", "order_ts_ms", "click_seq", "url", "click_ts_ms"))


def cogroup_window(orders: DataFrame, clicks: DataFrame, size_ms: int = 1_000) -> DataFrame:
    """Per user and window where either side has rows: both sides' ids, sorted.

    The two inputs are tagged and unioned, then grouped once, so a window
    that only one side touched still yields a row (with an empty list).
    """
    o = _kept(orders, "user_key", "ts_ms").select(
        "user_key", "ts_ms", F.col("order_id").alias("_oid"), F.lit(None).cast("bigint").alias("_cseq"))
    c = _kept(clicks, "user_key", "ts_ms").select(
        "user_key", "ts_ms", F.lit(None).cast("string").alias("_oid"), F.col("seq").alias("_cseq"))
    both = o.unionByName(c).withColumn(START, window_start("ts_ms", size_ms))
    return (both.groupBy("user_key", START)
            .agg(F.sort_array(F.collect_list("_oid")).alias("order_ids"),
                 F.sort_array(F.collect_list("_cseq")).alias("click_seqs"))
            .select("user_key", START, (F.col(START) + F.lit(size_ms)).alias(END),
                    "order_ids", "click_seqs"))


def order_click_counts(orders: DataFrame, clicks: DataFrame, lower_ms: int = -5_000,
                       upper_ms: int = 10_000, *, rows_per_block: int | None = None) -> DataFrame:
    """For every distinct order, the user's clicks in ``[ts + lower, ts + upper]`` (0 if none).

    No pairs are formed.  Clicks and the two bounds of every order are merged
    into one per-user time line; a running click count along it, read at the
    upper bound minus at the lower bound, is the answer.  The running count is
    the balanced prefix scan, blocked on time.
    """
    distinct_orders = _kept(orders, "user_key", "ts_ms").select(*ORDER_COLS).dropDuplicates(["order_id"])
    # kind orders events at one instant: lower bounds, then clicks, then upper bounds.
    line = _kept(clicks, "user_key", "ts_ms").select(
        "user_key", F.col("ts_ms").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("string").alias("order_id"), F.lit(None).cast("bigint").alias("order_ts_ms"))
    # Both bounds of an order come from one pass over the distinct orders.
    bound = F.explode(F.array(
        F.struct(F.lit(0).alias("k"), (F.col("ts_ms") + F.lit(lower_ms)).alias("t")),
        F.struct(F.lit(2).alias("k"), (F.col("ts_ms") + F.lit(upper_ms)).alias("t"))))
    bound_rows = (distinct_orders.select("user_key", "order_id", F.col("ts_ms").alias("order_ts_ms"),
                                         bound.alias("_b"))
                  .select("user_key", F.col("_b.t").alias("_t"), F.col("_b.k").alias("_kind"),
                          "order_id", "order_ts_ms"))
    line = line.unionByName(bound_rows)
    counted = running(line, ["user_key"], ["_t", "_kind"],
                      [Agg("_c", F.when(F.col("_kind") == 1, F.lit(1)), "count")],
                      block_on="_t", rows_per_block=rows_per_block)
    bounds = counted.where(F.col("_kind") != 1)
    signed = F.when(F.col("_kind") == 2, F.col("_c")).otherwise(-F.col("_c"))
    return (bounds.groupBy("order_id", "user_key", "order_ts_ms")
            .agg(F.sum(signed).cast("bigint").alias("clicks")))
