"""Results of joins and windows as report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.render import render_event
from eventide.functions.time import window_start
from eventide.operators.scan import deal
from eventide.plans.delivery import EVENT_SQL
from eventide.plans.paired import JOIN_INTERVAL_SQL, join_interval
from eventide.plans.windowed import WINDOW_SUM_SQL, window_median, window_sum
from eventide.sources import tables


def render_interval_pair_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each order and nearby click of the same user as ``U=>Event{...}``."""
    event = render_event("user_key", "url", "click_ts_ms")
    return join_interval(spark, folder).select(
        "order_id", "click_seq", F.concat("user_key", F.lit("=>"), event).alias("line"))


RENDER_INTERVAL_PAIR_LINES_SQL = f"""
SELECT order_id, click_seq, user_key || '=>' || {EVENT_SQL} AS line
FROM (SELECT order_id, click_seq, user_key, url, click_ts_ms AS ts_ms FROM ({JOIN_INTERVAL_SQL}))
"""


#: Orders and clicks that one task gathers.  Spark writes up to 200 partitions without sorting rows
#: in memory, so there are no more tasks than needed.
GATHERED_ROWS = 500_000


def render_cogroup_lines(spark: SparkSession, folder: str, size_ms: int = 1_000) -> DataFrame:
    """A user's orders and clicks of one window as ``[orders]=>[clicks]``.

    Rows are dealt out before they are gathered, to more tasks the more there are, so that none holds
    a whole part of the input.  They become text at the end, as the text of a row is much longer.
    """
    def order_text(order):
        return F.concat(F.lit("("), "user_key", F.lit(","), F.coalesce(order["order_id"], F.lit("null")), F.lit(","),
                        order["ts_ms"].cast("string"), F.lit(")"))

    def listed(side, key, text):
        lines = F.transform(F.collect_list(side), lambda row: F.struct(row[key], text(row).alias("text")))
        return F.array_join(F.sort_array(lines)["text"], ", ")

    orders = tables.orders(spark, folder, "order_id", "user_key", "ts_ms").select(
        "user_key", "ts_ms", F.struct("order_id", "ts_ms").alias("order"))
    clicks = tables.clicks(spark, folder, "seq", "user_key", "url", "ts_ms").select(
        "user_key", "ts_ms", F.struct("seq", "url", "ts_ms").alias("click"))
    both = orders.unionByName(clicks, allowMissingColumns=True)
    kept = both.where("user_key is not null and ts_ms is not null").select(
        "user_key", window_start("ts_ms", size_ms).alias("window_start_ms"), "order", "click")
    keys = ["user_key", "window_start_ms"]
    return deal(kept, keys, both.count(), GATHERED_ROWS).groupBy(*keys).agg(F.concat(
        F.lit("["), listed("order", "order_id", order_text), F.lit("]=>["),
        listed("click", "seq", lambda click: render_event("user_key", click["url"], click["ts_ms"])), F.lit("]")).alias("line"))


RENDER_COGROUP_LINES_SQL = f"""
WITH u AS (
  SELECT user_key, ts_ms, order_id AS o, NULL::BIGINT AS c,
         '(' || user_key || ',' || order_id || ',' || ts_ms || ')' AS text FROM shop_orders
  UNION ALL SELECT user_key, ts_ms, NULL, seq, {EVENT_SQL} FROM click_events)
SELECT user_key, ts_ms - ((ts_ms % 1000) + 1000) % 1000 AS window_start_ms,
       '[' || coalesce(string_agg(text, ', ' ORDER BY o) FILTER (WHERE c IS NULL), '') || ']=>['
       || coalesce(string_agg(text, ', ' ORDER BY c) FILTER (WHERE c IS NOT NULL), '') || ']' AS line
FROM u WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2
"""


def render_median_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted readings of each window and their median."""
    numbers = F.array_join(F.col("nums").cast("array<string>"), ", ")
    return window_median(spark, folder).select("window_start_ms", F.concat(
        F.lit("整数串：["), numbers, F.lit("]的中位数是:"), F.col("median").cast("string")).alias("line"))


def render_sum_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The sum of each window's readings."""
    return window_sum(spark, folder).select(
        "window_start_ms", F.concat(F.lit("求和为"), F.col("total").cast("string")).alias("line"))


RENDER_SUM_LINES_SQL = f"SELECT window_start_ms, '求和为' || total::HUGEINT AS line FROM ({WINDOW_SUM_SQL})"
