"""Jobs joining orders to clicks: window join, interval join, co-group, range counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import joins
from eventide.sources import tables

CLICK_COLS = ["seq", "user_key", "url", "ts_ms"]


def _inputs(spark: SparkSession, folder: str):
    return (tables.orders(spark, folder, "order_id", "user_key", "ts_ms"),
            tables.clicks(spark, folder, *CLICK_COLS))


def join_window(spark: SparkSession, folder: str, size_ms: int = 5_000) -> DataFrame:
    """Each order with the same user's clicks in the same 5 s window."""
    return joins.window_join(*_inputs(spark, folder), size_ms)


JOIN_WINDOW_SQL = """
SELECT o.order_id, o.user_key, o.ts_ms AS order_ts_ms, c.seq AS click_seq, c.url,
       c.ts_ms AS click_ts_ms, o.ts_ms - ((o.ts_ms % 5000) + 5000) % 5000 AS window_start_ms
FROM shop_orders o JOIN click_events c
  ON o.user_key = c.user_key
 AND o.ts_ms - ((o.ts_ms % 5000) + 5000) % 5000 = c.ts_ms - ((c.ts_ms % 5000) + 5000) % 5000
"""


def join_interval(spark: SparkSession, folder: str, lower_ms: int = -5_000,
                  upper_ms: int = 10_000) -> DataFrame:
    """Each order with the same user's clicks from 5 s before to 10 s after it."""
    return joins.interval_join(*_inputs(spark, folder), lower_ms, upper_ms)


JOIN_INTERVAL_SQL = """
SELECT o.order_id, o.user_key, o.ts_ms AS order_ts_ms, c.seq AS click_seq, c.url,
       c.ts_ms AS click_ts_ms
FROM shop_orders o JOIN click_events c
  ON o.user_key = c.user_key AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
"""


def cogroup_window(spark: SparkSession, folder: str, size_ms: int = 1_000) -> DataFrame:
    """Per user and 1 s window: the orders and the clicks of that window."""
    return joins.cogroup_window(*_inputs(spark, folder), size_ms)


COGROUP_WINDOW_SQL = """
WITH u AS (
  SELECT user_key, ts_ms, order_id, NULL::BIGINT AS cseq FROM shop_orders
  WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL
  UNION ALL
  SELECT user_key, ts_ms, NULL::VARCHAR, seq FROM click_events
  WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL)
SELECT user_key, ts_ms - ((ts_ms % 1000) + 1000) % 1000 AS window_start_ms,
       ts_ms - ((ts_ms % 1000) + 1000) % 1000 + 1000 AS window_end_ms,
       list_sort(coalesce(list(order_id) FILTER (WHERE order_id IS NOT NULL), []::VARCHAR[])) AS order_ids,
       list_sort(coalesce(list(cseq) FILTER (WHERE cseq IS NOT NULL), []::BIGINT[])) AS click_seqs
FROM u GROUP BY 1, 2, 3
"""


def order_click_counts(spark: SparkSession, folder: str, lower_ms: int = -5_000,
                       upper_ms: int = 10_000) -> DataFrame:
    """For every distinct order, the user's clicks from 5 s before to 10 s after (0 if none)."""
    out = joins.order_click_counts(*_inputs(spark, folder), lower_ms, upper_ms)
    return out.select("order_id", "user_key", "order_ts_ms", "clicks")


ORDER_CLICK_COUNTS_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, user_key, ts_ms FROM shop_orders
  WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL)
SELECT o.order_id, o.user_key, o.ts_ms AS order_ts_ms, count(c.seq) AS clicks
FROM o LEFT JOIN click_events c
  ON o.user_key = c.user_key AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
GROUP BY 1, 2, 3
"""
