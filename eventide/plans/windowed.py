"""Jobs for time, count and session windows and the windowed traffic metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import metrics, windows
from eventide.sources import tables

TEN_SECONDS = 10_000
HOUR = 3_600_000
DAY = 86_400_000


def window_tumbling_count(spark: SparkSession, folder: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Clicks per user in tumbling windows."""
    clicks = tables.clicks(spark, folder, "user_key", "ts_ms")
    return windows.count_per_window(clicks, ["user_key"], "ts_ms", size_ms)


WINDOW_TUMBLING_COUNT_SQL = """
SELECT user_key, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end_ms, count(*) AS n
FROM click_events WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY 1, 2, 3
"""


def window_all_count(spark: SparkSession, folder: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """All clicks per tumbling window, without a key."""
    clicks = tables.clicks(spark, folder, "ts_ms")
    return windows.count_per_window(clicks, [], "ts_ms", size_ms)


WINDOW_ALL_COUNT_SQL = """
SELECT ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end_ms, count(*) AS n
FROM click_events WHERE ts_ms IS NOT NULL
GROUP BY 1, 2
"""


def window_offset_days(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user per calendar day of UTC+8 (1-day windows shifted by -8 h)."""
    clicks = tables.clicks(spark, folder, "user_key", "ts_ms")
    return windows.count_per_window(clicks, ["user_key"], "ts_ms", DAY, offset_ms=-8 * HOUR)


WINDOW_OFFSET_DAYS_SQL = """
SELECT user_key,
       ts_ms - (((ts_ms - 57600000) % 86400000) + 86400000) % 86400000 AS window_start_ms,
       ts_ms - (((ts_ms - 57600000) % 86400000) + 86400000) % 86400000 + 86400000 AS window_end_ms,
       count(*) AS n
FROM click_events WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY 1, 2, 3
"""


def window_sliding_count(spark: SparkSession, folder: str, size_ms: int = TEN_SECONDS,
                         slide_ms: int = 2_000) -> DataFrame:
    """Clicks per user in 10 s windows sliding every 2 s (each click in five)."""
    clicks = tables.clicks(spark, folder, "user_key", "ts_ms")
    return windows.count_per_window(clicks, ["user_key"], "ts_ms", size_ms, slide_ms=slide_ms)


WINDOW_SLIDING_COUNT_SQL = """
WITH w AS (
  SELECT user_key, ts_ms - ((ts_ms % 2000) + 2000) % 2000 - 2000 * i AS window_start_ms
  FROM click_events, range(5) r(i)
  WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL)
SELECT user_key, window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) AS n
FROM w GROUP BY 1, 2, 3
"""


def window_count_full(spark: SparkSession, folder: str, size: int = 3) -> DataFrame:
    """Each user's clicks in consecutive full windows of ``size`` in arrival order."""
    clicks = tables.clicks(spark, folder, "seq", "user_key")
    out = windows.count_windows(clicks, "user_key", "seq", size)
    return out.select("user_key", "window_no", "first_seq", "last_seq", "n")


WINDOW_COUNT_FULL_SQL = """
WITH numbered AS (
  SELECT user_key, seq, row_number() OVER (PARTITION BY user_key ORDER BY seq) AS rn
  FROM click_events WHERE user_key IS NOT NULL)
SELECT user_key, (rn - 1) // 3 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) AS n
FROM numbered GROUP BY 1, 2 HAVING count(*) = 3
"""


def window_count_sliding(spark: SparkSession, folder: str, size: int = 3, slide: int = 1) -> DataFrame:
    """At every click, the user's last ``size`` clicks (partial at the start)."""
    clicks = tables.clicks(spark, folder, "seq", "user_key")
    out = windows.sliding_count_windows(clicks, "user_key", "seq", size, slide)
    return out.select("user_key", "seq", "first_seq", "n")


WINDOW_COUNT_SLIDING_SQL = """
SELECT user_key, seq,
       min(seq) OVER (PARTITION BY user_key ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS first_seq,
       count(*) OVER (PARTITION BY user_key ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
FROM click_events WHERE user_key IS NOT NULL
"""


def user_sessions(spark: SparkSession, folder: str, gap_ms: int = 100_000) -> DataFrame:
    """Per-user sessions closing after ``gap_ms`` without a click."""
    clicks = tables.clicks(spark, folder, "seq", "user_key", "ts_ms")
    out = windows.session_windows(clicks, "user_key", "ts_ms", gap_ms, "seq")
    return out.select("user_key", "session_start_ms", "session_end_ms", "n")


# A click starts a new session when its time is past the end of every earlier
# click of the user (in time order).
USER_SESSIONS_SQL = """
WITH k AS (
  SELECT user_key, seq, ts_ms, ts_ms + 100000 AS e FROM click_events
  WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL),
p AS (
  SELECT *, max(e) OVER (PARTITION BY user_key ORDER BY ts_ms, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM k),
s AS (
  SELECT *, max(CASE WHEN pe IS NULL OR ts_ms > pe THEN ts_ms END)
              OVER (PARTITION BY user_key ORDER BY ts_ms, seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ss FROM p)
SELECT user_key, ss AS session_start_ms, max(e) AS session_end_ms, count(*) AS n
FROM s GROUP BY 1, 2
"""


def dynamic_gap(ts: str = "ts_ms"):
    """The example per-click gap: ``1000 * (10 + ts mod 50)`` milliseconds."""
    return F.lit(1000) * (F.lit(10) + F.pmod(F.col(ts), F.lit(50)))


def user_sessions_dynamic_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user sessions whose gap is computed from each click."""
    clicks = tables.clicks(spark, folder, "seq", "user_key", "ts_ms")
    out = windows.session_windows(clicks, "user_key", "ts_ms", dynamic_gap(), "seq")
    return out.select("user_key", "session_start_ms", "session_end_ms", "n")


USER_SESSIONS_DYNAMIC_GAP_SQL = USER_SESSIONS_SQL.replace(
    "ts_ms + 100000 AS e", "ts_ms + 1000 * (10 + ((ts_ms % 50) + 50) % 50) AS e")


def session_summary(spark: SparkSession, folder: str, gap_ms: int = 100_000) -> DataFrame:
    """Per session: start, last click time, clicks and distinct urls."""
    clicks = tables.clicks(spark, folder, "seq", "user_key", "url", "ts_ms")
    tagged = windows.sessionize(clicks, "user_key", "ts_ms", gap_ms, "seq")
    return (tagged.groupBy("user_key", "session_start_ms")
            .agg(F.max("ts_ms").alias("last_ts_ms"), F.count(F.lit(1)).alias("clicks"),
                 F.count_distinct("url").alias("distinct_urls")))


SESSION_SUMMARY_SQL = """
WITH k AS (
  SELECT user_key, seq, url, ts_ms, ts_ms + 100000 AS e FROM click_events
  WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL),
p AS (
  SELECT *, max(e) OVER (PARTITION BY user_key ORDER BY ts_ms, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM k),
s AS (
  SELECT *, max(CASE WHEN pe IS NULL OR ts_ms > pe THEN ts_ms END)
              OVER (PARTITION BY user_key ORDER BY ts_ms, seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ss FROM p)
SELECT user_key, ss AS session_start_ms, max(ts_ms) AS last_ts_ms, count(*) AS clicks,
       count(DISTINCT url) AS distinct_urls
FROM s GROUP BY 1, 2
"""


def url_views(spark: SparkSession, folder: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Views per url per tumbling window."""
    return metrics.url_views(tables.clicks(spark, folder, "url", "ts_ms"), size_ms)


URL_VIEWS_SQL = """
SELECT url, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end_ms, count(*) AS views
FROM click_events WHERE url IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY 1, 2, 3
"""


def user_clicks(spark: SparkSession, folder: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Clicks per user per tumbling window, every row counted."""
    clicks = tables.clicks(spark, folder, "user_key", "ts_ms")
    return windows.count_per_window(clicks, ["user_key"], "ts_ms", size_ms, name="clicks")


USER_CLICKS_SQL = WINDOW_TUMBLING_COUNT_SQL.replace("count(*) AS n", "count(*) AS clicks")


def user_mean_time(spark: SparkSession, folder: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Mean event time per user and window, floored to whole milliseconds."""
    return metrics.user_mean_time(tables.clicks(spark, folder, "user_key", "ts_ms"), size_ms)


USER_MEAN_TIME_SQL = """
WITH w AS (
  SELECT user_key, ts_ms, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS ws
  FROM click_events WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL)
SELECT user_key, ws AS window_start_ms, ws + 10000 AS window_end_ms, count(*) AS n,
       (ws + floor(sum((ts_ms - ws)::HUGEINT) / count(*)))::BIGINT AS mean_ts_ms
FROM w GROUP BY user_key, ws
"""


def page_views(spark: SparkSession, folder: str, size_ms: int = 5_000) -> DataFrame:
    """Page views (PV) per 5 s window."""
    return metrics.page_views(tables.clicks(spark, folder, "ts_ms"), size_ms)


PAGE_VIEWS_SQL = """
SELECT ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start_ms,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end_ms, count(*) AS pv
FROM click_events WHERE ts_ms IS NOT NULL GROUP BY 1, 2
"""


def unique_visitors(spark: SparkSession, folder: str, size_ms: int = 5_000) -> DataFrame:
    """Exact unique visitors (UV) per 5 s window."""
    return metrics.unique_visitors(tables.clicks(spark, folder, "user_key", "ts_ms"), size_ms)


UNIQUE_VISITORS_SQL = """
SELECT ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start_ms,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end_ms,
       count(DISTINCT user_key) AS uv
FROM click_events WHERE ts_ms IS NOT NULL GROUP BY 1, 2
"""


def views_per_visitor(spark: SparkSession, folder: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """PV, UV and PV / UV per 10 s window."""
    return metrics.views_per_visitor(tables.clicks(spark, folder, "user_key", "ts_ms"), size_ms)


VIEWS_PER_VISITOR_SQL = """
SELECT ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end_ms,
       count(*) AS pv, count(DISTINCT user_key) AS uv,
       CASE WHEN count(DISTINCT user_key) > 0
            THEN count(*)::DOUBLE / count(DISTINCT user_key) END AS ratio
FROM click_events WHERE ts_ms IS NOT NULL GROUP BY 1, 2
"""


def window_sum(spark: SparkSession, folder: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Count and 64-bit sum of the readings per 10 s window."""
    return metrics.window_sum(tables.timed_numbers(spark, folder, "ts_ms", "num"), size_ms)


WINDOW_SUM_SQL = """
SELECT ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end_ms,
       count(*) AS n, sum(num::BIGINT)::BIGINT AS total
FROM timed_numbers WHERE ts_ms IS NOT NULL AND num IS NOT NULL GROUP BY 1, 2
"""


def window_median(spark: SparkSession, folder: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Sorted readings and their exact median per 10 s window."""
    return metrics.window_median(tables.timed_numbers(spark, folder, "ts_ms", "num"), size_ms)


WINDOW_MEDIAN_SQL = """
SELECT ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end_ms,
       list_sort(list(num)) AS nums, median(num)::DOUBLE AS median
FROM timed_numbers WHERE ts_ms IS NOT NULL AND num IS NOT NULL GROUP BY 1, 2
"""


def approx_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly PV and an HyperLogLog estimate of UV."""
    return metrics.approx_unique_visitors(tables.clicks(spark, folder, "user_key", "ts_ms"), HOUR)


def approx_window_median(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly reading count and an approximate median with bounded rank error."""
    return metrics.approx_window_median(tables.timed_numbers(spark, folder, "ts_ms", "num"), HOUR)


def traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly PV, UV, PV / UV and distinct orders."""
    return metrics.traffic_summary(tables.clicks(spark, folder, "user_key", "ts_ms"),
                                   tables.orders(spark, folder, "order_id", "ts_ms"), HOUR)


TRAFFIC_SUMMARY_SQL = """
WITH c AS (
  SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws, count(*) AS pv,
         count(DISTINCT user_key) AS uv
  FROM click_events WHERE ts_ms IS NOT NULL GROUP BY 1),
o AS (
  SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws, count(DISTINCT order_id) AS orders
  FROM shop_orders WHERE ts_ms IS NOT NULL GROUP BY 1)
SELECT coalesce(c.ws, o.ws) AS window_start_ms, coalesce(c.ws, o.ws) + 3600000 AS window_end_ms,
       coalesce(pv, 0) AS pv, coalesce(uv, 0) AS uv,
       CASE WHEN coalesce(uv, 0) > 0 THEN pv::DOUBLE / uv END AS ratio,
       coalesce(orders, 0) AS orders
FROM c FULL OUTER JOIN o ON c.ws = o.ws
"""
