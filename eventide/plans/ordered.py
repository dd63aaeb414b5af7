"""Jobs that depend on arrival order: running values, watermarks and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import event_time
from eventide.operators import lateness, running
from eventide.operators.windows import END, START, assign_tumbling
from eventide.plans.ingest import PARSED_CLICKS_SQL
from eventide.session import cut_lineage
from eventide.sources import tables, topic

CLICK_COLS = ["seq", "user_key", "url", "ts_ms"]


def running_click_count(spark: SparkSession, folder: str) -> DataFrame:
    """After every click, the user's clicks so far."""
    return running.running_count(tables.clicks(spark, folder, "seq", "user_key"))


RUNNING_CLICK_COUNT_SQL = """
SELECT seq, user_key,
       count(*) OVER (PARTITION BY user_key ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM click_events WHERE user_key IS NOT NULL
"""


def running_max_time(spark: SparkSession, folder: str) -> DataFrame:
    """After every click, the user's latest event time so far and first url."""
    return running.running_max_time(tables.clicks(spark, folder, *CLICK_COLS))


RUNNING_MAX_TIME_SQL = """
SELECT seq, user_key,
       first(url ORDER BY seq) OVER (PARTITION BY user_key) AS url,
       max(ts_ms) OVER (PARTITION BY user_key ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts_ms
FROM click_events WHERE user_key IS NOT NULL
"""


def running_leader(spark: SparkSession, folder: str) -> DataFrame:
    """After every click, the most active user so far (newest wins ties)."""
    return running.running_leader(tables.clicks(spark, folder, "seq", "user_key"))


RUNNING_LEADER_SQL = """
WITH c AS (
  SELECT seq, user_key,
         count(*) OVER (PARTITION BY user_key ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM click_events WHERE user_key IS NOT NULL),
l AS (
  SELECT seq, max({'n': n, 's': seq, 'u': user_key}) OVER (
           ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM c)
SELECT seq, best.u AS leader, best.n AS leader_n FROM l
"""


def watermark_monotonic(spark: SparkSession, folder: str) -> DataFrame:
    """Event time and the watermark of input assumed to be in time order."""
    marks = lateness.watermarks(tables.clicks(spark, folder, "seq", "ts_ms"), delay_ms=0)
    return marks.select("seq", "ts_ms", event_time("ts_ms").alias("event_ts"), "watermark_ms")


WATERMARK_MONOTONIC_SQL = """
SELECT seq, ts_ms, epoch_ms(ts_ms) AT TIME ZONE 'UTC' AS event_ts,
       max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS watermark_ms
FROM click_events WHERE ts_ms IS NOT NULL
"""


def watermark_bounded(spark: SparkSession, folder: str, delay_ms: int = 2_000) -> DataFrame:
    """A watermark tolerating ``delay_ms`` of disorder, and rows that fall behind it."""
    return lateness.watermarks(tables.clicks(spark, folder, "seq", "ts_ms"), delay_ms=delay_ms)


WATERMARK_BOUNDED_SQL = """
WITH m AS (
  SELECT seq, ts_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM click_events WHERE ts_ms IS NOT NULL)
SELECT seq, ts_ms, hi - 2001 AS watermark_ms, coalesce(ts_ms <= prev - 2001, false) AS behind
FROM m
"""


def classified_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks classified for 10 s url windows, 2 s delay and 60 s allowed lateness."""
    return lateness.classify(tables.clicks(spark, folder, *CLICK_COLS), 10_000, 2_000, 60_000)


def classify_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Each click's class: on time, late or too late for its window."""
    return classified_clicks(spark, folder).select("seq", "url", START, END, "class")


_CLASSIFIED_SQL = """
WITH h AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h
  FROM click_events WHERE ts_ms IS NOT NULL),
w AS (
  SELECT *, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms,
         ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end_ms
  FROM h WHERE url IS NOT NULL)
SELECT *, CASE WHEN h IS NULL OR h < window_end_ms + 2000 THEN 'on_time'
               WHEN h < window_end_ms + 62000 THEN 'late' ELSE 'too_late' END AS class
FROM w
"""

CLASSIFY_LATENESS_SQL = f"""
SELECT seq, url, window_start_ms, window_end_ms, class FROM ({_CLASSIFIED_SQL})
"""


def url_views_allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per url window: the first count and one revision per late click."""
    return lateness.allowed_lateness_emissions(classified_clicks(spark, folder))


URL_VIEWS_ALLOWED_LATENESS_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL}),
f AS (
  SELECT url, window_start_ms, window_end_ms, count(*) AS views
  FROM c WHERE class = 'on_time' GROUP BY 1, 2, 3),
l AS (
  SELECT url, window_start_ms, window_end_ms,
         row_number() OVER (PARTITION BY url, window_start_ms ORDER BY seq) AS k
  FROM c WHERE class = 'late')
SELECT url, window_start_ms, window_end_ms, 0 AS emission, views FROM f
UNION ALL
SELECT l.url, l.window_start_ms, l.window_end_ms, l.k::INTEGER AS emission,
       coalesce(f.views, 0) + l.k AS views
FROM l LEFT JOIN f ON l.url = f.url AND l.window_start_ms = f.window_start_ms
"""


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks that arrive after their window has expired (the late output)."""
    return lateness.late_rows(classified_clicks(spark, folder)).select(*CLICK_COLS)


LATE_ROWS_SQL = f"""
SELECT seq, user_key, url, ts_ms FROM ({_CLASSIFIED_SQL}) WHERE class = 'too_late'
"""


def lateness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per url window: on-time, late and too-late click counts."""
    return lateness.lateness_audit(classified_clicks(spark, folder))


LATENESS_AUDIT_SQL = f"""
SELECT url, window_start_ms, count(*) FILTER (WHERE class = 'on_time') AS on_time,
       count(*) FILTER (WHERE class = 'late') AS late,
       count(*) FILTER (WHERE class = 'too_late') AS too_late
FROM ({_CLASSIFIED_SQL}) GROUP BY 1, 2
"""


def classify_union_lateness(spark: SparkSession, folder: str, size_ms: int = 10_000,
                            lateness_ms: int = 60_000) -> DataFrame:
    """Typed clicks and topic clicks as one stream, each classified under the watermark of the slower source."""
    events = tables.clicks(spark, folder, "seq", "ts_ms").select(
        F.lit(0).alias("kpartition"), F.col("seq").alias("position"), "ts_ms", F.col("seq").alias("_arrival"))
    records = topic.distinct_records(tables.click_feed(spark, folder, "kpartition", "koffset", "ingest_ts", "value"))
    feed = topic.valid(topic.parse_records(records, ["kpartition", "koffset", "ingest_ts"])).select(
        "kpartition", F.col("koffset").alias("position"), "ts_ms", F.unix_micros("ingest_ts").alias("_arrival"))
    merged = lateness.merged_max_times(
        {"events": events, "feed": cut_lineage(feed, "feed-clicks")}, {"events": ["_arrival"], "feed": ["_arrival", "kpartition", "position"]},
        name="h_ms")
    windowed = assign_tumbling(merged, "ts_ms", size_ms)
    return windowed.select("source", "kpartition", "position", "ts_ms", "h_ms", lateness.lateness_class(
        F.col("h_ms"), F.col(END), 0, lateness_ms).alias("class"))


CLASSIFY_UNION_LATENESS_SQL = f"""
WITH f AS (
  SELECT DISTINCT kpartition, koffset, ingest_ts, ts_ms FROM ({PARSED_CLICKS_SQL}) WHERE reject_reason IS NULL),
r AS (
  SELECT 0 AS s, 0 AS kpartition, seq AS position, ts_ms, row_number() OVER (ORDER BY seq) AS o
  FROM click_events WHERE ts_ms IS NOT NULL
  UNION ALL
  SELECT 1, kpartition, koffset, ts_ms, row_number() OVER (ORDER BY ingest_ts, kpartition, koffset) FROM f),
m AS (SELECT *, max(ts_ms) OVER (PARTITION BY s ORDER BY o) AS m FROM r),
h AS (
  SELECT *, max(CASE WHEN s = 0 THEN ts_ms END) OVER w AS a, max(CASE WHEN s = 1 THEN ts_ms END) OVER w AS b FROM m
  WINDOW w AS (ORDER BY m, s, o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
l AS (
  SELECT *, CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN least(a, b) END AS h_ms,
         ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS e FROM h)
SELECT CASE s WHEN 0 THEN 'events' ELSE 'feed' END AS source, kpartition, position, ts_ms, h_ms,
       CASE WHEN h_ms IS NULL OR h_ms < e THEN 'on_time' WHEN h_ms < e + 60000 THEN 'late' ELSE 'too_late' END AS class
FROM l
"""
