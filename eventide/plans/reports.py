"""Reports built on the click and order tables beyond the core operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import conversion, ranking, windows
from eventide.operators.windows import END, START, assign_tumbling
from eventide.session import cut_lineage
from eventide.sources import tables

HOUR = 3_600_000
DAY = 86_400_000


def session_conversion(spark: SparkSession, folder: str, gap_ms: int = 100_000) -> DataFrame:
    """Per click session (100 s gap): its clicks and the distinct orders placed during it.

    An order counts for the session of its user with ``start <= order time <
    end``, where the end is the last click plus the gap.  Sessions without an
    order have 0.
    """
    clicks = tables.clicks(spark, folder, "seq", "user_key", "ts_ms")
    sessions = cut_lineage(windows.session_windows(clicks, "user_key", "ts_ms", gap_ms, "seq"),
                           "sessions")
    orders = (tables.orders(spark, folder, "order_id", "user_key", "ts_ms")
              .where(F.col("user_key").isNotNull() & F.col("ts_ms").isNotNull())
              .dropDuplicates(["order_id"]))
    placed = (conversion.orders_in_sessions(sessions, orders)
              .groupBy("user_key", "session_start_ms").agg(F.count_distinct("order_id").alias("orders")))
    return (sessions.join(placed, on=["user_key", "session_start_ms"], how="left")
            .select("user_key", "session_start_ms", "session_end_ms", F.col("n").alias("clicks"),
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")))


SESSION_CONVERSION_SQL = """
WITH k AS (
  SELECT user_key, seq, ts_ms, ts_ms + 100000 AS e FROM click_events
  WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL),
p AS (
  SELECT *, max(e) OVER (PARTITION BY user_key ORDER BY ts_ms, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM k),
s AS (
  SELECT *, max(CASE WHEN pe IS NULL OR ts_ms > pe THEN ts_ms END)
              OVER (PARTITION BY user_key ORDER BY ts_ms, seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ss FROM p),
sess AS (
  SELECT user_key, ss AS session_start_ms, max(e) AS session_end_ms, count(*) AS clicks
  FROM s GROUP BY 1, 2),
o AS (
  SELECT DISTINCT order_id, user_key, ts_ms FROM shop_orders
  WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL)
SELECT sess.user_key, sess.session_start_ms, sess.session_end_ms, sess.clicks,
       count(DISTINCT o.order_id) AS orders
FROM sess LEFT JOIN o ON o.user_key = sess.user_key
 AND o.ts_ms >= sess.session_start_ms AND o.ts_ms < sess.session_end_ms
GROUP BY 1, 2, 3, 4
"""


def top_urls_hourly(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed urls of every hour, ties broken by url, with their rank."""
    clicks = tables.clicks(spark, folder, "url", "ts_ms").where(
        F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
    views = (assign_tumbling(clicks, "ts_ms", HOUR).groupBy(START, END, "url")
             .agg(F.count(F.lit(1)).alias("views")))
    top = ranking.top_k(views, [START], [F.col("views").desc(), F.col("url")], k, key="url")
    return top.select(START, END, F.col("rank").cast("int"), "url", "views")


TOP_URLS_HOURLY_SQL = """
WITH v AS (
  SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS ws, url, count(*) AS views
  FROM click_events WHERE url IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, url) AS rank FROM v)
SELECT ws AS window_start_ms, ws + 3600000 AS window_end_ms, rank::INTEGER AS rank, url, views
FROM r WHERE rank <= 10
"""


def bounce_rate(spark: SparkSession, folder: str, gap_ms: int = 100_000) -> DataFrame:
    """Per UTC day: sessions started, sessions of a single click (bounces) and their share.

    Sessions are those of ``user_sessions``; a session belongs to the day it
    starts in.  The daily table is built from the session table with one
    aggregate, so a long session costs one row.
    """
    clicks = tables.clicks(spark, folder, "seq", "user_key", "ts_ms")
    sessions = windows.session_windows(clicks, "user_key", "ts_ms", gap_ms, "seq")
    daily = (assign_tumbling(sessions, "session_start_ms", DAY).groupBy(START, END)
             .agg(F.count(F.lit(1)).alias("sessions"),
                  F.count(F.when(F.col("n") == 1, F.lit(1))).alias("bounces")))
    return daily.select(START, END, "sessions", "bounces",
                        (F.col("bounces").cast("double") / F.col("sessions").cast("double"))
                        .alias("bounce_rate"))


BOUNCE_RATE_SQL = """
WITH k AS (
  SELECT user_key, seq, ts_ms, ts_ms + 100000 AS e FROM click_events
  WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL),
p AS (
  SELECT *, max(e) OVER (PARTITION BY user_key ORDER BY ts_ms, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM k),
s AS (
  SELECT *, max(CASE WHEN pe IS NULL OR ts_ms > pe THEN ts_ms END)
              OVER (PARTITION BY user_key ORDER BY ts_ms, seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ss FROM p),
sess AS (SELECT user_key, ss, count(*) AS n FROM s GROUP BY 1, 2),
d AS (SELECT ss - ((ss % 86400000) + 86400000) % 86400000 AS ds, n FROM sess)
SELECT ds AS window_start_ms, ds + 86400000 AS window_end_ms, count(*) AS sessions,
       count(*) FILTER (WHERE n = 1) AS bounces,
       (count(*) FILTER (WHERE n = 1))::DOUBLE / count(*) AS bounce_rate
FROM d GROUP BY 1, 2
"""


# Funnel steps in order: the page path (url text before any "?") of each step.
FUNNEL_STEPS = [("home", "equals", "./home"), ("product", "starts", "./prod"),
                ("cart", "equals", "./cart"), ("checkout", "equals", "./checkout")]


def _step_matches(path, kind: str, value: str):
    return path == F.lit(value) if kind == "equals" else path.startswith(value)


def session_funnel(spark: SparkSession, folder: str, gap_ms: int = 100_000) -> DataFrame:
    """Per UTC day: sessions started and how many passed home, product, cart and checkout in order.

    A session passes a step when, after the click that passed the previous
    step, it has a click on that step's page (order: event time, then arrival).
    Each step is one aggregate per session over the step's clicks joined to the
    previous step's time, so no session's clicks are collected in one row.  The
    sessions are found once: their first clicks and those on step pages are stored.
    """
    clicks = tables.clicks(spark, folder, "seq", "user_key", "url", "ts_ms")
    tagged = windows.sessionize(clicks, "user_key", "ts_ms", gap_ms, "seq")
    path = F.split(F.col("url"), "[?]", 2).getItem(0)
    keys = ["user_key", "session_start_ms"]
    moments = tagged.select(*keys, F.struct("ts_ms", "seq").alias("_at"), path.alias("_path"))
    on_step = F.lit(False)
    for _, kind, value in FUNNEL_STEPS:
        on_step |= F.coalesce(_step_matches(F.col("_path"), kind, value), F.lit(False))
    opening = F.col("_at.ts_ms") == F.col("session_start_ms")
    moments = cut_lineage(moments.where(on_step | opening), "steps")
    sessions = moments.select(*keys).distinct()
    reached = sessions
    previous = None
    for name, kind, value in FUNNEL_STEPS:
        hits = moments.where(_step_matches(F.col("_path"), kind, value))
        if previous is not None:
            hits = hits.join(previous, on=keys, how="inner").where(F.col("_at") > F.col("_prev"))
        first = hits.groupBy(*keys).agg(F.min("_at").alias("_prev"))
        reached = reached.join(first.withColumn(name, F.lit(1)).drop("_prev"), on=keys, how="left")
        previous = first
    daily = assign_tumbling(reached, "session_start_ms", DAY).groupBy(START, END).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count(F.col(name)).alias(name) for name, _, _ in FUNNEL_STEPS])
    return daily


SESSION_FUNNEL_SQL = """
WITH k AS (
  SELECT user_key, seq, url, ts_ms, ts_ms + 100000 AS e FROM click_events
  WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL),
p AS (
  SELECT *, max(e) OVER (PARTITION BY user_key ORDER BY ts_ms, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM k),
s AS (
  SELECT *, split_part(url, '?', 1) AS path,
         max(CASE WHEN pe IS NULL OR ts_ms > pe THEN ts_ms END)
           OVER (PARTITION BY user_key ORDER BY ts_ms, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ss FROM p),
sess AS (SELECT DISTINCT user_key, ss FROM s),
s1 AS (SELECT user_key, ss, min((ts_ms, seq)) AS t FROM s WHERE path = './home' GROUP BY 1, 2),
s2 AS (SELECT s.user_key, s.ss, min((s.ts_ms, s.seq)) AS t FROM s JOIN s1 USING (user_key, ss)
       WHERE starts_with(s.path, './prod') AND (s.ts_ms, s.seq) > s1.t GROUP BY 1, 2),
s3 AS (SELECT s.user_key, s.ss, min((s.ts_ms, s.seq)) AS t FROM s JOIN s2 USING (user_key, ss)
       WHERE s.path = './cart' AND (s.ts_ms, s.seq) > s2.t GROUP BY 1, 2),
s4 AS (SELECT s.user_key, s.ss, min((s.ts_ms, s.seq)) AS t FROM s JOIN s3 USING (user_key, ss)
       WHERE s.path = './checkout' AND (s.ts_ms, s.seq) > s3.t GROUP BY 1, 2),
r AS (
  SELECT sess.ss, s1.t IS NOT NULL AS a, s2.t IS NOT NULL AS b, s3.t IS NOT NULL AS c,
         s4.t IS NOT NULL AS d
  FROM sess LEFT JOIN s1 USING (user_key, ss) LEFT JOIN s2 USING (user_key, ss)
  LEFT JOIN s3 USING (user_key, ss) LEFT JOIN s4 USING (user_key, ss))
SELECT ss - ((ss % 86400000) + 86400000) % 86400000 AS window_start_ms,
       ss - ((ss % 86400000) + 86400000) % 86400000 + 86400000 AS window_end_ms,
       count(*) AS sessions, count(*) FILTER (WHERE a) AS home, count(*) FILTER (WHERE b) AS product,
       count(*) FILTER (WHERE c) AS cart, count(*) FILTER (WHERE d) AS checkout
FROM r GROUP BY 1, 2
"""
