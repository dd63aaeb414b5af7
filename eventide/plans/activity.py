"""Reports on what users do over time, and checks and archives of their clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import window_start
from eventide.operators import windows
from eventide.operators.scan import Agg, running
from eventide.plans.windowed import USER_SESSIONS_SQL
from eventide.session import cut_lineage, run_dir
from eventide.sources import tables
from eventide.streaming.topics import read_batches

HOUR, DAY = 3_600_000, 86_400_000


def _day(ts_ms: str = "ts_ms"):
    return F.floor(F.col(ts_ms) / DAY).cast("bigint")


_DAY_SQL = "(ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000) // 86400000"


def audit_topic_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition its offset range, redelivered copies and offsets that never came."""
    feed = tables.click_feed(spark, folder, "kpartition", "koffset")
    records = feed.groupBy("kpartition", "koffset").agg(F.count(F.lit(1)).alias("rows"))
    placed = running(cut_lineage(records, "records"), ["kpartition"], ["koffset"],
                     [Agg("before", F.col("koffset"), "max")], inclusive=False)
    first, last, n = F.min("koffset"), F.max("koffset"), F.count(F.lit(1))
    return placed.groupBy("kpartition").agg(
        first.alias("first_offset"), last.alias("last_offset"), n.alias("records"),
        (F.sum("rows") - n).alias("copies"), (last - first + 1 - n).alias("missing"),
        F.coalesce(F.max(F.col("koffset") - F.col("before") - 1), F.lit(0)).cast("bigint").alias("longest_gap"))


AUDIT_TOPIC_DELIVERY_SQL = """
WITH r AS (SELECT kpartition, koffset, count(*) AS c FROM click_feed GROUP BY 1, 2),
g AS (SELECT *, koffset - lag(koffset) OVER (PARTITION BY kpartition ORDER BY koffset) - 1 AS gap FROM r)
SELECT kpartition, min(koffset) AS first_offset, max(koffset) AS last_offset, count(*) AS records,
       sum(c) - count(*) AS copies, max(koffset) - min(koffset) + 1 - count(*) AS missing,
       coalesce(max(gap), 0) AS longest_gap
FROM g GROUP BY 1
"""


def attribute_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the click its user made last before it, or at the same time.

    Orders and clicks form one time line per user, and the latest click so far is
    a running maximum along it, so no order meets all clicks of its user.
    """
    orders = tables.orders(spark, folder, "order_id", "user_key", "ts_ms").dropDuplicates(["order_id"])
    clicks = tables.clicks(spark, folder, "seq", "user_key", "url", "ts_ms").dropna()
    click = F.struct("ts_ms", "seq", "url")
    line = clicks.select("user_key", "ts_ms", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("order_id"),
                         click.alias("click"))
    known = F.col("user_key").isNotNull() & F.col("ts_ms").isNotNull()
    placed = orders.where(known).select("user_key", "ts_ms", F.lit(1).alias("kind"), "order_id",
                                        F.lit(None).cast(line.schema["click"].dataType).alias("click"))
    found = running(line.unionByName(placed), ["user_key"], ["ts_ms", "kind"],
                    [Agg("last", F.col("click"), "max")]).where("kind = 1")
    unknown = orders.where(~known).select("order_id", "user_key", "ts_ms", F.lit(None).cast(
        line.schema["click"].dataType).alias("last"))
    return found.select("order_id", "user_key", "ts_ms", "last").unionByName(unknown).select(
        "order_id", "user_key", F.col("ts_ms").alias("order_ts_ms"), F.col("last.seq").alias("click_seq"),
        "last.url", F.col("last.ts_ms").alias("click_ts_ms"))


ATTRIBUTE_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_key, ts_ms FROM shop_orders),
m AS (
  SELECT o.order_id, max({'t': c.ts_ms, 's': c.seq, 'u': c.url}) AS b
  FROM o JOIN click_events c ON o.user_key = c.user_key AND c.ts_ms <= o.ts_ms
  WHERE c.url IS NOT NULL GROUP BY 1)
SELECT order_id, user_key, ts_ms AS order_ts_ms, b.s AS click_seq, b.u AS url, b.t AS click_ts_ms
FROM o LEFT JOIN m USING (order_id)
"""


def page_transitions(spark: SparkSession, folder: str, gap_ms: int = 100_000) -> DataFrame:
    """How often users go from one page straight to another, and the share of each next page."""
    clicks = tables.clicks(spark, folder, "seq", "user_key", "url", "ts_ms").dropna()
    steps = windows.with_neighbours(clicks, "user_key", "ts_ms", "seq", gap_ms, before="url").where("_before is not null")
    pairs = steps.groupBy(F.col("_before").alias("from_url"), F.col("url").alias("to_url")).agg(
        F.count(F.lit(1)).alias("n"))
    return pairs.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("from_url")))


PAGE_TRANSITIONS_SQL = """
WITH c AS (
  SELECT user_key, url, ts_ms, min(seq) AS seq FROM click_events
  WHERE user_key IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2, 3),
p AS (
  SELECT lag(url) OVER w AS from_url, url AS to_url, ts_ms - lag(ts_ms) OVER w AS gap FROM c
  WINDOW w AS (PARTITION BY user_key ORDER BY ts_ms, seq)),
n AS (SELECT from_url, to_url, count(*) AS n FROM p WHERE gap <= 100000 GROUP BY 1, 2)
SELECT *, n / sum(n) OVER (PARTITION BY from_url) AS share FROM n
"""


def peak_open_sessions(spark: SparkSession, folder: str, gap_ms: int = 100_000) -> DataFrame:
    """Per hour the most user sessions open at once, and the first moment of that.

    Sessions open and close on one time line; its running sum is the number open.
    Every hour that a session reaches into gets a moment of its own.
    """
    clicks = tables.clicks(spark, folder, "seq", "user_key", "ts_ms")
    sessions = windows.session_windows(clicks, "user_key", "ts_ms", gap_ms, "seq")
    start, end = F.col("session_start_ms"), F.col("session_end_ms")
    hours = F.transform(F.sequence(F.floor(start / HOUR), F.floor((end - 1) / HOUR)),
                        lambda h: F.struct(F.greatest(h * HOUR, start).alias("at"), F.lit(0).alias("change")))
    moves = F.array(F.struct(start.alias("at"), F.lit(1).alias("change")),
                    F.struct(end.alias("at"), F.lit(-1).alias("change")))
    moments = sessions.select(F.inline(F.concat(moves, hours))).groupBy("at").agg(F.sum("change").alias("change"))
    counted = running(cut_lineage(moments, "moments"), [], ["at"], [Agg("open", F.col("change"), "sum")])
    best = F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("best")
    return (counted.where("open > 0").groupBy(window_start("at", HOUR).alias("window_start_ms")).agg(best)
            .select("window_start_ms", (F.col("window_start_ms") + HOUR).alias("window_end_ms"),
                    F.col("best.open").alias("peak"), (-F.col("best.before")).alias("peak_ms")))


PEAK_OPEN_SESSIONS_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL}),
e AS (
  SELECT session_start_ms AS t, 1 AS d FROM s UNION ALL SELECT session_end_ms, -1 FROM s UNION ALL
  SELECT unnest(range(session_start_ms - ((session_start_ms % 3600000) + 3600000) % 3600000 + 3600000,
                      session_end_ms, 3600000)), 0 FROM s),
m AS (SELECT t, sum(d) AS d FROM e GROUP BY 1),
r AS (SELECT t, t - ((t % 3600000) + 3600000) % 3600000 AS h, sum(d) OVER (ORDER BY t) AS n FROM m),
p AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY n DESC, t) AS k FROM r WHERE n > 0)
SELECT h AS window_start_ms, h + 3600000 AS window_end_ms, n AS peak, t AS peak_ms FROM p WHERE k = 1
"""


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """For the users first seen on each day, how many click again on each later day."""
    clicks = tables.clicks(spark, folder, "user_key", "ts_ms").dropna()
    days = clicks.select("user_key", _day().alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_key"))
    back = days.withColumn("first_day", first).groupBy(
        "first_day", (F.col("day") - F.col("first_day")).alias("day_offset")).agg(F.count(F.lit(1)).alias("users"))
    cohort = F.max("users").over(Window.partitionBy("first_day"))
    return back.select("first_day", "day_offset", cohort.alias("cohort"), "users", (F.col("users") / cohort).alias("share"))


USER_RETENTION_SQL = f"""
WITH d AS (
  SELECT DISTINCT user_key, {_DAY_SQL} AS day FROM click_events WHERE user_key IS NOT NULL AND ts_ms IS NOT NULL),
f AS (SELECT user_key, min(day) AS first_day FROM d GROUP BY 1),
c AS (SELECT first_day, count(*) AS cohort FROM f GROUP BY 1)
SELECT first_day, day - first_day AS day_offset, cohort, count(*) AS users, count(*) / cohort AS share
FROM d JOIN f USING (user_key) JOIN c USING (first_day) GROUP BY 1, 2, 3
"""


def archive_clicks_by_day(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Add the clicks that an archive lacks to its table of UTC days; return its clicks.

    Clicks equal in user, url and time are retries of one.  ``target`` (default: a
    new folder under the shared folder) holds ``clicks/``, partitioned by day, and
    ``undated/``.  Nothing there is replaced, and a second run adds nothing.
    """
    base = target or run_dir(spark, "click-archive")
    clicks = tables.clicks(spark, folder, "seq", "user_key", "url", "ts_ms")
    schema = "day bigint, seq bigint, user_key string, url string, ts_ms bigint, copies bigint"
    same = ["user_key", "url", "ts_ms"]
    once = clicks.where("ts_ms is not null").groupBy(*same).agg(
        F.min("seq").alias("seq"), F.count(F.lit(1)).alias("copies")).withColumn("day", _day())
    there = read_batches(spark, f"{base}/clicks", schema).select(*[F.col(c).alias(f"_{c}") for c in same])
    lacking = once.join(there, F.col("user_key").eqNullSafe(F.col("_user_key"))
                        & F.col("url").eqNullSafe(F.col("_url")) & (F.col("ts_ms") == F.col("_ts_ms")), "left_anti")
    cut_lineage(lacking, "lacking").write.partitionBy("day").mode("append").parquet(f"{base}/clicks")
    undated = clicks.where("ts_ms is null")
    known = read_batches(spark, f"{base}/undated", "seq bigint, user_key string, url string, ts_ms bigint")
    cut_lineage(undated.join(known.select("seq"), "seq", "left_anti"), "undated").write.mode("append").parquet(
        f"{base}/undated")
    return read_batches(spark, f"{base}/clicks", schema)


ARCHIVE_CLICKS_BY_DAY_SQL = f"""
SELECT {_DAY_SQL} AS day, min(seq) AS seq, user_key, url, ts_ms, count(*) AS copies
FROM click_events WHERE ts_ms IS NOT NULL GROUP BY user_key, url, ts_ms
"""
