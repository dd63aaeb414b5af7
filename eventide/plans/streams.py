"""Streaming jobs over the tables replayed as streams.

Each job reads its tables as file streams, runs with the available-now
trigger and checkpoints into a new folder under the shared folder (or
``target``); it returns the committed output as a table.  Window jobs emit each
window once when the watermark passes it.  Those that are still open when the
input ends are read from the query's state, which stays as it is: a later run
with the same ``target`` goes on with new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import tokens
from eventide.functions.time import event_time
from eventide.operators import joins, routing
from eventide.operators.windows import END, START, assign_tumbling, merge_sessions, session_windows
from eventide.plans.ingest import PARSED_CLICKS_SQL
from eventide.sinks import keyvalue
from eventide.sources import tables, topic
from eventide.sources.click_source import ClickSource
from eventide.streaming import lateness as stream_lateness
from eventide.streaming import stateful
from eventide.streaming.runner import StreamRun, open_groups, read_parquet, run_until_done, to_parquet
from eventide.streaming.sources import BATCH_BYTES, table_stream
from eventide.streaming.topics import read_batches, showable

# No row in the tables is later than this, so nothing is dropped as late.
WATERMARK_DELAY = "4 days"
WATERMARK_DELAY_MS = 4 * 86_400_000
CLICK_COLS = ["seq", "user_key", "url", "ts_ms"]


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "click_events").select(*CLICK_COLS)


def _window_bounds(window_col: str = "window") -> list:
    return [F.unix_millis(F.col(f"{window_col}.start")).alias(START),
            F.unix_millis(F.col(f"{window_col}.end")).alias(END)]


def stream_url_views(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Views per url per 10 s window, each window emitted once when it closes."""
    run = StreamRun(spark, "stream-url-views", base=target)
    clicks = _clicks(spark, folder)
    views = (clicks.where(F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
             .withColumn("ts", event_time("ts_ms")).withWatermark("ts", WATERMARK_DELAY)
             .groupBy("url", F.window("ts", "10 seconds"))
             .agg(F.count(F.lit(1)).alias("views"))
             .select("url", *_window_bounds(), "views"))
    run_until_done(to_parquet(views, run.data, run.checkpoint))
    closed = read_parquet(spark, run.data, "url string, window_start_ms bigint, window_end_ms bigint, views bigint")
    still_open = open_groups(spark, run.checkpoint).select("key.url", *_window_bounds("key.window"), "value.count")
    return closed.union(still_open)


def stream_unique_visitors(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Hourly PV and exact UV on a stream.

    Streams reject distinct aggregates, so clicks are counted per (hour, user)
    first and those rows are aggregated again per hour: the sum of the counts
    is PV and the number of non-null users is UV.  State is spread over users
    instead of one set per hour.
    """
    run = StreamRun(spark, "stream-unique-visitors", base=target)
    clicks = _clicks(spark, folder)
    per_user = (clicks.where(F.col("ts_ms").isNotNull())
                .withColumn("ts", event_time("ts_ms")).withWatermark("ts", WATERMARK_DELAY)
                .groupBy(F.window("ts", "1 hour"), "user_key")
                .agg(F.count(F.lit(1)).alias("clicks")))
    hourly = (per_user.groupBy(F.window(F.window_time("window"), "1 hour"))
              .agg(F.sum("clicks").alias("pv"), F.count("user_key").alias("uv"))
              .select(*_window_bounds(), "pv", "uv"))
    run_until_done(to_parquet(hourly, run.data, run.checkpoint))
    closed = read_parquet(spark, run.data, "window_start_ms bigint, window_end_ms bigint, pv bigint, uv bigint")
    users = open_groups(spark, run.checkpoint, 1).select("key.*", "value.count")
    hours = open_groups(spark, run.checkpoint, 0).select("key.window", "value.sum", "value.count")
    still_open = users.groupBy("window").agg(F.sum("count"), F.count("user_key")).union(hours)
    return closed.union(still_open.toDF("window", "pv", "uv").select(*_window_bounds(), "pv", "uv"))


STREAM_UNIQUE_VISITORS_SQL = """
SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS window_start_ms,
       ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 + 3600000 AS window_end_ms,
       count(*) AS pv, count(DISTINCT user_key) AS uv
FROM click_events WHERE ts_ms IS NOT NULL GROUP BY 1, 2
"""


def stream_window_sum(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Count and 64-bit sum of the readings per 10 s window on a stream."""
    run = StreamRun(spark, "stream-window-sum", base=target)
    numbers = table_stream(spark, folder, "timed_numbers").select("seq", "ts_ms", "num")
    sums = (numbers.where(F.col("ts_ms").isNotNull() & F.col("num").isNotNull())
            .withColumn("ts", event_time("ts_ms")).withWatermark("ts", WATERMARK_DELAY)
            .groupBy(F.window("ts", "10 seconds"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("num").cast("bigint")).alias("total"))
            .select(*_window_bounds(), "n", "total"))
    run_until_done(to_parquet(sums, run.data, run.checkpoint))
    closed = read_parquet(spark, run.data, "window_start_ms bigint, window_end_ms bigint, n bigint, total bigint")
    return closed.union(open_groups(spark, run.checkpoint).select(
        *_window_bounds("key.window"), "value.count", "value.sum"))


def stream_user_sessions(spark: SparkSession, folder: str, target: str | None = None,
                         gap_ms: int = 100_000) -> DataFrame:
    """Per-user sessions on a stream, each emitted once after it closes."""
    def found(clicks: DataFrame) -> DataFrame:
        return session_windows(clicks, "user_key", "ts_ms", gap_ms, "ts_ms").withColumn(
            "latest_ms", F.col("session_end_ms") - gap_ms)

    return stateful.run_closing(
        spark, _clicks(spark, folder).select("user_key", "ts_ms"), StreamRun(spark, "stream-user-sessions", base=target),
        found, merge_sessions, "user_key string, session_start_ms bigint, session_end_ms bigint, n bigint",
        "session_end_ms", reach_ms=gap_ms, delay_ms=WATERMARK_DELAY_MS)


def stream_interval_join(spark: SparkSession, folder: str, target: str | None = None,
                         lower_ms: int = -5_000, upper_ms: int = 10_000) -> DataFrame:
    """Orders joined to the user's clicks from -5 s to +10 s, as two streams."""
    return stateful.run_pairs(
        spark, table_stream(spark, folder, "shop_orders"), _clicks(spark, folder),
        StreamRun(spark, "stream-interval-join", base=target),
        lambda orders, clicks: joins.interval_join(orders, clicks, lower_ms, upper_ms),
        "order_id string, user_key string, order_ts_ms bigint, click_seq bigint, url string, click_ts_ms bigint",
        reach_ms=max(-lower_ms, upper_ms), delay_ms=WATERMARK_DELAY_MS)


def stream_join_window(spark: SparkSession, folder: str, target: str | None = None,
                       size_ms: int = 5_000) -> DataFrame:
    """Each order with the same user's clicks in the same 5 s window, as two streams."""
    return stateful.run_pairs(
        spark, table_stream(spark, folder, "shop_orders"), _clicks(spark, folder),
        StreamRun(spark, "stream-join-window", base=target),
        lambda orders, clicks: joins.window_join(orders, clicks, size_ms),
        "order_id string, user_key string, order_ts_ms bigint, click_seq bigint, url string, click_ts_ms bigint, "
        "window_start_ms bigint", reach_ms=size_ms, delay_ms=WATERMARK_DELAY_MS)


def stream_cogroup_window(spark: SparkSession, folder: str, target: str | None = None,
                          size_ms: int = 1_000) -> DataFrame:
    """Orders and clicks per user and 1 s window on streams, emitted when the window closes."""
    keys, members = ["user_key", START, END], ["order_ids", "click_seqs"]
    rows = table_stream(spark, folder, "shop_orders").select("user_key", "ts_ms", "order_id").unionByName(
        table_stream(spark, folder, "click_events").select("user_key", "ts_ms", "seq"), allowMissingColumns=True)

    def found(arrived: DataFrame) -> DataFrame:
        return assign_tumbling(arrived, "ts_ms", size_ms).groupBy(*keys).agg(
            F.sort_array(F.collect_list("order_id")).alias("order_ids"),
            F.sort_array(F.collect_list("seq")).alias("click_seqs"), F.max("ts_ms").alias("latest_ms"))

    def merged(groups: DataFrame) -> DataFrame:
        return groups.groupBy(*keys).agg(*[F.sort_array(F.flatten(F.collect_list(m))).alias(m) for m in members],
                                         F.max("latest_ms").alias("latest_ms"))

    return stateful.run_closing(
        spark, rows, StreamRun(spark, "stream-cogroup-window", base=target), found, merged,
        "user_key string, window_start_ms bigint, window_end_ms bigint, order_ids array<string>, click_seqs array<bigint>",
        END, reach_ms=size_ms, delay_ms=WATERMARK_DELAY_MS)


def stream_word_count(spark: SparkSession, folder: str, target: str | None = None,
                      batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Word counts over text lines read as a stream, updated every trigger.

    The query runs in update mode: each micro-batch writes the words whose
    count changed, under its batch id.  The current table is, per word, the
    row of the latest batch.
    """
    run = StreamRun(spark, "stream-word-count", base=target)
    words = (table_stream(spark, folder, "text_lines", batch_bytes).select(F.explode(tokens("value")).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    updates_root = run.sub("updates")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_root}/batch_id={batch_id}")

    query = (words.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start())
    run_until_done(query)
    updates = read_batches(spark, updates_root, "batch_id bigint, word string, n bigint")
    return updates.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))


def stream_running_click_count(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Running click count per user after every click of the stream."""
    run = StreamRun(spark, "stream-running-count", base=target)
    clicks = table_stream(spark, folder, "click_events").select("seq", "user_key")
    return stateful.run_running_count(spark, clicks, run)


def stream_running_leader(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The most active user after every click of the stream."""
    run = StreamRun(spark, "stream-running-leader", base=target)
    clicks = table_stream(spark, folder, "click_events").select("seq", "user_key")
    return stateful.run_running_leader(spark, clicks, run)


def stream_running_max_time(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The latest event time of the user so far, after every click of the stream."""
    return stateful.run_running_max_time(spark, _clicks(spark, folder),
                                         StreamRun(spark, "stream-running-max", base=target))


def stream_window_count_full(spark: SparkSession, folder: str, target: str | None = None,
                             size: int = 3) -> DataFrame:
    """A window for every ``size`` clicks of a user, emitted with the last of them."""
    run = StreamRun(spark, "stream-count-windows", base=target)
    fired = stateful.run_count_windows(spark, _clicks(spark, folder).select("seq", "user_key"), run, size, size)
    return fired.select("user_key", (F.col("n") / size - 1).cast("bigint").alias("window_no"), "first_seq",
                        F.col("seq").alias("last_seq"), F.lit(size).cast("bigint").alias("n"))


def stream_window_count_sliding(spark: SparkSession, folder: str, target: str | None = None,
                                size: int = 3, slide: int = 1) -> DataFrame:
    """At every ``slide``-th click of a user, the window of the last ``size`` clicks."""
    run = StreamRun(spark, "stream-sliding-count", base=target)
    fired = stateful.run_count_windows(spark, _clicks(spark, folder).select("seq", "user_key"), run, size, slide)
    return fired.withColumn("n", F.least("n", F.lit(size)).cast("bigint"))


def stream_read_text_lines(spark: SparkSession, folder: str, target: str | None = None,
                           batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Every line of the text files, read as a stream that picks up new files."""
    run = StreamRun(spark, "stream-text-lines", base=target)
    lines = table_stream(spark, folder, "text_lines", batch_bytes).select("line_id", "path", "value")
    run_until_done(to_parquet(lines, run.data, run.checkpoint))
    return read_parquet(spark, run.data, "line_id bigint, path string, value string")


def stream_split_routes(spark: SparkSession, folder: str, target: str | None = None,
                        batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Route the stream to ``main``, ``bob`` and ``mary`` folders; return their union."""
    run = StreamRun(spark, "stream-split-routes", base=target)
    clicks = table_stream(spark, folder, "click_events", batch_bytes).select(*CLICK_COLS)
    routed = routing.route(clicks, [("bob", routing.user_is("Bob")), ("mary", routing.user_is("Mary"))])
    run_until_done(to_parquet(routed, run.data, run.checkpoint, partition_by=["route"]))
    schema = "seq bigint, user_key string, url string, ts_ms bigint, route string"
    return read_parquet(spark, run.data, schema).select("route", *CLICK_COLS)


STREAM_SPLIT_ROUTES_SQL = """
SELECT CASE WHEN user_key = 'Bob' THEN 'bob' WHEN user_key = 'Mary' THEN 'mary'
            ELSE 'main' END AS route, seq, user_key, url, ts_ms
FROM click_events
"""


def _run_allowed_lateness(spark: SparkSession, folder: str, target: str | None):
    run = StreamRun(spark, "stream-allowed-lateness", base=target)
    records = table_stream(spark, folder, "click_feed").select("kpartition", "koffset", "ingest_ts", "value")
    parsed = showable(topic.parse_records(records, keep=["kpartition", "koffset", "ingest_ts", "value"]))
    clicks = parsed.withColumn("_arrival", F.unix_micros("ingest_ts"))
    result = stream_lateness.run_allowed_lateness(
        spark, clicks, run, order=["_arrival", "kpartition", "koffset"],
        reject_column="reject_reason", records=True)
    return run, result


def stream_allowed_lateness(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Url views per 10 s window from raw topic records, with 60 s allowed lateness.

    Records are deduplicated and parsed; rejects go to ``rejects/`` and
    too-late rows to ``late/``.  Returns per window the counted rows and how
    many of them were revisions.
    """
    _, result = _run_allowed_lateness(spark, folder, target)
    return result.select("url", START, END, "views", "revisions")


def allowed_lateness_updates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The results the allowed-lateness stream emits: first results and revisions.

    A window's first result (its on-time count) is emitted in the micro-batch
    whose watermark passes the window end plus the delay; every late row then
    emits a revision with the window's count so far.  Windows the watermark
    never passes before the input ends have no first result.
    """
    run, _ = _run_allowed_lateness(spark, folder, target)
    return stream_lateness.update_output(spark, run).select("url", START, "views", "kind")


STREAM_ALLOWED_LATENESS_SQL = f"""
WITH d AS (
  SELECT DISTINCT kpartition, koffset, ingest_ts, url, ts_ms FROM ({PARSED_CLICKS_SQL})
  WHERE reject_reason IS NULL),
h AS (
  SELECT *, max(ts_ms) OVER (ORDER BY ingest_ts, kpartition, koffset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h
  FROM d),
w AS (
  SELECT *, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS ws FROM h)
SELECT url, ws AS window_start_ms, ws + 10000 AS window_end_ms, count(*) AS views,
       count(*) FILTER (WHERE h >= ws + 12000) AS revisions
FROM w WHERE h IS NULL OR h < ws + 72000
GROUP BY 1, 2, 3
"""


def stream_upsert_latest_url(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The key-value hash kept current from the click stream, in arrival order.

    Each micro-batch lands its users' latest url (largest ``seq`` in the
    batch) under its batch id; a later batch wins over an earlier one.  The
    returned hash is the prior store with the newest landed value per user.
    """
    run = StreamRun(spark, "stream-upsert-latest-url", base=target)
    clicks = table_stream(spark, folder, "click_events").select("seq", "user_key", "url")
    updates_root = run.sub("updates")
    run_until_done(keyvalue.stream_hash_updates(clicks, updates_root, run.checkpoint,
                                                available_now=True))
    updates = read_batches(spark, updates_root, "batch_id bigint, user_key string, url string")
    return keyvalue.hash_from_updates(tables.latest_url_store(spark, folder, "user_key", "url"), updates)


# Emissions of the feed: a first result (on-time count) for every window the
# final watermark passed, and on-time count + k for the k-th late row.
ALLOWED_LATENESS_UPDATES_SQL = f"""
WITH d AS (
  SELECT DISTINCT kpartition, koffset, ingest_ts, url, ts_ms FROM ({PARSED_CLICKS_SQL})
  WHERE reject_reason IS NULL),
h AS (
  SELECT *, max(ts_ms) OVER (ORDER BY ingest_ts, kpartition, koffset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h
  FROM d),
c AS (
  SELECT *, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS ws,
         CASE WHEN h IS NULL OR h < ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 12000 THEN 'on_time'
              WHEN h < ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 72000 THEN 'late'
              ELSE 'too_late' END AS class
  FROM h WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
o AS (SELECT url, ws, count(*) AS n FROM c WHERE class = 'on_time' GROUP BY 1, 2),
l AS (SELECT url, ws, row_number() OVER (PARTITION BY url, ws ORDER BY ingest_ts, kpartition, koffset) AS k
      FROM c WHERE class = 'late'),
top AS (SELECT max(ts_ms) AS hi FROM d)
SELECT o.url, o.ws AS window_start_ms, o.n AS views, 'first' AS kind FROM o, top
WHERE o.ws + 12000 <= top.hi
UNION ALL
SELECT l.url, l.ws, coalesce(o.n, 0) + l.k, 'revision' FROM l LEFT JOIN o ON l.url = o.url AND l.ws = o.ws
"""


def stream_generate_clicks(spark: SparkSession, folder: str, target: str | None = None, seed: int = 42) -> DataFrame:
    """As many synthetic clicks as the click table has, from a live source that is run to its end."""
    run = StreamRun(spark, "generate-clicks", base=target)
    rows, start_ms = tables.clicks(spark, folder, "ts_ms").agg(F.count(F.lit(1)), F.coalesce(F.min("ts_ms"), F.lit(0))).first()
    spark.dataSource.register(ClickSource)
    clicks = (spark.readStream.format("generated_clicks").option("rows", rows).option("start_ms", start_ms)
              .option("seed", seed).option("clicks_per_second", 0).load())
    run_until_done(to_parquet(clicks, run.data, run.checkpoint))
    return read_parquet(spark, run.data, "seq bigint, user_key string, url string, ts_ms bigint")
