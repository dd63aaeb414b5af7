"""Jobs that take in clicks: topic records, parsing, landing, relaying, merging, generating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir
from eventide.sources import generate, tables, topic
from eventide.streaming import topics as stream_topics
from eventide.streaming.runner import StreamRun
from eventide.streaming.sources import BATCH_BYTES, table_stream

RECORD_COLS = ["kpartition", "koffset", "ingest_ts", "value"]


def read_click_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The records of topic ``clicks`` as delivered, copies included.

    The stored records have the columns of a topic source, so they go through the
    same mapping as a live subscription (``sources.topic.subscribe_topic``).
    """
    delivered = tables.click_feed(spark, folder, *RECORD_COLS).select(
        F.col("kpartition").alias("partition"), F.col("koffset").alias("offset"),
        F.col("ingest_ts").alias("timestamp"), F.col("value").cast("binary").alias("value"))
    return topic.records(delivered)


READ_CLICK_TOPIC_SQL = "SELECT kpartition, koffset, ingest_ts, value FROM click_feed"


def parse_click_lines(spark: SparkSession, folder: str, strict: bool = False,
                      target: str | None = None) -> DataFrame:
    """Every record parsed into ``user_key, url, ts_ms`` or given a reject reason.

    The rejected records go to the parquet folder ``target`` with their raw value
    and reason; it must not exist yet and defaults to a new folder under the
    shared folder.  ``strict=True`` fails the job on the first unparseable record
    instead.
    """
    records = tables.click_feed(spark, folder, "kpartition", "koffset", "value")
    parsed = topic.parse_records(records)
    if strict:
        return topic.require_all_valid(parsed)
    raw = topic.parse_records(records, keep=["kpartition", "koffset", "value"])
    (topic.rejects(raw).select("kpartition", "koffset", "value", "reject_reason")
     .write.parquet(target or f"{run_dir(spark, 'parse-clicks')}/rejects"))
    return parsed


# The parsing rules in SQL: split at commas after dropping trailing commas
# (Java-style trailing empty pieces), trim code points up to U+0020, third
# piece an optional sign and digits within 64 bits.
PARSED_CLICKS_SQL = r"""
WITH p AS (
  SELECT *, string_split(regexp_replace(value, ',+\z', ''), ',') AS parts FROM click_feed),
t AS (
  SELECT *, len(parts) >= 3 AS enough,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tt
  FROM p),
v AS (
  SELECT *, CASE WHEN enough AND regexp_full_match(tt, '[+-]?[0-9]+') THEN TRY_CAST(tt AS BIGINT) END AS ts
  FROM t)
SELECT kpartition, koffset, ingest_ts, value,
       CASE WHEN enough AND ts IS NOT NULL THEN u END AS user_key,
       CASE WHEN enough AND ts IS NOT NULL THEN r END AS url,
       CASE WHEN enough THEN ts END AS ts_ms,
       CASE WHEN NOT enough THEN 'missing_field' WHEN ts IS NULL THEN 'bad_time' END AS reject_reason
FROM v
"""

PARSE_CLICK_LINES_SQL = f"""
SELECT kpartition, koffset, user_key, url, ts_ms, reject_reason FROM ({PARSED_CLICKS_SQL})
"""


def ingest_click_feed(spark: SparkSession, folder: str, target: str | None = None,
                      batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Land the topic as a typed click table, once per record; rejects quarantined.

    Runs the streaming job over the records available now and returns the
    landed table.  ``target`` (default: a new folder under the shared folder)
    holds ``clicks/``, ``rejects/`` and the checkpoint; running again with the
    same target resumes from the checkpoint.
    """
    run = StreamRun(spark, "ingest-click-feed", base=target)
    records = table_stream(spark, folder, "click_feed", batch_bytes).select(*RECORD_COLS)
    return stream_topics.land_clicks(spark, records, run)


INGEST_CLICK_FEED_SQL = f"""
SELECT DISTINCT kpartition, koffset, ingest_ts, user_key, url, ts_ms FROM ({PARSED_CLICKS_SQL})
WHERE reject_reason IS NULL
"""


def stream_ingest_rejects(spark: SparkSession, folder: str, target: str | None = None,
                          batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The records of the topic that cannot be parsed, once each, with raw value and reason."""
    run = StreamRun(spark, "ingest-rejects", base=target)
    records = table_stream(spark, folder, "click_feed", batch_bytes).select(*RECORD_COLS)
    stream_topics.land_clicks(spark, records, run)
    return stream_topics.quarantined(spark, run).select("kpartition", "koffset", "value", "reject_reason")


STREAM_INGEST_REJECTS_SQL = f"""
SELECT DISTINCT kpartition, koffset, value, reject_reason FROM ({PARSED_CLICKS_SQL})
WHERE reject_reason IS NOT NULL
"""


def relay_clicks_to_topic(spark: SparkSession, folder: str, target: str | None = None,
                          bootstrap_servers: str | None = None) -> DataFrame:
    """Parse topic ``clicks`` and publish each record as an event string to topic ``events``.

    With ``bootstrap_servers`` the values go to Kafka; otherwise to parquet
    files in ``target`` (the outgoing topic's landed form).  Returns the
    published ``kpartition, koffset, value`` rows.
    """
    run = StreamRun(spark, "relay-clicks", base=target)
    records = table_stream(spark, folder, "click_feed").select(*RECORD_COLS)
    return stream_topics.relay_events(spark, records, run, bootstrap_servers)


RELAY_CLICKS_TO_TOPIC_SQL = """
WITH d AS (SELECT DISTINCT kpartition, koffset, user_key, url, ts_ms FROM ({parsed})
           WHERE reject_reason IS NULL)
SELECT kpartition, koffset,
       'Event{{user=''' || user_key || ''', url=''' || url || ''', timestamp=' ||
       regexp_replace(strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S.%g'), '0{{1,2}}$', '')
       || '}}' AS value
FROM d
""".format(parsed=PARSED_CLICKS_SQL)


def union_click_streams(spark: SparkSession, folder: str) -> DataFrame:
    """The typed clicks and the parsed topic clicks as one stream, duplicates kept."""
    events = tables.clicks(spark, folder, "user_key", "url", "ts_ms").select(
        F.lit("events").alias("source"), "user_key", "url", "ts_ms")
    parsed = topic.valid(topic.parse_records(tables.click_feed(spark, folder, "value"), keep=[]))
    feed = parsed.select(F.lit("feed").alias("source"), "user_key", "url", "ts_ms")
    return events.unionByName(feed)


UNION_CLICK_STREAMS_SQL = f"""
SELECT 'events' AS source, user_key, url, ts_ms FROM click_events
UNION ALL
SELECT 'feed' AS source, user_key, url, ts_ms FROM ({PARSED_CLICKS_SQL}) WHERE reject_reason IS NULL
"""


def _count_and_start(df: DataFrame) -> tuple[int, int]:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("lo")).first()
    return int(row["n"]), int(row["lo"]) if row["lo"] is not None else 0


def generate_clicks(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """As many synthetic clicks as the click table has, one per second from its first time."""
    n, start = _count_and_start(tables.clicks(spark, folder, "ts_ms"))
    return generate.generate_clicks(spark, n, seed, start)


def generate_timed_ints(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """As many timed integers 0..8 as the number table has, one per second."""
    n, start = _count_and_start(tables.timed_numbers(spark, folder, "ts_ms"))
    return generate.generate_timed_ints(spark, n, seed, start)


def generate_parallel_ints(spark: SparkSession, folder: str, producers: int = 2,
                           seed: int = 42) -> DataFrame:
    """``producers`` independent streams of uniform 32-bit integers, each as long as the table."""
    n, _ = _count_and_start(tables.timed_numbers(spark, folder, "ts_ms"))
    return generate.generate_parallel_ints(spark, n, producers, seed)


def _md5_u32_sql(key: str) -> str:
    return f"('0x' || substr(md5({key}), 1, 8))::UBIGINT::BIGINT"


GENERATE_CLICKS_SQL = """
WITH s AS (SELECT count(*) AS n, coalesce(min(ts_ms), 0) AS lo FROM click_events),
i AS (SELECT r.range AS id, s.lo FROM s, range(s.n) r)
SELECT id AS seq,
       ['Du', 'Mary', 'Bob', 'jack'][1 + (""" + _md5_u32_sql("'42:user:' || id") + """ % 4)] AS user_key,
       ['./1', './2'][1 + (""" + _md5_u32_sql("'42:url:' || id") + """ % 2)] AS url,
       lo + 1000 * id AS ts_ms
FROM i
"""

GENERATE_TIMED_INTS_SQL = """
WITH s AS (SELECT count(*) AS n, coalesce(min(ts_ms), 0) AS lo FROM timed_numbers),
i AS (SELECT r.range AS id, s.lo FROM s, range(s.n) r)
SELECT id AS seq, lo + 1000 * id AS ts_ms,
       (""" + _md5_u32_sql("'42:num:' || id") + """ % 9)::INTEGER AS num
FROM i
"""

GENERATE_PARALLEL_INTS_SQL = """
WITH s AS (SELECT count(*) AS n FROM timed_numbers),
i AS (SELECT p.range::INTEGER AS producer, r.range AS seq FROM s, range(s.n) r, range(2) p)
SELECT producer, seq,
       (""" + _md5_u32_sql("'42:int:' || producer || '/' || seq") + """ - 2147483648)::INTEGER AS num
FROM i
"""
