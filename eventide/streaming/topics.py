"""Streaming jobs over topic records: landing typed clicks and relaying events.

A record is known by its partition and offset.  Each micro-batch drops its own
copies and those of records that earlier batches have landed, however late they
come, so a lagging partition loses nothing.  The batch is written into folders
named by its id, overwritten on retry, so a restarted query lands every record
once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.render import render_event
from eventide.functions.text import ddl_fields
from eventide.sources import topic
from eventide.streaming.runner import StreamRun, run_until_done

CLICK_TABLE_COLS = ["kpartition", "koffset", "ingest_ts", "user_key", "url", "ts_ms"]
CLICK_TABLE_SCHEMA = ("kpartition int, koffset bigint, ingest_ts timestamp, user_key string, "
                      "url string, ts_ms bigint")
RECORD_ID = ["kpartition", "koffset"]
FIRST_DATE_MS, LAST_DATE_MS = -62_135_596_800_000, 253_402_300_799_999
REJECT_SCHEMA = "kpartition int, koffset bigint, ingest_ts timestamp, value string, reject_reason string"
RELAY_SCHEMA = "kpartition int, koffset bigint, value string"


def new_records(batch: DataFrame, batch_id: int, roots: list[str]) -> DataFrame:
    """The rows of ``batch`` whose record no earlier batch has landed under ``roots``, once each.

    Only landed records in the batch's range of offsets are read.
    """
    once = batch.dropDuplicates(RECORD_ID)
    low, high = batch.agg(F.min("koffset"), F.max("koffset")).first()
    if batch_id == 0 or low is None:
        return once
    for root in roots:
        landed = read_batches(batch.sparkSession, root, "batch_id bigint, kpartition int, koffset bigint")
        landed = landed.where(F.col("koffset").between(low, high) & (F.col("batch_id") < batch_id))
        once = once.join(landed.select(*RECORD_ID), RECORD_ID, "left_anti")
    return once


def showable(parsed: DataFrame) -> DataFrame:
    """``parsed`` with a reject reason for times that no calendar date from year 1 to 9999 shows."""
    outside = ~F.col("ts_ms").between(FIRST_DATE_MS, LAST_DATE_MS)
    return parsed.withColumn("reject_reason", F.coalesce(
        "reject_reason", F.when(outside, F.lit("time_out_of_range"))))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed batch folders under ``root`` (empty if none yet)."""
    try:
        return spark.read.schema(schema).parquet(root).select(
            *[part.split()[0].strip("`") for part in ddl_fields(schema)])
    except Exception as err:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def land_clicks(spark: SparkSession, records: DataFrame, run: StreamRun,
                available_now: bool = True) -> DataFrame:
    """Land parsed clicks under ``clicks/`` and rejects under ``rejects/``; return the clicks."""
    parsed = topic.parse_records(records, keep=["kpartition", "koffset", "ingest_ts", "value"])
    clicks_root, rejects_root = run.sub("clicks"), run.sub("rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = new_records(batch, batch_id, [clicks_root, rejects_root]).persist(StorageLevel.MEMORY_AND_DISK)
        topic.valid(batch).select(*CLICK_TABLE_COLS).write.mode("overwrite").parquet(
            _batch_path(clicks_root, batch_id))
        topic.rejects(batch).select("kpartition", "koffset", "ingest_ts", "value", "reject_reason") \
            .write.mode("overwrite").parquet(_batch_path(rejects_root, batch_id))
        batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    run_until_done(writer.start())
    return read_batches(spark, clicks_root, CLICK_TABLE_SCHEMA)


def relay_events(spark: SparkSession, records: DataFrame, run: StreamRun,
                 bootstrap_servers: str | None = None, out_topic: str = "events",
                 available_now: bool = True) -> DataFrame:
    """Publish each distinct parsed record as ``Event{...}`` text; rejects to ``rejects/``.

    A record whose time has no date to show is quarantined with the rejects.
    """
    parsed = showable(topic.parse_records(records, keep=["kpartition", "koffset", "ingest_ts", "value"]))
    out_root, rejects_root = run.sub("events"), run.sub("rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = new_records(batch, batch_id, [out_root, rejects_root]).persist(StorageLevel.MEMORY_AND_DISK)
        events = topic.valid(batch).select("kpartition", "koffset", render_event().alias("value"))
        if bootstrap_servers:
            (events.select("value").write.format("kafka")
             .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", out_topic).save())
        events.write.mode("overwrite").parquet(_batch_path(out_root, batch_id))
        topic.rejects(batch).select("kpartition", "koffset", "ingest_ts", "value", "reject_reason") \
            .write.mode("overwrite").parquet(_batch_path(rejects_root, batch_id))
        batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    run_until_done(writer.start())
    return read_batches(spark, out_root, RELAY_SCHEMA)


def quarantined(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The rejected records of a landing or relay run."""
    return read_batches(spark, run.sub("rejects"), REJECT_SCHEMA)
