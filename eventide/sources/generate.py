"""Reproducible synthetic streams, generated in parallel.

Each value is a function of ``(seed, row id)`` through an MD5 digest, so the
same seed gives the same rows whatever the partition count, on a table
(``spark.range``) or a stream (the ``rate`` source).  MD5 is also available
in SQL engines, which makes the output checkable elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Users and pages of the demo click generator.
CLICK_USERS = ["Du", "Mary", "Bob", "jack"]
CLICK_URLS = ["./1", "./2"]


def draw(seed: int, row_id: Column, salt: str) -> Column:
    """An unsigned 32-bit pseudo-random number for ``row_id`` (bigint)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def pick(values: list[str], seed: int, row_id: Column, salt: str) -> Column:
    """One of ``values``, uniformly, per row."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(draw(seed, row_id, salt), F.lit(len(values))) + 1).cast("int"))


def clicks_from_ids(ids: DataFrame, seed: int, start_ms: int, step_ms: int = 1000) -> DataFrame:
    """``seq, user_key, url, ts_ms`` for a frame of row ids ``id``."""
    rid = F.col("id")
    return ids.select(rid.alias("seq"), pick(CLICK_USERS, seed, rid, "user").alias("user_key"),
                      pick(CLICK_URLS, seed, rid, "url").alias("url"),
                      (F.lit(start_ms) + rid * F.lit(step_ms)).alias("ts_ms"))


def timed_ints_from_ids(ids: DataFrame, seed: int, start_ms: int, step_ms: int = 1000,
                        values: int = 9) -> DataFrame:
    """``seq, ts_ms, num`` with ``num`` uniform in 0 to values-1."""
    rid = F.col("id")
    return ids.select(rid.alias("seq"), (F.lit(start_ms) + rid * F.lit(step_ms)).alias("ts_ms"),
                      F.pmod(draw(seed, rid, "num"), F.lit(values)).cast("int").alias("num"))


def parallel_ints_from_ids(ids: DataFrame, producers: int, seed: int) -> DataFrame:
    """``producer, seq, num``: ``producers`` independent streams of uniform 32-bit ints."""
    per = F.col("id")
    out = ids.select(F.explode(F.sequence(F.lit(0), F.lit(producers - 1))).alias("producer"),
                     per.alias("seq"))
    key = F.concat_ws("/", F.col("producer").cast("string"), F.col("seq").cast("string"))
    num = draw(seed, key, "int") - F.lit(1 << 31)
    return out.select(F.col("producer").cast("int"), "seq", num.cast("int").alias("num"))


def generate_clicks(spark: SparkSession, n: int, seed: int, start_ms: int = 0) -> DataFrame:
    return clicks_from_ids(spark.range(n), seed, start_ms)


def generate_timed_ints(spark: SparkSession, n: int, seed: int, start_ms: int = 0) -> DataFrame:
    return timed_ints_from_ids(spark.range(n), seed, start_ms)


def generate_parallel_ints(spark: SparkSession, n: int, producers: int, seed: int) -> DataFrame:
    return parallel_ints_from_ids(spark.range(n), producers, seed)


def rate_ids(spark: SparkSession, rows_per_second: int = 1, partitions: int | None = None) -> DataFrame:
    """A stream of row ids ``id`` at a set rate (the ``rate`` source's ``value``)."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    return reader.load().select(F.col("value").alias("id"))


def micro_batch_ids(spark: SparkSession, rows_per_batch: int, partitions: int | None = None) -> DataFrame:
    """A stream of row ids ``id`` = 0, 1, 2, ... with a fixed number per micro-batch.

    With a processing-time trigger of one second and ``rows_per_batch = 1``
    this is one row per second; unlike the ``rate`` source the ids do not
    depend on wall-clock time, so a replay gives the same rows.
    """
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    return reader.load().select(F.col("value").alias("id"))
