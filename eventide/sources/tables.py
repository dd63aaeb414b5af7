"""Reading the click tables from a folder of parquet files.

Every reader selects only the columns a job needs, so Spark prunes the scan
(``ReadSchema`` in the plan) and pushes filters into the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """``<folder>/<name>.parquet``, optionally narrowed to ``columns``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def clicks(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Typed click stream: ``seq, user_key, url, ts_ms``."""
    return table(spark, folder, "click_events", *columns)


def click_feed(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Raw records of the clicks topic: ``kpartition, koffset, ingest_ts, value``."""
    return table(spark, folder, "click_feed", *columns)


def orders(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Order events: ``order_id, user_key, ts_ms``."""
    return table(spark, folder, "shop_orders", *columns)


def timed_numbers(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Timed integer readings: ``seq, ts_ms, num``."""
    return table(spark, folder, "timed_numbers", *columns)


def text_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Lines of text files: ``line_id, path, value``."""
    return table(spark, folder, "text_lines", *columns)


def latest_url_store(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Prior contents of the key-value hash: ``user_key, url``."""
    return table(spark, folder, "latest_url_store", *columns)
