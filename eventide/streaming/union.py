"""Merging click streams.

``unionByName`` of two watermarked streams keeps every row and duplicate;
Spark's default multiple-watermark policy (``min``) makes the merged
watermark follow the slower input, so a window closes only when both inputs
have passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import event_time
from eventide.sources import topic

CLICK_COLUMNS = ["source", "user_key", "url", "ts_ms"]


def with_event_time(clicks: DataFrame, delay: str) -> DataFrame:
    """Add ``ts`` (event time) and a watermark ``delay`` behind it."""
    return clicks.withColumn("ts", event_time("ts_ms")).withWatermark("ts", delay)


def union_click_streams(events: DataFrame, records: DataFrame, delay: str = "4 days") -> DataFrame:
    """Typed clicks (``source = 'events'``) and parsed topic records (``'feed'``) as one stream.

    Rows with a null time are kept; a watermark does not apply to them.
    """
    typed = events.select(F.lit("events").alias("source"), "user_key", "url", "ts_ms")
    parsed = topic.valid(topic.parse_records(records, keep=[]))
    feed = parsed.select(F.lit("feed").alias("source"), "user_key", "url", "ts_ms")
    return with_event_time(typed, delay).unionByName(
        with_event_time(feed, delay))
