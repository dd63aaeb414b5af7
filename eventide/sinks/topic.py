"""Publishing strings to a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def publish(values: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Stream the ``value`` column, unkeyed, to ``topic`` (needs the Kafka connector)."""
    return (values.selectExpr("CAST(value AS STRING) AS value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
