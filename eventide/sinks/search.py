"""One JSON document per click for a search index."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def click_documents(clicks: DataFrame) -> DataFrame:
    """``seq, doc`` = ``{"<user>": "<url>"}``; null users skipped, a null url is JSON null."""
    kept = clicks.where(F.col("user_key").isNotNull())
    return kept.select("seq", F.to_json(F.create_map(F.col("user_key"), F.col("url"))).alias("doc"))


def bulk_lines(docs: DataFrame, index: str = "clicks") -> DataFrame:
    """NDJSON bulk-API lines (action, then document) with no document id."""
    action = F.lit('{"index":{"_index":"' + index + '"}}')
    return docs.select(F.concat_ws("\n", action, F.col("doc")).alias("value"))


def write_documents(docs: DataFrame, client_factory: Callable[[], object], index: str = "clicks",
                    batch_size: int = 500) -> None:
    """Send documents in bulk requests, one client per partition.

    ``client_factory`` returns an object with ``bulk(index, docs: list[str])``.
    """
    def send(rows):
        client = client_factory()
        batch = []
        for r in rows:
            batch.append(r["doc"])
            if len(batch) >= batch_size:
                client.bulk(index, batch)
                batch = []
        if batch:
            client.bulk(index, batch)

    docs.select("doc").foreachPartition(send)
