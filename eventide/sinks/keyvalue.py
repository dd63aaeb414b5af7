"""Latest value per key, merged into a key-value hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F


def latest_by_key(clicks: DataFrame, key: str = "user_key", value: str = "url",
                  order: str = "seq") -> DataFrame:
    """``key, value`` of each key's last row in arrival order; null keys or values skipped.

    ``max_by`` aggregates partially before the shuffle, so a hot key costs one
    row per task.
    """
    kept = clicks.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return kept.groupBy(key).agg(F.max_by(value, order).alias(value))


def upsert(prior: DataFrame, updates: DataFrame, key: str = "user_key",
           value: str = "url") -> DataFrame:
    """The hash after writing ``updates`` over ``prior``; no key is removed."""
    merged = prior.select(key, F.col(value).alias("_old")).join(
        updates.select(key, F.col(value).alias("_new")), on=key, how="full_outer")
    return merged.select(key, F.coalesce(F.col("_new"), F.col("_old")).alias(value))


def write_hash(updates: DataFrame, client_factory: Callable[[], object], hash_name: str = "events",
               key: str = "user_key", value: str = "url", batch_size: int = 1000) -> None:
    """``HSET hash_name key value`` for every row, one client per partition.

    ``client_factory`` returns an object with ``hset(name, mapping=dict)``
    (for example a Redis client); writes are idempotent, so a retried task is
    harmless.
    """
    def send(rows):
        client = client_factory()
        chunk = {}
        for r in rows:
            chunk[r[key]] = r[value]
            if len(chunk) >= batch_size:
                client.hset(hash_name, mapping=chunk)
                chunk = {}
        if chunk:
            client.hset(hash_name, mapping=chunk)

    updates.select(key, value).foreachPartition(send)


def stream_upsert_hash(clicks: DataFrame, client_factory: Callable[[], object], checkpoint: str,
                       hash_name: str = "events", available_now: bool = False) -> StreamingQuery:
    """Keep the hash current from a click stream, in arrival order, across restarts.

    Each micro-batch writes its users' latest url (largest ``seq`` of the
    batch); later batches overwrite earlier ones, so arrival order holds
    across batches.  A replayed batch rewrites the same values.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_hash(latest_by_key(batch), client_factory, hash_name)

    writer = clicks.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_hash_updates(clicks: DataFrame, root: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Land each micro-batch's latest url per user under ``root/batch_id=N``.

    The landed updates are the hash's change log: the current value of a user
    is the one from the newest batch that touched it (see ``hash_from_updates``).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        latest_by_key(batch).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    writer = clicks.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hash_from_updates(prior: DataFrame, updates: DataFrame, key: str = "user_key",
                      value: str = "url") -> DataFrame:
    """The hash after applying a change log with a ``batch_id`` column over ``prior``."""
    newest = updates.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))
    return upsert(prior, newest, key, value)
