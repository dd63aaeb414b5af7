"""Orders attributed to the click session they were placed in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, running


def orders_in_sessions(sessions: DataFrame, orders: DataFrame, *,
                       rows_per_block: int | None = None) -> DataFrame:
    """``user_key, session_start_ms, order_id`` for orders placed inside a session.

    ``sessions`` has one row per ``user_key, session_start_ms, session_end_ms``
    (a user's sessions never overlap).  An order belongs to the user's
    session with ``start <= ts < end``.  Sessions and orders are merged into
    one per-user time line; the latest session started at or before an order
    is a running maximum of ``(start, end)`` along it, so no session is paired
    with every order of its user.
    """
    starts = sessions.select("user_key", F.col("session_start_ms").alias("_t"), F.lit(0).alias("_kind"),
                             F.struct(F.col("session_start_ms").alias("s"),
                                      F.col("session_end_ms").alias("e")).alias("_sess"),
                             F.lit(None).cast("string").alias("order_id"))
    placed = orders.select("user_key", F.col("ts_ms").alias("_t"), F.lit(1).alias("_kind"),
                           F.lit(None).cast("struct<s:bigint,e:bigint>").alias("_sess"), "order_id")
    line = starts.unionByName(placed)
    scanned = running(line, ["user_key"], ["_t", "_kind"], [Agg("_cur", F.col("_sess"), "max")],
                      block_on="_t", rows_per_block=rows_per_block)
    hit = (F.col("_kind") == 1) & F.col("_cur").isNotNull() & (F.col("_t") < F.col("_cur.e"))
    return scanned.where(hit).select("user_key", F.col("_cur.s").alias("session_start_ms"), "order_id")
