"""Running aggregates in arrival order: one output row per input row.

A keyed running aggregate emits a new value after every row, in arrival
order (``seq``).  Tables have no order of their own, so the order column is
explicit.  All of these are balanced prefix scans (``operators.scan``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, plan_blocks, running
from eventide.session import cut_lineage


def running_count(clicks: DataFrame, key: str = "user_key", order: str = "seq",
                  name: str = "n", *, rows_per_block: int | None = None,
                  plan=None) -> DataFrame:
    """``order, key, n``: the key's rows up to and including this one; null keys left out."""
    kept = clicks.where(F.col(key).isNotNull()).select(order, key)
    return running(kept, [key], [order], [Agg(name, F.lit(1), "count")],
                   rows_per_block=rows_per_block, plan=plan)


def running_max_time(clicks: DataFrame, *, rows_per_block: int | None = None) -> DataFrame:
    """``seq, user_key, url, max_ts_ms`` after every click of a user.

    ``max_ts_ms`` is the latest non-null event time so far; ``url`` stays that
    of the user's first click, as a keyed max keeps the other fields of the
    first record.  The first click is the running minimum of ``(seq, url)``.
    """
    kept = clicks.where(F.col("user_key").isNotNull()).select("seq", "user_key", "url", "ts_ms")
    out = running(kept, ["user_key"], ["seq"],
                  [Agg("max_ts_ms", F.col("ts_ms"), "max"),
                   Agg("_first", F.struct(F.col("seq"), F.col("url")), "min")],
                  rows_per_block=rows_per_block)
    return out.select("seq", "user_key", F.col("_first.url").alias("url"), "max_ts_ms")


def running_leader(clicks: DataFrame, *, rows_per_block: int | None = None) -> DataFrame:
    """``seq, leader, leader_n``: the most active user after every click.

    The leader is the click with the largest ``(n, seq)`` so far, where ``n``
    is that click's running count, so a user who draws level takes the lead.
    The second scan has no key; its per-block carry table is broadcast.
    """
    kept = clicks.where(F.col("user_key").isNotNull()).select("seq", "user_key")
    cores = clicks.sparkSession.sparkContext.defaultParallelism
    plan = plan_blocks(kept, "seq", rows_per_block, cores)  # for both scans
    counted = cut_lineage(running_count(kept, plan=plan), "running-counts")
    lead = running(counted, [], ["seq"],
                   [Agg("_lead", F.struct(F.col("n"), F.col("seq"), F.col("user_key")), "max")],
                   plan=plan)
    return lead.select("seq", F.col("_lead.user_key").alias("leader"),
                       F.col("_lead.n").alias("leader_n"))


def running_word_count(words: DataFrame, *, rows_per_block: int | None = None) -> DataFrame:
    """``line_id, pos, word, n``: occurrences of the word so far in reading order."""
    return running(words.select("line_id", "pos", "word"), ["word"], ["line_id", "pos"],
                   [Agg("n", F.lit(1), "count")], block_on="line_id",
                   rows_per_block=rows_per_block)
