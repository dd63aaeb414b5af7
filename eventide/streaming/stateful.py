"""Order-dependent stream operators that continue across micro-batches.

A running count must emit after every click, while Spark's update mode emits
once per key and micro-batch.  So each micro-batch is a prefix scan, whose
values continue from the users' latest ones.  Those are kept in the checkpoint
under the batch's id: a retried or restarted query starts from the same state and
repeats no row, and a query whose state is gone stops.  Clicks of a later
micro-batch come later in ``seq``.

``stream_running_fold`` does the same for a caller's own function, with
Spark's state store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.text import ddl_fields
from eventide.operators.scan import LAST, Agg, combine, running
from eventide.streaming.runner import StreamRun, kept_rows, run_until_done
from eventide.streaming.topics import read_batches

COUNT_SCHEMA = "seq bigint, user_key string, n bigint"
LEADER_SCHEMA = "seq bigint, leader string, leader_n bigint"
#: Windows of clicks that are put in order together.
RUN = 10_000


def _store(rows: DataFrame, root: str, batch_id: int) -> DataFrame:
    path = f"{root}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _run(stream: DataFrame, run: StreamRun, write: Callable[[DataFrame, int], None],
         available_now: bool) -> None:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    run_until_done(writer.start())


def land_running(batch: DataFrame, batch_id: int, run: StreamRun, aggs: list[Agg], types: str,
                 rows_per_block: int | None = None) -> DataFrame:
    """Store and return ``seq, user_key`` and the running values of a micro-batch's clicks.

    ``types`` is the DDL of the values.  Each user's latest ones are stored as well.
    """
    names, root = [a.name for a in aggs], run.kept("values")
    state = kept_rows(batch.sparkSession, root, batch_id - 1, f"user_key string, {types}")
    carried = state.select("user_key", *[F.col(n).alias(f"_carried_{n}") for n in names])
    kept = batch.where(F.col("user_key").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    rows = running(kept, ["user_key"], ["seq"], aggs, rows_per_block=rows_per_block).join(
        carried, "user_key", "left")
    rows = _store(rows.select("seq", "user_key", *[
        combine(a.how, F.col(f"_carried_{a.name}"), F.col(a.name)).alias(a.name) for a in aggs]),
        run.sub("rows"), batch_id)
    kept.unpersist()
    latest = state.unionByName(rows.select("user_key", *names)).groupBy("user_key")
    _store(latest.agg(*[LAST[a.how](a.name).alias(a.name) for a in aggs]), root, batch_id)
    return rows


def _count() -> list[Agg]:
    return [Agg("n", F.lit(1), "count")]


def run_running_count(spark: SparkSession, clicks: DataFrame, run: StreamRun,
                      available_now: bool = True) -> DataFrame:
    """``seq, user_key, n`` after every click of a stream."""
    def write(batch: DataFrame, batch_id: int) -> None:
        land_running(batch, batch_id, run, _count(), "n bigint")

    _run(clicks, run, write, available_now)
    return read_batches(spark, run.sub("rows"), COUNT_SCHEMA)


def run_running_max_time(spark: SparkSession, clicks: DataFrame, run: StreamRun,
                         available_now: bool = True) -> DataFrame:
    """``seq, user_key, url, max_ts_ms``: the latest time so far, with the url of the user's first click."""
    types = "max_ts_ms bigint, first struct<seq:bigint,url:string>"

    def write(batch: DataFrame, batch_id: int) -> None:
        land_running(batch, batch_id, run, [Agg("max_ts_ms", F.col("ts_ms"), "max"),
                                            Agg("first", F.struct("seq", "url"), "min")], types)

    _run(clicks, run, write, available_now)
    rows = read_batches(spark, run.sub("rows"), f"seq bigint, user_key string, {types}")
    return rows.select("seq", "user_key", "first.url", "max_ts_ms")


def run_running_leader(spark: SparkSession, clicks: DataFrame, run: StreamRun,
                       available_now: bool = True, rows_per_block: int | None = None) -> DataFrame:
    """``seq, leader, leader_n``: the most active user after every click.

    The leader is found among the batch's clicks and the leader that the batch before left.
    """
    out, last = run.sub("leaders"), run.kept("leader")
    lead = F.struct("n", "seq", "user_key")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = land_running(batch, batch_id, run, _count(), "n bigint", rows_per_block)
        prior = kept_rows(spark, last, batch_id - 1, "n bigint, seq bigint, user_key string")
        # The prior leader's own click takes part: its seq is before the batch's.
        scanned = running(prior.unionByName(rows), [], ["seq"], [Agg("lead", lead, "max")],
                          rows_per_block=rows_per_block)
        found = _store(scanned.select("seq", F.col("lead.user_key").alias("leader"),
                                      F.col("lead.n").alias("leader_n"), F.col("lead.seq").alias("lead_seq")),
                       run.sub("scanned"), batch_id)
        _store(found.join(prior.select("seq"), "seq", "left_anti").select("seq", "leader", "leader_n"), out, batch_id)
        best = found.agg(F.max(F.struct(F.col("leader_n").alias("n"), F.col("lead_seq").alias("seq"),
                                        F.col("leader").alias("user_key"))).alias("best"))
        _store(best.where("best is not null").select("best.*"), last, batch_id)

    _run(clicks, run, write, available_now)
    return read_batches(spark, out, LEADER_SCHEMA)


def run_count_windows(spark: SparkSession, clicks: DataFrame, run: StreamRun, size: int = 3, slide: int = 1,
                      available_now: bool = True) -> DataFrame:
    """``user_key, seq, first_seq, n`` at every ``slide``-th click of a user.

    ``n`` numbers the user's clicks, and ``first_seq`` is the first of the last
    ``size``.  Each user's last ``size - 1`` clicks are kept for the next batch.
    A user's clicks are put in order in runs, each with copies of the ``size - 1``
    before it, so the first click of a window needs no join.
    """
    tails, windows = run.kept("tails"), run.sub("windows")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = land_running(batch, batch_id, run, _count(), "n bigint")
        known = kept_rows(spark, tails, batch_id - 1, COUNT_SCHEMA).unionByName(rows)
        before = kept_rows(spark, tails, batch_id - 1, COUNT_SCHEMA).withColumn("_new", F.lit(False))
        runs = [F.floor((F.col("n") + ahead) / (RUN * size)) for ahead in (0, size - 1)]
        line = Window.partitionBy("user_key", "_run").orderBy("n").rowsBetween(1 - size, 0)
        placed = before.unionByName(rows.withColumn("_new", F.lit(True))).withColumn("_run", F.explode(F.sequence(*runs)))
        fired = placed.withColumn("first_seq", F.first("seq").over(line)).where(
            F.col("_new") & (F.col("n") % slide == 0) & (F.col("_run") == runs[0]))
        _store(fired.select("user_key", "seq", "first_seq", "n"), windows, batch_id)
        totals = kept_rows(spark, run.kept("values"), batch_id, "user_key string, n bigint")
        last = known.join(totals.withColumnRenamed("n", "_total"), "user_key").where(
            F.col("n") > F.col("_total") - (size - 1))
        _store(last.select("seq", "user_key", "n"), tails, batch_id)

    _run(clicks, run, write, available_now)
    return read_batches(spark, windows, "user_key string, seq bigint, first_seq bigint, n bigint")


def run_pairs(spark: SparkSession, orders: DataFrame, clicks: DataFrame, run: StreamRun,
              join: Callable[[DataFrame, DataFrame], DataFrame], schema: str, *, reach_ms: int, delay_ms: int,
              available_now: bool = True) -> DataFrame:
    """Every pair that ``join(orders, clicks)`` finds, emitted once the later of its rows has arrived.

    Both sides' rows are kept in a table for later partners, at most ``reach_ms``
    apart, until both sides' latest times are ``delay_ms`` past them.  So the rows
    held need no memory between joins, however many they are.
    """
    root, out = run.kept("waiting"), run.sub("pairs")
    held_schema = "user_key string, ts_ms bigint, order_id string, seq bigint, url string, is_order boolean, batch bigint"
    sides = orders.select("user_key", "ts_ms", "order_id", F.lit(True).alias("is_order")).unionByName(
        clicks.select("user_key", "ts_ms", "seq", "url", F.lit(False).alias("is_order")), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        held = kept_rows(spark, root, batch_id - 1, held_schema)
        latest = held.groupBy("is_order").agg(F.max("ts_ms")).collect()
        if len(latest) == 2:
            held = held.where(F.col("ts_ms") >= min(at for _, at in latest) - delay_ms - reach_ms)
        arrived = batch.where("user_key is not null and ts_ms is not null").withColumn("batch", F.lit(batch_id).cast("bigint"))
        _store(held.unionByName(arrived), root, batch_id)
        held = kept_rows(spark, root, batch_id, held_schema)
        new = F.col("batch") == batch_id
        held_orders, held_clicks = held.where("is_order"), held.where("not is_order")
        pairs = join(held_orders.where(new), held_clicks)
        if batch_id:
            pairs = pairs.union(join(held_orders.where(~new), held_clicks.where(new)))
        _store(pairs, out, batch_id)

    _run(sides, run, write, available_now)
    return read_batches(spark, out, schema)


def run_closing(spark: SparkSession, rows: DataFrame, run: StreamRun, group: Callable[[DataFrame], DataFrame],
                merge: Callable[[DataFrame], DataFrame], schema: str, end: str, *, reach_ms: int, delay_ms: int,
                available_now: bool = True) -> DataFrame:
    """Windows or sessions of a stream, each emitted once, when the latest time is ``delay_ms`` past its ``end``.

    ``group`` makes those of a micro-batch, with their latest time in ``latest_ms``, and
    ``merge`` joins them with the open ones.  All are kept in one table, so they need no
    memory between micro-batches; what is open follows from its latest time, and is part of
    the result when the input ends.
    Rows are dropped if what they belong to, up to ``reach_ms`` after them, has been emitted.
    """
    root, out = run.kept("open"), run.sub("closed")
    schema = f"{schema}, latest_ms bigint"

    def passed(groups: DataFrame) -> int | None:
        latest = groups.agg(F.max("latest_ms")).first()[0]
        return None if latest is None else latest - delay_ms

    def write(batch: DataFrame, batch_id: int) -> None:
        held = kept_rows(spark, root, batch_id - 1, schema)
        before = passed(held) if batch_id else None
        if before is None:  # nothing is open yet
            groups = group(batch)
        else:
            new = group(batch.where(F.col("ts_ms") + reach_ms > before))
            groups = merge(held.unionByName(new).where(F.col(end) > before))
        groups = _store(groups, root, batch_id)
        _store(groups.where(F.col(end) <= F.lit(passed(groups))), out, batch_id)

    _run(rows.where("user_key is not null and ts_ms is not null"), run, write, available_now)
    kept = read_batches(spark, root, f"batch_id bigint, {schema}")
    last = kept.agg(F.max(F.struct("batch_id", "latest_ms")).alias("last")).select("last.*").first()
    still_open = kept.where((F.col("batch_id") == F.lit(last.batch_id)) & (F.col(end) > F.lit(last.latest_ms) - delay_ms))
    return read_batches(spark, out, schema).drop("latest_ms").unionByName(still_open.drop("batch_id", "latest_ms"))


def _plain(value):
    """Plain Python values (state must not hold numpy scalars or arrays)."""
    if isinstance(value, np.generic):
        return value.item()
    if isinstance(value, (list, tuple, np.ndarray)):
        return [_plain(v) for v in value]
    return value


def stream_running_fold(stream: DataFrame, key: str, order: list[str], values: list[str],
                        fn, schema: str) -> DataFrame:
    """Fold ``values`` per ``key`` in ``order`` with ``fn(acc, row)``, one output row per input row.

    The accumulator (a tuple of the value columns) is kept per key in the
    checkpointed state store, so the fold continues across micro-batches and
    restarts.  Inside a micro-batch a key's rows are sorted by ``order``; rows
    of later micro-batches must come later in ``order``.  ``schema`` is the
    DDL of ``key, *order, *values``; the first row of a key is its own value.
    """
    state_schema = ", ".join(part for part in ddl_fields(schema)
                             if part.split()[0].strip("`") in values)

    def run(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        acc = tuple(state.get) if state.exists else None
        out = []
        for rec in rows[values].itertuples(index=False, name=None):
            rec = tuple(None if (isinstance(v, float) and np.isnan(v)) else _plain(v) for v in rec)
            acc = rec if acc is None else tuple(_plain(v) for v in fn(acc, rec))
            out.append(acc)
        state.update(acc)
        frame = rows[order].reset_index(drop=True)
        frame.insert(0, key, k[0])
        for i, v in enumerate(values):
            frame[v] = [a[i] for a in out]
        yield frame

    return stream.select(key, *order, *values).groupBy(key).applyInPandasWithState(
        run, schema, state_schema, "append", GroupStateTimeout.NoTimeout)
