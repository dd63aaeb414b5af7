"""Operators driven by caller functions (the slow path, batched through Arrow).

Built-in expressions are always preferred; these take Python callbacks for
logic that has no built-in form.  Each one keeps the work distributed:

* ``apply_scalar``     -- a vectorized pandas function per column batch;
* ``flat_map``         -- zero or more (tagged) rows per row, per Arrow batch;
* ``fold_running``     -- a caller's binary function folded per key in order,
                          emitting after every row; blocked like
                          ``operators.scan`` when the function is associative;
* ``aggregate_with``   -- create/add/merge/result accumulators: partial
                          accumulators per task, merged per key afterwards;
* ``process_windows``  -- a caller's function over one key and window's rows;
* ``process_pairs`` / ``process_cogroups`` -- output from matched pairs or
                          from both sides' groups;
* ``process_window_cogroups`` -- the same for both sides' rows of a key and window;
* ``rows_with_state``   -- a table function that keeps state along a key's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.udtf import UserDefinedTableFunction

from eventide.functions.text import ddl_fields
from eventide.functions.time import window_start
from eventide.operators.scan import BLOCK, plan_blocks
from eventide.operators.windows import END, START, assign_tumbling
from eventide.session import cut_lineage


def _fields(schema: str) -> list[str]:
    """Field names of a DDL schema such as ``"a bigint, b decimal(38,0)"``."""
    return [part.split()[0].strip("`") for part in ddl_fields(schema)]


def _key_changes(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Which rows of a key-sorted batch have another key than the row before; the first one has."""
    change = np.zeros(len(pdf), dtype=bool)
    change[:1] = True
    for k in keys:
        col, null = pdf[k].to_numpy(), pdf[k].isna().to_numpy()
        change[1:] |= (col[1:] != col[:-1]) & ~(null[1:] & null[:-1])
    return change


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Complete groups of ``keys`` from the Arrow batches of a key-sorted partition.

    The partition is clustered and sorted by ``keys`` upstream, so a group is
    a run of rows that may span batches; the last run of a batch is held back
    until the next batch shows whether it continues.  Runs are found from key
    changes between neighbouring rows and cut as slices, so many small groups
    cost little more than one pass over the batch.
    """
    pending = None
    for pdf in batches:
        if pending is not None and len(pending):
            pdf = pd.concat([pending, pdf], ignore_index=True)
        n = len(pdf)
        if n == 0:
            continue
        starts = np.flatnonzero(_key_changes(pdf, keys)).tolist()
        for a, b in zip(starts[:-1], starts[1:]):
            yield pdf.iloc[a:b]
        pending = pdf.iloc[starts[-1]:]
    if pending is not None and len(pending):
        yield pending


def _clustered(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """``df`` hash-partitioned on ``keys`` and sorted by ``keys`` then ``order`` in each partition."""
    return df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *(order or []))


def apply_scalar(df: DataFrame, fn: Callable[..., pd.Series], name: str, return_type: str,
                 *columns: str) -> DataFrame:
    """Add ``name`` = ``fn(*series)`` computed on Arrow batches of ``columns``."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in columns]))


def scalar(fn: Callable[..., pd.Series], return_type: str) -> Callable[..., Column]:
    """A caller's vectorized function as a column function usable anywhere a Column is."""
    return F.pandas_udf(fn, return_type)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Rows emitted by ``fn`` for each Arrow batch of ``df`` (any number per input row)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if len(out):
                yield out
    return df.mapInPandas(run, schema)


def _fold_sorted(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                 fn: Callable[[tuple, tuple], tuple], *, inclusive: bool = True) -> DataFrame:
    """``df`` with ``values`` replaced by their fold per ``keys``, or by the fold before the row (null at the first).

    Partitions are sorted by key and walked once, so many small keys cost no more than few large ones.
    """
    schema = df.schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc, last = None, None
        for pdf in batches:
            if not len(pdf):
                continue
            opens = _key_changes(pdf, keys)
            if last is not None:
                opens[0] = _key_changes(pd.concat([last, pdf[keys].iloc[:1]]), keys)[1]
            last = pdf[keys].iloc[-1:]
            found = []
            for new, rec in zip(opens.tolist(), pdf[values].itertuples(index=False, name=None)):
                before = None if new else acc
                acc = rec if new else tuple(fn(acc, rec))
                found.append(acc if inclusive else before)
            for i, v in enumerate(values):
                pdf[v] = pd.Series([None if a is None else a[i] for a in found], index=pdf.index,
                                   dtype=None if inclusive else object)
            yield pdf

    # Rows without a place in the order come last.
    ordered = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(
        *keys, *[F.col(o).asc_nulls_last() for o in order])
    return ordered.mapInPandas(run, schema)


def fold_running(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                 fn: Callable[[tuple, tuple], tuple], *, associative: bool = False,
                 rows_per_block: int | None = None) -> DataFrame:
    """Fold ``values`` per key in ``order`` with ``fn(acc, row)``; one output row per input row.

    The output has the key, order and value columns, the values replaced by
    the fold so far (the first row of a key is its own value).  With
    ``associative=True`` the key's rows are cut into blocks of ``order[0]``:
    each block is folded on its own, the blocks' totals are folded per key,
    and ``fn(carry, row_acc)`` joins the two, so no task folds more than one
    block of one key.  By default ``fn`` may be any function, and each key is
    folded in one task, row by row, at every input size.
    """
    rows = df.select(*keys, *order, *values)
    plan = plan_blocks(df, order[0], rows_per_block) if associative else None
    if plan is None or plan.blocks == 1:
        return _fold_sorted(rows, keys, order, values, fn)

    # Read twice: for the blocks' totals, and to join these to the rows.
    inner = cut_lineage(_fold_sorted(plan.assign(rows, order[0]), [*keys, BLOCK], order, values, fn), "folded-blocks")
    last = F.max_by(F.struct(*values), F.struct(*order)).alias("_last")
    totals = inner.groupBy(*keys, BLOCK).agg(last).select(*keys, BLOCK, *[F.col(f"_last.{v}").alias(v) for v in values])
    carried = _fold_sorted(totals, keys, [BLOCK], values, fn, inclusive=False)
    carry_names = [f"_carry_{v}" for v in values]
    at = [f"_at_{k}" for k in [*keys, BLOCK]]
    carry = carried.toDF(*at, *carry_names)
    same = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip([*keys, BLOCK], at, strict=True)]
    joined = inner.join(carry, same, "left").select(*rows.columns, *carry_names)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf[[*keys, *order]].copy()
            merged = [row if first else tuple(fn(car, row)) for first, row, car in zip(
                pdf[carry_names[0]].isna().tolist(), pdf[values].itertuples(index=False, name=None),
                pdf[carry_names].itertuples(index=False, name=None))]
            for i, v in enumerate(values):
                out[v] = [m[i] for m in merged]
            yield out

    return joined.mapInPandas(combine, rows.schema)


@dataclass
class Accumulator:
    """The four steps of an incremental aggregate over tuples of value columns."""

    create: Callable[[], tuple]
    add: Callable[[tuple, tuple], tuple]
    merge: Callable[[tuple, tuple], tuple]
    result: Callable[[tuple], tuple]


def aggregate_with(df: DataFrame, keys: list[str], values: list[str], acc: Accumulator,
                   acc_schema: str, result_schema: str) -> DataFrame:
    """Aggregate each key through ``acc``; output ``keys`` plus ``result_schema`` columns.

    Each task folds its rows into one accumulator per key and Arrow batch
    (``create`` and ``add``); after the shuffle, each partition is sorted by
    key and a key's few accumulators are combined with ``merge`` and finished
    with ``result`` in one pass.  A hot key thus sends one small row per
    batch, not its rows.
    """
    key_schema = df.select(*keys).schema
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_schema.fields)
    acc_fields = _fields(acc_schema)
    result_fields = _fields(result_schema)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nk = len(keys)
        for pdf in batches:
            accs: dict = {}
            for rec in zip(*[pdf[c].tolist() for c in [*keys, *values]]):
                k = rec[:nk]
                a = accs.get(k)
                accs[k] = tuple(acc.add(acc.create() if a is None else a, rec[nk:]))
            if accs:
                yield pd.DataFrame([(*k, *a) for k, a in accs.items()], columns=[*keys, *acc_fields])

    partials = df.select(*keys, *values).mapInPandas(partial, f"{key_ddl}, {acc_schema}")

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nk = len(keys)
        cur, a, rows = None, None, []
        for pdf in batches:
            for rec in zip(*[pdf[c].tolist() for c in [*keys, *acc_fields]]):
                k, part = rec[:nk], rec[nk:]
                if k == cur:
                    a = tuple(acc.merge(a, part))
                    continue
                if cur is not None:
                    rows.append((*cur, *acc.result(a)))
                cur, a = k, part
            if len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=[*keys, *result_fields])
                rows = []
        if cur is not None:
            rows.append((*cur, *acc.result(a)))
        if rows:
            yield pd.DataFrame(rows, columns=[*keys, *result_fields])

    return _clustered(partials, keys).mapInPandas(final, f"{key_ddl}, {result_schema}")


def process_windows(df: DataFrame, keys: list[str], ts: str, size_ms: int,
                    fn: Callable[[tuple, int, int, pd.DataFrame], Iterable[tuple]],
                    schema: str) -> DataFrame:
    """Call ``fn(key, start_ms, end_ms, rows)`` once per key and tumbling window.

    ``fn`` returns output rows as tuples in ``schema`` order.  A window's rows
    go to one task, which is bounded by the traffic of one key in one window,
    not by the table.  Partitions are sorted by key and window and scanned in
    Arrow batches, so many small windows cost one Python call per batch.
    """
    assigned = assign_tumbling(df.where(F.col(ts).isNotNull()), ts, size_ms)
    group_keys = [*keys, START, END]
    names = _fields(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for group in sorted_groups(batches, group_keys):
            first = group.iloc[0]
            key = tuple(first[k] for k in keys)
            rows.extend(fn(key, int(first[START]), int(first[END]), group))
            if len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    return _clustered(assigned, group_keys).mapInPandas(run, schema)


def process_aggregated(df: DataFrame, keys: list[str], ts: str, size_ms: int,
                       aggs: list[Column],
                       fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Aggregate each key and window with built-in ``aggs``, then call ``fn`` on the results.

    ``fn`` receives Arrow batches of ``keys, window_start_ms, window_end_ms``
    plus the aggregate columns (one row per window) and returns rows in
    ``schema``.  The aggregation combines partially before the shuffle, so
    only one value per window reaches Python.
    """
    assigned = assign_tumbling(df.where(F.col(ts).isNotNull()), ts, size_ms)
    return flat_map(assigned.groupBy(*keys, START, END).agg(*aggs), fn, schema)


def process_pairs(joined: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str) -> DataFrame:
    """``fn`` over Arrow batches of matched pairs (one output row per pair, or none)."""
    return flat_map(joined, fn, schema)


def process_cogroups(left: DataFrame, right: DataFrame, keys: list[str],
                     fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                     schema: str) -> DataFrame:
    """``fn(left_rows, right_rows)`` per key present on either side."""
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(fn, schema)


def process_window_cogroups(left: DataFrame, right: DataFrame, key: str, ts: str, size_ms: int,
                            fn: Callable[[object, int, list[dict], list[dict]], Iterable[tuple]],
                            schema: str) -> DataFrame:
    """``fn(key, start_ms, left_rows, right_rows)`` once per key and window in which either side has a row.

    Rows are dictionaries, in no particular order; ``fn`` returns tuples in ``schema``
    order.  Both sides are sorted by key and window together, and each partition is
    walked once, so small windows cost no call to Spark.  Rows without a key or
    time are left out.
    """
    def side(df: DataFrame, name: str, other: DataFrame, other_name: str) -> DataFrame:
        empty = F.lit(None).cast(StructType(other.schema.fields))
        columns = {name: F.struct(*df.columns).alias(name), other_name: empty.alias(other_name)}
        return df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
            F.col(key).alias("_key"), window_start(ts, size_ms).alias("_start"), columns["_left"], columns["_right"])

    both = side(left, "_left", right, "_right").union(side(right, "_right", left, "_left"))
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        found: list[tuple] = []
        for (name, start), group in groupby(rows, lambda row: row[:2]):
            members = list(group)
            found += fn(name, start, [m[2] for m in members if m[2]], [m[3] for m in members if m[3]])
            if len(found) >= 10_000:
                yield _record_batch(found, arrow)
                found = []
        if found:
            yield _record_batch(found, arrow)

    return _clustered(both, ["_key", "_start"]).mapInArrow(run, schema)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


@cache
def row_type(names: tuple[str, ...]) -> type[Row]:
    """Rows whose columns are found by place, as ``Row`` looks for the name at every access."""
    columns = {name: property(itemgetter(i)) for i, name in enumerate(names) if not hasattr(Row, name)}
    return type("Row", (Row,), {**columns, "__fields__": list(names)})


def rows_with_state(fn: Callable[[dict, Row], Iterable[tuple]], schema: str, *keys: str) -> UserDefinedTableFunction:
    """A table function that calls ``fn(state, row)`` for one row after another of each key.

    ``state`` is a dictionary, empty for every key; ``fn`` returns any number of rows
    in ``schema``.  The caller of the function names key and order.  In SQL, once
    registered: ``SELECT * FROM f(TABLE(clicks) PARTITION BY user_key ORDER BY (ts_ms, seq))``.
    All rows of a key go to one task, as each depends on those before it.

    Spark starts the function anew for each partition, which costs as much as many
    rows.  With many small keys, name their columns as ``keys`` and let partitions hold several, in
    order: ``PARTITION BY pmod(hash(user_key), 1000) ORDER BY (user_key, ts_ms, seq)``.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    class Walk:
        def __init__(self) -> None:
            self.state: dict = {}
            self.key: object = None

        def eval(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            names = rows.schema.names
            row, found = row_type(tuple(names)), []
            key_of = itemgetter(*[names.index(k) for k in keys]) if keys else lambda _: None
            for values in zip(*[c.to_pylist() for c in rows.columns], strict=True):
                key = key_of(values)
                if key != self.key:
                    self.state, self.key = {}, key
                found += fn(self.state, tuple.__new__(row, values))
            if found:
                yield _record_batch(found, arrow)

    return F.arrow_udtf(Walk, returnType=schema)
