"""Partitioning and routing of rows to outputs.

Routing is a ``route`` column computed once; each output is a filter on it,
so all outputs come from one scan and every row lands in exactly one route.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of rows that are packed together before they move to their partition.
BLOCK_BYTES = 32 << 20


def partition_by_key(df: DataFrame, key: str, n: int, name: str = "partition") -> DataFrame:
    """Hash-partition into ``n`` partitions on ``key`` and tag rows with their partition.

    Equal keys (nulls included) share a partition.  A fixed partition count is
    kept by adaptive execution.
    """
    return df.repartition(n, F.col(key)).withColumn(name, F.spark_partition_id())


def partition_by_rule(df: DataFrame, target: Column, n: int, name: str = "partition") -> DataFrame:
    """Place each row in the partition ``target`` names (0 to n-1) and tag it.

    A rule may send most rows to one partition, whose task then reads them all.
    So rows move in compressed columnar blocks, which take a fraction of the
    bytes of single rows.  Columns need types that Parquet can hold.
    """
    numbered = df.select("*", target.cast("int")).toDF(*map(str, range(len(df.columns) + 1)))  # names may repeat
    blocks = numbered.mapInArrow(_pack, "target int, block binary")
    placed = blocks.repartitionById(n, F.col("target")).select("block").mapInArrow(_unpack, df.schema)
    return placed.withColumn(name, F.spark_partition_id())


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows with the same value in the last column, each a small Parquet file."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield from _blocks(pa.Table.from_batches(held))
            held, size = [], 0
    if held:
        yield from _blocks(pa.Table.from_batches(held))


def _blocks(table: pa.Table) -> Iterator[pa.RecordBatch]:
    targets = table.column(table.num_columns - 1)
    rows = table.remove_column(table.num_columns - 1)
    whole = {f.name: "DELTA_BINARY_PACKED" for f in rows.schema if f.type in (pa.int32(), pa.int64())}
    for target in pc.unique(targets):
        same = pc.equal(targets, target) if target.is_valid else pc.is_null(targets)
        out = pa.BufferOutputStream()
        pq.write_table(rows.filter(same), out, compression="zstd", column_encoding=whole,
                       use_dictionary=[f.name for f in rows.schema if f.name not in whole])
        yield pa.RecordBatch.from_arrays([pa.array([target.as_py()], pa.int32()),
                                          pa.array([out.getvalue().to_pybytes()], pa.binary())], ["target", "block"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column(0):
            yield from pq.ParquetFile(pa.BufferReader(block.as_buffer())).iter_batches(10_000)


def users_to_partition(user: str, users: list[str], hit: int, miss: int) -> Column:
    """``hit`` for the listed users (exact match), ``miss`` for all others and nulls."""
    return F.when(F.col(user).isin(*users), F.lit(hit)).otherwise(F.lit(miss))


def route(df: DataFrame, rules: list[tuple[str, Column]], default: str = "main",
          name: str = "route") -> DataFrame:
    """Add ``route``: the first rule whose predicate holds, else ``default``.

    A predicate that is null (for example on a null user) counts as false.
    """
    expr = None
    for label, predicate in rules:
        cond = F.coalesce(predicate, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(name, expr)


def route_output(routed: DataFrame, label: str, name: str = "route") -> DataFrame:
    """The rows of one route, without the route column."""
    return routed.where(F.col(name) == label).drop(name)


def user_is(user: str, column: str = "user_key") -> Column:
    return F.col(column) == F.lit(user)
