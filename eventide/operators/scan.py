"""Running (prefix) aggregates that stay balanced on hot keys.

A running value per key in some order, like a click count after every click,
is a window function ``partitionBy(key).orderBy(order)``.  Spark runs each
window partition in one task, so a key holding a third of all rows, or a scan
with no key at all, would put that share of the data on a single core.

``running`` cuts the order column at its quantiles into value ranges
("blocks") of about equally many rows:

1. inside each ``(key, block)`` a window computes the running value;
2. one row per ``(key, block)`` holds the block's total, read from the window
   output of step 1, which is already clustered on ``(key, block)``;
3. a window over those totals gives, per ``(key, block)``, the carry from all
   earlier blocks of the key -- a table of at most ``keys * blocks`` rows;
4. the carry is joined back on ``(key, block)`` and combined with step 1.

Every task then holds at most one block of one key.  A scan without a key has at
least one block per core.  With a single block there is nothing to carry, and
step 1 is the whole scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 4_000_000
#: Without a key the carry is one row per block, so blocks can be small.
ROWS_PER_KEYLESS_BLOCK = 500_000

#: Rows that one task groups or sorts in memory.
ROWS_PER_TASK = 250_000

BLOCK = "_blk"


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output column, input expression and kind.

    ``how`` is ``sum``, ``count`` (non-null values), ``max`` or ``min``; max
    and min work on structs too, which gives "value at the largest (a, b)".
    """

    name: str
    expr: Column
    how: str


FUNCS = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
#: A group's last running value, found without an order: running counts and maxima only rise.
LAST = {"count": F.max, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class BlockPlan:
    """The inner bounds of a column's blocks, ascending; a value on a bound opens a block."""

    bounds: tuple[float, ...]

    @property
    def blocks(self) -> int:
        return len(self.bounds) + 1

    def assign(self, df: DataFrame, column: str) -> DataFrame:
        """``df`` with its block number in column ``_blk``."""
        place = Bucketizer(splits=[-math.inf, *(self.bounds or (0.0,)), math.inf], inputCol="_place", outputCol=BLOCK)
        placed = place.transform(df.withColumn("_place", F.col(column).cast("double")))
        return placed.withColumn(BLOCK, F.col(BLOCK).cast("bigint")).drop("_place")


def plan_blocks(df: DataFrame, column: str, rows_per_block: int | None = None, least: int = 1) -> BlockPlan:
    """Blocks of ``column`` with about ``rows_per_block`` rows each, and at least ``least`` of them.

    The bounds are quantiles, exact to a tenth of a block, so values that bunch or
    lie far off leave the blocks balanced.  Only rows of one value stay together.
    """
    values = df.select(F.col(column).cast("double").alias("v"))
    rows = values.count()
    blocks = max(math.ceil(rows / (rows_per_block or ROWS_PER_BLOCK)),
                 min(rows, least), 1)
    shares = [i / blocks for i in range(1, blocks)]
    return BlockPlan(tuple(sorted(set(values.approxQuantile("v", shares, 0.1 / blocks)))) if shares else ())


def deal(df: DataFrame, columns: list[str], rows: int, rows_per_task: int | None = None) -> DataFrame:
    """``df``, about ``rows`` rows long, dealt out by ``columns`` to as many tasks as keep each one small."""
    tasks = max(math.ceil(rows / (rows_per_task or ROWS_PER_TASK)), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *columns)


def combine(how: str, carry: Column, inner: Column) -> Column:
    """A running value that continues from ``carry``, the value before the first row."""
    if how in ("sum", "count"):
        return (F.when(carry.isNull(), inner).when(inner.isNull(), carry)
                .otherwise(carry + inner))
    if how == "max":
        return F.greatest(carry, inner)
    return F.least(carry, inner)


def running(df: DataFrame, keys: list[str], order: list[str], aggs: list[Agg], *,
            inclusive: bool = True, block_on: str | None = None,
            rows_per_block: int | None = None, plan: BlockPlan | None = None) -> DataFrame:
    """Add one column per ``Agg``: its value over the key's rows up to this row.

    ``order`` must be unique within a key (for example ``seq``), so results are
    the same after any retry.  ``inclusive=False`` excludes the row itself.
    Key columns must be non-null.  ``block_on`` (default: the first order
    column) is the numeric column whose ranges form the blocks; it must be
    non-null and non-decreasing in ``order``.  ``plan`` reuses blocks planned
    on an earlier frame with the same values of ``block_on``, which saves
    computing ``df`` once more just to size them (chained scans pass it on).
    """
    block_on = block_on or order[0]
    if plan is None:
        least = 1 if keys else df.sparkSession.sparkContext.defaultParallelism
        plan = plan_blocks(df, block_on, rows_per_block or (ROWS_PER_BLOCK if keys else ROWS_PER_KEYLESS_BLOCK), least)
    if plan.blocks == 1:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow if inclusive else -1)
        return df.select("*", *[FUNCS[a.how](a.expr).over(w).alias(a.name) for a in aggs])

    w = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    staged = plan.assign(df, block_on).select("*", *[a.expr.alias(f"_val_{a.name}") for a in aggs])
    windowed = staged.select("*", *[FUNCS[a.how](f"_val_{a.name}").over(upto).alias(f"_upto_{a.name}")
                                    for a in aggs])
    if not inclusive:
        windowed = windowed.select("*", *[FUNCS[a.how](f"_val_{a.name}").over(before).alias(f"_before_{a.name}")
                                          for a in aggs])
    totals = windowed.groupBy(*keys, BLOCK).agg(*[
        (F.sum(f"_val_{a.name}") if a.how == "sum" else LAST[a.how](f"_upto_{a.name}")).alias(f"_total_{a.name}")
        for a in aggs])
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, BLOCK, *[
        (F.sum if a.how == "count" else FUNCS[a.how])(f"_total_{a.name}").over(earlier).alias(f"_carry_{a.name}")
        for a in aggs])
    if not keys:  # one row per block, a number known here
        carry = F.broadcast(carry)
    inner = "_upto_" if inclusive else "_before_"
    return windowed.join(carry, on=[*keys, BLOCK], how="left").select(
        *df.columns, *[combine(a.how, F.col(f"_carry_{a.name}"), F.col(f"{inner}{a.name}")).alias(a.name)
                       for a in aggs])


def dense_position(df: DataFrame, order: str, name: str = "pos", *,
                   rows_per_block: int | None = None) -> DataFrame:
    """Zero-based rank of each row in ``order`` (unique), without a global sort."""
    out = running(df, [], [order], [Agg(name, F.lit(1), "count")],
                  rows_per_block=rows_per_block)
    return out.withColumn(name, F.col(name) - F.lit(1))
