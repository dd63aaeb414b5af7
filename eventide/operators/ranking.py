"""Top-k per group without sorting a whole group in one task.

A plain ``row_number() over (partition by group order by score)`` sorts each
group in one task.  ``top_k`` first keeps the top k inside ``spread``
sub-groups (the group plus a hash of the row key), then ranks those few
survivors per group: at most ``k * spread`` rows per group reach the last
step, however many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, key: str,
          spread: int = 64, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (unique per group), with their rank."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(spread))
    local = Window.partitionBy(*group, bucket.alias("_b")).orderBy(*order)
    survivors = (df.withColumn("_b", bucket)
                 .withColumn("_r", F.row_number().over(local.partitionBy(*group, "_b")))
                 .where(F.col("_r") <= k).drop("_r", "_b"))
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank, F.row_number().over(final)).where(F.col(rank) <= k)
