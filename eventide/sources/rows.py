"""Typed tables from literal records, keeping list position as arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import dense_position

CLICK_SCHEMA = "user_key string, url string, ts_ms bigint"


def rows_table(spark: SparkSession, records: list, schema: str = CLICK_SCHEMA) -> DataFrame:
    """A small literal list of records as a table with ``seq`` = list position."""
    numbered = [(i, *r) for i, r in enumerate(records)]
    return spark.createDataFrame(numbered, f"seq bigint, {schema}")


def renumber(df: DataFrame, order: str = "seq", *, rows_per_block: int | None = None) -> DataFrame:
    """Replace ``order`` by its dense zero-based position (no global sort)."""
    cols = [c for c in df.columns if c != order]
    out = dense_position(df, order, "_pos", rows_per_block=rows_per_block)
    return out.select(F.col("_pos").alias(order), *cols)
