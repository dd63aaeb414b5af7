"""Projections, filters and flat-maps on click frames.

All of these are narrow (no shuffle) and work on streams as well as tables.
Filters are plain ``Column`` predicates, so Spark pushes them into the
parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import tokens


def project_user(clicks: DataFrame) -> DataFrame:
    """``seq, user_key, one``: each click as its user with a count of one."""
    return clicks.select("seq", "user_key", F.lit(1).cast("bigint").alias("one"))


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and padding count)."""
    return df.where(F.col(column) == F.lit(value))


def filter_contains(df: DataFrame, column: str, keyword: str) -> DataFrame:
    """Rows whose ``column`` contains ``keyword`` as a literal substring.

    ``%`` and ``_`` have no special meaning; a null never matches and an
    empty keyword matches every non-null value.
    """
    return df.where(F.col(column).contains(F.lit(keyword)))


def flatten_fields(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per field, in field order: ``key, pos, value``."""
    return df.select(key, F.posexplode(F.array(*[F.col(f).cast("string") for f in fields]))
                     .alias("pos", "value"))


def append_suffix(df: DataFrame, column: str = "value", suffix: str = "1") -> DataFrame:
    """Append ``suffix`` to every value of ``column``, nothing trimmed."""
    return df.withColumn(column, F.concat(F.col(column), F.lit(suffix)))


def tokenize(lines: DataFrame, key: str = "line_id", value: str = "value") -> DataFrame:
    """One row per word: ``key, pos, word`` (see ``functions.text.tokens``)."""
    return lines.select(key, F.posexplode(tokens(value)).alias("pos", "word"))


def word_count(words: DataFrame, word: str = "word") -> DataFrame:
    """``word, n``; partial counts are combined before the shuffle."""
    return words.groupBy(word).agg(F.count(F.lit(1)).alias("n"))
