"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def text_function(rows: Callable[[list], list[tuple]], schema: str) -> Callable[..., Column]:
    """A column function from a text column to a struct, run on Arrow batches.

    ``rows`` gets the texts of a batch and returns one tuple per text, in the
    order of ``schema``.
    """
    fields = StructType.fromDDL(schema)
    types = list(to_arrow_schema(fields))

    def run(texts: pa.Array) -> pa.Array:
        found = rows(texts.to_pylist())
        columns = list(zip(*found, strict=True)) if found else [()] * len(types)
        arrays = [pa.array(c, type=t.type) for c, t in zip(columns, types, strict=True)]
        return pa.StructArray.from_arrays(arrays, fields=types)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(run, returnType=fields)


def text_key(text: str = "text") -> Column:
    """A 64-bit digest of a text, null included; with the document's id it names a row's content."""
    return F.xxhash64(F.col(text))


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet, compared without regard to case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def replace_text(df: DataFrame, new_text: Column, text: str = "text",
                 length: str = "n_chars") -> DataFrame:
    """``df`` with another text and, where it has a length column, that text's length."""
    out = df.withColumn(text, new_text)
    if length in df.columns:
        out = out.withColumn(length, F.length(text).cast(df.schema[length].dataType))
    return out
