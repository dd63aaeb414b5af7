"""Streaming inputs: parquet tables and folders of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Input of a micro-batch for jobs whose result does not depend on the order of rows.
BATCH_BYTES = 64 << 30


def table_stream(spark: SparkSession, folder: str, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet``, a file or a folder that gets new files.

    All files that are there when a trigger fires make one micro-batch, whatever
    their size: a table's part files are written in parallel, so neither their
    names nor their times tell which rows come first.  Jobs that take rows in any
    order set ``batch_bytes``: a micro-batch then ends at about that size, and a
    failure repeats no more than that.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    # As a pattern, the path may also be a single file.
    return folder_stream(spark, f"{path[:-1]}[t]", spark.read.parquet(path).schema, max_bytes_per_trigger=batch_bytes)


def folder_stream(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream every parquet file that appears in ``folder``.

    ``max_files_per_trigger`` splits the input into micro-batches by the files'
    modification times, for folders whose later files hold later rows;
    ``max_bytes_per_trigger`` does so by their sizes, with at least one file in each.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)
