"""Plain-text folders as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "line_id bigint, path string, value string"


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``path, value``: every line of every file under ``folder``, read as UTF-8.

    Empty and blank lines are kept; nothing is trimmed.
    """
    return (spark.read.option("recursiveFileLookup", "true").text(folder)
            .select(F.col("_metadata.file_path").alias("path"), "value"))


def stream_text_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a stream that picks up new files as they appear."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("path"), "value")


def lines(table: DataFrame) -> DataFrame:
    """A line table (``line_id, path, value``) as it is: one row per line."""
    return table.select("line_id", "path", "value")
