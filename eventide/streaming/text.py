"""Text folders read as streams and landed as a line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.text import stream_text_folder
from eventide.streaming.runner import StreamRun, read_parquet, run_until_done, to_parquet

LANDED_SCHEMA = "path string, value string"


def land_text_lines(spark: SparkSession, folder: str, run: StreamRun,
                    max_files_per_trigger: int | None = None,
                    available_now: bool = True) -> DataFrame:
    """Append every line of every new file under ``folder`` to ``run.data``; return all lines.

    The file source remembers the files it has read in the checkpoint, so a
    restarted run reads only files that appeared since, and the file sink's
    log keeps each line exactly once.
    """
    lines = stream_text_folder(spark, folder, max_files_per_trigger)
    run_until_done(to_parquet(lines, run.data, run.checkpoint, available_now=available_now))
    return read_parquet(spark, run.data, LANDED_SCHEMA)
