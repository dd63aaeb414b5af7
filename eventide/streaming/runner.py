"""Running a streaming query over the input that is available now, and what it keeps between micro-batches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.session import run_dir


class StreamRun:
    """Folders of one streaming job: output data and checkpoint."""

    def __init__(self, spark: SparkSession, name: str, base: str | None = None):
        self.spark = spark
        self.base = base or run_dir(spark, name)
        self.data = f"{self.base}/data"
        self.checkpoint = f"{self.base}/checkpoint"

    def sub(self, name: str) -> str:
        return f"{self.base}/{name}"

    def kept(self, name: str) -> str:
        """Where the job keeps values between micro-batches: in the checkpoint, so both are restored together."""
        return f"{self.checkpoint}/kept/{name}"


def to_parquet(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
               partition_by: list[str] | None = None, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Start writing ``stream`` to parquet files committed through ``checkpoint``."""
    writer = (stream.writeStream.format("parquet").outputMode(output_mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish and re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def open_groups(spark: SparkSession, checkpoint: str, operator: int = 0) -> DataFrame:
    """What a stopped query still keeps in its state: ``key`` and ``value`` of each open window.

    A watermark only moves with new rows, so the windows of the last delay stay
    open when the input ends.  Reading them from the state gives their counts so
    far and leaves the query as it is, ready to go on with later input.
    ``operator`` numbers the query's aggregations from the last one.
    """
    return spark.read.format("statestore").option("operatorId", operator).load(checkpoint)


class LostState(RuntimeError):
    """A micro-batch cannot continue, because what the one before it has kept is gone."""


def kept_rows(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """What micro-batch ``batch_id`` has kept under ``root``; no rows before the first one."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(f"{root}/batch_id={batch_id}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise LostState(f"{root} has nothing of micro-batch {batch_id}: restore the whole checkpoint, or start "
                        "a new one to begin from zero") from err


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """The committed output of a file sink (only files listed in its log)."""
    return spark.read.schema(schema).parquet(path)
