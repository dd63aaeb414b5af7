"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "eventide",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or return a session with the settings the operators assume.

    ``shuffle_partitions`` should grow with the cluster and the data, as adaptive
    execution only merges partitions; by default it stays as Spark has it.
    """
    sizes = {"spark.sql.shuffle.partitions": str(shuffle_partitions)} if shuffle_partitions else {}
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **sizes, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without either gets a fresh private
    folder, because there every task runs on this machine; a cluster session
    without one is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="eventide-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a parquet table in the shared folder and continue from it.

    Used where an intermediate result feeds more than one branch or a second
    scan: it is computed once, and a lost executor recomputes from the table
    instead of from the start of the job.  Parquet keeps the copy columnar
    and compressed.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
