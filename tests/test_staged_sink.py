"""Writes that are staged: whole or absent, and never twice."""

import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from eventide.sinks.staged import JsonFolder, Part, StagedSink, StagedWriter

ROW = pa.RecordBatch.from_pylist([{"id": 0}])


def _files(folder: str) -> list[str]:
    return [name for _, _, names in os.walk(folder) for name in names if name.endswith(".json")]


def test_a_write_is_published_once(spark):
    folder = tempfile.mkdtemp(prefix="store-")
    sink = StagedSink(spark, JsonFolder(folder))
    rows = spark.range(100).select("id", F.when(F.col("id") > 3, "é\n\"x\"").alias("text"))
    for write in ("a", "a", "b"):
        sink.append(rows.repartition(3), write)
    sink.append(rows.limit(0), "none")
    found = spark.read.json(folder).select("id", "text", "write")
    assert found.count() == 200
    assert found.where("write = 'a'").select("id", "text").exceptAll(rows).isEmpty()
    assert os.listdir(f"{folder}/_staged") == []


def test_a_failed_task_leaves_nothing(spark):
    folder = tempfile.mkdtemp(prefix="store-")
    rows = spark.range(0, 1000, 1, 1).select(
        F.when(F.col("id") == 900, F.raise_error(F.lit("lost"))).otherwise(F.col("id").cast("string")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        StagedSink(spark, JsonFolder(folder)).append(rows, "a")
    assert _files(folder) == [] and os.listdir(f"{folder}/_staged") == []


def test_a_task_that_outlives_its_write_stages_nothing():
    folder = tempfile.mkdtemp(prefix="store-")
    writer = StagedWriter(JsonFolder(folder), "a")
    writer.abort([None])
    with pytest.raises(FileNotFoundError):
        writer.write(iter([ROW]))
    assert _files(folder) == []


def test_only_reported_parts_of_repeated_tasks_count():
    folder = tempfile.mkdtemp(prefix="store-")
    writer = StagedWriter(JsonFolder(folder), "a")
    first, again = writer.write(iter([ROW])), writer.write(iter([ROW]))
    assert first != again
    writer.commit([again])
    assert _files(folder) == [f"{again.name}.json"] and isinstance(again, Part)
