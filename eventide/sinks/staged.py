"""Delivery to outside stores that shows up whole or not at all.

A task that sends its rows at once sends them again when it is repeated, and a
write that fails half way leaves rows behind.  Here, as a Spark data source written
in Python, every task puts its rows aside.  When all are done, one call publishes
them under the name of the write; a write that fails is discarded.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyarrow import RecordBatch, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType


class Store(Protocol):
    """Where rows go.  Tasks get a copy, so it must be picklable and connect when it is used."""

    def begin(self, attempt: str) -> None:
        """Make room for what the tasks of an attempt put aside."""

    def stage(self, attempt: str, part: str, rows: Iterator[dict]) -> None:
        """Put a task's rows aside, unseen by readers; fail if the attempt was discarded."""

    def publish(self, attempt: str, write: str, parts: list[str]) -> None:
        """Show these parts of an attempt, and only these, unless the write was published before."""

    def discard(self, attempt: str) -> None:
        """Forget all that this attempt has put aside."""


@dataclass
class Part(WriterCommitMessage):
    """The rows of a task that succeeded."""

    name: str


class StagedWriter(DataSourceArrowWriter):
    """One attempt at a write."""

    def __init__(self, store: Store, name: str):
        self.store, self.name, self.attempt = store, name, uuid.uuid4().hex
        store.begin(self.attempt)

    def write(self, iterator: Iterator[RecordBatch]) -> Part:
        # A repeated task makes a part of its own; only the one that Spark reports is published.
        part = uuid.uuid4().hex
        self.store.stage(self.attempt, part, (row for batch in iterator for row in batch.to_pylist()))
        return Part(part)

    def commit(self, messages: list) -> None:
        self.store.publish(self.attempt, self.name, [m.name for m in messages if m is not None])

    def abort(self, messages: list) -> None:
        self.store.discard(self.attempt)


class StagedSink:
    """Appends to a store; registers its data source once per session and store."""

    def __init__(self, spark: SparkSession, store: Store):
        self.format = name = f"staged_{uuid.uuid4().hex}"

        class Source(DataSource):
            @classmethod
            def name(cls) -> str:
                return name

            def writer(self, schema: StructType, overwrite: bool) -> StagedWriter:
                return StagedWriter(store, self.options["write"])

        spark.dataSource.register(Source)

    def append(self, rows: DataFrame, write: str) -> None:
        """Deliver ``rows`` once, however often the write of this name is tried."""
        rows.write.format(self.format).option("write", write).mode("append").save()


class JsonFolder:
    """A store of JSON lines in a shared folder, with one subfolder ``write=<name>`` for each write.

    Values that JSON lacks, such as times, are written as text.
    Readers skip the folder ``_staged``.  A write appears by renaming a folder, which
    is one step on local disks and HDFS.  If Spark's driver is lost during a write, what
    was put aside stays under ``_staged``.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def _open(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder)

    def begin(self, attempt: str) -> None:
        files, base = self._open()
        files.create_dir(f"{base}/_staged/{attempt}")

    def stage(self, attempt: str, part: str, rows: Iterator[dict]) -> None:
        files, base = self._open()
        # Tasks may still run when Spark gives up a write.
        if files.get_file_info(f"{base}/_staged/{attempt}").type == fs.FileType.NotFound:
            raise FileNotFoundError(f"attempt {attempt} was discarded")
        with files.open_output_stream(f"{base}/_staged/{attempt}/{part}.json") as out:
            for row in rows:
                out.write(json.dumps(row, ensure_ascii=False, default=str).encode() + b"\n")

    def publish(self, attempt: str, write: str, parts: list[str]) -> None:
        files, base = self._open()
        target, staged = f"{base}/write={write}", f"{base}/_staged/{attempt}"
        if files.get_file_info(target).type != fs.FileType.NotFound:
            self.discard(attempt)
            return
        for info in files.get_file_info(fs.FileSelector(staged)):
            if info.base_name.removesuffix(".json") not in parts:
                files.delete_file(info.path)
        files.move(staged, target)

    def discard(self, attempt: str) -> None:
        files, base = self._open()
        if files.get_file_info(f"{base}/_staged/{attempt}").type != fs.FileType.NotFound:
            files.delete_dir(f"{base}/_staged/{attempt}")
