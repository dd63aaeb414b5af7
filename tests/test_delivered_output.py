"""What jobs write is read back and compared with what they return."""

import tempfile

import pytest

from eventide.plans import ingest


def test_rejected_records_are_written_with_their_raw_value(spark, data_root):
    target = tempfile.mkdtemp(prefix="rejects-") + "/out"
    parsed = ingest.parse_click_lines(spark, f"{data_root}/sf0.001", target=target)
    rejects = spark.read.parquet(target)
    assert rejects.count() == parsed.where("reject_reason is not null").count() > 0
    assert rejects.where("value is null or reject_reason is null").count() == 0


class RecordedTable:
    """A made-up table for the test: rows in lists, and writes that can break half-way."""

    def __init__(self, fail: list[str]):
        self.rows, self.staged, self.batches, self.fail = [("old", "./x")], {}, [], fail

    def _break(self, step: str) -> None:
        if step in self.fail:
            self.fail.remove(step)
            raise ConnectionError(step)

    def has(self, batch):
        return batch in self.batches

    def stage(self, rows, batch):
        assert rows.columns == ["user", "url"]
        found = [tuple(r) for r in rows.collect()]
        self.staged[batch] = found[:3]
        self._break("stage")
        self.staged[batch] = found

    def publish(self, batch):
        self._break("before")
        self.rows += self.staged.pop(batch)
        self.batches.append(batch)
        self._break("after")
