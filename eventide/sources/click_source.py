"""A live stream of synthetic clicks, as a Spark data source written in Python.

``spark.dataSource.register(ClickSource)`` makes it available as format
``generated_clicks``.  A click is a function of the seed and its number, and an
offset is the number of clicks so far, so a restarted query repeats and skips none.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from hashlib import md5

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from eventide.sources.generate import CLICK_URLS, CLICK_USERS

#: Clicks that one task makes.
PER_TASK = 250_000


def pick(values: list[str], seed: int, number: int, salt: str) -> str:
    """The value that ``generate.pick`` gives for the same seed, number and salt."""
    return values[int(md5(f"{seed}:{salt}:{number}".encode()).hexdigest()[:8], 16) % len(values)]


class Numbers(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class ClickReader(DataSourceStreamReader):
    """Clicks appear at a set rate from ``began_ms`` on, or all at once with rate 0."""

    def __init__(self, options: dict):
        self.seed, self.rows = int(options.get("seed", 42)), int(options["rows"]) if "rows" in options else None
        self.start_ms, self.rate = int(options.get("start_ms", 0)), float(options.get("clicks_per_second", 1))
        self.began_ms = int(options.get("began_ms", time.time() * 1000))
        if self.rate == 0 and self.rows is None:
            raise ValueError("clicks without a rate need a number of rows")

    def initialOffset(self) -> dict:
        return {"clicks": 0}

    def latestOffset(self) -> dict:
        if self.rate == 0:
            return {"clicks": self.rows}
        due = max(0, int((time.time() * 1000 - self.began_ms) * self.rate / 1000))
        return {"clicks": due if self.rows is None else min(due, self.rows)}

    def partitions(self, start: dict, end: dict) -> list[Numbers]:
        numbers = range(start["clicks"], end["clicks"], PER_TASK)
        return [Numbers(a, min(a + PER_TASK, end["clicks"])) for a in numbers]

    def read(self, partition: Numbers) -> Iterator[tuple]:
        for number in range(partition.start, partition.end):
            yield (number, pick(CLICK_USERS, self.seed, number, "user"), pick(CLICK_URLS, self.seed, number, "url"),
                   self.start_ms + 1000 * number)


class ClickSource(DataSource):
    """Options: ``seed``, ``rows`` (default: no end), ``start_ms``, ``clicks_per_second`` and ``began_ms``.

    Give a query that may be restarted a fixed ``began_ms``, so that the rate goes on from its first start.
    """

    @classmethod
    def name(cls) -> str:
        return "generated_clicks"

    def schema(self) -> str:
        return "seq bigint, user_key string, url string, ts_ms bigint"

    def streamReader(self, schema: StructType) -> ClickReader:
        return ClickReader(self.options)
