"""Appending clicks to a relational table, each row once.

The tasks of a JDBC write commit one by one, so a failed write leaves some rows
behind.  Rows therefore go to a staging table first.  When all of them are there,
one transaction moves them to the target and notes the batch; a batch that is
noted is not written again.  The target has the columns ``user`` and ``url`` only.
"""

from __future__ import annotations

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_payload(clicks: DataFrame) -> DataFrame:
    """``user_key, url``: the event time is not written; duplicates stay."""
    return clicks.select("user_key", "url")


class Target(Protocol):
    """A table that takes batches of rows."""

    def has(self, batch: str) -> bool:
        """Whether the batch was published."""

    def stage(self, rows: DataFrame, batch: str) -> None:
        """Put the rows aside, in place of what an earlier attempt left."""

    def publish(self, batch: str) -> None:
        """Append the staged rows to the table and note the batch, both or neither."""


def append_once(rows: DataFrame, batch: str, target: Target) -> None:
    """Append ``user_key, url`` to a table so that each row ends up in it once, however often this is tried."""
    if not target.has(batch):
        target.stage(rows.select(F.col("user_key").alias("user"), "url"), batch)
        target.publish(batch)


class JdbcTable:
    """A database table ``user, url`` with a staging table and a list of batches beside it.

    The tables beside it are ``<table>_staged`` (``batch, user, url``) and
    ``<table>_batches`` (``batch``).  Missing ones are created.
    """

    def __init__(self, spark: SparkSession, url: str, table: str = "clicks", properties: dict | None = None):
        self.spark, self.url, self.properties = spark, url, properties or {}
        self.table, self.staged, self.batches = table, f"{table}_staged", f"{table}_batches"

    def _create(self, table: str, schema: str) -> None:
        """Create a table by appending no rows to it."""
        self.spark.createDataFrame([], schema).write.jdbc(self.url, table, "append", self.properties)

    def _commit(self, *statements: str) -> None:
        """Run statements in one transaction."""
        jvm = self.spark.sparkContext._jvm
        options = jvm.java.util.Properties()
        for name, value in self.properties.items():
            options.setProperty(name, str(value))
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(self.properties["driver"])
        connection = jvm.java.sql.DriverManager.getConnection(self.url, options)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.close()

    def _quote(self, name: str) -> str:
        """A column name as the database writes it; ``user`` is a reserved word in many."""
        return self.spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).quoteIdentifier(name)

    def has(self, batch: str) -> bool:
        self._create(self.batches, "batch string")
        return not self.spark.read.jdbc(self.url, self.batches, properties=self.properties).where(
            F.col("batch") == batch).isEmpty()

    def stage(self, rows: DataFrame, batch: str) -> None:
        self._create(self.staged, "batch string, user string, url string")
        self._commit(self._delete(batch))
        rows.select(F.lit(batch).alias("batch"), "user", "url").write.jdbc(
            self.url, self.staged, "append", self.properties)

    def publish(self, batch: str) -> None:
        self._create(self.table, "user string, url string")
        columns, key = f"{self._quote('user')}, {self._quote('url')}", self._quote("batch")
        self._commit(f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {self.staged} WHERE {key} = '{batch}'",
                     f"INSERT INTO {self.batches} ({key}) VALUES ('{batch}')", self._delete(batch))

    def _delete(self, batch: str) -> str:
        return f"DELETE FROM {self.staged} WHERE {self._quote('batch')} = '{batch}'"


def append(rows: DataFrame, target: Target) -> None:
    """Append the rows of a table, once even if some of the write's tasks are repeated."""
    append_once(rows, uuid.uuid4().hex, target)
