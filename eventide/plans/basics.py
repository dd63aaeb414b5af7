"""Jobs for reading, projecting, filtering, routing and partitioning clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import routing, transforms
from eventide.operators.running import running_word_count as _running_word_count
from eventide.sources import tables
from eventide.sources.rows import renumber
from eventide.sources.text import lines

CLICK_COLS = ["seq", "user_key", "url", "ts_ms"]


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the text files, one row per line, as they are."""
    return lines(tables.text_lines(spark, folder))


READ_TEXT_LINES_SQL = "SELECT line_id, path, value FROM text_lines"


def append_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with the character 1 appended."""
    return transforms.append_suffix(tables.text_lines(spark, folder, "line_id", "value"))


APPEND_SUFFIX_SQL = "SELECT line_id, value || '1' AS value FROM text_lines"


def source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The clicks as a list of records in arrival order, renumbered 0..n-1."""
    return renumber(tables.clicks(spark, folder, *CLICK_COLS))


SOURCE_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY seq) - 1 AS seq, user_key, url, ts_ms
FROM click_events
"""


def project_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each click as ``(user, 1)``."""
    return transforms.project_user(tables.clicks(spark, folder, "seq", "user_key"))


PROJECT_USER_SQL = "SELECT seq, user_key, 1::BIGINT AS one FROM click_events"


def filter_user(spark: SparkSession, folder: str, user: str = "mary") -> DataFrame:
    """The clicks of one user, matched exactly."""
    return transforms.filter_equals(tables.clicks(spark, folder, *CLICK_COLS), "user_key", user)


FILTER_USER_SQL = "SELECT seq, user_key, url, ts_ms FROM click_events WHERE user_key = 'mary'"


def filter_url_keyword(spark: SparkSession, folder: str, keyword: str = "home") -> DataFrame:
    """Clicks whose url contains ``keyword`` literally."""
    return transforms.filter_contains(tables.clicks(spark, folder, *CLICK_COLS), "url", keyword)


FILTER_URL_KEYWORD_SQL = """
SELECT seq, user_key, url, ts_ms FROM click_events WHERE strpos(url, 'home') > 0
"""


def flatten_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows per click: its user (pos 0), then its url (pos 1)."""
    clicks = tables.clicks(spark, folder, "seq", "user_key", "url")
    return transforms.flatten_fields(clicks, "seq", ["user_key", "url"])


FLATTEN_FIELDS_SQL = """
SELECT seq, 0 AS pos, user_key AS value FROM click_events
UNION ALL
SELECT seq, 1 AS pos, url AS value FROM click_events
"""


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word with its position in the line."""
    return transforms.tokenize(tables.text_lines(spark, folder, "line_id", "value"))


# Words of a line: an empty line is one empty word, a blank line none, else
# trailing spaces go and every single space splits.
_WORDS_SQL = """
WITH toks AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS ws
  FROM text_lines)
SELECT line_id, (i - 1)::INTEGER AS pos, ws[i] AS word
FROM toks, range(1, len(ws) + 1) r(i)
"""

TOKENIZE_LINES_SQL = _WORDS_SQL


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct word over all lines."""
    return transforms.word_count(tokenize_lines(spark, folder))


WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({_WORDS_SQL}) GROUP BY word"


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """For every word occurrence in reading order, that word's count so far."""
    return _running_word_count(tokenize_lines(spark, folder)).select("line_id", "pos", "word", "n")


RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM ({_WORDS_SQL})
"""


def split_multiway(spark: SparkSession, folder: str) -> DataFrame:
    """Route Bob's clicks to ``bob``, Mary's to ``mary`` and the rest to ``main``."""
    routed = routing.route(tables.clicks(spark, folder, *CLICK_COLS),
                           [("bob", routing.user_is("Bob")), ("mary", routing.user_is("Mary"))])
    return routed.select("seq", "route", "user_key", "url", "ts_ms")


SPLIT_MULTIWAY_SQL = """
SELECT seq, CASE WHEN user_key = 'Bob' THEN 'bob' WHEN user_key = 'Mary' THEN 'mary'
                 ELSE 'main' END AS route, user_key, url, ts_ms
FROM click_events
"""


def split_two_way(spark: SparkSession, folder: str) -> DataFrame:
    """Route Bob's clicks to ``side`` and the rest to ``main``."""
    routed = routing.route(tables.clicks(spark, folder, *CLICK_COLS),
                           [("side", routing.user_is("Bob"))])
    return routed.select("seq", "route", "user_key", "url", "ts_ms")


SPLIT_TWO_WAY_SQL = """
SELECT seq, CASE WHEN user_key = 'Bob' THEN 'side' ELSE 'main' END AS route,
       user_key, url, ts_ms
FROM click_events
"""


def partition_by_user(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Co-locate each user's clicks in one of ``n`` partitions, tagged with it."""
    clicks = tables.clicks(spark, folder, "seq", "user_key")
    return routing.partition_by_key(clicks, "user_key", n).select(
        "seq", "user_key", F.col("partition").cast("int"))


def partition_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Users mary and bob in partition 0, everyone else in 1, out of four partitions."""
    clicks = tables.clicks(spark, folder, "seq", "user_key")
    target = routing.users_to_partition("user_key", ["mary", "bob"], 0, 1)
    return routing.partition_by_rule(clicks, target, 4).select(
        "seq", "user_key", F.col("partition").cast("int"))


PARTITION_CUSTOM_SQL = """
SELECT seq, user_key, CASE WHEN user_key IN ('mary', 'bob') THEN 0 ELSE 1 END AS partition
FROM click_events
"""
