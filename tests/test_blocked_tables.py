"""The blocked prefix-scan paths on the odd tables, against the same SQL.

A small block size splits each scan into about 25 blocks, so hot users and
words span many blocks and the carries are exercised on dirty data.
"""

import os

import pytest

from eventide.operators import joins, running, transforms, windows
from eventide.plans import basics, paired, windowed
from tests.compare import compare, duck

RPB = 2000


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _clicks(spark, folder):
    return spark.read.parquet(f"{folder}/click_events.parquet").select("seq", "user_key", "url", "ts_ms")


def test_sessions_words_and_range_counts(spark, odd):
    clicks = _clicks(spark, odd)
    con = duck(odd)
    sessions = windows.session_windows(clicks, "user_key", "ts_ms", 100_000, "seq", rows_per_block=RPB)
    ok, msg = compare(sessions.select("user_key", "session_start_ms", "session_end_ms", "n"), con,
                      windowed.USER_SESSIONS_SQL)
    assert ok, msg
    dynamic = windows.session_windows(clicks, "user_key", "ts_ms", windowed.dynamic_gap(), "seq",
                                      rows_per_block=RPB)
    ok, msg = compare(dynamic.select("user_key", "session_start_ms", "session_end_ms", "n"), con,
                      windowed.USER_SESSIONS_DYNAMIC_GAP_SQL)
    assert ok, msg
    lines = spark.read.parquet(f"{odd}/text_lines.parquet")
    words = transforms.tokenize(lines)
    ok, msg = compare(running.running_word_count(words, rows_per_block=RPB), con,
                      basics.RUNNING_WORD_COUNT_SQL)
    assert ok, msg
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet")
    counts = joins.order_click_counts(orders, clicks, rows_per_block=RPB)
    ok, msg = compare(counts.select("order_id", "user_key", "order_ts_ms", "clicks"), con,
                      paired.ORDER_CLICK_COUNTS_SQL)
    assert ok, msg
    pairs = joins.interval_join(orders, clicks, bucket_ms=3_000)
    ok, msg = compare(pairs, con, paired.JOIN_INTERVAL_SQL)
    assert ok, msg
