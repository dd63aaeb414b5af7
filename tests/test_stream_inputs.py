"""Streaming jobs on tables that are folders of files, continued when files are added."""

import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.operators import metrics
from eventide.plans import  ordered, streams, windowed
from eventide.sources.text import read_text_folder, stream_text_folder
from eventide.streaming.runner import StreamRun, run_until_done, to_parquet
from eventide.streaming.topics import land_clicks, quarantined, relay_events
from eventide.streaming.sources import folder_stream
from tests.compare import compare

TABLES = ["click_events", "shop_orders", "timed_numbers", "text_lines", "click_feed"]


def _write_large(rows: list, path: str, modified: int) -> None:
    """A parquet file of clicks that is 3 GiB long: a hole before its footer takes no disk space."""
    schema = pa.schema([("seq", pa.int64()), ("user_key", pa.string()), ("url", pa.string()), ("ts_ms", pa.int64())])
    sink = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_pylist(rows, schema), sink)
    data = sink.getvalue().to_pybytes()
    footer = int.from_bytes(data[-8:-4], "little") + 8
    with open(path, "wb") as out:
        out.write(data[:-footer])
        out.seek(3 << 30)
        out.write(data[-footer:])
    os.utime(path, (modified, modified))


@pytest.mark.parametrize("job, sql", [
    (streams.stream_running_click_count, ordered.RUNNING_CLICK_COUNT_SQL),
    (streams.stream_running_leader, ordered.RUNNING_LEADER_SQL),
    (streams.stream_window_count_full, windowed.WINDOW_COUNT_FULL_SQL),
    (streams.stream_url_views, windowed.URL_VIEWS_SQL),
    (streams.stream_user_sessions, windowed.USER_SESSIONS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_large_part_files_in_any_order(spark, job, sql):
    folder, day = tempfile.mkdtemp(prefix="large-"), 86_400_000
    rows = [{"seq": i, "user_key": f"u{i % 3 * (i % 2)}", "url": f"./{i % 2}", "ts_ms": i * day} for i in range(30)]
    os.makedirs(f"{folder}/click_events.parquet")
    # The file with the latest clicks is the oldest.
    for number, part in enumerate((rows[20:], rows[:10], rows[10:20])):
        _write_large(part, f"{folder}/click_events.parquet/{number}.parquet", 1_700_000_000 + 60 * number)
    con = duckdb.connect()
    con.register("click_events", pa.Table.from_pylist(rows))
    ok, message = compare(job(spark, folder), con, sql)
    assert ok, message


def _records(spark, rows: list, batches: list) -> object:
    folder = tempfile.mkdtemp(prefix="records-")
    frame = spark.createDataFrame(rows, "kpartition int, koffset bigint, ingest_ts timestamp, value string")
    for where in batches:
        frame.where(where).coalesce(1).write.mode("append").parquet(folder)
    return folder_stream(spark, folder, frame.schema, max_files_per_trigger=1)


def test_lagging_partition_loses_and_repeats_nothing(spark):
    import datetime as dt
    start = dt.datetime(2025, 6, 2)
    rows = [(p, i, start + dt.timedelta(hours=i), f"u{p}, ./x, {i}") for p in range(3) for i in range(40)]
    batches = [f"kpartition = {p}" for p in (2, 0, 1)] + ["koffset % 7 = 0"]
    landed = land_clicks(spark, _records(spark, rows + rows[:10], batches), StreamRun(spark, "lagging"))
    assert landed.count() == 120 and landed.select("kpartition", "koffset").distinct().count() == 120


def test_extreme_times_are_quarantined(spark):
    import datetime as dt
    at = dt.datetime(2025, 6, 2)
    rows = [(0, i, at, f"u, ./x, {t}") for i, t in enumerate((2 ** 63 - 1, -2 ** 63, 5, 253_402_300_799_999))]
    run = StreamRun(spark, "extreme")
    assert relay_events(spark, _records(spark, rows, ["true"]), run).count() == 2
    assert {r.koffset for r in quarantined(spark, run).collect()} == {0, 1}


def test_union_keeps_null_times(spark):
    from eventide.streaming.union import union_click_streams
    folder = tempfile.mkdtemp(prefix="clicks-")
    clicks = spark.createDataFrame([(1, "a", "./x", None), (2, "b", "./y", 5)],
                                   "seq bigint, user_key string, url string, ts_ms bigint")
    clicks.write.mode("append").parquet(folder)
    run = StreamRun(spark, "union")
    merged = union_click_streams(folder_stream(spark, folder, clicks.schema), _records(
        spark, [(0, 0, None, "c, ./z, 7")], ["true"]))
    run_until_done(to_parquet(merged, run.data, run.checkpoint))
    assert sorted(r.user_key for r in spark.read.parquet(run.data).collect()) == ["a", "b", "c"]


def test_mean_is_the_exact_floor_in_large_groups(spark):
    clicks = spark.range(3_000_000).select(F.lit("u").alias("user_key"), F.lit("x").alias("url"),
                                           F.when(F.col("id") == 0, 0).otherwise(1).cast("bigint").alias("ts_ms"))
    assert metrics.user_mean_time(clicks).first().mean_ts_ms == 0


def test_text_stream_reads_subfolders(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    os.makedirs(f"{folder}/sub")
    for path, text in (("a.txt", "one\n\ntwo\n"), ("sub/b.txt", "three\n")):
        with open(f"{folder}/{path}", "w") as out:
            out.write(text)
    run = StreamRun(spark, "text")
    run_until_done(to_parquet(stream_text_folder(spark, folder), run.data, run.checkpoint))
    assert (sorted(r.value for r in spark.read.parquet(run.data).collect())
            == sorted(r.value for r in read_text_folder(spark, folder).collect()))
