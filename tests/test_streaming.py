"""Streams equal their batch forms and survive a restart from the checkpoint."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.operators import running
from eventide.plans import ordered, streams, windowed
from eventide.streaming import stateful
from eventide.streaming.runner import StreamRun, read_parquet, run_until_done, to_parquet
from eventide.streaming.sources import folder_stream


def _stage(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in ascending ``seq`` ranges, one after another."""
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        chunk.coalesce(1).write.mode("append").parquet(folder)


def _clicks(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "click_events.parquet"))


def test_running_count_resumes_from_checkpoint(spark, data_root):
    clicks = _clicks(spark, data_root).select("seq", "user_key")
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    lo, hi = clicks.agg(F.min("seq"), F.max("seq")).first()
    mid = (lo + hi) // 2
    first, second = clicks.where(F.col("seq") <= mid), clicks.where(F.col("seq") > mid)
    _stage(spark, first, src, 3)
    run = StreamRun(spark, "test-running-count")
    stream = folder_stream(spark, src, clicks.schema, max_files_per_trigger=1)
    stateful.run_running_count(spark, stream, run)
    _stage(spark, second, src, 2)
    stream = folder_stream(spark, src, clicks.schema, max_files_per_trigger=1)
    out = stateful.run_running_count(spark, stream, run)
    want = running.running_count(clicks).select("seq", "user_key", "n")
    assert out.count() == want.count()
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_running_leader_carries_across_batches(spark, data_root):
    clicks = _clicks(spark, data_root).select("seq", "user_key")
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    _stage(spark, clicks, src, 4)
    run = StreamRun(spark, "test-running-leader")
    stream = folder_stream(spark, src, clicks.schema, max_files_per_trigger=1)
    out = stateful.run_running_leader(spark, stream, run, rows_per_block=100)
    want = running.running_leader(clicks)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


# Records of the feed that arrive after their window expired.
TOO_LATE_SQL = """
WITH d AS (
  SELECT DISTINCT kpartition, koffset, ingest_ts, url, ts_ms FROM ({parsed})
  WHERE reject_reason IS NULL),
h AS (
  SELECT *, max(ts_ms) OVER (ORDER BY ingest_ts, kpartition, koffset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h
  FROM d)
SELECT kpartition, koffset FROM h
WHERE url IS NOT NULL AND h >= ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 72000
"""


def test_open_groups_are_kept_in_a_table_and_emitted_once(spark):
    folder, day = tempfile.mkdtemp(dir="/tmp"), 86_400_000
    one = lambda rows, schema, name: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
        f"{folder}/{name}.parquet")
    one([("o1", "a", 900)], "order_id string, user_key string, ts_ms bigint", "shop_orders")
    sessions, windows = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    # The third start has a click of a window that is over, which is dropped, and one that goes on.
    for clicks in ([(1, 100), (2, 950)], [(3, 800), (4, 9 * day)], [(5, 850), (6, 9 * day + 500)]):
        one([(seq, "a", "./x", ts) for seq, ts in clicks], "seq bigint, user_key string, url string, ts_ms bigint", "click_events")
        found = streams.stream_user_sessions(spark, folder, sessions).collect()
        grouped = streams.stream_cogroup_window(spark, folder, windows).collect()
    assert sorted(map(tuple, found)) == [("a", 100, 100_950, 3), ("a", 9 * day, 9 * day + 100_500, 2)]
    assert sorted(map(tuple, grouped)) == [("a", 0, 1000, ["o1"], [1, 2, 3]), ("a", 9 * day, 9 * day + 1000, [], [4, 6])]
    assert not any(os.path.exists(f"{target}/checkpoint/state") for target in (sessions, windows))


def test_groups_of_a_micro_batch_are_stored_once(spark):
    folder, target, day = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp"), 86_400_000
    spark.createDataFrame([("o1", "a", 900), ("o1", "a", 900), ("o2", None, 1)],
                          "order_id string, user_key string, ts_ms bigint").write.parquet(f"{folder}/shop_orders.parquet")
    emitted = []
    for clicks in ([(1, "a", None)], [(2, "a", 5), (3, None, 7), (4, "b", 9 * day)], [(5, "b", 9 * day + 1)]):
        spark.createDataFrame(clicks, "seq bigint, user_key string, ts_ms bigint").coalesce(1).write.mode("append").parquet(
            f"{folder}/click_events.parquet")
        found = streams.stream_cogroup_window(spark, folder, target).collect()
        emitted.append(spark.read.parquet(f"{target}/closed").count())
    assert sorted(map(tuple, found)) == [
        ("a", 0, 1000, ["o1", "o1"], [2]), ("b", 9 * day, 9 * day + 1000, [], [4, 5])]
    assert emitted == [0, 1, 1]
    assert sorted(os.listdir(target)) == ["checkpoint", "closed"]


def test_ingest_lands_each_record_once_after_restart(spark, data_root):
    from eventide.plans import ingest
    from eventide.streaming import topics
    from eventide.streaming.runner import StreamRun

    folder = os.path.join(data_root, "odd")
    target = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    first = ingest.ingest_click_feed(spark, folder, target=target).count()
    again = ingest.ingest_click_feed(spark, folder, target=target)
    assert again.count() == first
    assert again.groupBy("kpartition", "koffset").count().where(F.col("count") > 1).count() == 0
    rejects = topics.quarantined(spark, StreamRun(spark, "ingest", base=target))
    assert rejects.groupBy("kpartition", "koffset").count().where(F.col("count") > 1).count() == 0
    assert rejects.count() > 0


def test_text_folder_stream_picks_up_new_files(spark):
    from eventide.streaming.text import land_text_lines

    src = tempfile.mkdtemp(prefix="text-src-", dir="/tmp")
    # Made-up text files for the test.
    with open(f"{src}/a.txt", "w", encoding="utf-8") as fh:
        fh.write("red sky\n\n  padded  \nrot ß\n")
    run = StreamRun(spark, "test-text-lines")
    first = land_text_lines(spark, src, run).count()
    assert first == 4
    with open(f"{src}/b.txt", "w", encoding="utf-8") as fh:
        fh.write("red sea\nred fox\n")
    lines = land_text_lines(spark, src, run)
    got = sorted(r.value for r in lines.collect())
    assert got == sorted(["red sky", "", "  padded  ", "rot ß", "red sea", "red fox"])


def test_hash_updates_follow_arrival_order_across_batches(spark, data_root):
    from eventide.sinks import keyvalue
    from eventide.streaming.topics import read_batches

    folder = os.path.join(data_root, "odd")
    clicks = spark.read.parquet(os.path.join(folder, "click_events.parquet")).select("seq", "user_key", "url")
    prior = spark.read.parquet(os.path.join(folder, "latest_url_store.parquet"))
    src = tempfile.mkdtemp(prefix="hash-src-", dir="/tmp")
    _stage(spark, clicks, src, 3)
    run = StreamRun(spark, "test-hash")
    for _ in range(2):
        stream = folder_stream(spark, src, clicks.schema, max_files_per_trigger=1)
        run_until_done(keyvalue.stream_hash_updates(stream, run.sub("updates"), run.checkpoint,
                                                    available_now=True))
    updates = read_batches(spark, run.sub("updates"), "batch_id bigint, user_key string, url string")
    got = keyvalue.hash_from_updates(prior, updates)
    want = keyvalue.upsert(prior, keyvalue.latest_by_key(clicks))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert updates.select("batch_id").distinct().count() == 3


def test_union_watermark_follows_the_slower_input(spark):
    from eventide.streaming.union import union_click_streams

    fast_src = tempfile.mkdtemp(prefix="fast-", dir="/tmp")
    slow_src = tempfile.mkdtemp(prefix="slow-", dir="/tmp")
    schema = "user_key string, url string, ts_ms bigint"
    spark.createDataFrame([("a", "./x", 900_000)], schema).write.mode("append").parquet(fast_src)
    spark.createDataFrame([("b", "./y", 950_000)], schema).write.mode("append").parquet(fast_src)
    # Made-up topic records for the test.
    records = spark.createDataFrame([(0, 1, "c, ./z, 200000"), (0, 2, "d, ./w, 300000")],
                                    "kpartition int, koffset bigint, value string")
    records.write.mode("append").parquet(slow_src)
    events_schema = spark.read.parquet(fast_src).schema
    merged = union_click_streams(folder_stream(spark, fast_src, events_schema, max_files_per_trigger=1),
                                 folder_stream(spark, slow_src, records.schema, max_files_per_trigger=1),
                                 delay="0 seconds")
    run = StreamRun(spark, "test-union")
    query = to_parquet(merged.drop("ts"), run.data, run.checkpoint)
    run_until_done(query)
    rows = read_parquet(spark, run.data, "source string, user_key string, url string, ts_ms bigint")
    assert sorted(r.source for r in rows.collect()) == ["events", "events", "feed", "feed"]
    marks = [p["eventTime"].get("watermark") for p in query.recentProgress if p.get("eventTime")]
    # After the first batch the typed clicks are at 900 s and the feed at 300 s:
    # the merged watermark stops at the slower input.
    assert marks[-1].startswith("1970-01-01T00:05:00")
    assert max(marks) <= "1970-01-01T00:05:00.000Z"


def test_stream_fold_equals_batch_running_values(spark, data_root):
    from eventide.operators import running, transforms
    from eventide.streaming.stateful import stream_running_fold

    folder = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(os.path.join(folder, "text_lines.parquet"))
    words = transforms.tokenize(lines).withColumn("n", F.lit(1).cast("bigint"))
    src = tempfile.mkdtemp(prefix="words-", dir="/tmp")
    lo, hi = words.agg(F.min("line_id"), F.max("line_id")).first()
    mid = (lo + hi) // 2
    words.where(F.col("line_id") <= mid).coalesce(1).write.mode("append").parquet(src)
    run = StreamRun(spark, "test-fold")
    schema = "word string, line_id bigint, pos int, n bigint"

    def go():
        stream = folder_stream(spark, src, words.schema, max_files_per_trigger=1)
        folded = stream_running_fold(stream, "word", ["line_id", "pos"], ["n"],
                                     lambda a, b: (a[0] + b[0],), schema)
        run_until_done(to_parquet(folded, run.data, run.checkpoint))

    go()
    words.where(F.col("line_id") > mid).coalesce(1).write.mode("append").parquet(src)
    go()
    got = read_parquet(spark, run.data, schema)
    want = running.running_word_count(words).select("word", "line_id", "pos", "n")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    clicks = _clicks(spark, data_root).select("seq", "user_key", "url", "ts_ms").where(
        F.col("user_key").isNotNull())
    src2 = tempfile.mkdtemp(prefix="maxes-", dir="/tmp")
    _stage(spark, clicks, src2, 2)
    run2 = StreamRun(spark, "test-fold-max")

    def keep_first_url_and_max(acc, row):
        times = [t for t in (acc[1], row[1]) if t is not None]
        return (acc[0], max(times) if times else None)

    stream = folder_stream(spark, src2, clicks.schema, max_files_per_trigger=1)
    folded = stream_running_fold(stream, "user_key", ["seq"], ["url", "ts_ms"], keep_first_url_and_max,
                                 "user_key string, seq bigint, url string, ts_ms bigint")
    run_until_done(to_parquet(folded, run2.data, run2.checkpoint))
    got = read_parquet(spark, run2.data, "user_key string, seq bigint, url string, ts_ms bigint")
    want = running.running_max_time(clicks).select("user_key", "seq", "url", F.col("max_ts_ms").alias("ts_ms"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_word_count_stream_restarts_without_double_counting(spark, data_root):
    from eventide.plans import basics, streams

    folder = os.path.join(data_root, "sf0.001")
    target = tempfile.mkdtemp(prefix="words-", dir="/tmp")
    first = streams.stream_word_count(spark, folder, target=target)
    again = streams.stream_word_count(spark, folder, target=target)
    want = basics.word_count(spark, folder)
    for got in (first, again):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_jobs_resume_without_duplicates(spark, data_root):
    from eventide.plans import streams

    folder = os.path.join(data_root, "sf0.001")
    jobs = [streams.stream_url_views, streams.stream_unique_visitors, streams.stream_window_sum,
            streams.stream_user_sessions, streams.stream_cogroup_window, streams.stream_interval_join,
            streams.stream_split_routes, streams.stream_running_click_count]
    for job in jobs:
        target = tempfile.mkdtemp(prefix="resume-", dir="/tmp")
        first = sorted(map(str, job(spark, folder, target=target).collect()))
        again = sorted(map(str, job(spark, folder, target=target).collect()))
        assert first == again and first, job.__name__


@pytest.mark.parametrize("job, batch", [
    (streams.stream_running_click_count, ordered.running_click_count),
    (streams.stream_running_leader, ordered.running_leader),
    (streams.stream_running_max_time, ordered.running_max_time),
    (streams.stream_window_count_full, windowed.window_count_full),
    (streams.stream_window_count_sliding, windowed.window_count_sliding)])
def test_checkpoint_alone_continues_running_values(spark, data_root, job, batch):
    clicks = _clicks(spark, data_root)
    mid = clicks.approxQuantile("seq", [0.5], 0.01)[0]
    folder = tempfile.mkdtemp(prefix="restored-", dir="/tmp")
    _stage(spark, clicks.where(F.col("seq") <= mid), f"{folder}/click_events.parquet", 1)
    first, restored = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    early = job(spark, folder, target=first).collect()
    shutil.copytree(f"{first}/checkpoint", f"{restored}/checkpoint")
    _stage(spark, clicks.where(F.col("seq") > mid), f"{folder}/click_events.parquet", 1)
    late = job(spark, folder, target=restored).collect()
    assert early and late and sorted(early + late) == sorted(batch(spark, folder).collect())


def test_lost_values_stop_the_query(spark, data_root):
    folder, target = (tempfile.mkdtemp(prefix="lost-", dir="/tmp") for _ in range(2))
    _stage(spark, _clicks(spark, data_root).limit(50), f"{folder}/click_events.parquet", 1)
    streams.stream_running_click_count(spark, folder, target)
    os.rename(f"{target}/checkpoint/kept", f"{target}/elsewhere")
    _stage(spark, _clicks(spark, data_root).limit(50), f"{folder}/click_events.parquet", 1)
    with pytest.raises(Exception, match="restore the whole checkpoint"):
        streams.stream_running_click_count(spark, folder, target)


def test_joined_rows_wait_in_a_table_until_the_watermark_passes(spark):
    day = 86_400_000
    folder, target = (tempfile.mkdtemp(prefix="pairs-", dir="/tmp") for _ in range(2))
    steps = [([("o1", "u", 1_000)], [(1, "u", "./a", 2_000), (2, "u", "./b", 9 * day)]),
             ([("o2", "u", 9 * day)], [(3, "u", "./c", 4_000)]),
             ([("o3", "v", 9 * day)], [(4, "u", "./d", 9 * day + 1)])]
    for orders, clicks in steps:
        spark.createDataFrame(orders, "order_id string, user_key string, ts_ms bigint").write.mode(
            "append").parquet(f"{folder}/shop_orders.parquet")
        spark.createDataFrame(clicks, "seq bigint, user_key string, url string, ts_ms bigint").write.mode(
            "append").parquet(f"{folder}/click_events.parquet")
        found = streams.stream_join_window(spark, folder, target)
    assert sorted((r.order_id, r.click_seq) for r in found.collect()) == [("o1", 1), ("o1", 3), ("o2", 2), ("o2", 4)]
    waiting = spark.read.parquet(f"{target}/checkpoint/kept/waiting/batch_id=2")
    assert waiting.agg(F.min("ts_ms")).first()[0] == 9 * day
