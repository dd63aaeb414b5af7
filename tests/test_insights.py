"""Exact ranks, merged visitor summaries, merged sources, and callers' functions with groups and state."""

import random
import tempfile
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from eventide.operators import metrics, scan, udf, windows
from eventide.operators.scan import Agg
from eventide.plans import callbacks, ordered, paired, streams
from eventide.sources import tables
from tests.compare import compare, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (ordered.classify_union_lateness, ordered.CLASSIFY_UNION_LATENESS_SQL),
    (streams.stream_join_window, paired.JOIN_WINDOW_SQL)
    ])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    ok, message = compare(job(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), sql)
    assert ok, message


def test_panes_give_counts_sums_and_maxima_of_uneven_windows(spark):
    rows = [(k, t, t * 7 % 13 - 5) for k in "ab" for t in range(-40, 90, 3)] + [("a", None, 1)]
    df = spark.createDataFrame(rows, "k string, t bigint, v bigint")
    aggs = [Agg("n", F.lit(1), "count"), Agg("total", F.col("v"), "sum"), Agg("top", F.col("v"), "max")]
    for size, slide in ((10, 2), (10, 4), (9, 6)):
        got = windows.sliding_aggregate(df, ["k"], "t", size, slide, aggs).collect()
        want = defaultdict(list)
        for k, t, v in rows[:-1]:
            for start in range(-60, 100):
                if start % slide == 0 and start <= t < start + size:
                    want[k, start].append(v)
        assert {(r.k, r.window_start_ms): (r.n, r.total, r.top) for r in got} == {
            key: (len(v), sum(v), max(v)) for key, v in want.items()}


def test_panes_are_dealt_to_more_tasks_the_more_rows_there_are(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 50)
    df = spark.range(1_000).selectExpr("id % 2 AS k", "id * 70 - 9000 AS t")
    got = windows.sliding_aggregate(df, ["k"], "t", 10, 2, [Agg("n", F.lit(1), "count")])
    assert got.rdd.getNumPartitions() == 20 and got.agg(F.sum("n")).first()[0] == 5_000


def test_neighbours_are_found_across_stretches_with_one_shuffle(spark):
    pick = random.Random(3)
    rows = [(i, pick.choice("ab"), pick.choice("xyz"), pick.randint(-400, 400)) for i in range(500)]
    rows += [(900 + i, "c", "x", t) for i, t in enumerate((0, 5, 10, 16, 200, 205, 195))]  # 100 and 200 open a stretch
    df = spark.createDataFrame(rows, "seq bigint, k string, v string, t bigint")
    found = windows.with_neighbours(df, "k", "t", "seq", 5, before="v", after="seq")
    once = {}
    for seq, k, v, t in rows:
        once.setdefault((k, v, t), seq)
    want = set()
    for key in "abc":
        line = sorted((t, seq, v) for (k, v, t), seq in once.items() if k == key)
        for i, (t, seq, v) in enumerate(line):
            before = line[i - 1] if i and t - line[i - 1][0] <= 5 else (None, None, None)
            after = line[i + 1] if i + 1 < len(line) and line[i + 1][0] - t <= 5 else (None, None, None)
            want.add((seq, key, v, t, before[2], after[1]))
    got = found.collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1


def test_orders_take_one_click_each(spark, data_root):
    folder = f"{data_root}/odd"
    got = callbacks.udf_cogroup_process(spark, folder).collect()
    groups = defaultdict(lambda: ({}, []))
    for r in tables.orders(spark, folder).where("user_key is not null and ts_ms is not null").collect():
        groups[r.user_key, r.ts_ms // 1000][0][r.order_id] = r.ts_ms
    for r in tables.clicks(spark, folder).where("user_key is not null and ts_ms is not null").collect():
        groups[r.user_key, r.ts_ms // 1000][1].append((r.ts_ms, r.seq))
    want = set()
    for (user, second), (orders, clicks) in groups.items():
        for ts, order in sorted((t, o) for o, t in orders.items()):
            near = max((c for c in clicks if c[0] <= ts), default=None)
            if near:
                clicks.remove(near)
            want.add((order, user, second * 1000, near and near[1]))
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_function_is_called_for_groups_with_one_side(spark):
    left = spark.createDataFrame([("a", 5, 2 ** 60 + 1), ("b", 1500, 2), (None, 1, 3)], "k string, t bigint, x bigint")
    right = spark.createDataFrame([("a", 7, "p"), ("a", 8, "q"), ("c", -1, "r")], "k string, t bigint, y string")
    sizes = lambda key, start, one, two: [(key, start, sum(r["x"] for r in one), len(two))]
    got = udf.process_window_cogroups(left, right, "k", "t", 1000, sizes, "k string, s bigint, x bigint, n int")
    assert sorted(map(tuple, got.collect())) == [("a", 0, 2 ** 60 + 1, 2), ("b", 1000, 2, 0), ("c", -1000, 0, 1)]


def test_quick_repeats_are_dropped_per_user(spark, data_root):
    folder, shown, want = f"{data_root}/odd", {}, set()
    clicks = tables.clicks(spark, folder).where("user_key is not null and url is not null and ts_ms is not null").collect()
    for c in sorted(clicks, key=lambda c: (c.ts_ms, c.seq)):
        if c.ts_ms - shown.get((c.user_key, c.url), -1e18) >= 100_000:
            shown[c.user_key, c.url] = c.ts_ms
            want.add(c.seq)
    got = callbacks.udtf_user_state(spark, folder)
    assert got.columns == ["seq", "user_key", "url", "ts_ms"] and sorted(r.seq for r in got.collect()) == sorted(want)
