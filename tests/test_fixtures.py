"""Small hand-made inputs with known results for the operators."""

from pyspark.sql import functions as F

from eventide.operators import joins, metrics, routing, running, transforms, windows
from eventide.sinks import search
from eventide.sources.rows import rows_table

CLICK = "user_key string, url string, ts_ms bigint"
ORDER = "user_key string, order_id string, ts_ms bigint"


def clicks(spark, rows):
    return rows_table(spark, rows, CLICK)


def test_word_count_and_running_word_count(spark):
    lines = spark.createDataFrame([(0, "hello world"), (1, "hello spark"), (2, "hello java")],
                                  "line_id bigint, value string")
    words = transforms.tokenize(lines)
    counts = {r.word: r.n for r in transforms.word_count(words).collect()}
    assert counts == {"hello": 3, "world": 1, "spark": 1, "java": 1}
    run = running.running_word_count(words).orderBy("line_id", "pos").collect()
    assert [r.n for r in run] == [1, 1, 2, 1, 3, 1]
    run_blocked = running.running_word_count(words, rows_per_block=1).orderBy("line_id", "pos").collect()
    assert [r.n for r in run_blocked] == [1, 1, 2, 1, 3, 1]


def test_append_suffix(spark):
    lines = spark.createDataFrame([(0, "red sky"), (1, "")], "line_id bigint, value string")
    assert [r.value for r in transforms.append_suffix(lines).orderBy("line_id").collect()] == ["red sky1", "1"]


def test_filters_and_flatten(spark):
    df = clicks(spark, [("mary", "./home", 3000), ("bob", "./cart", 1000), ("Mary", "./home%_", 5)])
    assert [r.seq for r in transforms.filter_equals(df, "user_key", "mary").collect()] == [0]
    assert [r.seq for r in transforms.filter_contains(df, "url", "home").collect()] == [0, 2]
    assert [r.seq for r in transforms.filter_contains(df, "url", "%_").collect()] == [2]
    flat = transforms.flatten_fields(df, "seq", ["user_key", "url"]).orderBy("seq", "pos").collect()
    assert [r.value for r in flat][:4] == ["mary", "./home", "bob", "./cart"]


def test_custom_partitions_place_rows(spark):
    df = clicks(spark, [(u, "./a", 1) for u in ["mary", "bob", "du", "jack", "alice", None]])
    target = routing.users_to_partition("user_key", ["mary", "bob"], 0, 1)
    out = routing.partition_by_rule(df, target, 4).orderBy("seq").collect()
    assert [r.partition for r in out] == [0, 0, 1, 1, 1, 1]


def shuffled_bytes(df) -> int:
    """Bytes that the last exchange of an executed plan wrote."""
    node = df._jdf.queryExecution().executedPlan()
    while not node.nodeName().startswith("Exchange"):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        else:
            node = node.plan() if "QueryStage" in node.nodeName() else node.children().apply(0)
    return node.metrics().apply("dataSize").value()


def test_custom_partitions_move_few_bytes(spark):
    users = F.concat(F.lit("user_"), F.col("id") * 7919 % 1000)
    df = spark.range(0, 200_000, 1, 2).select((F.col("id") * 512).alias("seq"), users.alias("user_key"))
    out = routing.partition_by_rule(df, routing.users_to_partition("user_key", ["user_5"], 0, 1), 4)
    assert len(out.collect()) == 200_000
    assert shuffled_bytes(out) < 5 * 200_000


def test_custom_partitions_keep_rows_whole(spark, monkeypatch):
    monkeypatch.setattr(routing, "BLOCK_BYTES", 1)
    df = spark.sql("""SELECT id % 3 AS k, id AS k, IF(id % 2 = 0, NULL, array(named_struct('a', id, 'b', 'x'))) AS s,
                      timestamp_micros(id) AS t, CAST(id AS DECIMAL(20, 2)) AS d, NULL AS v FROM range(50)""")
    rows = df.collect()
    out = routing.partition_by_rule(df, F.lit(2), 4)
    assert sorted(map(repr, map(tuple, out.collect()))) == sorted(repr((*r, 2)) for r in rows)
    assert routing.partition_by_rule(df.limit(0), F.lit(2), 4).count() == 0


def test_routes_partition_the_input(spark):
    df = clicks(spark, [("Bob", "./a", 1), ("Mary", "./b", 2), ("bob", "./c", 3), (None, "./d", 4), (" Bob", "./e", 5)])
    routed = routing.route(df, [("bob", routing.user_is("Bob")), ("mary", routing.user_is("Mary"))])
    assert [r.route for r in routed.orderBy("seq").collect()] == ["bob", "mary", "main", "main", "main"]
    assert routing.route_output(routed, "bob").count() == 1


def test_running_count_and_leader_fixture(spark):
    users = ["mary", "bob", "alice", "alice", "alice", "alice", "bob", "bob", "bob", "bob"]
    df = clicks(spark, [(u, "/home", 1000) for u in users])
    for rpb in (None, 1, 3):
        counts = running.running_count(df, rows_per_block=rpb).orderBy("seq").collect()
        assert [r.n for r in counts] == [1, 1, 1, 2, 3, 4, 2, 3, 4, 5]
        leaders = running.running_leader(df, rows_per_block=rpb).orderBy("seq").collect()
        assert [r.leader for r in leaders] == ["mary", "bob", "alice", "alice", "alice", "alice",
                                               "alice", "alice", "bob", "bob"]


def test_running_max_keeps_first_url(spark):
    df = clicks(spark, [("mary", "./home", 1000), ("mary", "./cart", 2000), ("mary", "./x", 500)])
    out = running.running_max_time(df).orderBy("seq").collect()
    assert [(r.url, r.max_ts_ms) for r in out] == [("./home", 1000), ("./home", 2000), ("./home", 2000)]


def test_sessions_merge_touching_intervals(spark):
    df = clicks(spark, [("u", "./a", 1000), ("u", "./a", 101000), ("u", "./a", 201001)])
    for rpb in (None, 1):
        got = sorted((r.session_start_ms, r.session_end_ms, r.n)
                     for r in windows.session_windows(df, "user_key", "ts_ms", 100_000, "seq",
                                                      rows_per_block=rpb).collect())
        assert got == [(1000, 201000, 2), (201001, 301001, 1)]


def test_window_metrics_small_cases(spark):
    df = clicks(spark, [("a", "./x", 1000), ("a", "./x", 1001), ("b", "./y", 1500)])
    mean = metrics.user_mean_time(df.where(F.col("user_key") == "a"), 10_000).first()
    assert mean.mean_ts_ms == 1000
    ratio = metrics.views_per_visitor(df, 10_000).first()
    assert (ratio.pv, ratio.uv, ratio.ratio) == (3, 2, 1.5)
    nums = spark.createDataFrame([(1, 8), (2, 1), (3, 4), (4, 3)], "ts_ms bigint, num int")
    med = metrics.window_median(nums, 10_000).first()
    assert (list(med.nums), med.median) == ([1, 3, 4, 8], 3.5)
    extreme = spark.createDataFrame([(1, 2147483647), (2, 2147483647)], "ts_ms bigint, num int")
    assert metrics.window_sum(extreme, 10_000).first().total == 4294967294


def test_orders_and_clicks_joins(spark):
    orders = spark.createDataFrame([("Mary", "order-1", 5000), ("Alice", "order-2", 5000),
                                    ("Bob", "order-3", 20000), ("Alice", "order-4", 20000),
                                    ("Cary", "order-5", 51000)], ORDER)
    cl = clicks(spark, [("Bob", "./cart", 2000), ("Alice", "./prod?id=100", 3000),
                        ("Alice", "./prod?id=200", 3500), ("Bob", "./prod?id=2", 2500),
                        ("Alice", "./prod?id=300", 36000), ("Bob", "./home", 30000),
                        ("Bob", "./prod?id=1", 23000), ("Bob", "./prod?id=3", 33000)])
    pairs = sorted((r.order_id, r.click_ts_ms) for r in joins.interval_join(orders, cl).collect())
    assert pairs == [("order-2", 3000), ("order-2", 3500), ("order-3", 23000), ("order-3", 30000)]
    pairs_small_buckets = joins.interval_join(orders, cl, bucket_ms=1000).count()
    assert pairs_small_buckets == 4
    win = [(r.order_id, r.click_ts_ms) for r in joins.window_join(orders, cl, 5000).collect()]
    assert win == [("order-3", 23000)]
    groups = joins.cogroup_window(orders, cl, 1000).collect()
    assert len(groups) == 11
    assert all(len(g.order_ids) + len(g.click_seqs) > 0 for g in groups)
    counts = {r.order_id: r.clicks for r in joins.order_click_counts(orders, cl).collect()}
    assert counts == {"order-1": 0, "order-2": 2, "order-3": 2, "order-4": 0, "order-5": 0}
    counts_blocked = {r.order_id: r.clicks
                      for r in joins.order_click_counts(orders, cl, rows_per_block=2).collect()}
    assert counts_blocked == counts


def test_sliding_windows_with_uneven_slide(spark):
    df = clicks(spark, [("u", "./a", 7_000), ("u", "./a", 10_500)])
    out = windows.count_per_window(df, ["user_key"], "ts_ms", 10_000, slide_ms=3_000)
    got = sorted((r.window_start_ms, r.n) for r in out.collect())
    want = sorted((s, sum(1 for t in (7_000, 10_500) if s <= t < s + 10_000))
                  for s in range(-3_000, 12_000, 3_000))
    assert got == [w for w in want if w[1] > 0]
