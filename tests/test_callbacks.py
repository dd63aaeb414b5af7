"""Caller-function operators equal their built-in twins, including blocked folds."""

from pyspark.sql import functions as F
from pyspark.util import PythonEvalType

from eventide.operators import routing, running, udf, windows
from eventide.operators.windows import END, START, assign_tumbling
from eventide.plans import callbacks
from eventide.sources.rows import rows_table


def test_blocked_fold_equals_running_count(spark):
    users = ["hot"] * 40 + ["a", "b"] * 5
    df = rows_table(spark, [(u, "./x", i) for i, u in enumerate(users)], "user_key string, url string, ts_ms bigint")
    with_one = df.withColumn("n", F.lit(1).cast("bigint"))
    want = running.running_count(df).select("seq", "user_key", "n")
    for rpb in (None, 3, 7):
        got = udf.fold_running(with_one, ["user_key"], ["seq"], ["n"], callbacks.add_counts,
                               associative=True, rows_per_block=rpb).select("seq", "user_key", "n")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_any_function_folds_alike_at_every_size(spark):
    rows = [(u % 2, i, i) for i, u in enumerate(range(1000))]
    df = spark.createDataFrame(rows, "k int, seq bigint, n bigint")
    first_plus_one = lambda acc, row: (acc[0] + 1,)
    for rows_per_block in (None, 10):
        got = udf.fold_running(df, ["k"], ["seq"], ["n"], first_plus_one, rows_per_block=rows_per_block)
        assert {r.k: r.n for r in got.groupBy("k").agg(F.max("n").alias("n")).collect()} == {0: 499, 1: 500}


def test_keys_are_folded_in_one_walk_even_without_a_key(spark):
    rows = [(k, i) for i, k in enumerate([None, 1, None, 2, 1, None, 2, None, 1] * 4)]
    df = spark.createDataFrame(rows, "k int, seq bigint").withColumn("n", F.lit(1).cast("bigint"))
    want = [(i, sum(k == other for other, _ in rows[:i + 1])) for i, (k, _) in enumerate(rows)]
    for rows_per_block in (None, 5):
        got = udf.fold_running(df, ["k"], ["seq"], ["n"], callbacks.add_counts,
                               associative=True, rows_per_block=rows_per_block)
        assert sorted((r.seq, r.n) for r in got.collect()) == want
        assert "FlatMapGroupsInPandas" not in got._jdf.queryExecution().toString()


def test_accumulator_equals_builtin_mean(spark):
    rows = [("u", "./x", t) for t in (1000, 1001, 1002, 15000, 15001)] + [("v", "./y", 3)]
    df = rows_table(spark, rows, "user_key string, url string, ts_ms bigint")
    windowed = assign_tumbling(df, "ts_ms", 10_000).withColumn("offset", F.col("ts_ms") - F.col(START))
    out = udf.aggregate_with(windowed, ["user_key", START, END], ["offset"], callbacks.MEAN_TIME,
                             "total decimal(38,0), cnt bigint", "n bigint, mean_offset bigint")
    got = sorted((r.user_key, r[START] + r.mean_offset, r.n) for r in out.collect())
    assert got == [("u", 1001, 3), ("u", 15000, 2), ("v", 3, 1)]


def test_query_params_rows(spark):
    df = spark.createDataFrame([(1, "./prod?id=7&ref=x"), (2, "./home"), (3, None), (4, "./s?q")],
                               "seq bigint, url string")
    out = udf.flat_map(df, callbacks.query_params, "seq bigint, tag string, pos int, name string, value string")
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "param", 0, "id", "7"), (1, "param", 1, "ref", "x"), (4, "param", 0, "q", "")]


def test_cogroup_process(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, x bigint")
    right = spark.createDataFrame([("a", 10), ("c", 30)], "k string, y bigint")

    def sizes(lp, rp):
        import pandas as pd
        key = lp["k"].iloc[0] if len(lp) else rp["k"].iloc[0]
        return pd.DataFrame({"k": [key], "nl": [len(lp)], "nr": [len(rp)]})

    out = udf.process_cogroups(left, right, ["k"], sizes, "k string, nl long, nr long")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 2, 1), ("b", 1, 0), ("c", 0, 1)]


def test_scalar_callback_as_gap_partition_and_time(spark):
    import pandas as pd

    from eventide.plans.windowed import dynamic_gap

    rows = [("u", "./a", t) for t in (0, 5_000, 40_000, 49_000, 130_000)] + [("v", "./b", 7)]
    df = rows_table(spark, rows, "user_key string, url string, ts_ms bigint")

    def gap_of(ts: pd.Series) -> pd.Series:
        return 1000 * (10 + ts % 50)

    gap = udf.scalar(gap_of, "bigint")
    got = windows.session_windows(df, "user_key", "ts_ms", gap(F.col("ts_ms")), "seq")
    want = windows.session_windows(df, "user_key", "ts_ms", dynamic_gap(), "seq")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

    def bucket(users: pd.Series) -> pd.Series:
        return (users == "u").astype("int32")

    placed = routing.partition_by_rule(df, udf.scalar(bucket, "int")(F.col("user_key")), 2)
    assert {(r.user_key, r.partition) for r in placed.collect()} == {("u", 1), ("v", 0)}

    def shift(ts: pd.Series) -> pd.Series:
        return ts + 10_000

    shifted = df.withColumn("ts_ms", udf.scalar(shift, "bigint")(F.col("ts_ms")))
    views = windows.count_per_window(shifted, ["user_key"], "ts_ms", 10_000)
    assert sorted((r.user_key, r.window_start_ms) for r in views.collect())[0] == ("u", 10_000)


def test_process_aggregated_windows(spark):
    nums = spark.createDataFrame([(1, 8), (2, 1), (11_000, 4)], "ts_ms bigint, num int")

    def spread(pdf):
        out = pdf[[START, END]].copy()
        out["spread"] = pdf["hi"] - pdf["lo"]
        return out

    got = udf.process_aggregated(nums, [], "ts_ms", 10_000, [F.min("num").alias("lo"), F.max("num").alias("hi")],
                                 spread, f"{START} bigint, {END} bigint, spread int")
    assert sorted(tuple(r) for r in got.collect()) == [(0, 10_000, 7), (10_000, 20_000, 0)]


def test_table_function_walks_a_key_across_batches_with_the_cost_of_a_call_per_row(spark):
    def numbered(state, row):
        state["n"] = state.get("n", 0) + 1
        assert row["v"] == row.v == row[1] and row.asDict() == {"k": row.k, "v": row.v}
        return [(row.k, row.v, state["n"])] * (row.v % 2)

    rows = spark.range(25_000).selectExpr("if(id % 5 = 0, 'b', 'a') AS k", "id AS v")
    seen, want = {"a": 0, "b": 0}, set()
    for v in range(25_000):
        k = "a" if v % 5 else "b"
        seen[k] += 1
        if v % 2:
            want.add((k, v, seen[k]))
    for keys, parts in (([], "PARTITION BY k ORDER BY v"), (["k"], "PARTITION BY length(k) ORDER BY (k, v)")):
        walk = udf.rows_with_state(numbered, "k string, v bigint, n bigint", *keys)
        assert walk.evalType == PythonEvalType.SQL_ARROW_UDTF  # rows are not handed over one by one
        spark.udtf.register("numbered", walk)
        got = spark.sql("SELECT * FROM numbered(TABLE({rows}) " + parts + ")", rows=rows).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want
