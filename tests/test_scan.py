"""The blocked prefix scan equals the plain window on hot keys and odd rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators import scan
from eventide.operators.scan import Agg, dense_position, running


def _rows(spark):
    # One hot key holds most rows; order values are sparse and not dense.
    data = [(i * 7 + (i % 3), "hot" if i % 3 else f"k{i % 11}", (i * 37) % 101 if i % 13 else None)
            for i in range(600)]
    return spark.createDataFrame(data, "seq bigint, k string, v bigint")


def test_blocked_scan_equals_window(spark):
    df = _rows(spark)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    we = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("seq", F.count(F.lit(1)).over(w).alias("c"), F.max("v").over(w).alias("m"),
                     F.sum("v").over(we).alias("s")).orderBy("seq").collect()
    for rpb in (1, 7, 50, 10_000):
        inc = running(df, ["k"], ["seq"], [Agg("c", F.lit(1), "count"), Agg("m", F.col("v"), "max")],
                      rows_per_block=rpb)
        exc = running(df, ["k"], ["seq"], [Agg("s", F.col("v"), "sum")], inclusive=False,
                      rows_per_block=rpb)
        got = inc.join(exc.select("seq", "s"), "seq").select("seq", "c", "m", "s").orderBy("seq").collect()
        assert got == want, rpb


def test_global_scan_and_dense_position(spark):
    df = _rows(spark)
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.max("v").over(w).alias("m")).orderBy("seq").collect()
    for rpb in (1, 33, 10_000):
        got = running(df, [], ["seq"], [Agg("m", F.col("v"), "max")], rows_per_block=rpb)
        assert got.select("seq", "m").orderBy("seq").collect() == want
        pos = dense_position(df, "seq", rows_per_block=rpb).orderBy("seq").collect()
        assert [r.pos for r in pos] == list(range(600))


def test_global_scan_broadcasts_bounded_carry(spark):
    df = _rows(spark)
    plan = running(df, [], ["seq"], [Agg("m", F.col("v"), "max")], rows_per_block=50)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_blocks_hold_equal_counts_when_values_bunch(spark):
    from eventide.operators.scan import BLOCK, plan_blocks

    # 80 % of the rows fall in 1 % of the value range, as in a traffic spike.
    spike = [(1_000_000 + i,) for i in range(8000)]
    spread = [(i * 50_000,) for i in range(2000)]
    df = spark.createDataFrame(spike + spread, "t bigint")
    plan = plan_blocks(df, "t", rows_per_block=500)
    sizes = [r["count"] for r in plan.assign(df, "t").groupBy(BLOCK).count().collect()]
    assert sum(sizes) == 10_000
    assert plan.blocks >= 18 and max(sizes) <= 2 * 500
    ordered = plan.assign(df, "t").groupBy(BLOCK).agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    ranges = sorted((r[BLOCK], r.lo, r.hi) for r in ordered.collect())
    assert all(a[2] < b[1] for a, b in zip(ranges, ranges[1:]))


def test_blocks_split_a_burst_narrower_than_a_bin(spark):
    from eventide.operators.scan import BLOCK, plan_blocks

    # 8,000 rows within 4,000 consecutive values, 2,000 rows spread over 2^40.
    burst = [(1_000_000 + i // 2,) for i in range(8000)]
    spread = [(i * (1 << 29),) for i in range(2000)]
    df = spark.createDataFrame(burst + spread, "t bigint")
    plan = plan_blocks(df, "t", rows_per_block=500)
    sizes = [r["count"] for r in plan.assign(df, "t").groupBy(BLOCK).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) <= 2 * 500
    ordered = plan.assign(df, "t").groupBy(BLOCK).agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    ranges = sorted((r[BLOCK], r.lo, r.hi) for r in ordered.collect())
    assert all(a[2] < b[1] for a, b in zip(ranges, ranges[1:]))


def test_one_far_off_value_leaves_blocks_balanced(spark):
    from eventide.operators.scan import BLOCK, plan_blocks

    df = spark.createDataFrame([(i,) for i in range(5000)] + [(2 ** 62,)], "t bigint")
    sizes = [r["count"] for r in plan_blocks(df, "t", rows_per_block=100).assign(df, "t").groupBy(BLOCK).count().collect()]
    assert sum(sizes) == 5001 and max(sizes) <= 150


def test_blocks_without_a_key_stay_small_as_rows_grow(spark, monkeypatch):
    planned, plan = [], scan.plan_blocks
    monkeypatch.setattr(scan, "plan_blocks", lambda *args: planned.append(plan(*args)) or planned[-1])
    rows = spark.range(4_000_000)
    got = running(rows, [], ["id"], [Agg("n", F.lit(1), "count")])
    assert got.where(F.col("n") != F.col("id") + 1).count() == 0
    assert planned[0].blocks >= 8
