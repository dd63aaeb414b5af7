"""Session conversion and top-k reports on small rows."""

from pyspark.sql import functions as F

from eventide.operators import conversion, ranking, windows
from eventide.sources.rows import rows_table


def test_orders_fall_in_the_session_they_were_placed_in(spark):
    clicks = rows_table(spark, [("u", "./a", 1000), ("u", "./b", 50_000), ("u", "./c", 400_000),
                                ("v", "./a", 1000)], "user_key string, url string, ts_ms bigint")
    sessions = windows.session_windows(clicks, "user_key", "ts_ms", 100_000, "seq")
    orders = spark.createDataFrame(
        [("o1", "u", 1000), ("o2", "u", 149_999), ("o3", "u", 150_000), ("o4", "u", 450_000),
         ("o5", "w", 1000), ("o6", "v", 999)], "order_id string, user_key string, ts_ms bigint")
    for rpb in (None, 2):
        got = sorted(tuple(r) for r in conversion.orders_in_sessions(sessions, orders,
                                                                      rows_per_block=rpb).collect())
        assert got == [("u", 1000, "o1"), ("u", 1000, "o2"), ("u", 400_000, "o4")]


def test_top_k_equals_plain_ranking(spark):
    rows = [(h, f"./p{i}", (i * 7919) % 23) for h in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "h int, url string, views int")
    order = [F.col("views").desc(), F.col("url")]
    for spread in (1, 4, 64):
        got = ranking.top_k(df, ["h"], order, 5, key="url", spread=spread)
        got = sorted((r.h, r.rank, r.url) for r in got.collect())
        want = []
        for h in range(3):
            ranked = sorted([r for r in rows if r[0] == h], key=lambda r: (-r[2], r[1]))[:5]
            want += [(h, i + 1, r[1]) for i, r in enumerate(ranked)]
        assert got == sorted(want)
