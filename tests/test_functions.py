"""Column functions: parsing, rendering, tokens and window bounds on small rows."""

from pyspark.sql import functions as F
from eventide.functions.text import tokens
from eventide.functions.time import window_start


def test_tokens_follow_single_space_rules(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("   ",), ("a\tb  ",), ("hello world",),
                                ("a \u2028",), ("b \n",)], "v string")
    got = [r[0] for r in df.select(tokens("v")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb"], ["hello", "world"],
                   ["a", "\u2028"], ["b", "\n"]]


def test_window_start_boundaries_and_offsets(spark):
    df = spark.createDataFrame([(9999,), (10000,), (-1,), (0,)], "t bigint")
    got = [r[0] for r in df.select(window_start("t", 10000)).collect()]
    assert got == [0, 10000, -10000, 0]
    day = 86_400_000
    # 2025-06-02 15:59:59.999 UTC is still the UTC+8 day that began 2025-06-01 16:00 UTC.
    t = 1748879999999
    start = spark.range(1).select(window_start(F.lit(t), day, -8 * 3_600_000)).first()[0]
    assert start == 1748793600000
