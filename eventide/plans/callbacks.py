"""Jobs that run caller functions: scalar, row-emitting, fold, accumulator,
window-process and join-process callbacks.

Each job uses a callback where a team would write one, and has a built-in
twin (named in its docstring) that the tests compare it with.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventide.operators import joins, udf
from eventide.operators.windows import END, START, assign_tumbling
from eventide.sources import tables

CLICK_COLS = ["seq", "user_key", "url", "ts_ms"]


def page_of(urls: pd.Series) -> pd.Series:
    """The page of a url: the path before any query string."""
    return urls.str.split("?", n=1).str[0]


def is_product_page(pages: pd.Series) -> pd.Series:
    return pages.str.startswith("./prod").fillna(False)


def udf_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """Views per page and 10 s window with caller functions as value, predicate and key.

    ``page_of`` gives the grouping key, ``is_product_page`` filters; the
    built-in twin is ``split(url, '?')[0]`` and ``startswith('./prod')``.
    """
    clicks = tables.clicks(spark, folder, "url", "ts_ms").where(
        F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
    page = udf.scalar(page_of, "string")
    product = udf.scalar(is_product_page, "boolean")
    pages = clicks.withColumn("page", page(F.col("url"))).where(product(F.col("page")))
    return (assign_tumbling(pages, "ts_ms", 10_000).groupBy("page", START, END)
            .agg(F.count(F.lit(1)).alias("views")))


UDF_SCALAR_SQL = """
WITH p AS (
  SELECT split_part(url, '?', 1) AS page, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS ws
  FROM click_events WHERE url IS NOT NULL AND ts_ms IS NOT NULL)
SELECT page, ws AS window_start_ms, ws + 10000 AS window_end_ms, count(*) AS views
FROM p WHERE starts_with(page, './prod') GROUP BY 1, 2, 3
"""


def query_params(pdf: pd.DataFrame) -> pd.DataFrame:
    """One tagged row per query parameter of each click's url (none without a query)."""
    rows = []
    for seq, url in pdf[["seq", "url"]].itertuples(index=False, name=None):
        if not isinstance(url, str) or "?" not in url:
            continue
        for pos, part in enumerate(url.split("?", 1)[1].split("&")):
            name, _, value = part.partition("=")
            rows.append((seq, "param", pos, name, value))
    return pd.DataFrame(rows, columns=["seq", "tag", "pos", "name", "value"])


def udtf_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every url query parameter as a tagged row, from a caller's row-emitting function."""
    clicks = tables.clicks(spark, folder, "seq", "url")
    return udf.flat_map(clicks, query_params,
                        "seq bigint, tag string, pos int, name string, value string")


UDTF_ROWS_SQL = """
WITH q AS (
  SELECT seq, string_split(substr(url, strpos(url, '?') + 1), '&') AS parts
  FROM click_events WHERE strpos(url, '?') > 0)
SELECT seq, 'param' AS tag, (i - 1)::INTEGER AS pos,
       split_part(parts[i], '=', 1) AS name,
       CASE WHEN strpos(parts[i], '=') > 0 THEN substr(parts[i], strpos(parts[i], '=') + 1)
            ELSE '' END AS value
FROM q, range(1, len(parts) + 1) r(i)
"""


def add_counts(a: tuple, b: tuple) -> tuple:
    """Reducer of (count,) pairs."""
    return (a[0] + b[0],)


def udf_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Running click count per user, folded in arrival order with a caller's reducer.

    Built-in twin: ``running_click_count``.
    """
    clicks = (tables.clicks(spark, folder, "seq", "user_key").where(F.col("user_key").isNotNull())
              .withColumn("n", F.lit(1).cast("bigint")))
    return udf.fold_running(clicks, ["user_key"], ["seq"], ["n"], add_counts, associative=True).select(
        "seq", "user_key", "n")


MEAN_TIME = udf.Accumulator(
    create=lambda: (0, 0),
    add=lambda acc, row: (acc[0] + int(row[0]), acc[1] + 1),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    result=lambda acc: (acc[1], acc[0] // acc[1]),
)


def udaf_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Mean event time per user and 10 s window through a create/add/merge/result accumulator.

    The accumulator sums offsets from the window start (a Python int, which
    never overflows).  Built-in twin: ``user_mean_time``.
    """
    clicks = (tables.clicks(spark, folder, "user_key", "ts_ms")
              .where(F.col("user_key").isNotNull() & F.col("ts_ms").isNotNull()))
    windowed = assign_tumbling(clicks, "ts_ms", 10_000).withColumn(
        "offset", F.col("ts_ms") - F.col(START))
    out = udf.aggregate_with(windowed, ["user_key", START, END], ["offset"], MEAN_TIME,
                             "total decimal(38,0), cnt bigint", "n bigint, mean_offset bigint")
    return out.select("user_key", START, END, "n",
                      (F.col(START) + F.col("mean_offset")).alias("mean_ts_ms"))


def sorted_median(key: tuple, start: int, end: int, rows: pd.DataFrame) -> list[tuple]:
    """Window process function: the sorted readings and their median."""
    nums = sorted(int(v) for v in rows["num"])
    mid = len(nums) // 2
    median = float(nums[mid]) if len(nums) % 2 else (nums[mid - 1] + nums[mid]) / 2.0
    return [(start, end, nums, median)]


def udf_window_process(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted readings and median per 10 s window from a caller's process function.

    Built-in twin: ``window_median``.
    """
    numbers = tables.timed_numbers(spark, folder, "ts_ms", "num").where(F.col("num").isNotNull())
    return udf.process_windows(numbers, [], "ts_ms", 10_000, sorted_median,
                               f"{START} bigint, {END} bigint, nums array<int>, median double")


def with_delay(pairs: pd.DataFrame) -> pd.DataFrame:
    """Join process function: each matched pair and the click's delay after the order."""
    out = pairs[["order_id", "user_key", "order_ts_ms", "click_seq", "url", "click_ts_ms"]].copy()
    out["delay_ms"] = pairs["click_ts_ms"] - pairs["order_ts_ms"]
    return out


def udf_join_process(spark: SparkSession, folder: str) -> DataFrame:
    """Order-click pairs (-5 s to +10 s) built by a caller's pair function."""
    pairs = joins.interval_join(tables.orders(spark, folder, "order_id", "user_key", "ts_ms"),
                                tables.clicks(spark, folder, *CLICK_COLS), -5_000, 10_000)
    return udf.process_pairs(pairs, with_delay,
                             "order_id string, user_key string, order_ts_ms bigint, click_seq bigint, "
                             "url string, click_ts_ms bigint, delay_ms bigint")


UDF_JOIN_PROCESS_SQL = """
SELECT o.order_id, o.user_key, o.ts_ms AS order_ts_ms, c.seq AS click_seq, c.url,
       c.ts_ms AS click_ts_ms, c.ts_ms - o.ts_ms AS delay_ms
FROM shop_orders o JOIN click_events c
  ON o.user_key = c.user_key AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
"""


def _pair_one_to_one(user: str, start_ms: int, orders: list[dict], clicks: list[dict]) -> list[tuple]:
    """A caller's function: each order, in order of time, takes the latest earlier click that is left."""
    left = sorted((c["ts_ms"], c["seq"]) for c in clicks)
    found = []
    for order in sorted(orders, key=lambda o: (o["ts_ms"], o["order_id"])):
        at = bisect_right(left, (order["ts_ms"], float("inf")))
        found.append((order["order_id"], user, start_ms, left.pop(at - 1)[1] if at else None))
    return found


def udf_cogroup_process(spark: SparkSession, folder: str, size_ms: int = 1_000) -> DataFrame:
    """Each order with a click of its own from the same user and 1 s window, paired by a caller's function."""
    orders = tables.orders(spark, folder, "order_id", "user_key", "ts_ms").dropDuplicates(["order_id"])
    return udf.process_window_cogroups(
        orders, tables.clicks(spark, folder, "seq", "user_key", "ts_ms"), "user_key", "ts_ms", size_ms,
        _pair_one_to_one, "order_id string, user_key string, window_start_ms bigint, click_seq bigint")


def drop_quick_repeats(wait_ms: int = 100_000) -> Callable[[dict, Row], list[tuple]]:
    """A caller's function: emit a click unless its page was emitted less than ``wait_ms`` before."""
    def run(shown: dict, click: Row) -> list[tuple]:
        if click.ts_ms - shown.get(click.url, -float("inf")) < wait_ms:
            return []
        if len(shown) >= 1_000:  # pages whose wait is over need no memory
            for url in [u for u, at in shown.items() if click.ts_ms - at >= wait_ms]:
                del shown[url]
        shown[click.url] = click.ts_ms
        return [(click.seq, click.user_key, click.url, click.ts_ms)]
    return run


def udtf_user_state(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks without quick repeat views of a page, by a table function that SQL calls for every user."""
    spark.udtf.register("without_quick_repeats", udf.rows_with_state(
        drop_quick_repeats(), "seq bigint, user_key string, url string, ts_ms bigint", "user_key"))
    clicks = tables.clicks(spark, folder).where("user_key is not null and url is not null and ts_ms is not null")
    return spark.sql("SELECT * FROM without_quick_repeats(TABLE({clicks}) "
                     "PARTITION BY pmod(hash(user_key), 1000) ORDER BY (user_key, ts_ms, seq))", clicks=clicks)
