"""Laws of jobs whose output is not fixed exactly: bounds, shares, co-location."""

import os

from pyspark.sql import functions as F

from eventide.plans import basics, ingest, windowed


def _folder(data_root, name="sf0.01"):
    return os.path.join(data_root, name)


def test_approx_unique_visitors_within_bound(spark, data_root):
    f = _folder(data_root)
    est = windowed.approx_unique_visitors(spark, f)
    exact = windowed.views_per_visitor(spark, f, 3_600_000).select(
        "window_start_ms", F.col("pv").alias("pv_exact"), "uv")
    joined = est.join(exact, "window_start_ms").collect()
    assert len(joined) == est.count() == exact.count()
    for r in joined:
        assert r.pv == r.pv_exact
        assert abs(r.uv_est - r.uv) <= max(2, 0.05 * r.uv)


def test_approx_median_rank_within_bound(spark, data_root):
    f = _folder(data_root)
    est = {r.window_start_ms: (r.n, r.median_est) for r in windowed.approx_window_median(spark, f).collect()}
    nums = (spark.read.parquet(f"{f}/timed_numbers.parquet")
            .where(F.col("ts_ms").isNotNull() & F.col("num").isNotNull())
            .withColumn("w", F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000)))
            .groupBy("w").agg(F.sort_array(F.collect_list("num")).alias("v")).collect())
    assert len(nums) == len(est)
    for r in nums:
        n, m = est[r.w]
        values = list(r.v)
        assert n == len(values)
        mid = (n + 1) // 2
        ranks = [i + 1 for i, x in enumerate(values) if x == m]
        assert ranks and min(abs(k - mid) for k in ranks) <= max(1, 0.01 * n)


def test_generators_are_reproducible_and_uniform(spark, data_root):
    f = _folder(data_root, "sf0.1")
    a = ingest.generate_clicks(spark, f, seed=7)
    b = ingest.generate_clicks(spark, f, seed=7).repartition(13)
    assert a.exceptAll(b).count() == 0
    n = a.count()
    assert n == spark.read.parquet(f"{f}/click_events.parquet").count()
    for col, k in (("user_key", 4), ("url", 2)):
        for r in a.groupBy(col).count().collect():
            assert abs(r["count"] / n - 1 / k) < 0.01
    nums = ingest.generate_timed_ints(spark, f, seed=7)
    m = nums.count()
    shares = {r.num: r["count"] / m for r in nums.groupBy("num").count().collect()}
    assert set(shares) == set(range(9)) and all(abs(s - 1 / 9) < 0.01 for s in shares.values())
    ints = ingest.generate_parallel_ints(spark, f, producers=3, seed=7)
    stats = ints.agg(F.count(F.lit(1)), F.min("num"), F.max("num"), F.countDistinct("producer")).first()
    assert stats[0] == 3 * m and stats[1] < -2**30 and stats[2] > 2**30 and stats[3] == 3


def test_partition_by_user_colocates(spark, data_root):
    out = basics.partition_by_user(spark, _folder(data_root, "odd"), n=5)
    per_user = out.groupBy("user_key").agg(F.countDistinct("partition").alias("p"),
                                           F.max("partition").alias("hi"))
    assert per_user.where((F.col("p") > 1) | (F.col("hi") > 4)).count() == 0
    nulls = out.where(F.col("user_key").isNull()).select("partition").distinct().count()
    assert nulls <= 1


def test_generator_stream_gives_the_table_rows(spark):
    import tempfile

    from eventide.sources import generate
    from eventide.streaming.runner import StreamRun, read_parquet, run_until_done, to_parquet

    run = StreamRun(spark, "test-generate", base=tempfile.mkdtemp(prefix="gen-", dir="/tmp"))
    stream = generate.clicks_from_ids(generate.micro_batch_ids(spark, 400, partitions=3), seed=9,
                                      start_ms=1_000)
    run_until_done(to_parquet(stream, run.data, run.checkpoint))
    got = read_parquet(spark, run.data, "seq bigint, user_key string, url string, ts_ms bigint")
    want = generate.generate_clicks(spark, 400, seed=9, start_ms=1_000)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_results_do_not_depend_on_partition_count(spark, data_root):
    from eventide.plans import ordered, paired, reports

    f = _folder(data_root, "odd")
    jobs = [windowed.url_views, windowed.user_sessions, windowed.window_median, ordered.running_leader,
            ordered.classify_lateness, paired.order_click_counts, reports.top_urls_hourly]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(str, job(spark, f).collect())) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for job, a, b in zip(jobs, *results):
        assert a == b, job.__name__
