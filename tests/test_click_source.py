"""The live click source: same clicks as the generated table, at a set rate, across restarts."""

import tempfile
import time

from eventide.plans import ingest, streams
from eventide.sources.click_source import ClickReader, ClickSource
from eventide.streaming.runner import read_parquet, run_until_done, to_parquet

SCHEMA = "seq bigint, user_key string, url string, ts_ms bigint"


def test_stream_equals_generated_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got, want = streams.stream_generate_clicks(spark, folder), ingest.generate_clicks(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_restarted_stream_repeats_and_skips_no_click(spark):
    spark.dataSource.register(ClickSource)
    base = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    for rows in (40, 40, 100):
        clicks = spark.readStream.format("generated_clicks").option("rows", rows).option("clicks_per_second", 0).load()
        run_until_done(to_parquet(clicks, f"{base}/data", f"{base}/checkpoint"))
        assert sorted(r.seq for r in read_parquet(spark, f"{base}/data", SCHEMA).collect()) == list(range(rows))


def test_rate_sets_when_clicks_appear():
    reader = ClickReader({"clicks_per_second": "5", "began_ms": str(int(time.time() * 1000) - 60_000), "rows": "1000"})
    assert 300 <= reader.latestOffset()["clicks"] <= 310
    parts = reader.partitions({"clicks": 290}, {"clicks": 300})
    assert [row[0] for p in parts for row in reader.read(p)] == list(range(290, 300))
