"""Activity reports and report lines on tables with nulls and repeated rows, against SQL."""

import os
import tempfile

import pytest

from eventide.plans import activity, report_lines
from tests.compare import compare, duck

JOBS = [
    (activity.archive_clicks_by_day, activity.ARCHIVE_CLICKS_BY_DAY_SQL),
    (activity.attribute_orders, activity.ATTRIBUTE_ORDERS_SQL),
    (activity.audit_topic_delivery, activity.AUDIT_TOPIC_DELIVERY_SQL),
    (activity.page_transitions, activity.PAGE_TRANSITIONS_SQL),
    (activity.peak_open_sessions, activity.PEAK_OPEN_SESSIONS_SQL),
    (activity.user_retention, activity.USER_RETENTION_SQL),
    (report_lines.render_cogroup_lines, report_lines.RENDER_COGROUP_LINES_SQL),
    (report_lines.render_interval_pair_lines, report_lines.RENDER_INTERVAL_PAIR_LINES_SQL),
    (report_lines.render_sum_lines, report_lines.RENDER_SUM_LINES_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_equals_sql(spark, data_root, job, sql):
    folder = os.path.join(data_root, "odd")
    ok, message = compare(job(spark, folder), duck(folder), sql)
    assert ok, message


def _folder(name, rows):
    folder = tempfile.mkdtemp(prefix="rows-")
    rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_median_lines(spark):
    rows = [(i, 1000, n) for i, n in enumerate((8, 1, 4, 3))] + [(9, 10_000, 12_345_678)]
    folder = _folder("timed_numbers", spark.createDataFrame(rows, "seq bigint, ts_ms bigint, num int"))
    lines = {r.window_start_ms: r.line for r in report_lines.render_median_lines(spark, folder).collect()}
    assert lines == {0: "整数串：[1, 3, 4, 8]的中位数是:3.5", 10_000: "整数串：[12345678]的中位数是:1.2345678E7"}


def test_cogroup_lines_keep_copies_and_odd_rows_and_deal_rows_before_gathering(spark, monkeypatch):
    folder = _folder("click_events", spark.createDataFrame(
        [(2, "a", None, 40), (1, "a", "./x", 50), (3, "a", "./z", None), (4, None, "./z", 1), (1, "a", "./w", 60),
         (1, "a", "./w", 60)], "seq bigint, user_key string, url string, ts_ms bigint"))
    spark.createDataFrame([("o", "a", 5), ("o", "a", 10), ("o", "a", 5), (None, "a", 7), ("o", "b", -1), ("o", None, 1)],
                          "order_id string, user_key string, ts_ms bigint").write.parquet(f"{folder}/shop_orders.parquet")
    found = report_lines.render_cogroup_lines(spark, folder)
    event = "Event{user='a', url=%s, timestamp=1970-01-01 00:00:00.%s}"
    events = [event % pair for pair in (("'./w'", "06"), ("'./w'", "06"), ("'./x'", "05"), ("'null'", "04"))]
    assert {(r.user_key, r.window_start_ms): r.line for r in found.collect()} == {
        ("a", 0): f"[(a,null,7), (a,o,10), (a,o,5), (a,o,5)]=>[{', '.join(events)}]", ("b", -1000): "[(b,o,-1)]=>[]"}
    # A task that gathers rows holds them in memory: it gets few of them, and none as text.
    plan = report_lines.render_cogroup_lines(spark, folder)._jdf.queryExecution().executedPlan().toString()
    moved = plan[plan.rindex("Exchange"):]
    assert "Aggregate" in plan and "date_format" not in moved and "Aggregate" not in moved
    monkeypatch.setattr(report_lines, "GATHERED_ROWS", 1)
    assert report_lines.render_cogroup_lines(spark, folder).rdd.getNumPartitions() == 12


def test_a_session_counts_in_every_hour_it_reaches(spark):
    folder = _folder("click_events", spark.createDataFrame(
        [(1, "u", "./x", 3_599_000)], "seq bigint, user_key string, url string, ts_ms bigint"))
    got = sorted(tuple(r) for r in activity.peak_open_sessions(spark, folder).collect())
    assert got == [(0, 3_600_000, 1, 3_599_000), (3_600_000, 7_200_000, 1, 3_600_000)]


def test_archiving_twice_adds_nothing(spark, data_root):
    folder, target = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="archive-")
    first = activity.archive_clicks_by_day(spark, folder, target).count()
    assert activity.archive_clicks_by_day(spark, folder, target).count() == first
    undated = spark.read.parquet(f"{target}/undated")
    assert undated.count() == undated.select("seq").distinct().count()
