"""Random small inputs against brute force in plain Python.

Inputs are drawn with few keys (so one key is hot), repeated times and
nulls; block sizes are drawn too, so the blocked paths run.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import joins, windows
from eventide.operators.scan import Agg, running

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_st = st.lists(st.tuples(st.sampled_from(["a", "b", "hot", "hot", "hot"]),
                             st.integers(0, 60), st.one_of(st.none(), st.integers(-5, 5))),
                   min_size=1, max_size=60)


@SETTINGS
@given(rows=rows_st, rpb=st.integers(1, 20), inclusive=st.booleans())
def test_running_matches_brute_force(spark, rows, rpb, inclusive):
    data = [(i * 3, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, k string, t bigint, v bigint")
    out = running(df, ["k"], ["seq"], [Agg("s", F.col("v"), "sum"), Agg("m", F.col("v"), "max"),
                                       Agg("c", F.col("v"), "count")],
                  inclusive=inclusive, rows_per_block=rpb)
    got = {r.seq: (r.s, r.m, r.c) for r in out.collect()}
    for seq, k, _, _ in data:
        vals = [v for s2, k2, _, v in data if k2 == k and (s2 <= seq if inclusive else s2 < seq)]
        present = [v for v in vals if v is not None]
        want = (sum(present) if present else None, max(present) if present else None, len(present))
        assert got[seq] == want


def _sessions(times, gap):
    out = []
    for t in sorted(times):
        if out and t <= out[-1][1]:
            out[-1][1] = max(out[-1][1], t + gap)
            out[-1][2] += 1
        else:
            out.append([t, t + gap, 1])
    return [tuple(s) for s in out]


@SETTINGS
@given(rows=rows_st, gap=st.integers(1, 15), rpb=st.integers(1, 20))
def test_sessions_match_brute_force(spark, rows, gap, rpb):
    data = [(i, k, t) for i, (k, t, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, user_key string, ts_ms bigint")
    got = sorted(tuple(r) for r in windows.session_windows(df, "user_key", "ts_ms", gap, "seq",
                                                            rows_per_block=rpb).collect())
    want = []
    for k in sorted({k for _, k, _ in data}):
        want += [(k, *s) for s in _sessions([t for _, k2, t in data if k2 == k], gap)]
    assert got == sorted(want)


@SETTINGS
@given(clicks=rows_st, orders=rows_st, lo=st.integers(-10, 0), hi=st.integers(0, 10),
       bucket=st.integers(1, 25), rpb=st.integers(1, 30))
def test_interval_join_and_counts_match_brute_force(spark, clicks, orders, lo, hi, bucket, rpb):
    c = [(i, k, "./u", t) for i, (k, t, _) in enumerate(clicks)]
    o = [(f"o{i}", k, t) for i, (k, t, _) in enumerate(orders)]
    cdf = spark.createDataFrame(c, "seq bigint, user_key string, url string, ts_ms bigint")
    odf = spark.createDataFrame(o, "order_id string, user_key string, ts_ms bigint")
    pairs = sorted((r.order_id, r.click_seq)
                   for r in joins.interval_join(odf, cdf, lo, hi, bucket_ms=bucket).collect())
    want = sorted((oid, s) for oid, ok, ot in o for s, ck, _, ct in c if ok == ck and ot + lo <= ct <= ot + hi)
    assert pairs == want
    counts = {r.order_id: r.clicks for r in joins.order_click_counts(odf, cdf, lo, hi, rows_per_block=rpb).collect()}
    assert counts == {oid: sum(1 for _, ck, _, ct in c if ck == ok and ot + lo <= ct <= ot + hi)
                      for oid, ok, ot in o}
