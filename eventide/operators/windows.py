"""Window assigners: tumbling, offset, sliding, count and session windows.

Time windows are integer ranges on an epoch-millisecond column, epoch-aligned
and half-open.  Aggregation over them is an ordinary ``groupBy`` with a
partial (map-side) aggregate before the shuffle, so a hot key costs one
pre-aggregated row per task, not its raw rows.

Sessions are merged from short intervals.  Count windows, and sessions whose gap
differs from row to row, depend on order; they use the balanced prefix scan of
``operators.scan`` instead of one window partition per key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import window_start
from eventide.operators.scan import FUNCS, Agg, deal, plan_blocks, running
from eventide.session import cut_lineage

START = "window_start_ms"
END = "window_end_ms"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assign_tumbling(df: DataFrame, ts: str, size_ms: int, offset_ms: int = 0) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` of the row's tumbling window."""
    start = window_start(ts, size_ms, offset_ms)
    return df.withColumn(START, start).withColumn(END, F.col(START) + F.lit(size_ms))


def assign_sliding(df: DataFrame, ts: str, size_ms: int, slide_ms: int,
                   offset_ms: int = 0) -> DataFrame:
    """One row per (row, window) for windows of ``size_ms`` starting every ``slide_ms``.

    A row belongs to every window with ``start <= ts < start + size``, which is
    ``size / slide`` windows when the slide divides the size.
    """
    if slide_ms <= 0 or size_ms <= 0:
        raise ValueError("size and slide must be positive")
    if slide_ms >= size_ms and size_ms % slide_ms == 0:
        return assign_tumbling(df, ts, size_ms, offset_ms)
    last = window_start(ts, slide_ms, offset_ms)
    k = math.ceil(size_ms / slide_ms)
    starts = F.sequence(last - F.lit((k - 1) * slide_ms), last, F.lit(slide_ms))
    out = df.withColumn(START, F.explode(starts))
    if size_ms % slide_ms:
        # Only when the slide does not divide the size can the earliest start miss the row.
        out = out.where(F.col(START) + F.lit(size_ms) > F.col(ts))
    return out.withColumn(END, F.col(START) + F.lit(size_ms))


def window_aggregate(df: DataFrame, keys: list[str], ts: str, size_ms: int,
                     aggs: list[Column], *, slide_ms: int | None = None,
                     offset_ms: int = 0) -> DataFrame:
    """``keys, window_start_ms, window_end_ms, *aggs`` per key and non-empty window.

    Rows with a null time are left out; the caller drops null keys if needed.
    """
    timed = df.where(F.col(ts).isNotNull())
    if slide_ms is None or slide_ms == size_ms:
        assigned = assign_tumbling(timed, ts, size_ms, offset_ms)
    else:
        assigned = assign_sliding(timed, ts, size_ms, slide_ms, offset_ms)
    return assigned.groupBy(*keys, START, END).agg(*aggs)


#: A key's time is cut into stretches of so many windows or gaps, which are worked on apart.
STRETCH = 20
#: How the values of panes combine to that of a window.
PANES = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}


def sliding_aggregate(df: DataFrame, keys: list[str], ts: str, size_ms: int, slide_ms: int, aggs: list[Agg], *,
                      offset_ms: int = 0) -> DataFrame:
    """``keys, window_start_ms, window_end_ms`` and the values of ``aggs`` per key and sliding window.

    Rows are aggregated once, in panes: the longest spans that no window bound
    cuts.  Each pane is then copied to the windows that it lies in, so a busy key
    costs a few panes per window, not all of its rows.  The copies are made where
    they are counted: panes are dealt by key and stretch of time, to more tasks the
    more there are, and only those near the end of a stretch go to two.
    """
    pane, stretch = math.gcd(size_ms, slide_ms), STRETCH * math.lcm(size_ms, slide_ms)
    timed = df.where(F.col(ts).isNotNull())
    panes = (assign_tumbling(timed, ts, pane, offset_ms)
             .groupBy(*keys, F.col(START).alias("_pane")).agg(*[FUNCS[a.how](a.expr).alias(a.name) for a in aggs]))
    # A window is counted in the stretch in which it starts.
    first, last = (window_start(F.col("_pane") - back, stretch, offset_ms) for back in (size_ms - pane, 0))
    panes = panes.withColumn("_stretch", F.explode(F.sequence(first, last, F.lit(stretch))))
    copies = assign_sliding(deal(panes, [*keys, "_stretch"], timed.count()), "_pane", size_ms, slide_ms, offset_ms)
    return (copies.where(window_start(START, stretch, offset_ms) == F.col("_stretch")).groupBy(*keys, "_stretch", START, END)
            .agg(*[PANES[a.how](a.name).alias(a.name) for a in aggs]).drop("_stretch"))


def count_per_window(df: DataFrame, keys: list[str], ts: str, size_ms: int, *,
                     slide_ms: int | None = None, offset_ms: int = 0,
                     name: str = "n") -> DataFrame:
    """Row count per key and window, keys required to be non-null."""
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    if slide_ms and slide_ms < size_ms:
        out = sliding_aggregate(kept, keys, ts, size_ms, slide_ms, [Agg(name, F.lit(1), "count")], offset_ms=offset_ms)
    else:
        out = window_aggregate(kept, keys, ts, size_ms, [F.count(F.lit(1)).alias(name)],
                               slide_ms=slide_ms, offset_ms=offset_ms)
    return out.select(*keys, START, END, name)


def number_rows(df: DataFrame, key: str, order: str, name: str = "_n", *,
                rows_per_block: int | None = None, plan=None) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (balanced on hot keys)."""
    return running(df, [key], [order], [Agg(name, F.lit(1), "count")],
                   rows_per_block=rows_per_block, plan=plan)


def count_windows(df: DataFrame, key: str, order: str, size: int, *,
                  rows_per_block: int | None = None) -> DataFrame:
    """Consecutive windows of ``size`` rows per key in ``order``; partial tails never fire.

    Output: ``key, window_no, first_<order>, last_<order>, n``.
    """
    numbered = number_rows(df.where(F.col(key).isNotNull()), key, order,
                           rows_per_block=rows_per_block)
    window_no = F.floor((F.col("_n") - F.lit(1)) / F.lit(size)).cast("bigint")
    grouped = (numbered.withColumn("window_no", window_no)
               .groupBy(key, "window_no")
               .agg(F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"),
                    F.count(F.lit(1)).alias("n")))
    return grouped.where(F.col("n") == F.lit(size))


def sliding_count_windows(df: DataFrame, key: str, order: str, size: int, slide: int = 1, *,
                          rows_per_block: int | None = None) -> DataFrame:
    """At every ``slide``-th row of a key, the window of that row and up to ``size - 1`` before it.

    Output: ``key, <order>, first_<order>, n``; the first windows are partial.
    The window's first row is found by an equi-join on (key, row number), so
    no task ever holds more than a balanced share of one key.
    """
    kept = df.where(F.col(key).isNotNull()).select(key, order)
    plan = plan_blocks(kept, order, rows_per_block)
    numbered = cut_lineage(number_rows(kept, key, order, plan=plan), "numbered-rows")
    fired = (numbered.where(F.pmod(F.col("_n"), F.lit(slide)) == 0)
             .withColumn("_first_n", F.greatest(F.col("_n") - F.lit(size - 1), F.lit(1))))
    firsts = numbered.select(F.col(key), F.col("_n").alias("_first_n"),
                             F.col(order).alias(f"first_{order}"))
    joined = fired.join(firsts, on=[key, "_first_n"], how="inner")
    return joined.select(key, order, f"first_{order}",
                         F.least(F.col("_n"), F.lit(size)).cast("bigint").alias("n"))


def with_neighbours(df: DataFrame, key: str, ts: str, order: str, gap_ms: int, *, before: str | None = None,
                    after: str | None = None) -> DataFrame:
    """Rows of ``df`` that differ in more than ``order``, with a value of the key's row before or after.

    Of equal rows the one with the smallest ``order`` stays.  A key's rows are in order of ``ts``,
    then ``order``; ``_before`` and ``_after`` hold the named column of the next row on that side, null
    if there is none up to ``gap_ms`` away.  Each stretch of a key's time is ordered by itself, together
    with copies of the rows up to a gap outside it, so all takes one shuffle and a busy key is spread.
    """
    stretch = STRETCH * gap_ms
    first, last = (window_start(F.col(ts) + by, stretch) for by in (-gap_ms if after else 0, gap_ms if before else 0))
    rows = deal(df.withColumn("_stretch", F.explode(F.sequence(first, last, F.lit(stretch)))), [key, "_stretch"], df.count())
    once = rows.groupBy("_stretch", *[c for c in df.columns if c != order]).agg(F.min(order).alias(order))
    line = Window.partitionBy(key, "_stretch").orderBy(ts, order)
    sides = {name: F.when(F.abs(move(ts).over(line) - F.col(ts)) <= gap_ms, move(column).over(line))
             for name, move, column in (("_before", F.lag, before), ("_after", F.lead, after)) if column}
    own = window_start(ts, stretch) == F.col("_stretch")
    return once.withColumns(sides).where(own).select(*df.columns, *sides)


def _merged_buckets(df: DataFrame, key: str, ts: str, gap_ms: int, start: str) -> DataFrame:
    """``key, _bucket, <start>, _last, n``: the rows of each ``gap_ms`` of a key, and the session they belong to.

    Rows of one bucket are less than a gap apart, so they share a session and are
    merged before the shuffle.  A key then has at most one interval for each gap
    of time that it spans, however many rows it has, and only these are put in order.
    """
    buckets = (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
               .groupBy(key, F.floor(F.col(ts) / F.lit(gap_ms)).alias("_bucket"))
               .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy(key).orderBy("_bucket")
    before = F.lag("_last").over(order)
    opens = F.when(before.isNull() | (F.col("_first") - before > gap_ms), F.col("_first"))
    opened = buckets.withColumn("_opens", opens)
    return opened.select(key, "_bucket", F.max("_opens").over(order).alias(start), "_last", "n")


def sessionize(df: DataFrame, key: str, ts: str, gap, tiebreak: str, *,
               start: str = "session_start_ms", end: str = "_session_end",
               rows_per_block: int | None = None) -> DataFrame:
    """Tag each row with the start of its session.

    Each row opens ``[ts, ts + gap)``; intervals of one key that overlap or touch
    merge transitively.  ``gap`` is milliseconds, a number or a column computed
    per row.  With a number, sessions are merged from short intervals and joined
    back to the rows; with a column they need the rows' order (``tiebreak`` decides
    between equal times).  Adds ``start`` and ``end`` (the row's own interval end).
    """
    if not isinstance(gap, (int, float)) or gap < 1:
        return _sessionize_by_scan(df, key, ts, gap, tiebreak, start, end, rows_per_block)
    merged = _merged_buckets(df, key, ts, int(gap), start).select(key, "_bucket", start)
    rows = df.where(F.col(ts).isNotNull()).withColumn("_bucket", F.floor(F.col(ts) / F.lit(int(gap))))
    return rows.join(merged, [key, "_bucket"]).select(*df.columns, (F.col(ts) + F.lit(int(gap))).alias(end), start)


def _sessionize_by_scan(df: DataFrame, key: str, ts: str, gap, tiebreak: str, start: str, end: str,
                        rows_per_block: int | None) -> DataFrame:
    """Sessions whose gap differs from row to row.

    In ``(ts, tiebreak)`` order a row starts a new session when its time is past
    every earlier interval's end; the session start is the latest such time.
    Both steps are balanced prefix scans blocked on event time, so a user active
    all week does not occupy one task.
    """
    gap_col = _col(gap) if not isinstance(gap, (int, float)) else F.lit(int(gap))
    kept = (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
            .withColumn(end, F.col(ts) + gap_col.cast("bigint")))
    order = [ts, tiebreak]
    plan = plan_blocks(kept, ts, rows_per_block)
    prev = running(kept, [key], order, [Agg("_prev_end", F.col(end), "max")],
                   inclusive=False, block_on=ts, plan=plan)
    is_new = F.col("_prev_end").isNull() | (F.col(ts) > F.col("_prev_end"))
    marked = cut_lineage(prev.select(*df.columns, F.when(is_new, F.col(ts)).alias("_new_at")), "session-starts")
    tagged = running(marked.withColumn(end, F.col(ts) + gap_col.cast("bigint")), [key], order,
                     [Agg(start, F.col("_new_at"), "max")], block_on=ts, plan=plan)
    return tagged.drop("_new_at")


def session_windows(df: DataFrame, key: str, ts: str, gap, tiebreak: str, *,
                    rows_per_block: int | None = None) -> DataFrame:
    """``key, session_start_ms, session_end_ms, n`` per session; see ``sessionize``."""
    if isinstance(gap, (int, float)) and gap >= 1:
        merged = _merged_buckets(df, key, ts, int(gap), "session_start_ms")
        return merged.groupBy(key, "session_start_ms").agg(
            (F.max("_last") + F.lit(int(gap))).alias("session_end_ms"), F.sum("n").alias("n"))
    tagged = sessionize(df, key, ts, gap, tiebreak, rows_per_block=rows_per_block)
    return (tagged.groupBy(key, "session_start_ms")
            .agg(F.max("_session_end").alias("session_end_ms"), F.count(F.lit(1)).alias("n")))


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """One row for sessions of a user that overlap or touch; ``latest_ms`` is the latest time in them."""
    line = Window.partitionBy("user_key").orderBy("session_start_ms", "session_end_ms")
    reached = F.max("session_end_ms").over(line.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("session_start_ms") > reached), F.col("session_start_ms"))
    placed = sessions.withColumn("_opens", opens).withColumn("_start", F.max("_opens").over(line))
    return placed.groupBy("user_key", F.col("_start").alias("session_start_ms")).agg(
        F.max("session_end_ms").alias("session_end_ms"), F.sum("n").alias("n"), F.max("latest_ms").alias("latest_ms"))
