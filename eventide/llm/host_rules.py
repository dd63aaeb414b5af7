"""Text quality rules, judged per document and per host, in DataFrame functions only.

A host whose documents often break the rules is likely to serve junk also where
a single document passes.  The failure rate of each host is shrunk towards the
rate of all hosts by a beta prior that is estimated from the hosts themselves,
so hosts with few documents are not judged by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import cut_lineage

#: Words are separated by spaces and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Words of a window; a window that occurs twice in a text counts as repeated.
WINDOW = 8


def _pairs(hashes: str, apart: int) -> Column:
    """Each hash joined with the one ``apart`` places on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(F.col(hashes), i + apart)))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text but with counts of the whole text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in windows of eight that occur twice or more.
    A null text counts as empty.  The windows are compared by 64-bit hashes, which
    are built from the words' hashes in three doubling steps.
    """
    rest = [c for c in docs.columns if c != text]
    have = [*rest, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    lines = F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.select(*rest, F.coalesce(text, F.lit("")).alias("t"))
    step = step.select(*rest, "t", F.regexp_extract_all("t", F.lit(WORD), F.lit(0)).alias("w"),
                       lines.alias("l"))
    step = step.select(
        *rest, F.size("w").cast("bigint").alias("n_words"),
        F.length(F.array_join("w", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("t", F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        (F.size("l") - F.size(F.array_distinct("l"))).cast("bigint").alias("n_dup_lines"),
        F.transform("w", lambda w: F.xxhash64(w)).alias("h"))
    for apart in (1, 2, 4):
        step = step.select(*have, _pairs("h", apart).alias("h"))
    windows = F.slice("h", F.lit(1), F.greatest(F.lit(0), F.size("h") - (WINDOW - 1)))
    step = step.select(*have, windows.alias("h"))
    placed = F.sort_array(F.transform("h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    step = step.select(*have, F.when(F.size(F.array_distinct("h")) < F.size("h"), placed)
                       .otherwise(none).alias("s"))
    twice = F.filter("s", lambda x, j: (x["h"] == F.get(F.col("s"), j - 1)["h"])
                     | (x["h"] == F.get(F.col("s"), j + 1)["h"]))
    step = step.select(*have, F.sort_array(F.transform(twice, lambda x: x["i"])).alias("p"))
    covered = F.transform("p", lambda p, j: F.least(
        F.lit(WINDOW), F.coalesce(F.get(F.col("p"), j + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return step.select(*have, total.alias("n_repeat_words"))


def host_verdicts(rows: DataFrame, host: str, failed: str, max_rate: float = 0.5) -> DataFrame:
    """``host, n, n_failed, rate, host_kept`` for each host of ``rows``.

    ``rate`` is the mean of the host's failure rate under a beta prior.  The
    prior's mean and weight come from the mean and variance of the hosts' own
    rates; if they hardly differ, its weight is that of 1,000 documents.
    """
    hosts = rows.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), F.count_if(F.col(failed)).alias("n_failed"))
    rates = hosts.agg(F.avg(F.col("n_failed") / F.col("n")).alias("mean"),
                      F.coalesce(F.var_pop(F.col("n_failed") / F.col("n")), F.lit(0)).alias("spread"))
    inner = F.col("mean") * (1 - F.col("mean"))
    weight = F.when(F.col("spread") * 1001 <= inner, 1000.0).otherwise(
        F.greatest(F.lit(1.0), F.try_divide(inner, "spread") - 1))
    prior = rates.select(F.struct("mean", F.coalesce(weight, F.lit(1000.0)).alias("weight"))).scalar()
    rated = hosts.withColumn("prior", prior)
    rate = ((F.col("n_failed") + F.col("prior.mean") * F.col("prior.weight"))
            / (F.col("n") + F.col("prior.weight")))
    return rated.select("host", "n", "n_failed", rate.alias("rate"), (rate <= max_rate).alias("host_kept"))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
          min_words: int = 20, max_repeated: int = 30, max_rate: float = 0.5) -> DataFrame:
    """``doc_id``, the text statistics, ``base_failed`` and ``kept`` for every row.

    A document fails by itself with under ``min_words`` words or over
    ``max_repeated`` percent of repeated words.  It is kept if it passes and its
    host does too.  Rows without a host form a host of their own; repeated rows
    count and come back each.  An empty table gives no rows.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated)
    rows = cut_lineage(text_statistics(named).withColumn("base_failed", failed), "statistics")
    hosts = host_verdicts(rows, "host", "base_failed", max_rate).withColumnRenamed("host", "known_host")
    return (rows.join(hosts, F.col("host").eqNullSafe(F.col("known_host")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & F.col("host_kept")).alias("kept")))
