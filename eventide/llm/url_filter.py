"""Judge page addresses by a long list of addresses and address prefixes.

Each address gives a few canonical keys: its host and parent domains, with the
beginnings of its path.  A blocked Bloom filter of the listed keys, small enough
to send to every task, lets only possible hits through.  An exact join with the
list then removes the false ones, so the result never depends on the filter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import fresh_name

#: A filter block: four 64-bit words, with two bits of a key in each.
WORDS_PER_BLOCK = 4
#: The filter has at most this many blocks (32 MB), however long the list; a fuller
#: filter lets more false hits through to the exact join.
MAX_BLOCKS = 1 << 20


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column, word: int) -> Column:
    """The two bits that a key sets in one word of its block."""
    mixed = F.xxhash64(key, F.lit("bits"))
    places = [F.shiftright(mixed, 12 * word + at).bitwiseAND(F.lit(63)).cast("int") for at in (0, 6)]
    first, second = (F.call_function("shiftleft", F.lit(1).cast("bigint"), p) for p in places)
    return first.bitwiseOR(second)


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """``block, w0 .. w3`` for the non-empty blocks of a filter of the column ``key``."""
    words = [F.bit_or(_bits(F.col("key"), w)).alias(f"w{w}") for w in range(WORDS_PER_BLOCK)]
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(*words)


def possible_hits(candidates: DataFrame, keys: DataFrame, bits_per_key: int = 16) -> DataFrame:
    """The rows of ``candidates`` whose ``key`` may be in ``keys``: all that are, and few others."""
    blocks = min(MAX_BLOCKS, max(1, math.ceil(keys.count() * bits_per_key / (64 * WORDS_PER_BLOCK))))
    bloom = F.broadcast(bloom_filter(keys, blocks))
    hit = F.lit(True)
    for w in range(WORDS_PER_BLOCK):
        hit &= F.col(f"w{w}").bitwiseAND(_bits(F.col("key"), w)) == _bits(F.col("key"), w)
    return (candidates.withColumn("block", _block(F.col("key"), blocks)).join(bloom, "block")
            .where(hit).select(*candidates.columns))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` lists ``rule, verdict``: a domain with the beginning of a path, such
    as ``example.com/en/``, up to a single page's whole address.  A rule fits its
    domain and all subdomains if the page's path begins with the rule's.  The
    longest rule that fits decides, of equally long ones the one with the longer
    domain; pages without one get ``otherwise``.  A rule listed with several
    verdicts takes the smallest.  Null urls and those without ``://`` have an
    empty host and path and fit no rule.  Repeated pages are all kept; columns of
    ``pages`` with the names of the new ones are replaced.
    """
    listed = (rules.where("rule is not null").groupBy(F.col("rule").alias("key"))
              .agg(F.min("verdict").alias("verdict")))
    lengths = sorted(r[0] for r in listed.select(
        F.length("key") - F.length(F.substring_index("key", "/", 1))).distinct().toLocalIterator())
    address = fresh_name(pages, "address")
    out = (pages.withColumn(address, F.col(url)).drop("host", "path", "rule", "verdict")
           .withColumns({"host": host_of(F.col(address)), "path": path_of(F.col(address))}))
    places = out.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"),
                      lambda n: n <= F.length("path"))
    keys = (places.where("host <> ''").select("host", "path", F.explode(domains).alias("domain"))
            .select("host", "path", "domain", F.explode(starts).alias("start"))
            .select("host", "path", F.length("domain").alias("domain_length"),
                    F.concat("domain", F.substring("path", F.lit(1), F.col("start"))).alias("key")))
    fits = possible_hits(keys, listed.select("key")).join(listed, "key")
    best = fits.groupBy("host", "path").agg(
        F.max_by(F.struct("key", "verdict"), F.struct(F.length("key"), "domain_length")).alias("best"))
    return (out.join(best, ["host", "path"], "left")
            .select(*[c for c in out.columns if c != address], F.col("best.key").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
