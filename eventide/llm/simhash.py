"""Near-duplicate documents by SimHash, compared in bit planes.

Fingerprints within ``radius`` bits of each other agree on some of their parts,
so they meet in a bucket of those parts.  Inside a bucket the fingerprints are
stored as 64 bit planes.  Bitwise counters add up the differing planes for all
of them at once, 64 fingerprints to a machine word, and a block of words is left
as soon as every fingerprint in it differs in more than ``radius`` bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import fresh_name, text_function, text_key
from eventide.llm.components import components
from eventide.session import cut_lineage

#: Fingerprints that a task compares with each other at once; larger buckets are dealt in tiles.
TILE = 4096
#: Fingerprints of small buckets that are compared together.
POOL = 1024

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A bit is set if it is set in over half of the shingles' XXH64 hashes (seed
    42).  A text with fewer words is one shingle; one without words gives zero.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[:len(words) - size + 1].tolist()
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(joined[a:b], 42)
                       for a, b in zip(starts, (ends[size - 1:] - 1).tolist(), strict=True)],
                      dtype="<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(shingle: int = 4, text: str = "text") -> Column:
    """The fingerprint of every whole text in a column, as ``bigint``."""
    return text_function(lambda texts: [(fingerprint(t, shingle),) for t in texts],
                         "fingerprint bigint")(text)["fingerprint"]


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows of packed bits: row ``k`` holds bit ``k`` of every value, 64 values to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int,
                  block: int = 256) -> Iterator[tuple[int, np.ndarray]]:
    """For each query its index and a mask, packed like a plane, of the values within ``radius`` bits.

    The distances are counted in bit slices: ``low`` holds the counters' binary
    digits, and adding a plane ripples a carry through them.  ``over`` marks
    counters that have passed the radius.  Blocks without any other counter are
    left after every eighth plane.
    """
    digits = max(1, (radius + 1).bit_length())
    flip = np.where((queries[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1),
                    np.uint64(2 ** 64 - 1), np.uint64(0))
    words = planes.shape[1]
    for start in range(0, len(queries), block):
        some = flip[start:start + block]
        count = np.zeros((digits, len(some), words), np.uint64)
        over = np.zeros((len(some), words), np.uint64)
        live = np.arange(len(some))
        for bit in range(64):
            carry = planes[bit] ^ some[live, bit][:, None]
            for digit in range(digits):
                count[digit], carry = count[digit] ^ carry, count[digit] & carry
            over |= carry | _above(count, radius)
            if bit % 8 == 7:
                left = (~over).any(axis=1)
                if not left.all():
                    live, over, count = live[left], over[left], count[:, left]
                    if not len(live):
                        break
        for at, mask in zip(live, ~over, strict=True):
            yield start + int(at), mask


def _above(count: np.ndarray, radius: int) -> np.ndarray:
    """Mask of the bit-sliced counters that are greater than ``radius``."""
    above = np.zeros_like(count[0])
    equal = np.full_like(count[0], 2 ** 64 - 1)
    for digit in range(len(count) - 1, -1, -1):
        if radius >> digit & 1:
            equal &= count[digit]
        else:
            above |= equal & count[digit]
            equal &= ~count[digit]
    return above


def bucket_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever lies within ``radius`` between two groups of fingerprints.

    Each value points to the smallest index it is tied to, so there are at most
    as many links as values, not one for every close pair.
    """
    values = np.concatenate((left, right)) if right is not left else left
    shift = len(left) if right is not left else 0
    parent = np.arange(len(values))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for at, mask in within_radius(left.view(np.uint64), bit_planes(right.view(np.uint64)), radius):
        near = np.flatnonzero(np.unpackbits(mask.view(np.uint8), bitorder="little")[:len(right)])
        if shift == 0 and len(near) < 2:
            continue
        roots = {root(at), *(root(x) for x in np.unique(parent[near + shift]))}
        least = min(roots)
        for x in roots:
            parent[x] = least
    tied = np.flatnonzero(parent != np.arange(len(values)))
    return values[tied], values[[root(x) for x in tied]]


def partings(rows: int, radius: int, bucket: int = 256) -> list[list[int]]:
    """Bit masks of which any two fingerprints within ``radius`` bits agree on at least one.

    The 64 bits are cut into ``radius + extra`` parts; a pair differs in at most
    ``radius`` of them, so it agrees on some ``extra`` parts.  More parts make
    keys longer and buckets smaller: the fewest are taken with which ``rows``
    evenly spread fingerprints give buckets of about ``bucket``.
    """
    for extra in range(1, 65 - radius):
        parts = radius + extra
        edges = [64 * i // parts for i in range(parts + 1)]
        if extra * (64 // parts) >= math.log2(max(1, rows / bucket)) or extra == 5:
            break
    ones = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:], strict=False)]
    masks = [sum(c) for c in combinations(ones, extra)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def tile_pairs(rows: pd.DataFrame, pool: int = POOL) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of fingerprint groups to compare; a group paired with itself comes as one array twice.

    Small buckets are pooled, as a comparison costs little more for a thousand
    values than for ten.  What is close across buckets is a link too.
    """
    rows = rows.sort_values(["part", "bits", "low", "high"], kind="stable")
    keys, values = rows[["part", "bits", "low", "high"]].to_numpy(), rows["fingerprint"].to_numpy()
    tiles = rows["tile"].to_numpy()
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    pooled = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)], strict=True):
        low, high = keys[start, 2:]
        if low != high:
            of = tiles[start:end]
            left, right = values[start:end][of == low], values[start:end][of == high]
            if len(left) and len(right):
                yield left, right
        elif end - start > 1:
            pooled.append(values[start:end])
            if sum(map(len, pooled)) >= pool:
                whole, pooled = np.unique(np.concatenate(pooled)), []
                yield whole, whole
    if pooled:
        whole = np.unique(np.concatenate(pooled))
        yield whole, whole


def links(prints: DataFrame, radius: int = 4, tile: int = TILE) -> DataFrame:
    """``a, b`` links that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has one bigint column ``fingerprint`` of distinct values.  Every
    bucket is cut into tiles of about ``tile`` values by a hash, and each pair of
    tiles is a task of its own, so a bucket with a large share of all values is
    spread over many tasks.
    """
    rows = prints.count()
    masks = partings(rows, radius)
    keyed = prints.select("fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("part", "mask"))
    keyed = keyed.select("fingerprint", "part",
                         F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"))
    sizes = (keyed.groupBy("part", "bits").count().where("count > 1")
             .select("part", "bits", F.ceil(F.col("count") / tile).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit("tile")), F.col("tiles")).cast("int")
    dealt = keyed.join(sizes, ["part", "bits"]).withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    dealt = (dealt.select("*", other.alias("other"))
             .select("fingerprint", "part", "bits", (F.col("own") <= F.col("other")).alias("first"),
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     F.col("own").alias("tile")))
    groups = math.ceil((rows + 1) * len(masks) / (tile * 2))
    spread = F.pmod(F.xxhash64("part", "bits", "low", "high"), F.lit(groups))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for left, right in tile_pairs(rows):
            found.append(bucket_links(left, right, radius))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        return pd.DataFrame({"a": a, "b": b})[a != b]

    return (dealt.withColumn("group", spread).groupBy("group")
            .applyInPandas(compare, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, text_key, fingerprint, root, component_id`` for every row of ``docs``.

    Rows whose fingerprints are joined by steps of at most ``radius`` differing
    bits share ``root``, the component's smallest fingerprint, and
    ``component_id``, its smallest document id (null only if no row has one).
    Equal fingerprints are compared once, however many rows have them.  Texts
    without words, null included, have fingerprint zero and link like any other.
    ``text_key`` tells apart different texts under one id.
    """
    rows = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"),
                                   fingerprints(shingle, text).alias("fingerprint")), "prints")
    prints = cut_lineage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct")
    roots = components(links(prints.select("fingerprint"), radius))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(ids, "root").select("fingerprint", "root", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "root", "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, radius: int = 4, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that with its smallest id.

    A component without any id keeps one of its rows.  Repeated rows are copies
    like others.  Columns stay as they are.
    """
    found = near_duplicates(docs, shingle, radius, doc_id, text)
    # Keys without nulls, so that repeated rows are dropped where the join has put them and texts move once.
    keys = [fresh_name(docs, "row_id"), fresh_name(docs, "row_text")]
    row_id = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    chosen = (found.where("doc_id <=> component_id").groupBy("root")
              .agg(F.min(F.struct("doc_id", "text_key")).alias("one"))
              .select(row_id("one.doc_id").alias(keys[0]), F.col("one.text_key").alias(keys[1])))
    return (docs.withColumns({keys[0]: row_id(doc_id), keys[1]: text_key(text)})
            .join(chosen, keys).dropDuplicates(keys).drop(*keys))
