"""SimHash groups against comparing all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import simhash
from eventide.llm.components import components
from tests.llm.rows import ODD, documents, prose


def test_masks_match_bit_counts():
    pick = np.random.default_rng(5)
    base = pick.integers(0, 2 ** 63, 40, dtype=np.uint64)
    values = np.concatenate([base, *(base ^ (np.uint64(1) << pick.integers(0, 64, 40, dtype=np.uint64)) for _ in range(3))])
    for radius in (0, 3, 4, 7):
        near = {i: np.unpackbits(m.view(np.uint8), bitorder="little")[:len(values)]
                for i, m in simhash.within_radius(values, simhash.bit_planes(values), radius)}
        for i, value in enumerate(values):
            assert (near[i] == (np.bitwise_count(values ^ value) <= radius)).all()


def test_partings_meet_every_close_pair():
    pick = random.Random(6)
    for rows in (10, 10 ** 6, 10 ** 9, 10 ** 11):
        masks = simhash.partings(rows, 4)
        for _ in range(300):
            change = sum(1 << b for b in pick.sample(range(64), 4))
            assert any(change & m & (2 ** 64 - 1) == 0 for m in masks)


def all_pairs(prints: dict) -> dict:
    root = {k: k for k in prints}
    for a in prints:
        for b in prints:
            if bin((prints[a] ^ prints[b]) & (2 ** 64 - 1)).count("1") <= 4 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


def test_links_connect_chains_in_large_buckets(spark):
    pick = random.Random(7)
    values = {pick.getrandbits(63) for _ in range(40)}
    for start in list(values)[:4]:
        for _ in range(30):
            start ^= sum(1 << b for b in pick.sample(range(62), 3))
            values.add(start)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    for tile in (8, 4096):
        got = {r.node: r.root for r in components(simhash.links(prints, 4, tile)).collect()}
        assert {v: got.get(v, v) for v in values} == all_pairs({v: v for v in values})


def test_documents_and_kept_rows(spark):
    one = prose(1, 400)
    texts = [one, prose(2), one.upper(), one.replace("river", "rivers", 1), prose(2) + "", *ODD]
    docs = documents(spark, texts, clash=True)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(texts) + 2
    want = all_pairs({i: simhash.fingerprint(t) for i, t in enumerate(texts)})
    assert all(r.component_id == want[r.doc_id] for r in found if r.doc_id is not None)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5)]
    got = components(spark.createDataFrame(edges, "a bigint, b bigint")).groupBy("root").agg(F.count("*")).collect()
    assert sorted(map(tuple, got)) == [(5, 1), (7, 33), (100, 61)]
