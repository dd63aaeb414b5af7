"""The dataset manifest against a tree built from one list."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventide.llm import merkle
from tests.llm.rows import ODD, documents, prose


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def expected(rows: list) -> list:
    """Fold every received digest with the nodes beside its path."""
    sources: dict = {}
    for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id, r.leaf)):
        sources.setdefault(r.source, []).append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels([r.leaf for r in sources[n]]) for n in names]
    top, found = levels([t[-1][0] for t in trees]), []
    for at_top, name in enumerate(names):
        for at, row in enumerate(sources[name]):
            folded, beside = row.received, []
            for tree, place in ((trees[at_top], at), (top, at_top)):
                for nodes in tree[:-1]:
                    family = range(place - place % 3, min(place - place % 3 + 3, len(nodes)))
                    folded = digest(*[folded if x == place else nodes[x] for x in family])
                    beside += [nodes[x] for x in family if x != place]
                    place //= 3
            root = top[-1][0]
            found.append((row.doc_id, row.leaf, trees[at_top][-1][0], root, digest(*beside), folded, folded == root))
    return sorted(found, key=repr)


@pytest.mark.parametrize("step, partition", [(merkle.STEP, merkle.PARTITION), (1, 5), (2, 20)])
def test_proofs_match_one_tree(spark, step, partition):
    docs = documents(spark, [*ODD, *(prose(i, 5) for i in range(60))], clash=True)
    other = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    docs = docs.withColumn("copy", other).withColumns(
        {"leaf": merkle.leaf("doc_id", "text"), "received": merkle.leaf("doc_id", "copy")})
    got = merkle.prove(docs, received="received", step=step, partition=partition).collect()
    assert sorted(map(tuple, got), key=repr) == expected(docs.collect())


def test_leaf_tells_values_apart(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), ("", "ab"), (None, "ab"), ("-", "ab"), ("é", "b")], "x string, y string")
    assert rows.select(merkle.leaf("x", "y").alias("leaf")).distinct().count() == 6
    assert rows.select(merkle.leaf("x", "y")).collect()[5][0] == digest("2:é1:b")


def test_fewest_nodes_for_a_set_of_leaves():
    assert merkle.missing([0, 1, 2], 3) == []
    assert merkle.missing([0, 1, 2], 9) == [(1, 1), (1, 2)]
    assert merkle.missing([4], 5) == [(0, 3), (1, 0)]
    assert merkle.missing([0, 3, 6], 7) == [(0, 1), (0, 2), (0, 4), (0, 5)]


def test_empty_table(spark):
    docs = documents(spark, []).withColumn("leaf", merkle.leaf("doc_id", "text"))
    assert merkle.prove(docs).count() == 0
