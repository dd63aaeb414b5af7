"""A Merkle manifest of a dataset, and proofs that single rows belong to it.

Every row has a leaf, the SHA-256 of its values.  The leaves of each source, in
the order of their ids, form a tree in which up to three neighbours become one
node; the roots of the sources form a tree above.  Its root stands for the whole
dataset.

The tree is built in blocks of ``3 ** STEP`` leaves, so a source of any size is
spread over many tasks.  For the proofs, each partition of leaves lists the nodes
that its own leaves don't give: the smallest set for all of them together.  It
gets these once, works out the nodes they share, and writes each leaf's proof.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import cut_lineage

#: Levels of the tree that one task builds, and leaves of a partition.
STEP, PARTITION = 6, 1 << 13
#: The name of the tree above all sources; theirs begin with another letter.
TOP = "top"

NODE = "tree string, level int, at bigint, width bigint, digest string"

Nodes = dict[int, str]


def leaf(*columns: str) -> Column:
    """The digest of a row: each value's length in bytes, a colon and the value, or ``-`` for null."""
    text = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def digest(nodes: Iterable[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def parents(nodes: Nodes) -> Nodes:
    """The nodes above complete families."""
    families = defaultdict(list)
    for at in sorted(nodes):
        families[at // 3].append(nodes[at])
    return {at: digest(family) for at, family in families.items()}


def missing(known: Iterable[int], width: int, level: int = 0) -> list[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the ``known`` ones of a level, give the root."""
    found, known = [], set(known)
    while width > 1:
        above = {at // 3 for at in known}
        found += [(level, at) for p in sorted(above) for at in range(3 * p, min(3 * p + 3, width)) if at not in known]
        known, width, level = above, -(-width // 3), level + 1
    return found


class Tree:
    """The part of a tree that a partition of leaves and the fetched nodes give."""

    def __init__(self, width: int, fetched: dict[int, Nodes], leaves: Nodes):
        self.levels = [{**fetched.get(0, {}), **leaves}]
        while width > 1:
            width = -(-width // 3)
            self.levels.append({**fetched.get(len(self.levels), {}), **parents(self.levels[-1])})
        self.root = self.levels[-1][0]

    def siblings(self, at: int) -> list[tuple[str, str]]:
        """What stands before and after a leaf, and each node above it, in its family."""
        found = []
        for nodes in self.levels[:-1]:
            first = at - at % 3
            found.append(("".join(nodes[x] for x in range(first, at)),
                          "".join(nodes[x] for x in range(at + 1, first + 3) if x in nodes)))
            at //= 3
        return found


def _grow(lowest: int, step: int):
    """Build up to ``step`` levels above the nodes of whole blocks; keep those from ``lowest`` on, and roots."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (tree, level, width), block in rows.groupby(["tree", "level", "width"]):
            nodes, start = dict(zip(block["at"].tolist(), block["digest"], strict=True)), level
            while True:
                if (level > start or level == 0) and (level >= lowest or width == 1):
                    found += [(tree, level, at, width, x) for at, x in nodes.items()]
                if width == 1 or level == start + step:
                    break
                nodes, width, level = parents(nodes), -(-width // 3), level + 1
        return pd.DataFrame(found, columns=["tree", "level", "at", "width", "digest"])
    return run


def _part(parts: int, step: int) -> Column:
    """The partition of a node: whole blocks stay together."""
    return F.pmod(F.xxhash64("tree", F.floor(F.col("at") / 3 ** step)), F.lit(parts)).cast("int")


def build(leaves: DataFrame, lowest: int, rows: int, step: int = STEP, partition: int = PARTITION) -> DataFrame:
    """The stored nodes of all trees from level ``lowest`` on, and every root.

    ``leaves`` has ``tree, at, width, digest``: places from 0, and the number of
    leaves in the tree.  Each round builds ``step`` levels.
    """
    found, level = None, 0
    nodes = leaves.select("tree", F.lit(0).alias("level"), "at", "width", "digest")
    while True:
        parts = math.ceil((rows + 1) / 3 ** level / partition)
        built = cut_lineage(nodes.groupBy(_part(parts, step)).applyInPandas(_grow(lowest, step), NODE), "nodes")
        found = built if found is None else found.union(built)
        level += step
        nodes = built.where((F.col("level") == level) & (F.col("width") > 1))
        if nodes.isEmpty():
            return found


def number(rows: DataFrame, *order: str | Column, name: str = "at") -> DataFrame:
    """Stored ``rows`` with their places 0, 1, ... in the given order, whatever share of them is equal or near.

    The rows are sorted into ranges.  Each range's first place is the number of rows in the ranges before.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(ranges.withColumn("_place", F.monotonically_increasing_id()), "ordered")
    part, mask = F.shiftright("_place", 33), (1 << 33) - 1
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range of the sort.
    starts = placed.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_place").bitwiseAND(F.lit(mask))).drop("_part", "_place", "_start"))


def _needs(step: int):
    """The nodes that a partition fetches, by the blocks of leaves that it has."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (tree, width), blocks in rows.groupby(["tree", "width"]):
            found += [(tree, *x) for x in missing(blocks["block"].tolist(), -(-width // 3 ** step), step)]
        found += [(TOP, *x) for x in missing(rows["tree_at"].tolist(), int(rows["trees"].iloc[0]))]
        out = pd.DataFrame(found, columns=["tree", "level", "at"])
        out.insert(0, "part", rows["part"].iloc[0])
        return out
    return run


def _expand(root: str | None):
    """Each leaf's proof, and the root that it gives with the digest that was received."""
    def run(leaves: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        nodes: dict[str, dict[int, Nodes]] = defaultdict(lambda: defaultdict(dict))
        for tree, level, at, x in zip(fetched["tree"], fetched["level"], fetched["at"], fetched["digest"], strict=True):
            nodes[tree][level][at] = x
        trees, subroots, found = {}, {}, []
        for (tree, width, tree_at), part in leaves.groupby(["tree", "width", "tree_at"]):
            own = dict(zip(part["at"].tolist(), part["digest"], strict=True))
            trees[tree] = Tree(width, nodes[tree], own)
            subroots[tree_at] = trees[tree].root
        top = Tree(int(leaves["trees"].iloc[0]), nodes[TOP], subroots)
        above = {at: top.siblings(at) for at in subroots}
        for row in leaves.itertuples():
            tree = trees[row.tree]
            path = tree.siblings(row.at) + above[row.tree_at]
            folded = top.root
            if row.received != row.digest:
                folded = row.received
                for before, after in path:
                    folded = digest((before, folded, after))
            found.append((row.id, row.digest, tree.root, root, digest(x for pair in path for x in pair), folded,
                          folded == root))
        return pd.DataFrame(found, columns=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])
    return run


def prove(rows: DataFrame, doc_id: str = "doc_id", source: str = "source", leaf: str = "leaf",
          received: str | None = None, step: int = STEP, partition: int = PARTITION) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row.

    ``leaf`` has the rows' digests.  A row's proof lists the nodes beside its leaf
    and beside each node above, up to the root.  ``received`` names the digests of
    a copy of the rows (default: the leaves themselves): with its proof each gives
    ``folded_root``, which is the manifest's ``root`` only if nothing was changed.

    Sources are ordered as UTF-8 bytes, after rows without one, which form a source
    of their own.  Rows without an id come first in their source; rows with the
    same id are ordered by their leaves.  An empty table has no rows here either.
    A task builds ``step`` levels, and a partition has about ``partition`` leaves.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    named = cut_lineage(rows.select(F.col(doc_id).alias("id"), tree.alias("tree"), F.col(leaf).alias("digest"),
                                    F.col(received or leaf).alias("received")), "leaves")
    placed = number(named, "tree", "id", "digest", name="place")
    trees = number(placed.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("width")), "first",
                   name="tree_at")
    total, count = trees.agg(F.coalesce(F.sum("width"), F.lit(0)), F.count("*")).first()
    parts = math.ceil((total + 1) / partition)
    leaves = cut_lineage(placed.join(trees, "tree").select(
        F.col("id").cast("string").alias("id"), "tree", (F.col("place") - F.col("first")).alias("at"), "width", "tree_at", F.lit(count).alias("trees"),
        "digest", "received").withColumn("part", _part(parts, step)), "leaves")
    nodes = build(leaves, step, total, step, partition)
    roots = nodes.where("width = 1").select("tree", "digest")
    above = build(trees.join(roots, "tree").select(
        F.lit(TOP).alias("tree"), F.col("tree_at").alias("at"), F.lit(count).alias("width"), "digest"), 0, count, step, partition)
    root = above.where("width = 1").first()
    blocks = leaves.select("part", "tree", F.floor(F.col("at") / 3 ** step).alias("block"), "width", "tree_at",
                           "trees").distinct()
    needs = blocks.groupBy("part").applyInPandas(_needs(step), "part int, tree string, level int, at bigint")
    fetched = needs.join(nodes.union(above), ["tree", "level", "at"]).select("part", "tree", "level", "at", "digest")
    out = leaves.groupBy("part").cogroup(fetched.groupBy("part")).applyInPandas(
        _expand(root and root["digest"]), "id string, leaf string, subroot string, root string, proof_sha256 string, "
        "folded_root string, verified boolean")
    return out.select(F.col("id").cast(named.schema["id"].dataType).alias("doc_id"), *out.columns[1:])
