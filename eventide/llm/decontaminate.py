"""Find benchmark passages in a corpus with a suffix automaton of the test items.

The automaton accepts every run of words of every item.  Documents stream
through it once; at each word it knows the longest run that ends there and
also stands in an item.  A run of ``window`` words, or a whole shorter item,
marks its words as hit.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import fresh_name, replace_text, text_function
from eventide.session import cut_lineage, run_dir

#: Bytes to keep in words (0-9, a-z and all non-ASCII), capitals in lower case, others a space.
_WORD_BYTES = bytes(
    b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b >= 0x80
    else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

#: Words of test items that one automaton holds, about 1 kB each in every Python worker.
BLOCK_WORDS = 100_000

#: Word groups whose hashes name longer runs of words.
GROUP_WORDS = 5

#: Tasks over which texts with the same anchor are spread.
ANCHOR_TASKS = 8

#: Runs are cut from a text if they hold a match of so many words: a full window, but no shorter item.
CUT_WORDS = 13


def words_of(text: str | None) -> list[bytes]:
    """A text's normalised words as UTF-8; null has none."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class ItemAutomaton:
    """A generalised suffix automaton of word sequences, with the items of each window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # Items by the state that their windows lead to; short items are windows of their own.
        self.full: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, set[str]]]] = {}
        ends: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            if len(words) < window:
                if words:
                    state, _ = self._walk(words)
                    ends.setdefault(state, {}).setdefault(len(words), set()).add(name)
                continue
            state = matched = 0
            for word in words:
                state, matched = self._step(state, matched, word)
                if matched >= window:
                    self.full.setdefault(self._suffix_state(state), set()).add(name)
        for state in range(len(self.next)):
            found, at = [], state
            while at > 0 and ends:
                found += ends.get(at, {}).items()
                at = self.link[at]
            if found:
                self.short[state] = found
        self.at_window = [self._suffix_state(s) if self.length[s] >= window else -1
                          for s in range(len(self.next))]

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            target = self.next[last][word]
            if self.length[target] == self.length[last] + 1:
                return target
            return self._split(last, word, target)
        state = self._add({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[state] = target if exact else self._split(last, word, target)
        return state

    def _add(self, moves: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: bytes, target: int) -> int:
        """Give the shorter runs of ``target`` a state of their own."""
        copy = self._add(dict(self.next[target]), self.length[last] + 1, self.link[target])
        self.link[target] = copy
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _step(self, state: int, matched: int, word: bytes) -> tuple[int, int]:
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], matched + 1
        return 0, 0

    def _walk(self, words: list[bytes]) -> tuple[int, int]:
        state = matched = 0
        for word in words:
            state, matched = self._step(state, matched, word)
        return state, matched

    def _suffix_state(self, state: int) -> int:
        """The state of the last ``window`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int, int]], set[str]]:
        """Hit runs as (start, end, longest match inside) in word positions, and the items found."""
        runs: list[tuple[int, int, int]] = []
        names: set[str] = set()
        moves, link, length, window = self.next, self.link, self.length, self.window
        first, short = moves[0], self.short
        state = matched = 0
        for at, word in enumerate(words):
            if state:
                onward = moves[state].get(word)
                while onward is None and state:
                    state = link[state]
                    matched = length[state]
                    onward = moves[state].get(word)
            else:
                onward = first.get(word)
            if onward is None:
                state = matched = 0
                continue
            state = onward
            matched += 1
            span = 0
            if matched >= window:
                span = matched
                names |= self.full[self.at_window[state]]
            if short and state in short:
                for size, found in short[state]:
                    if size <= matched:
                        span = max(span, size)
                        names |= found
            if span:
                start = at + 1 - span
                longest = span
                while runs and runs[-1][1] >= start:
                    before = runs.pop()
                    start, longest = min(start, before[0]), max(longest, before[2])
                runs.append((start, at + 1, longest))
        return runs, names


class SharedItems:
    """Test items for all tasks; each Python worker builds their automaton when it first needs it."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items, self.window = items, window
        self.automaton: ItemAutomaton | None = None

    def find(self, text: str | None) -> tuple[int, list[dict], list[str]]:
        """A text's number of words, its hit runs and the sorted ids of the items found."""
        if self.automaton is None:
            self.automaton = ItemAutomaton([(n, words_of(t)) for n, t in self.items], self.window)
        words = words_of(text)
        runs, names = self.automaton.find(words)
        places = word_places(text, words) if runs else []
        return (len(words), [{"start": a, "end": b, "longest": longest, "first": places[a][0], "last": places[b - 1][1]}
                             for a, b, longest in runs], sorted(names - {None}))


def anchors(words: list[bytes], size: int) -> set[int]:
    """Hashes that stand for the runs of ``size`` words: equal runs have the same one.

    Each run is named by the smallest hash among its short word groups, so
    neighbouring runs mostly share theirs: a text has far fewer hashes than runs.
    """
    if not 0 < size <= len(words):
        return set()
    group = min(GROUP_WORDS, size)
    codes = np.fromiter((zlib.crc32(w) for w in words), np.uint64, len(words))
    mixed = np.zeros(len(words) - group + 1, np.uint64)
    for k in range(group):
        mixed = (mixed ^ codes[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    smallest = np.lib.stride_tricks.sliding_window_view(mixed, size - group + 1).min(axis=1)
    return set(smallest.view(np.int64).tolist())


def item_pieces(text: str | None, window: int, most: int) -> list[tuple[str, int, list[int]]]:
    """A test item as pieces of at most ``most`` windows: their words, number of words and anchors.

    Neighbouring pieces overlap, so each window is whole in one of them.
    """
    words = words_of(text)
    found = []
    for start in range(0, max(1, len(words) - window + 1) if words else 0, most):
        piece = words[start:start + most + window - 1]
        found.append((b" ".join(piece).decode(), len(piece), sorted(anchors(piece, min(window, len(piece))))))
    return found


def item_blocks(items: DataFrame, item_id: str, text: str, window: int,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, int]:
    """The stored test items as ``name, text, n_words, anchors, block``, and the number of blocks.

    A block has about ``block_words`` words.  Longer items are split.
    """
    cut_up = text_function(lambda texts: [(item_pieces(t, window, block_words),) for t in texts],
                           "pieces array<struct<text:string, n_words:int, anchors:array<bigint>>>")
    named = items.select(F.col(item_id).cast("string").alias("name"), F.col(text).alias("text")).distinct()
    stored = cut_lineage(named.select("name", F.inline(cut_up("text")["pieces"])), "items")
    blocks = max(1, math.ceil((stored.agg(F.sum("n_words")).first()[0] or 0) / block_words))
    return stored.withColumn("block", F.pmod(F.xxhash64("name", "text"), F.lit(blocks))), blocks


def possible_hits(marked: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct ``row, block`` of texts and item blocks that share an anchor."""
    # A third of all texts may hold the same passage: its anchor is spread over several tasks.
    spread = F.explode(F.sequence(F.lit(0), F.lit(ANCHOR_TASKS - 1)))
    known = items.select(F.explode("anchors").alias("anchor"), "block").distinct().withColumn("task", spread)
    seen = marked.select("row", F.explode("anchors").alias("anchor")).withColumn("task", F.pmod("row", F.lit(ANCHOR_TASKS)).cast("int"))
    return seen.join(known, ["anchor", "task"]).select("row", "block").distinct()


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  block_words: int = BLOCK_WORDS, out: str = "passages") -> DataFrame:
    """``docs`` with a struct ``out``: what each whole text shares with the test items.

    Its fields: ``n_words``; ``runs``, the hit words as maximal runs of
    ``start, end, longest, first, last`` (word positions, end exclusive, the longest
    match inside, and the same run in characters); ``items``, the sorted ids of
    items with a window in the text.

    The items are held in blocks of bounded size.  With more than one, ``docs``
    is stored, and a join of word hashes finds the blocks that a text may have
    passages of; only those blocks' automata read it.  Matches that run on past
    the end of a piece of a split item count as long as within it.

    Null texts and items have no words; an item without an id marks words but is
    not listed.  Without items nothing is hit.  Repeated rows are judged alike
    and all kept.
    """
    spark = docs.sparkSession
    hit_schema = "runs array<struct<start:int, end:int, longest:int, first:int, last:int>>, items array<string>"
    schema = f"n_words bigint, {hit_schema}"
    stored_items, blocks = item_blocks(items, item_id, item_text, window, block_words)

    def share(block: int):
        rows = stored_items.where(F.col("block") == block).select("name", "text").collect()
        return spark.sparkContext.broadcast(SharedItems([tuple(r) for r in rows], window))

    if blocks == 1:
        shared = share(0)
        find = text_function(lambda texts: [shared.value.find(t) for t in texts], schema)
        # Else a filter on the result would search all texts twice.
        return docs.withColumn(out, find.asNondeterministic()(text))

    row, base = fresh_name(docs, "row"), run_dir(spark, "passages")
    stored = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    texts = stored.select(F.col(row).alias("row"), F.col(text).alias("text"))
    # At most ``window`` different sizes: shorter items are windows of their own.
    sizes = [r[0] for r in stored_items.select(F.least("n_words", F.lit(window))).distinct().collect()]

    def mark(text: str | None) -> tuple[int, list[int]]:
        words = words_of(text)
        return len(words), list(set().union(*[anchors(words, size) for size in sizes]))

    marks = text_function(lambda texts: [mark(t) for t in texts], "n_words bigint, anchors array<bigint>")
    marked = cut_lineage(texts.select("row", marks("text").alias("marks")).select("row", "marks.*"), "anchors")
    candidates = texts.join(possible_hits(marked, stored_items), "row")
    candidates.hint("rebalance", "block").write.partitionBy("block").parquet(f"{base}/texts")
    candidates = spark.read.schema("row bigint, text string, block bigint").parquet(f"{base}/texts")
    for block in range(blocks):
        shared = share(block)

        def hits(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [(key, *shared.value.find(value)) for key, value in zip(batch["row"], batch["text"], strict=True)]
                yield pd.DataFrame([f for f in found if f[2]], columns=["row", "n_words", "runs", "items"])

        candidates.where(F.col("block") == block).select("row", "text").mapInPandas(
            hits, f"row bigint, {schema}").write.parquet(f"{base}/hits/{block}")
        shared.unpersist()
    found = spark.read.schema(f"row bigint, {schema}").parquet(*[f"{base}/hits/{block}" for block in range(blocks)])
    together = lambda name: F.flatten(F.collect_list(name))
    # Lists leave out nulls, so texts without a hit get empty ones.
    merged = marked.select("row", "n_words").unionByName(found, allowMissingColumns=True).groupBy(
        F.col("row").alias(row)).agg(
        F.max("n_words").alias("n_words"), F.array_sort(together("runs")).alias("runs"),
        F.array_sort(F.array_distinct(together("items"))).alias("items"))
    passages = F.struct("n_words", join_runs(F.col("runs")).alias("runs"), "items").alias(out)
    return stored.join(merged.select(row, passages), row).select(*docs.columns, out)


def join_runs(runs):
    """Sorted runs with those that touch joined into one."""
    last = lambda done: F.element_at(done, -1)
    joined = lambda a, b: F.struct(a["start"].alias("start"), F.greatest(a["end"], b["end"]).alias("end"),
                                   F.greatest(a["longest"], b["longest"]).alias("longest"),
                                   a["first"].alias("first"), F.greatest(a["last"], b["last"]).alias("last"))
    return F.aggregate(
        runs, F.slice(runs, 1, 0),
        lambda done, run: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= run["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined(last(done), run)))
        ).otherwise(F.concat(done, F.array(run))))


def hit_words(passages: Column) -> Column:
    """The number of words inside hit runs."""
    return F.aggregate(passages["runs"], F.lit(0).cast("bigint"), lambda n, r: n + (r["end"] - r["start"]).cast("bigint"))


def is_contaminated(passages: Column, min_coverage: float = 0.05) -> Column:
    """Whether some word is hit, and at least ``min_coverage`` of all."""
    n_hit = hit_words(passages)
    return (n_hit > 0) & (n_hit * F.lit(round(1 / min_coverage)).cast("bigint") >= passages["n_words"])


def judge(found: DataFrame, passages: str = "passages", min_coverage: float = 0.05) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``, in place of columns with these names."""
    part = F.col(passages)
    return found.withColumns({"n_hit": hit_words(part), "contaminated": is_contaminated(part, min_coverage)})


def cut(found: DataFrame, passages: str = "passages", text: str = "text", min_words: int = CUT_WORDS) -> DataFrame:
    """``found`` with its texts freed of the runs that hold a match of ``min_words`` words or more.

    A run goes from the first letter of its first word to the last of its last one.
    """
    runs = F.filter(F.col(passages)["runs"], lambda r: r["longest"] >= min_words)
    begin = lambda i: F.coalesce(F.get(runs, i - 1)["last"], F.lit(0))
    kept = F.transform(F.sequence(F.lit(0), F.size(runs)), lambda i: F.substring(
        F.col(text), begin(i) + 1, F.coalesce(F.get(runs, i)["first"], F.length(text)) - begin(i)))
    return replace_text(found, F.when(F.size(runs) > 0, F.array_join(kept, "")).otherwise(F.col(text)), text)


def word_places(text: str, words: list[bytes]) -> list[tuple[int, int]]:
    """Where each of a text's words begins and ends, in characters."""
    data = text.encode()
    plain = data.translate(_WORD_BYTES)
    # Characters before each byte: those after a character's first byte begin with the bits 10.
    before = np.concatenate(([0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))).tolist()
    found, at = [], 0
    for word in words:
        start = plain.index(word, at)
        at = start + len(word)
        found.append((before[start], before[at]))
    return found
