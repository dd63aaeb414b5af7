"""Phrases that stand together more often than their parts suggest.

The corpus is packed into pages of one language each, as word numbers.  Counting
all phrases takes two exchanges:

1. Each page sends the hashes of its words and word pairs to groups, which add up
   the counts and answer which ones are frequent in the whole corpus.
2. Each page sends its suffixes to the groups that their first two words name.
   A suffix ends after its last frequent pair, as no longer phrase can be
   frequent, so most are short and many are equal.  The groups sort pointers to
   the suffixes by multikey three-way quicksort, word by word down to the longest
   phrase.  The suffixes in an equal partition are the phrase's occurrences;
   partitions with too few are abandoned.

A pair too common for one group has its suffixes dealt by all their words; the
parts of its phrases' counts are added afterwards.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ranking import top_k
from eventide.session import cut_lineage

#: Bytes of text in a page, and words of the corpus for each group.
PAGE, GROUP = 4 << 20, 4 << 20
#: Occurrences of a word pair that one group takes.
MOST = 1 << 20

#: Languages whose word counts are sent to every task, a few bytes each.
MANY = 100_000

#: A-Z in lower case, a space for a tab, and a line feed where a piece ends.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\x0b\x0c\r" else b
              for b in range(256))

_COMPRESSOR, _DECOMPRESSOR = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


class _Numbers(dict):
    """Numbers words in the order in which they are met; the end of a piece is 0."""

    def __init__(self) -> None:
        super().__init__({b"\n": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self)
        return found


def _pack(data: np.ndarray | bytes) -> bytes:
    return _COMPRESSOR.compress(data if isinstance(data, bytes) else data.tobytes())


def _numbers(data: bytes, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(_DECOMPRESSOR.decompress(data), kind)


def _words(data: bytes) -> list[bytes]:
    return _DECOMPRESSOR.decompress(data).split(b" ")


def _parts(data: bytes) -> Iterator[bytes]:
    """A text in parts of at most ``PAGE`` bytes, cut where a piece ends; only longer pieces make longer parts."""
    start = 0
    while len(data) - start > PAGE:
        end = data.rfind(b"\n", start + 1, start + PAGE)
        end = data.find(b"\n", start + PAGE) if end < 0 else end
        if end < 0:
            break
        yield data[start:end]
        start = end
    yield data[start:]


def _pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack the texts of each language into rows of about ``PAGE`` bytes, as words and their numbers."""
    number = TaskContext.get().partitionId() << 32
    texts: dict[str, list[bytes]] = defaultdict(list)
    sizes: Counter[str] = Counter()

    def page(lang: str) -> pd.DataFrame:
        nonlocal number
        number += 1
        numbers = _Numbers()
        plain = b"\n".join(texts.pop(lang)).replace(b"\n", b" \n ")
        ids = np.fromiter(map(numbers.__getitem__, filter(None, plain.split(b" "))), np.int32)
        del sizes[lang]
        return pd.DataFrame({"page": [number], "lang": [lang], "words": [_pack(b" ".join(numbers))],
                             "ids": [_pack(ids)], "n": [int(np.count_nonzero(ids))]})

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            for part in _parts((text or "").encode().translate(_FOLD)):
                texts[lang].append(part)
                sizes[lang] += len(part)
                if sizes[lang] >= PAGE:
                    yield page(lang)
                elif sizes.total() >= 8 * PAGE:
                    yield from map(page, list(texts))
    yield from map(page, list(texts))


def _join(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of two things in a row."""
    mixed = first * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(32)


class _Page:
    """A stored page with its distinct words and word pairs, their hashes and the group of each."""

    def __init__(self, row: pd.Series, groups: int):
        self.number, self.lang, self.groups = row["page"], row["lang"], groups
        self.words, self.ids = _words(row["words"]), _numbers(row["ids"])
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
        self.at = np.flatnonzero((self.ids[:-1] > 0) & (self.ids[1:] > 0))
        pairs = self.ids[self.at].astype(np.int64) << 32 | self.ids[self.at + 1]
        pairs, self.pair, pair_counts = np.unique(pairs, return_inverse=True, return_counts=True)
        first, second = pairs >> 32, pairs & 0xFFFFFFFF
        # The words come first, without the end of a piece, then the pairs.
        self.keys = np.concatenate((self.hashes[1:], _join(self.hashes[first], self.hashes[second])))
        self.counts = np.concatenate((np.bincount(self.ids, minlength=len(self.words))[1:], pair_counts))
        self.group = (self.keys % np.uint64(groups)).astype(np.int64)
        self.by_group = np.argsort(self.group, kind="stable")

    def members(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each group that has words or pairs of this page, with their places in ``keys``."""
        return _by_value(self.group, self.by_group)


def _by_value(values: np.ndarray, order: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each value, where ``order`` sorts the values."""
    heads = np.flatnonzero(np.diff(values[order], prepend=-1))
    return zip(values[order][heads].tolist(), np.split(order, heads)[1:], strict=True)


def _send_keys(groups: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                page = _Page(row, groups)
                short = (page.keys // np.uint64(groups)).astype(np.uint32)
                yield pd.DataFrame([(g, page.lang, page.number, _pack(short[m]), _pack(page.counts[m]))
                                    for g, m in page.members()], columns=["group", "lang", "page", "keys", "counts"])
    return run


def _judge_keys(least: int, most: int):
    """For each key in the order it was sent: 0 for an infrequent one, 2 for one too common for a group, else 1."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sent = [_numbers(x, np.uint32) for x in rows["keys"]]
        _, which = np.unique(np.concatenate(sent), return_inverse=True)
        totals = np.bincount(which, np.concatenate([_numbers(x, np.int64) for x in rows["counts"]]))
        level = (totals >= least).astype(np.uint8) + (totals > most)
        answers = np.split(level[which], np.cumsum([len(x) for x in sent])[:-1])
        return pd.DataFrame({"page": rows["page"], "group": rows["group"], "levels": [_pack(a) for a in answers]})
    return run


def suffixes(page: _Page, levels: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct suffixes that may begin with a frequent phrase: words, occurrences, common words, group.

    A suffix has up to ``longest`` word numbers, then zeros, and ends with its last
    frequent pair.  Its common words are those from its start that are joined by
    common pairs only.  It is dealt by one word more, so whatever meets in a group
    shares a pair that is not too common, or the whole suffix.
    """
    level = np.zeros(len(page.ids) + longest, np.uint8)
    level[page.at] = levels[len(page.words) - 1:][page.pair]
    starts = np.flatnonzero(level)
    rows = np.zeros((len(starts), longest), np.int32)
    common = np.zeros(len(starts), np.int8)
    rows[:, 0] = page.ids[starts]
    goes_on, all_common = np.ones(len(starts), bool), np.ones(len(starts), bool)
    for k in range(1, longest):
        here = level[starts + k - 1]
        goes_on &= here > 0
        all_common &= here > 1
        rows[goes_on, k] = page.ids[starts[goes_on] + k]
        common[all_common] = k + 1
    order = np.lexsort(rows.T[::-1])
    rows, common = rows[order], common[order]
    heads = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]).any(axis=1))))[:len(rows)]
    counts = np.diff(np.append(heads, len(rows)))
    rows, common = rows[heads], common[heads]
    key = _join(page.hashes[rows[:, 0]], page.hashes[rows[:, 1]])
    for k in range(2, longest):
        further = (common >= k) & (rows[:, k] > 0)
        key[further] = _join(key[further], page.hashes[rows[further, k]])
    return rows, counts, common, (key % np.uint64(page.groups)).astype(np.int64)


def _send_suffixes(groups: int, longest: int):
    def run(pages: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = []
        answer = dict(zip(answers["group"], answers["levels"], strict=True))
        for _, row in pages.iterrows():
            page = _Page(row, groups)
            levels = np.zeros(len(page.keys), np.uint8)
            for group, members in page.members():
                levels[members] = _numbers(answer[group], np.uint8)
            rows, counts, common, to = suffixes(page, levels, longest)
            single = np.flatnonzero(levels[:len(page.words) - 1])
            alone = np.zeros((len(single), longest), np.int32)
            alone[:, 0] = single + 1
            rows, counts = np.concatenate((alone, rows)), np.concatenate((page.counts[single], counts))
            common = np.concatenate((np.zeros(len(single), np.int8), common))
            to = np.concatenate((page.group[single], to))
            for group, members in _by_value(to, np.argsort(to, kind="stable")):
                used, own = np.unique(rows[members], return_inverse=True)
                words = b" ".join(page.words[i] for i in used.tolist())
                found.append((group, page.lang, _pack(words), _pack(own.astype(np.int32)),
                              _pack(counts[members]), _pack(common[members])))
        return pd.DataFrame(found, columns=["group", "lang", "words", "suffixes", "counts", "common"])
    return run


def frequent_phrases(rows: np.ndarray, counts: np.ndarray, common: np.ndarray,
                     least: int) -> Iterator[tuple[int, int, int]]:
    """A suffix, a number of words and the occurrences for each phrase of two words or more.

    Multikey three-way quicksort of pointers to the suffixes: they are parted by
    one word into less, equal and greater, and the equal ones go on with the next
    word.  Parts with fewer than ``least`` occurrences are left, unless other
    groups may hold more of a phrase, which then ends within the common words.
    """
    todo = [(np.arange(len(rows)), 0)]
    while todo:
        pointers, depth = todo.pop()
        words = rows[pointers, depth]
        pivot = np.partition(words, len(words) // 2)[len(words) // 2]
        for part, deeper in ((pointers[words < pivot], 0), (pointers[words > pivot], 0),
                             (pointers[words == pivot], 1)):
            if not len(part) or (deeper and pivot == 0):
                continue
            total = int(counts[part].sum())
            if total < least and common[part].max() <= depth:
                continue
            if deeper and depth:
                yield int(part[0]), depth + 1, total
            if depth + deeper < rows.shape[1]:
                todo.append((part, depth + deeper))


def _count_phrases(longest: int, least: int):
    def run(messages: pd.DataFrame) -> pd.DataFrame:
        numbers = _Numbers()
        rows = np.concatenate([
            np.fromiter(map(numbers.__getitem__, _words(w)), np.int32)[_numbers(s)].reshape(-1, longest)
            for w, s in zip(messages["words"], messages["suffixes"], strict=True)])
        counts = np.concatenate([_numbers(x, np.int64) for x in messages["counts"]])
        common = np.concatenate([_numbers(x, np.int8) for x in messages["common"]])
        words = list(numbers)
        alone = rows[:, 1] == 0
        totals = np.bincount(rows[alone, 0], counts[alone], len(words)).astype(np.int64)
        found = [(words[i], 1, int(totals[i])) for i in np.flatnonzero(totals)]
        rows, counts, common = rows[~alone], counts[~alone], common[~alone]
        if len(rows):
            found += [(b" ".join(words[i] for i in rows[row, :size]), size, total)
                      for row, size, total in frequent_phrases(rows, counts, common, least)]
        phrase, size, total = zip(*found, strict=True) if found else ((), (), ())
        return pd.DataFrame({"lang": messages["lang"].iloc[0], "phrase": [p.decode() for p in phrase],
                             "size": np.array(size, np.int32), "f": np.array(total, np.int64)})
    return run


def count_phrases(docs: DataFrame, least: int = 100, longest: int = 5, text: str = "text", lang: str = "lang",
                  most: int = MOST, group: int = GROUP) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, f`` for all phrases of up to ``longest`` words that occur ``least`` times, and ``lang, n``.

    A phrase is a run of words within a piece; pieces end at ``.,;:!?`` and at
    line ends, and words at spaces and tabs.  A-Z are taken in lower case.  ``f``
    counts all occurrences, overlapping ones included, and ``n`` all words.  Texts
    without a language belong to ``und``.  Null texts are empty, repeated rows
    count each, and an empty table has no phrases.
    """
    named = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    pages = cut_lineage(named.mapInPandas(_pages, "page bigint, lang string, words binary, ids binary, n bigint"),
                        "pages")
    sizes = pages.groupBy("lang").agg(F.sum("n").alias("n"))
    groups = max(1, math.ceil((sizes.agg(F.sum("n")).first()[0] or 0) / group))
    levels = (pages.mapInPandas(_send_keys(groups), "group int, lang string, page bigint, keys binary, counts binary")
              .groupBy("group", "lang").applyInPandas(_judge_keys(least, most), "page bigint, group int, levels binary"))
    sent = pages.groupBy("page").cogroup(levels.groupBy("page")).applyInPandas(
        _send_suffixes(groups, longest),
        "group int, lang string, words binary, suffixes binary, counts binary, common binary")
    parts = sent.groupBy("group", "lang").applyInPandas(
        _count_phrases(longest, least), "lang string, phrase string, size int, f bigint")
    counts = parts.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    return cut_lineage(counts, "phrases"), sizes


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` for phrases of two words or more that are no mere part of a longer one.

    Cut after some word, a phrase scores ``floor(1000 a n / (l r))``: how many
    times as often it occurs (``a``) as its two parts (``l``, ``r``) would meet by
    chance among ``n`` words.  Its lowest-scoring cut counts, the first of equal
    ones.  A phrase is left out if a longer one around it occurs as often.  See
    ``count_phrases`` for what counts as a phrase, and for odd rows.
    """
    counts, sizes = count_phrases(docs, least, longest, text, lang)
    words = F.split("phrase", " ")
    join = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = (counts.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "size", F.col("f").alias("a"), "k",
                    join(F.lit(1), F.col("k")).alias("first"), join(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")))
    part = lambda side, f: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(f))
    known = cut_lineage(cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]), "cuts")
    score = F.expr("(1000 * cast(a as decimal(19,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    if sizes.count() <= MANY:  # else a join would deal a language's phrases to one task
        sizes = F.broadcast(sizes)
    best = (known.join(sizes, "lang").groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inside = (known.where("k = size - 1 and l = a").select("lang", F.col("first").alias("phrase"))
              .union(known.where("k = 1 and r = a").select("lang", F.col("rest").alias("phrase"))).distinct())
    return best.join(inside, ["lang", "phrase"], "left_anti").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top(found: DataFrame, most: int = 2000) -> DataFrame:
    """The first ``most`` phrases of each language with their ``rank``: by score, occurrences, then text."""
    return top_k(found, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], most, "phrase")
