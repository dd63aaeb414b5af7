"""Remove text that repeats from document to document, to the byte.

A string of ``length`` bytes that also stands in an earlier document is removed,
wherever it starts.  To compare all documents without sorting the whole corpus in
one place, every such string is assigned to its anchor: the smallest hash of the
short strings inside it.  Equal strings have equal anchors, so they meet in the
same group.  Neighbouring strings mostly share an anchor and travel as one
segment of text.

1. The documents are packed into pages of some megabytes, stored once.
2. Each page sends its anchors' hashes to groups, which answer which ones repeat,
   and which of those have too many different segments for one group.
3. Each page sends the segments of repeating anchors.  Of equal ones it sends only
   the earliest document's and removes the others itself, so a passage in every
   document costs each page one segment.  The groups find the equal
   strings with a Burrows-Wheeler transform and answer what to remove.  Segments
   of the too varied anchors go out string by string, each to the group that a
   hash of the whole string names, so equal strings still meet.
4. Each page cuts that from its documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.bwt import common_prefix_classes
from eventide.session import cut_lineage

#: Bytes of text in a page, and of corpus text for each group.
PAGE, GROUP = 2 << 20, 4 << 20
#: Bytes that are hashed for an anchor; each string has ``length - ANCHOR + 1`` candidates.
ANCHOR = 16
#: Different segments of one anchor, in bytes, that are sorted in one group; each byte takes about 60 of memory.
BLOCK = 2 << 20
#: Never part of UTF-8: the end of a segment, and of a block.
END, LAST = 0xFF, 0xFE
#: Documents without an id come after all others.
NO_ID = np.iinfo(np.int64).max

_TABLE = np.random.default_rng(20).integers(0, 2 ** 63, 256, dtype=np.uint64)


def _join(a: np.ndarray, b: np.ndarray, odd: int) -> np.ndarray:
    mixed = a * np.uint64(odd)
    mixed ^= mixed >> np.uint64(29)
    mixed += b
    return mixed * np.uint64(0x9E3779B97F4A7C15)


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on, in doubling steps."""
    two = _join(_TABLE[data[:-1]], _TABLE[data[1:]], 0xC2B2AE3D27D4EB4F)
    four = _join(two[:-2], two[2:], 0x165667B19E3779F9)
    eight = _join(four[:-4], four[4:], 0xD6E8FEB86659FD93)
    return _join(eight[:-8], eight[8:], 0xFF51AFD7ED558CCD)


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on; the last step overlaps."""
    found, size = _hashes(data), ANCHOR
    while size < length:
        step = min(size, length - size)
        found, size = _join(found[:-step], found[step:], 0xA0761D6478BD642F), size + step
    return found


_COMPRESSOR, _DECOMPRESSOR = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def _pack(data: bytes) -> bytes:
    return _COMPRESSOR.compress(data)


def _unpack(data: bytes) -> bytes:
    return _DECOMPRESSOR.decompress(data)


def segments(data: np.ndarray, ends: np.ndarray, length: int,
             step: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchor, first start, number of starts and a short hash of each run of strings with one anchor.

    ``ends`` are the documents' ends in ``data``; no string crosses one.  The
    work is done in steps of bounded size, and a run stops at a step's end.
    Periodic text has longer runs than other text; they are cut to that length.
    """
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint16))]
    inside = np.ones(len(data), bool)
    for end in ends.tolist():
        inside[max(0, end - length + 1):end] = False
    window = length - ANCHOR + 1
    for at in range(0, len(data) - length + 1, step):
        starts = np.flatnonzero(inside[at:at + step])
        part = data[at:at + step + length - 1]
        if not len(starts) or len(part) < length:
            continue
        hashes = _hashes(part)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes)))
        least, size = hashes, 1
        while size * 2 <= window:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < window:
            least = np.minimum(least[:size - window], least[window - size:])
        least = least[starts]
        opens = np.flatnonzero(np.concatenate(
            ([True], (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1))))
        pieces = -(-np.diff(np.append(opens, len(starts))) // window)
        opens = np.repeat(opens, pieces) + window * (
            np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        counts = np.diff(np.append(opens, len(starts)))
        first = starts[opens]
        variants = (sums[first + counts + window - 1] - sums[first]) >> np.uint64(48)
        found.append((least[opens], first + at, counts, variants.astype(np.uint16)))
    anchors, starts, counts, variants = (np.concatenate(x) for x in zip(*found, strict=True))
    return anchors, starts, counts, variants


def _pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack documents into rows of about ``PAGE`` bytes of text."""
    first, number = TaskContext.get().partitionId() << 32, 0
    ids, texts, size = [], [], 0

    def page() -> pd.DataFrame:
        ends = np.cumsum([len(t) for t in texts])
        null = np.array([i is None for i in ids])
        keys = np.array([NO_ID if i is None else i for i in ids], np.int64)
        return pd.DataFrame({"page": [first + number], "data": [_pack(b"".join(texts))],
                             "size": [size], "ends": [ends.tobytes()], "ids": [keys.tobytes()], "no_id": [null.tobytes()]})

    for batch in batches:
        for key, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
            ids.append(None if pd.isna(key) else int(key))
            texts.append((text or "").encode())
            size += len(texts[-1])
            if size >= PAGE:
                yield page()
                ids, texts, size, number = [], [], 0, number + 1
    if ids:
        yield page()


class _Page:
    """A stored page with its segments and the group of each."""

    def __init__(self, row: pd.Series, groups: int, length: int):
        self.number = row["page"]
        self.text = _unpack(row["data"])
        self.ends, self.ids = np.frombuffer(row["ends"], np.int64), np.frombuffer(row["ids"], np.int64)
        self.anchors, self.starts, self.counts, self.variants = segments(
            np.frombuffer(self.text, np.uint8), self.ends, length)
        self.group = (self.anchors % np.uint64(groups)).astype(np.int64)
        self.by_group = np.argsort(self.group, kind="stable")
        self.bounds = np.searchsorted(self.group[self.by_group], np.arange(groups + 1))

    def members(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each group that has segments of this page, with their numbers."""
        for group in np.unique(self.group).tolist():
            yield group, self.by_group[self.bounds[group]:self.bounds[group + 1]]


def _send_anchors(groups: int, length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                page = _Page(row, groups, length)
                short = (page.anchors // np.uint64(groups)).astype(np.uint32)
                yield pd.DataFrame([(g, page.number, short[m].tobytes(), page.variants[m].tobytes())
                                    for g, m in page.members()], columns=["group", "page", "anchors", "variants"])
    return run


def _find_repeated(length: int, block: int):
    """Which anchors of a group occur more than once, and which are too varied, as bits in the order they were sent."""
    most = block / (2 * length - ANCHOR)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sent = [np.frombuffer(x, np.uint32) for x in rows["anchors"]]
        _, which, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        varied = counts > most
        if varied.any():
            often = varied[which]
            variants = np.frombuffer(b"".join(rows["variants"]), np.uint16)[often]
            seen = np.bincount(np.unique(which[often] << 16 | variants) >> 16, minlength=len(counts))
            # Different segments may share a 16-bit hash: their number follows from the share of hashes seen.
            with np.errstate(divide="ignore"):
                varied = -2 ** 16 * np.log1p(-seen / 2 ** 16) > most
        ends = np.cumsum([len(x) for x in sent])[:-1]
        bits = lambda of: [np.packbits(x).tobytes() for x in np.split(of[which], ends)]
        return pd.DataFrame({"page": rows["page"], "group": rows["group"],
                             "repeated": bits(counts > 1), "varied": bits(varied)})
    return run


def _send_segments(groups: int, length: int):
    def message(group: int, page: _Page, starts: np.ndarray, counts: np.ndarray, owners: np.ndarray,
                gone: list[np.ndarray]) -> tuple:
        known: dict[bytes, int] = {}
        data = page.text
        which = np.array([known.setdefault(data[a:b], len(known)) for a, b in
                          zip(starts.tolist(), (starts + counts + length - 1).tolist(), strict=True)], np.int32)
        first = np.full(len(known), NO_ID)
        np.minimum.at(first, which, owners)
        later = owners > first[which]
        gone.append(np.stack((starts[later], (starts + counts)[later]), axis=1))
        return (group, page.number, _pack(bytes([END]).join([*known, b""])),
                which[~later].tobytes(), starts[~later].tobytes(), owners[~later].tobytes(), b"")

    def run(pages: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = []
        answer = {g: (r, v) for g, r, v in zip(answers["group"], answers["repeated"], answers["varied"], strict=True)}
        for _, row in pages.iterrows():
            page = _Page(row, groups, length)
            owner = page.ids[np.searchsorted(page.ends, page.starts, side="right")]
            apart, gone = [np.empty(0, np.int64)], [np.empty((0, 2), np.int64)]
            for group, members in page.members():
                repeated, varied = (np.unpackbits(np.frombuffer(x, np.uint8), count=len(members)).astype(bool)
                                    for x in answer[group])
                apart.append(members[varied])
                members = members[repeated & ~varied]
                if len(members):
                    found.append(message(group, page, page.starts[members], page.counts[members], owner[members], gone))
            members = np.concatenate(apart)
            counts = page.counts[members]
            starts = np.arange(counts.sum()) + np.repeat(page.starts[members] - (np.cumsum(counts) - counts), counts)
            owners = np.repeat(owner[members], counts)
            # Groups of their own: no other segment has one of these strings.
            to = np.array([groups + zlib.crc32(page.text[a:a + length]) % groups for a in starts.tolist()], np.int64)
            order = np.argsort(to, kind="stable")
            heads = np.flatnonzero(np.diff(to[order], prepend=-1))
            found += [message(int(to[part[0]]), page, starts[part], np.ones(len(part), np.int64), owners[part], gone)
                      for part in np.split(order, heads)[1:]]
            # What the page removes by itself passes through some group, as the answers do.
            found.append((page.number % groups, page.number, _pack(b""), b"", b"", b"", np.concatenate(gone).tobytes()))
        return pd.DataFrame(found, columns=["group", "page", "texts", "which", "starts", "owners", "gone"])
    return run


def _slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all slices ``start, start + 1, ...`` of the given sizes, one slice after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _in_common(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first starts and numbers of starts of the runs of strings whose hash occurs more than once."""
    hashes = _string_hashes(data, length)[starts]
    order = np.argsort(hashes)
    hashes = hashes[order]
    same = np.flatnonzero(hashes[1:] == hashes[:-1])
    often = np.zeros(len(data) + 1, np.int8)
    often[starts[order[same]]] = often[starts[order[same + 1]]] = 1
    edges = np.flatnonzero(np.diff(often, prepend=0))
    return edges[::2], edges[1::2] - edges[::2]


def earliest_owners(texts: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start of a ``length``-byte string in each text, the smallest owner of a text with that string.

    The texts' starts follow one another; the second array says where those of each text begin.
    Equal strings have equal hashes, so strings with a hash of their own are not sorted.
    """
    data = np.frombuffer(bytes([END]).join([*texts, b""]), np.uint8)
    sizes = np.array([len(t) for t in texts])
    counts = sizes - length + 1
    starts = _slices(np.cumsum(sizes + 1) - sizes - 1, counts)
    of = np.full(len(data), NO_ID)
    of[starts] = np.repeat(owners, counts)
    first, number = _in_common(data, starts, length)
    if len(first):
        taken = number + length  # with one more byte, for the end
        part = data[np.minimum(_slices(first, taken), len(data) - 1)]
        ends = np.cumsum(taken)
        part[ends - 1] = END
        order, classes = common_prefix_classes(np.append(part, np.uint8(LAST)), length)
        owner = np.full(len(part) + 1, NO_ID)
        here = _slices(ends - taken, number)
        there = _slices(first, number)
        owner[here] = of[there]
        least = np.minimum.reduceat(owner[order], classes)
        owner[order] = np.repeat(least, np.diff(np.append(classes, len(order))))
        of[there] = owner[here]
    return of[starts], np.cumsum(counts) - counts


def _find_strings(length: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        known: dict[bytes, int] = {}
        sent = []
        for packed, which in zip(rows["texts"], rows["which"], strict=True):
            texts = _unpack(packed).split(bytes([END]))[:-1]
            numbers = np.array([known.setdefault(t, len(known)) for t in texts], np.int64)
            sent.append(numbers[np.frombuffer(which, np.int32)])
        found = [(page, gone) for page, gone in zip(rows["page"], rows["gone"], strict=True) if gone]
        if known:
            which = np.concatenate(sent)
            owners = np.concatenate([np.frombuffer(x, np.int64) for x in rows["owners"]])
            first = np.full(len(known), NO_ID)
            np.minimum.at(first, which, owners)
            # Single strings are compared by the dictionary already.
            single = all(len(t) == length for t in known)
            earliest, begins = (first, np.arange(len(known))) if single else earliest_owners(list(known), first, length)
            counts = np.diff(np.append(begins, len(earliest)))
            least, most = np.minimum.reduceat(earliest, begins), np.maximum.reduceat(earliest, begins)
            for page, starts, own, numbers in zip(rows["page"], rows["starts"], rows["owners"], sent, strict=True):
                starts, own = np.frombuffer(starts, np.int64), np.frombuffer(own, np.int64)
                whole = most[numbers] < own
                runs = [np.stack((starts[whole], starts[whole] + counts[numbers[whole]]), axis=1)]
                # In the others, an earlier document has some of the strings.
                some = np.flatnonzero(~whole & (least[numbers] < own))
                if len(some):
                    sizes = counts[numbers[some]]
                    gone = earliest[_slices(begins[numbers[some]], sizes)] < np.repeat(own[some], sizes)
                    at = _slices(starts[some], sizes)[gone]
                    # A run ends where the next start doesn't follow, or belongs to another segment.
                    segment = np.repeat(np.arange(len(some)), sizes)[gone]
                    ends = np.flatnonzero((np.diff(at) != 1) | (np.diff(segment) != 0))
                    runs.append(np.stack((at[np.append(0, ends + 1)], at[np.append(ends, len(at) - 1)] + 1), axis=1))
                runs = np.concatenate(runs)
                if len(runs):
                    found.append((page, runs.tobytes()))
        return pd.DataFrame(found, columns=["page", "runs"])
    return run


def _cut(length: int):
    def run(pages: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, row in pages.iterrows():
            text, ends = _unpack(row["data"]), np.frombuffer(row["ends"], np.int64)
            data = np.frombuffer(text, np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            for runs in answers["runs"]:
                starts, stops = np.frombuffer(runs, np.int64).reshape(-1, 2).T
                np.add.at(change, starts, 1)
                np.add.at(change, stops + length - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = np.concatenate(([0], ends[:-1])).tolist()
            ids, null = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["no_id"], bool)
            for a, b, key, no_id in zip(begins, ends.tolist(), ids.tolist(), null.tolist(), strict=True):
                part = gone[a:b]
                n_spans = int(part[:1].sum() + (part[1:] & ~part[:-1]).sum())
                found.append((None if no_id else key, b - a, int(part.sum()), n_spans,
                              data[a:b][~part].tobytes() if n_spans else text[a:b]))
        out = pd.DataFrame(found, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
        return out.astype({"doc_id": "Int64"})
    return run


def repeating_segments(pages: DataFrame, groups: int, length: int, block: int = BLOCK) -> DataFrame:
    """What the pages send to each group: texts, and the places and documents where they stand."""
    anchors = pages.mapInPandas(_send_anchors(groups, length),
                                "group int, page bigint, anchors binary, variants binary")
    repeated = anchors.groupBy("group").applyInPandas(
        _find_repeated(length, block), "page bigint, group int, repeated binary, varied binary")
    return pages.groupBy("page").cogroup(repeated.groupBy("page")).applyInPandas(
        _send_segments(groups, length),
        "group int, page bigint, texts binary, which binary, starts binary, owners binary, gone binary")


def store_pages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents' ids and texts, packed into pages and stored."""
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return cut_lineage(rows.mapInPandas(
        _pages, "page bigint, data binary, size bigint, ends binary, ids binary, no_id binary"), "pages")


def remove(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text",
           block: int = BLOCK) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    Texts are compared as UTF-8 bytes.  A byte is removed if a ``length``-byte
    string over it also starts in a document with a smaller id.  ``n_spans``
    counts the maximal removed runs, and ``kept`` is what remains, which may cut
    through a character.  Rows with the same id don't remove each other's text.
    Rows without an id come last.  Null texts are empty; texts under ``length``
    bytes stay whole.  Ids must be integers.  ``block`` bounds the different
    segments of one anchor that are sorted together, in bytes.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    pages = store_pages(docs, doc_id, text)
    size = pages.agg(F.sum("size")).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP))
    sent = repeating_segments(pages, groups, length, block)
    runs = sent.groupBy("group").applyInPandas(_find_strings(length), "page bigint, runs binary")
    return pages.groupBy("page").cogroup(runs.groupBy("page")).applyInPandas(
        _cut(length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
