"""Long common prefixes from a Burrows-Wheeler transform, found shortest first."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a byte array in sorted order, by prefix doubling.

    Eight bytes are compared at first.  Each round doubles that, and sorts only
    the suffixes that are still tied.
    """
    n = len(text)
    padded = np.zeros(n + 8, np.uint64)
    padded[:n] = text
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + n]
    order = np.argsort(key)
    head = np.empty(n, bool)
    head[:1] = True
    head[1:] = key[order[1:]] != key[order[:-1]]
    del padded, key
    starts = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = starts, -1
    depth = 8
    while True:
        single = head & np.append(head[1:], True)
        tied = np.flatnonzero(~single)
        if not len(tied):
            return order
        suffixes = order[tied]
        first = rank[suffixes]
        second = rank[np.minimum(suffixes + depth, n)] + 1
        by = np.argsort(first * (n + 1) + second)
        order[tied] = suffixes[by]
        first, second = first[by], second[by]
        new = np.empty(len(tied), bool)
        new[:1] = True
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        head[tied] = new
        rank[order[tied]] = np.maximum.accumulate(np.where(new, tied, 0))
        depth *= 2


def common_prefix_classes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted suffixes, and where among them a new class of equal ``length``-byte prefixes starts.

    Intervals of suffixes with a common prefix are widened breadth first: each
    step puts one more byte in front, by the transform's last-to-first mapping.
    Where an interval ends that no shorter prefix has ended before, the common
    prefix with the next suffix is as long as the step.  So common prefixes are
    found by increasing length, and the search stops at ``length``: boundaries
    that it has not met lie between suffixes that share at least so much.

    The last byte of ``text`` must occur nowhere else in it.
    """
    n = len(text)
    order = suffix_order(text)
    before = text[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    first_of = np.empty(n, np.int64)
    first_of[by_symbol] = np.arange(n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    previous, following = np.full(n, -1), np.full(n, n)
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    boundary = np.zeros(n + 1, bool)
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        if len(low) == 0:
            break
        ends = np.cumsum(sizes)
        rows = np.arange(ends[-1]) + np.repeat(low - (ends - sizes), sizes)
        opens = first_of[rows[previous[rows] < np.repeat(low, sizes)]]
        closes = first_of[rows[following[rows] >= np.repeat(high, sizes)]] + 1
        opens.sort()
        closes.sort()
        new = ~boundary[closes]
        low, high = opens[new], closes[new]
        boundary[high] = True
    boundary[0] = True
    return order, np.flatnonzero(boundary[:n])
