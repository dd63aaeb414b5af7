"""Repeated-text removal and its transform against brute force."""

import random

import numpy as np
import pytest

from eventide.llm import bwt, repeats
from tests.llm.rows import ODD, documents, prose


def test_classes_match_sorted_suffixes():
    pick = random.Random(3)
    for _ in range(200):
        text = bytes(pick.choice(b"ab\xff") for _ in range(pick.randint(1, 60))) + b"\xfe"
        length = pick.randint(1, 6)
        order, classes = bwt.common_prefix_classes(np.frombuffer(text, np.uint8), length)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        heads = [text[i:i + length] for i in order]
        assert classes.tolist() == [i for i in range(len(text)) if i == 0 or heads[i] != heads[i - 1]]


def expected(rows: list, length: int) -> list:
    """Remove by a dictionary of all strings and the smallest id that has each."""
    first, found = {}, []
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first[data[i:i + length]] = min(first.get(data[i:i + length], np.inf), np.inf if key is None else key)
    for key, text in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < (np.inf if key is None else key):
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        found.append((key, len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("length, block", [(20, repeats.BLOCK), (50, repeats.BLOCK), (50, 200), (20, 1)])
def test_removal_matches_brute_force(spark, length, block):
    base = [prose(i, 60) for i in range(8)]
    texts = [*base, base[2], base[1][:70] + base[3][30:200] + base[1][40:], base[5] + base[5],
             "ab" * 200, "ab" * 90 + "c", "x" * length, "x" * (length - 1), *ODD[:6]]
    docs = documents(spark, texts, clash=True)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove(docs, length, block=block).collect()]
    assert sorted(got, key=repr) == expected([(r.doc_id, r.text) for r in docs.collect()], length)


def test_only_strings_in_common_are_sorted(monkeypatch):
    sorted_bytes = []
    sort = repeats.common_prefix_classes
    monkeypatch.setattr(repeats, "common_prefix_classes", lambda text, n: sorted_bytes.append(len(text)) or sort(text, n))
    texts = [prose(i, 60).encode() for i in range(20)]
    shared = b"a passage of sixty bytes that stands in two of all the texts"
    texts[3], texts[8] = texts[3] + shared, shared + texts[8]
    earliest, begins = repeats.earliest_owners(texts, np.arange(20), 50)
    changed = np.split(earliest, begins[1:])
    assert changed[8][:len(shared) - 49].tolist() == [3] * (len(shared) - 49)
    assert sum(sorted_bytes) < 4 * len(shared)


def test_phrase_in_different_surroundings_is_spread_over_groups(spark):
    pick = random.Random(7)
    other = lambda: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(40))
    docs = documents(spark, [f"{other()} all rights reserved by the owner {other()}" for _ in range(30_000)])
    sent = repeats.repeating_segments(repeats.store_pages(docs), 16, 50)
    sizes = {}
    for r in sent.collect():
        sizes[r.group] = sizes.get(r.group, 0) + len(r.which) // 4
    assert max(sizes.values()) < sum(sizes.values()) / 8


def test_empty_table(spark):
    assert repeats.remove(documents(spark, [])).count() == 0
