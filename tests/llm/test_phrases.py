"""Phrase mining against a count of all phrases in one dictionary."""

import random
import re
from collections import Counter, defaultdict

import pytest

from eventide.llm import phrases
from tests.llm.rows import ODD, documents, prose

LOWER = {65 + i: 97 + i for i in range(26)}


def all_counts(rows: list, longest: int) -> dict:
    found: dict = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                found[lang or "und"].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    return found


def expected(rows: list, least: int, longest: int = 5) -> set:
    found = set()
    for lang, f in all_counts(rows, longest).items():
        n = sum(x for phrase, x in f.items() if " " not in phrase)
        long = {phrase: a for phrase, a in f.items() if a >= least and " " in phrase}
        for phrase, a in long.items():
            if any(f" {phrase} " in f" {other} " and b >= a for other, b in long.items() if len(other) > len(phrase)):
                continue
            words, cuts = phrase.split(" "), []
            for k in range(1, len(words)):
                left, right = f[" ".join(words[:k])], f[" ".join(words[k:])]
                cuts.append((1000 * a * n // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found.add((lang, phrase, a, left, right, n, score))
    return found


def texts() -> list:
    pick = random.Random(1)
    copies = [prose(1, 40)] * 12
    odd = ["a a a a a a a a", "One, two; one two: ONE TWO\x0bone\ttwo", "x\x1fy x\x1fy \xa0 é É"] * 4
    return [*ODD[:6], *copies, *odd, *(" ".join(pick.choices("abcd", k=30)) + "." for _ in range(40))]


def test_collocations_match_a_dictionary(spark):
    docs = documents(spark, texts(), clash=True)
    got = phrases.collocations(docs, least=8)
    assert {tuple(r) for r in got.collect()} == expected([(r.lang, r.text) for r in docs.collect()], 8)
    assert got.count() == len(set(got.collect()))


@pytest.mark.parametrize("most, group", [(phrases.MOST, phrases.GROUP), (30, 200), (3, 500)])
def test_counts_are_whole_however_common_pairs_are_dealt(spark, most, group):
    docs = documents(spark, texts())
    counts, sizes = phrases.count_phrases(docs, least=8, most=most, group=group)
    want = all_counts([(r.lang, r.text) for r in docs.collect()], 5)
    assert {(r.lang, r.phrase): r.f for r in counts.collect()} == {
        (lang, phrase): n for lang, f in want.items() for phrase, n in f.items() if n >= 8}
    assert {r.lang: r.n for r in sizes.collect()} == {
        lang: sum(n for phrase, n in f.items() if " " not in phrase) for lang, f in want.items()}


def test_long_text_is_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "PAGE", 10)
    data = b"one two\nthree\na very long piece of text\nend"
    parts = list(phrases._parts(data))
    assert b"".join(parts) == data
    assert all(p.startswith(b"\n") for p in parts[1:])


def test_score_beyond_64_bits_and_order_of_ties(spark):
    rows = [("en", "b a", 7, 9), ("en", "a c", 7, 9), ("en", "a b", 8, 9), ("en", "z", 1, 10), ("de", "q", 1, 1)]
    found = phrases.top(spark.createDataFrame(rows, "lang string, phrase string, a bigint, score bigint"), 3)
    assert {(r.lang, r["rank"]): r.phrase for r in found.collect()} == {
        ("en", 1): "z", ("en", 2): "a b", ("en", 3): "a c", ("de", 1): "q"}


def test_empty_table(spark):
    assert phrases.collocations(documents(spark, [])).count() == 0
