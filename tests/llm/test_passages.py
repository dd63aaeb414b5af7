"""Benchmark passages against comparing every window."""

import random

from eventide.llm import decontaminate as dc
from tests.llm.rows import ODD, documents, prose


def by_windows(text, items, window):
    words, hit, names = dc.words_of(text), set(), set()
    for name, item in items:
        item = dc.words_of(item)
        size = min(window, len(item))
        for k in range(len(item) - size + 1 if item else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == item[k:k + size]:
                    hit.update(range(i, i + size))
                    names |= {name} - {None}
    return len(words), hit, sorted(names)


def test_automaton_matches_windows_on_few_letters():
    pick = random.Random(4)
    text = lambda n: " ".join(pick.choice("abc") for _ in range(pick.randint(0, n)))
    for _ in range(300):
        items = [(str(i), text(9)) for i in range(4)]
        automaton = dc.ItemAutomaton([(n, dc.words_of(t)) for n, t in items], 4)
        document = text(30)
        runs, names = automaton.find(dc.words_of(document))
        _, hit, want = by_windows(document, items, 4)
        assert {p for a, b, _ in runs for p in range(a, b)} == hit
        assert sorted(names) == want


def test_documents_in_one_and_in_several_blocks(spark):
    items = [("1", prose(1, 40)), ("2", prose(2, 5)), ("3", None), (None, prose(3, 20)), ("2", prose(2, 5)), ("4", "")]
    table = spark.createDataFrame(items, "item_id string, text string")
    texts = [prose(9) + " " + prose(1, 40)[20:180].upper(), prose(8) + " " + prose(2, 5), prose(3, 20), *ODD]
    docs = documents(spark, texts, clash=True)
    for block in (1000, 30):
        found = dc.judge(dc.find_passages(docs, table, block_words=block)).collect()
        assert len(found) == len(texts) + 2
        for r in found:
            if r.text and len(r.text) > 50_000:
                continue
            n, hit, names = by_windows(r.text, items, 13)
            assert (r.passages.n_words, r.n_hit, r.passages["items"]) == (n, len(hit), names)
            assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= n)
    assert dc.find_passages(docs, table.limit(0)).where("size(passages.runs) > 0").count() == 0


def test_equal_runs_share_an_anchor():
    words = dc.words_of(prose(5, 300))
    for size in (1, 3, 5, 6, 13):
        found = dc.anchors(words, size)
        assert all(dc.anchors(words[i:i + size], size) <= found for i in range(len(words) - size + 1))
    assert len(dc.anchors(words, 13)) < 100
    assert dc.anchors(words, 301) == dc.anchors([], 1) == set()


def test_ten_blocks_search_only_texts_that_may_have_passages(spark, monkeypatch):
    items = [(str(i), prose(i, 60)) for i in range(10)] + [("long", prose(50, 400)), ("short", "two three")]
    table = spark.createDataFrame(items, "item_id string, text string")
    passage = " ".join(prose(50, 400).split()[40:75])
    texts = [prose(100 + i, 80) for i in range(30)] + [f"{prose(200 + i, 30)} {passage} two three" for i in range(30)]
    docs, seen, real = documents(spark, texts), [], dc.possible_hits

    def watched(*args):
        seen.append(real(*args))
        return seen[-1]

    monkeypatch.setattr(dc, "possible_hits", watched)
    found = dc.find_passages(docs, table, block_words=100).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        n, hit, names = by_windows(r.text, items, 13)
        assert (r.passages.n_words, r.passages["items"]) == (n, names)
        assert {p for run in r.passages.runs for p in range(run.start, run.end)} == hit
    assert seen[0].select("row").distinct().count() == 31  # the last row comes twice


def test_tasks_build_the_automata(spark, monkeypatch):
    monkeypatch.setattr(dc, "ItemAutomaton", None)  # in this process only
    table = spark.createDataFrame([(str(i), prose(i, 40)) for i in range(6)], "item_id string, text string")
    docs = documents(spark, [prose(i, 40) for i in range(6)])
    for block in (1000, 60):
        found = dc.find_passages(docs, table, block_words=block).where("doc_id is not null").collect()
        assert all(r.passages["items"] == [str(r.doc_id)] for r in found) and len(found) == 7


def test_cutting_leaves_the_rest(spark):
    items = spark.createDataFrame([("1", "two three"), ("2", "six"), ("3", "é ü")], "item_id string, text string")
    texts = ["One, two THREE four! five", "SIX", "ß é, ü so. Two three! 🙂 end", "nothing here", "", None]
    docs = spark.createDataFrame([(t, len(t or ""), True) for t in texts], "text string, n_chars int, contaminated boolean")
    kept = dc.cut(dc.find_passages(docs, items), min_words=2).collect()
    assert [r.text for r in kept] == ["One,  four! five", "SIX", "ß  so. ! 🙂 end", "nothing here", "", None]
    assert all(r.n_chars == (r.text and len(r.text)) or not r.text for r in kept) and all(r.contaminated for r in kept)
    assert dc.cut(dc.find_passages(docs, items), min_words=1).collect()[1].text == ""
