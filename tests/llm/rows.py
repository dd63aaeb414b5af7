"""Small document tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

WORDS = ("the of and to in that table river stone quiet morning paper walks under bright old "
         "garden signal letter über café").split()


def prose(seed: int, words: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 30)) * (pick.random() < 0.3)
                    for _ in range(words))


#: Null, empty, blank and wordless texts, odd characters, a short and a very long text.
ODD = [None, "", " \t\n", "!!! ???", "a", "\x00\x1c\x85 K İ\n\n漢字 🙂", "word " * 30_000]


def documents(spark, texts: list, clash: bool = False):
    """Texts with ids from 0; the last row comes twice, and one row has no id."""
    rows = [(i, t, f"host{i % 3}", "en") for i, t in enumerate(texts)]
    rows += rows[-1:] + [(None, texts[0], None, None)] if rows else []
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    if clash:
        for name in ("page", "key", "start", "fingerprint", "root", "spans", "score", "verdict", "n_words"):
            docs = docs.withColumn(name, docs["doc_id"] + 1)
    return docs
