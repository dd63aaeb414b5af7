"""A text quality classifier: a factorisation machine over words and text statistics.

Each text is a sparse vector: its hashed words, weighted by frequency, and a few
statistics of its structure.  Besides a weight each feature has a short latent
vector, and two features interact by their vectors' product.  All pairs are
summed in linear time, as half of the squared sum less the sum of squares.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import text_function

#: Hashed word features, and the statistics after them.
WORDS = 1 << 14
STATISTICS = ("length", "capitals", "digits", "signs", "word_length", "short_words", "distinct_words",
              "repeated_neighbours", "distinct_lines", "line_length", "marked_words", "empty")
FACTORS = 8

_LETTERS = re.compile(r"[^\W\d_]")
_CLASS = np.zeros(256, np.int8)
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"?!-()"]] = 3


class Words(dict):
    """Feature numbers of words, remembered for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = found = crc32(word.lower().strip(b".,;:!?\"'()")) % WORDS
        return found


def features(text: str | None, words_of: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a whole text; null counts as empty."""
    data = (text or "").encode()
    words = data.split()
    n = max(1, len(words))
    kinds = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=4) / max(1, len(data))
    lines = [x for x in data.split(b"\n") if x.strip()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    index = np.fromiter(map(words_of.__getitem__, words), np.int64, len(words))
    marked = sum(map(data.count, (b"!!", b"##", b"$$", b"%%", b"&&", b"**", b" | "))) / n
    stats = np.array([
        min(1, np.log1p(len(words)) / 10), kinds[1], kinds[2] * 4, min(1, kinds[3] * 4),
        min(1, lengths.mean() / 20) if words else 0, (lengths <= 3).mean() if words else 0,
        len(set(words)) / n, float((index[1:] == index[:-1]).mean()) if len(words) > 1 else 0,
        len(set(lines)) / max(1, len(lines)), min(1, len(data) / max(1, len(lines)) / 1000),
        min(1, marked), float(not words)])
    found, counts = np.unique(index, return_counts=True)
    weights = np.sqrt(counts / n)
    return (np.concatenate((found, WORDS + np.arange(len(stats)))),
            np.concatenate((weights, stats)))


class FactorisationMachine:
    """``bias + w x + half the sum over factors of (v x)^2 - v^2 x^2``, read as log odds."""

    def __init__(self, size: int = WORDS + len(STATISTICS), factors: int = FACTORS, seed: int = 7):
        random = np.random.default_rng(seed)
        self.bias = 0.0
        self.weights = np.zeros(size)
        self.factors = random.normal(0, 0.05, (size, factors))

    def _sums(self, index: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple:
        scaled = self.factors[index] * values[:, None]
        total = np.add.reduceat(scaled, starts)
        pairs = (total ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[index] * values, starts) + pairs, total, scaled

    def scores(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The probability of label 1 for each feature vector."""
        if not rows:
            return np.empty(0)
        starts = np.cumsum([0, *(len(i) for i, _ in rows[:-1])])
        index, values = (np.concatenate(x) for x in zip(*rows, strict=True))
        return 1 / (1 + np.exp(-np.clip(self._sums(index, values, starts)[0], -30, 30)))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 300,
            step: float = 0.1, decay: float = 1e-5, batch: int = 256, seed: int = 7) -> FactorisationMachine:
        """Adaptive gradient descent on the logistic loss: ``steps`` shuffled batches, whatever the sample."""
        random = np.random.default_rng(seed)
        mean = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = float(np.log(mean / (1 - mean)))
        seen_w, seen_v, seen_b = np.full_like(self.weights, 1e-6), np.full_like(self.factors, 1e-6), 1e-6
        for _ in range(-(-steps // -(-len(rows) // batch))):
            order = random.permutation(len(rows))
            for at in range(0, len(order), batch):
                part = order[at:at + batch]
                starts = np.cumsum([0, *(len(rows[i][0]) for i in part[:-1])])
                index, values = (np.concatenate(x) for x in zip(*(rows[i] for i in part), strict=True))
                score, total, scaled = self._sums(index, values, starts)
                slope = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[part]) / len(part)
                sizes = np.diff(np.append(starts, len(index)))
                each = np.repeat(slope, sizes) * values
                by_factor = each[:, None] * (np.repeat(total, sizes, axis=0) - scaled)
                used, where = np.unique(index, return_inverse=True)
                w = np.bincount(where, each, len(used)) + decay * self.weights[used]
                v = np.stack([np.bincount(where, c, len(used)) for c in by_factor.T], 1)
                v += decay * self.factors[used]
                seen_w[used] += w ** 2
                seen_v[used] += v ** 2
                seen_b += slope.sum() ** 2
                self.weights[used] -= step * w / np.sqrt(seen_w[used])
                self.factors[used] -= step * v / np.sqrt(seen_v[used]) / 4
                self.bias -= step * slope.sum() / np.sqrt(seen_b)
        return self


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, doc_id: str = "doc_id",
          text: str = "text", label: str = "quality") -> FactorisationMachine:
    """Fit a model on at most ``sample`` labelled documents, chosen by a hash of their id.

    The labels' rows are chosen first, so only those documents' texts move, and
    the driver gets their feature vectors, not the texts.  Rows without id or
    label don't count.  Without labelled documents every text scores one half.
    """
    known = (labels.select(F.col(doc_id).alias("known_id"), F.col(label).cast("int").alias("label"))
             .where("known_id is not null and label in (0, 1)").distinct())
    chosen = known.orderBy(F.xxhash64("known_id"), "label").limit(sample)
    words = Words()

    def rows(texts: list) -> list[tuple]:
        return [(i.tolist(), v.tolist()) for i, v in (features(t, words) for t in texts)]

    vector = text_function(rows, "index array<int>, value array<float>")
    found = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
             .join(F.broadcast(chosen), F.col("id") == F.col("known_id"))
             .select("label", "id", vector("text").alias("x")).dropDuplicates(["id", "label"])
             .orderBy(F.xxhash64("id"), "label").limit(sample))
    data = [(r.label, np.array(r.x["index"], np.int64), np.array(r.x["value"])) for r in found.toLocalIterator()]
    model = FactorisationMachine()
    if data:
        model.fit([d[1:] for d in data], np.array([d[0] for d in data], float))
    return model


def score(docs: DataFrame, model: FactorisationMachine, text: str = "text") -> Column:
    """The quality of every whole text in a column, from 0 to 1; null counts as empty."""
    shared, words = docs.sparkSession.sparkContext.broadcast(model), Words()

    def vectors(texts: list) -> Iterator[list]:
        for at in range(0, len(texts), 200):
            yield [features(t, words) for t in texts[at:at + 200]]

    def rows(texts: list) -> list[tuple]:
        return [(float(x),) for part in vectors(texts) for x in shared.value.scores(part)]

    return text_function(rows, "score double")(text)["score"]
