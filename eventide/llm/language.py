"""Language identification word by word, with a linear-chain conditional random field.

Each word has a score per language from its beginning, its ending, its letter
n-grams and a lexicon.  Learned transitions say how likely the language changes from word
to word.  Forward-backward gives each word's probabilities in view of the whole
text, so texts that switch languages are labelled in parts; the text's language is
that of most of its words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.columns import text_function

#: Hashed word features; each language's lexicon has one more.
SIZE = 1 << 15
#: The language of a text without letters.
UNKNOWN = "und"


def letters_of(word: str) -> str:
    """A word's letters in lower case, without digits, fractions, circled numbers and signs."""
    return (word if word.isalpha() else "".join(filter(str.isalpha, word))).lower()


def word_features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Feature numbers of a word's letters, in lower case; none if it has no letters.

    They are its runs of three bytes, marked at both ends, its first and last
    four bytes, and the language whose lexicon has it.
    """
    letters = letters_of(word)
    if not letters:
        return []
    marked = b"^" + letters.encode() + b"$"
    found = [crc32(marked[i:i + 3]) % SIZE for i in range(len(marked) - 2)]
    found += (crc32(marked[:5]) % SIZE, crc32(marked[-5:]) % SIZE)
    if letters in lexicon:
        found.append(SIZE + lexicon[letters])
    return found


class LanguageModel:
    """Feature weights per language, transition weights and a lexicon."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        n = len(languages)
        self.weights = np.zeros((SIZE + n, n), np.float32)
        self.moves = np.zeros((n, n))
        self.lexicon: dict[str, int] = {}

    def emissions(self, features: list[list[int]]) -> np.ndarray:
        """Scores per language for words given by their features."""
        sizes = np.array([len(f) for f in features])
        out = np.zeros((len(features), len(self.languages)), np.float32)
        if sizes.any():
            flat = np.fromiter((x for f in features for x in f), np.int64, int(sizes.sum()))
            full = np.flatnonzero(sizes)
            out[full] = np.add.reduceat(self.weights[flat], (np.cumsum(sizes) - sizes)[full])
            out[full] /= np.sqrt(sizes[full])[:, None]
        return out

    def marginals(self, scores: np.ndarray, lengths: np.ndarray,
                  count_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over sequences padded to one length: time x language x sequence.

        Returns each word's probabilities, zero in the padding, and the expected
        number of each transition if asked for.
        """
        steps, n, _ = scores.shape
        local = np.exp(scores - scores.max(axis=1, keepdims=True))
        move = np.exp(self.moves).astype(scores.dtype)
        found = local.copy()
        for t in range(steps):
            if t:
                found[t] *= move.T @ found[t - 1]
            found[t] /= found[t].sum(axis=0)
        inside = np.arange(steps)[:, None] < lengths
        all_inside = int(lengths.min())
        expected = np.zeros((n, n))
        later = np.ones_like(local[0])
        for t in range(steps - 1, -1, -1):
            ahead = later * local[t]
            found[t] *= later
            if t:
                later = move @ ahead
                if count_moves:
                    total = (found[t - 1] * later).sum(axis=0)
                    expected += (found[t - 1] * (inside[t] / total)) @ ahead.T * move
                later /= later.sum(axis=0)
                if t >= all_inside:
                    later[:, ~inside[t]] = 1
        found /= found.sum(axis=1, keepdims=True)
        found *= inside[:, None]
        return found, expected

    def fit(self, runs: list[tuple[str, list[str]]], rounds: int = 25, step: float = 0.5,
            length: int = 40, seed: int = 5) -> LanguageModel:
        """Learn from runs of words in a known language.

        The runs are cut into pieces, shuffled and joined, so the sequences switch
        languages and the transitions can be learned.
        """
        random, code = np.random.default_rng(seed), {x: i for i, x in enumerate(self.languages)}
        seen: dict[str, Counter] = defaultdict(Counter)
        pieces = []
        for language, words in runs:
            letters = list(filter(None, map(letters_of, words)))
            for word in letters:
                seen[word][code[language]] += 1
            while letters:
                size = int(random.geometric(1 / 20))
                pieces.append((code[language], letters[:size]))
                letters = letters[size:]
        for word, counts in seen.items():
            best, times = counts.most_common(1)[0]
            if times >= 5 and times >= 0.8 * counts.total():
                self.lexicon[word] = best
        kinds = {w: i for i, w in enumerate(seen)}
        pieces = [pieces[i] for i in random.permutation(len(pieces))]
        words = np.array([kinds[w] for _, p in pieces for w in p])
        gold = np.array([k for k, p in pieces for _ in p])
        count = len(words) // length
        if not count:
            words, gold, length, count = words[:len(words)], gold, len(words), 1
        if not length:
            return self
        words, gold = (x[:count * length].reshape(count, length).T for x in (words, gold))
        features = [word_features(w, self.lexicon) for w in kinds]
        sizes = np.array([len(f) for f in features])
        flat = np.fromiter((x for f in features for x in f), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(features)), sizes)
        n = len(self.languages)
        truth, lengths = np.eye(n)[gold], np.full(count, length)
        true_moves = np.zeros((n, n))
        np.add.at(true_moves, (gold[:-1], gold[1:]), 1)
        seen_w, seen_m = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)
        for _ in range(rounds):
            scores = self.emissions(features)[words].transpose(0, 2, 1)
            found, moved = self.marginals(scores, lengths, count_moves=True)
            error = (truth - found.transpose(0, 2, 1)).reshape(-1, n)
            by_word = np.stack([np.bincount(words.ravel(), e, len(features)) for e in error.T], 1)
            by_word /= np.sqrt(sizes)[:, None]
            slope = np.stack([np.bincount(flat, e[owner], SIZE + n) for e in by_word.T], 1) / words.size
            slope -= 1e-6 * self.weights
            moves = (true_moves - moved) / words.size
            seen_w += slope ** 2
            seen_m += moves ** 2
            self.weights += (step * slope / np.sqrt(seen_w)).astype(np.float32)
            self.moves += step * moves / np.sqrt(seen_m)
        return self


class Labeller:
    """Applies a model to whole texts and remembers the scores of a bounded number of words."""

    def __init__(self, model: LanguageModel):
        self.model = model

    def __getstate__(self) -> dict:
        return {"model": self.model}

    def _start(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(self.model.languages)), np.float32)

    def _numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Row numbers in ``scores`` of each text's words, without those that have no letters."""
        if not hasattr(self, "known") or len(self.known) > 500_000:
            self._start()
        known, new = self.known, []
        for words in texts:
            for word in set(words).difference(known):
                features = word_features(word, self.model.lexicon)
                known[word] = len(self.scores) + len(new) if features else -1
                if features:
                    new.append(features)
        if new:
            self.scores = np.concatenate((self.scores, self.model.emissions(new)))
        rows = [np.fromiter(map(known.__getitem__, w), np.int64, len(w)) for w in texts]
        return [r[r >= 0] for r in rows]

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Each text's language and the mean probability of that language over its words."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        if not self.model.languages:
            return out
        for at in range(0, len(texts), 2000):
            rows = self._numbers([(t or "").split() for t in texts[at:at + 2000]])
            order = sorted((i for i, r in enumerate(rows) if len(r)), key=lambda i: len(rows[i]))
            while order:
                longest = len(rows[order[-1]])
                part = order[-max(1, 1_000_000 // longest):]
                order = order[:-len(part)]
                lengths = np.array([len(rows[i]) for i in part])
                padded = np.zeros((longest, len(part)), np.int64)
                for column, i in enumerate(part):
                    padded[:lengths[column], column] = rows[i]
                scores = np.ascontiguousarray(self.scores[padded].transpose(0, 2, 1))
                found, _ = self.model.marginals(scores, lengths)
                share = found.sum(axis=0).T / lengths[:, None]
                for i, s in zip(part, share, strict=True):
                    best = int(s.argmax())
                    out[at + i] = (self.model.languages[best], float(min(1, max(0, s[best]))))
        return out


def train(docs: DataFrame, sample: int = 375, words: int = 250, doc_id: str = "doc_id",
          text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model on at most ``sample`` documents of each language, with a run of at most ``words`` words of each.

    The documents are chosen by a hash of their id, and the run's place by another.
    Rows without a language or text don't count.  Without any, the model knows no
    language.
    """
    known = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    known = known.where("lang is not null and text is not null")
    # The smallest hashes of each language; a bound above them keeps most ids out of the ranking.
    sizes = known.groupBy("lang").agg(F.count_distinct("id").alias("ids"))
    hashed = F.xxhash64("id") / 2.0 ** 64 + 0.5
    # One row for each language, of which the driver gets whole samples below; else the join deals texts by language.
    near = known.select("id", "lang").join(F.broadcast(sizes), "lang").where(hashed * F.col("ids") <= 2 * sample + 100)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (near.distinct().withColumn("place", F.row_number().over(by_hash))
              .where(F.col("place") <= sample).select("id", "lang"))
    split = F.split(F.trim("text"), r"\s+")
    runs = (known.join(F.broadcast(chosen), ["id", "lang"])
            .select("id", "lang", split.alias("w")).dropDuplicates(["id", "lang"])
            .select("lang", F.slice("w", 1 + F.pmod(F.xxhash64("id", F.lit("run")), F.greatest(
                F.lit(1), F.size("w") - words)).cast("int"), words).alias("run")))
    data = sorted((r.lang, r.run) for r in runs.toLocalIterator())
    model = LanguageModel(sorted({x for x, _ in data}))
    return model.fit(data) if data else model


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Struct ``lang, score`` for every whole text; ``und`` and 0 for null and texts without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(Labeller(model))
    return text_function(lambda texts: shared.value.label(texts), "lang string, score double")(text)
