"""Byte-level BPE that is exact on every prefix.

A sequence of tokens is the BPE encoding of its bytes exactly if each pair of
neighbouring tokens is the encoding of its own bytes.  So each prefix of a byte
string has one valid last token, and dynamic programming finds it from the
last tokens of the shorter prefixes.  The table of last tokens stays valid when
bytes are appended, and after an edit only the entries near it change.  A piece
that is encoded once needs no table: its tokens are chosen from the left, the
longest first, and taken back where no valid neighbour follows.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Entries that a worker's memories of pieces and pairs hold before they start afresh.
MEMORY = 500_000


#: How a text is cut before encoding: contractions, words, numbers, signs and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def _latin_split() -> re.Pattern:
    """The same split for Latin-1 texts, with the classes written out.

    The standard ``re`` module searches such small classes several times faster.
    """
    latin = "".join(map(chr, range(256)))
    letter, number, space = ("".join(map(re.escape, regex.findall(c, latin)))
                             for c in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(f" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+"
                      f"| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


_SPLIT, _LATIN_SPLIT = regex.compile(SPLIT_PATTERN), _latin_split()


def splitter(text: str) -> re.Pattern:
    """The compiled split pattern for a text."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _SPLIT
    return _LATIN_SPLIT


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Tokens with their ranks, and which two tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._prepare()

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    def __setstate__(self, state: dict) -> None:
        self.ranks = state["ranks"]
        self._prepare()

    def _prepare(self) -> None:
        self.token = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.token[rank] = token
        self.longest = max(map(len, self.ranks), default=0)
        self._pairs: dict[int, bool] = {}
        self._spines: dict[int, dict[bytes, list]] = {0: {}, -1: {}}

    def merge(self, data: bytes, parts_left: int = 1) -> list[bytes]:
        """Encode a few bytes by the definition: join the lowest-ranked neighbours, leftmost first.

        Stops at ``parts_left`` parts; with 2 it gives the halves that a token was merged from.
        """
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > parts_left:
            ranked = [self.ranks.get(a + b, len(self.ranks) * 2 + 256)
                      for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranked)
            at = ranked.index(best)
            if parts[at] + parts[at + 1] not in self.ranks:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _spine(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts at one end of a token (0: first, -1: last) as it grows, each with the rank that ends it."""
        found = self._spines[side].get(token)
        if found is None:
            found, part, until = [], token, float("inf")
            while True:
                found.append((part, until))
                if len(part) == 1:
                    break
                until, part = self.ranks[part], self.merge(part, 2)[side]
            found.reverse()
            self._spines[side][token] = found
        return found

    def adjacent(self, left: int, right: int) -> bool:
        """Whether the two tokens are the encoding of their joined bytes; -1 is the start.

        Both tokens grow by merges of rising rank.  They stay apart if at no time
        the two parts that touch would merge before either joins its own side.
        """
        if left < 0:
            return True
        pair = left << 32 | right  # one number takes a third of a tuple's memory
        known = self._pairs.get(pair)
        if known is None:
            if len(self._pairs) >= MEMORY:
                self._pairs.clear()
            known = self._pairs[pair] = self._apart(self.token[left], self.token[right])
        return known

    def last_token(self, prefix: bytes, last: Callable[[int], int]) -> int:
        """The one valid last token of a prefix; ``last(n)`` is that of its first ``n`` bytes."""
        for start in range(max(0, len(prefix) - self.longest), len(prefix)):
            token = self.ranks.get(prefix[start:])
            if token is not None and self.adjacent(last(start), token):
                return token
        raise ValueError(f"the vocabulary has no token for byte {prefix[-1]}")

    def encode(self, data: bytes) -> list[int]:
        """The encoding of a piece, in time that grows with its length.

        Each prefix has one encoding, so no position is reached twice, however
        often tokens are taken back.
        """
        ranks, longest, adjacent, size = self.ranks, self.longest, self.adjacent, len(data)
        found, starts = [-1], []
        start, end = 0, min(size, longest)
        while start < size:
            while end > start:
                token = ranks.get(data[start:end])
                if token is not None and adjacent(found[-1], token):
                    break
                end -= 1
            if end > start:
                found.append(token)
                starts.append(start)
                start, end = end, min(size, end + longest)
            elif starts:
                found.pop()
                start, end = starts.pop(), start - 1
            else:
                raise ValueError(f"the vocabulary has no tokens for {data[:longest]!r}")
        return found[1:]

    def _apart(self, left: bytes, right: bytes) -> bool:
        lefts, rights = self._spine(left, -1), self._spine(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            joined = self.ranks.get(a + b)
            if joined is not None and joined < a_until and joined <= b_until:
                return False
            if i + 1 == len(lefts) and j + 1 == len(rights):
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1


class PrefixTable:
    """The bytes of one piece and, for each prefix, its only valid last token."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last = [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; entries of earlier prefixes stay as they are."""
        self.data += more
        for end in range(len(self.last), len(self.data) + 1):
            self.last.append(self._last_token(end))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of ``data[start:end]``; return how many entries were worked out.

        An entry depends on the bytes and entries of the longest token's length
        before it.  Once so many entries after the edit equal the old ones, all
        later ones do too.
        """
        old, shift = self.last, start + len(new) - end
        self.data = self.data[:start] + new + self.data[end:]
        self.last = old[:start + 1]
        same = 0
        for at in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(at))
            before = at - shift
            same = same + 1 if before > end and old[before] == self.last[at] else 0
            if same >= self.vocabulary.longest:
                self.last += old[before + 1:]
                return at - start
        return len(self.data) - start

    def _last_token(self, end: int) -> int:
        return self.vocabulary.last_token(self.data[:end], self.last.__getitem__)

    def tokens(self) -> tuple[int, ...]:
        """The encoding, read backwards from the last prefix."""
        if self.data in self.vocabulary.ranks:
            return (self.vocabulary.ranks[self.data],)
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.token[found[-1]])
        return tuple(reversed(found))


class _Pieces(dict):
    """Encodings of the pieces met so far, as bytes of 32-bit ids; a missing one is worked out on demand.

    When the memory is full, it becomes the older one, and pieces that are met
    again move back from there.  So common words are never worked out twice.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        found = self.older.pop(piece, None)
        if found is None:
            data = piece.encode()
            whole = self.vocabulary.ranks.get(data)
            found = array("i", self.vocabulary.encode(data) if whole is None else (whole,)).tobytes()
        if len(piece) <= 64:
            if len(self) >= MEMORY:
                self.older = dict(self)
                self.clear()
            self[piece] = found
        return found


def _joined(pieces: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(pieces), np.intc)


class Encoder:
    """Encodes texts: split into pieces, each piece encoded separately."""

    def __init__(self, ranks: dict[bytes, int]):
        self.vocabulary = Vocabulary(ranks)
        self._prepare()

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary}

    def __setstate__(self, state: dict) -> None:
        self.vocabulary = state["vocabulary"]
        self._prepare()

    def _prepare(self) -> None:
        self.pieces = _Pieces(self.vocabulary)
        self.token = pa.array(self.vocabulary.token, pa.large_binary())
        self.decimal = pa.array([b"%d " % i for i in range(len(self.token))], pa.large_binary())

    def encode(self, text: str | None) -> list[int]:
        return self.encode_array(text).tolist()

    def encode_array(self, text: str | None) -> np.ndarray:
        text = text or ""
        return _joined(map(self.pieces.__getitem__, splitter(text).findall(text)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.token.__getitem__, ids))


class EncodedText:
    """A text with its tokens, kept up to date while the text is appended to or edited."""

    def __init__(self, encoder: Encoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.starts: list[int] = []
        self.pieces: list[bytes] = []
        self.append(text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of ``text[start:end]`` and encode the pieces that may have changed.

        A piece is decided by its characters and the two after it, so pieces
        that end earlier stay.  After the edit, the first piece that starts
        where an old one did brings the old split back.
        """
        old_starts, old_pieces = self.starts, self.pieces
        shift = start + len(new) - end
        self.text = self.text[:start] + new + self.text[end:]
        keep = len(old_starts)
        while keep and (old_starts[keep] if keep < len(old_starts) else end) > start - 2:
            keep -= 1
        at = old_starts[keep] if keep < len(old_starts) else 0
        self.starts, self.pieces = old_starts[:keep], old_pieces[:keep]
        old_at = {s: i for i, s in enumerate(old_starts) if s >= end}
        for match in splitter(self.text).finditer(self.text, at):
            same = old_at.get(match.start() - shift) if match.start() >= start + len(new) else None
            if same is not None:
                self.starts += [s + shift for s in old_starts[same:]]
                self.pieces += old_pieces[same:]
                return
            self.starts.append(match.start())
            self.pieces.append(self.encoder.pieces[match.group()])

    def tokens(self) -> list[int]:
        return _joined(self.pieces).tolist()


def token_ids(spark: SparkSession, encoder: Encoder, text: str = "text") -> Column:
    """The token ids of a text column as ``array<int>``; a null or empty text has none."""
    shared = spark.sparkContext.broadcast(encoder)

    def run(texts: pa.Array) -> pa.Array:
        ids, ends = [], [0]
        for text in texts.to_pylist():
            ids.append(shared.value.encode_array(text))
            ends.append(ends[-1] + len(ids[-1]))
        flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(run, returnType="array<int>")(F.col(text))


def encode(docs: DataFrame, encoder: Encoder, text: str = "text",
           out: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in column ``out``.

    Rows are encoded one by one, so repeated rows, null ids and further columns
    pass through; an input column called ``out`` is replaced.
    """
    return docs.withColumn(out, token_ids(docs.sparkSession, encoder, text))


def id_rows(rows: pa.Array) -> Iterator[pa.Array]:
    """The ids of each row, none for null."""
    sizes = pa.compute.fill_null(pa.compute.list_value_length(rows), 0).to_numpy()
    flat, end = rows.flatten(), 0
    for size in sizes.tolist():
        yield flat.slice(end, size)
        end += size


def spelled(ids: pa.Array, words: pa.Array) -> memoryview:
    """The bytes of the ids' words, one after another."""
    found = words.take(ids)
    _, ends, data = found.buffers()
    return memoryview(data or b"")[:np.frombuffer(ends, np.int64)[len(found)] if len(found) else 0]


def decoded(spark: SparkSession, encoder: Encoder, ids: Column) -> Column:
    """The bytes that a column of token ids stands for; null gives no bytes."""
    shared = spark.sparkContext.broadcast(encoder)

    def run(rows: pa.Array) -> pa.Array:
        return pa.array([bytes(spelled(ids, shared.value.token)) for ids in id_rows(rows)], pa.binary())

    run.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return arrow_udf(run, returnType="binary")(ids)


def round_trip_digests(spark: SparkSession, encoder: Encoder, ids: Column) -> Column:
    """Struct of the token count, the SHA-256 of the ids in decimal and that of the decoded bytes."""
    shared = spark.sparkContext.broadcast(encoder)

    def run(rows: pa.Array) -> pa.Array:
        coder, found = shared.value, []
        for ids in id_rows(rows):
            found.append((len(ids), hashlib.sha256(spelled(ids, coder.decimal)[:-1]).hexdigest(),
                          hashlib.sha256(spelled(ids, coder.token)).hexdigest()))
        counts, ids_sha, text_sha = zip(*found, strict=True) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
             pa.array(text_sha, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    run.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return arrow_udf(run, returnType=schema)(ids)
