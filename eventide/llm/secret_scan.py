"""Find secrets in texts: certain formats, and weak parts that only count together.

Passwords and tokens that are assigned to a name, cloud access ids and long hex
runs are reported by themselves.  Single parts of a credential (an identifier, a
secret value, an endpoint) are common in clean text.  They are reported only if
all complementary parts stand close to each other in one scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import fresh_name, replace_text, text_function

#: Kinds that stand for themselves, in the order in which spans at one place are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "identifier", "value", "endpoint")

#: Weak parts of a credential: a named account, a long mixed value and a service address.
IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?(?:key_?)?id)\b"""
                        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._+-]{3,})""", re.IGNORECASE | re.ASCII)
VALUE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
MIXED = [re.compile(kind) for kind in ("[0-9]", "[a-z]", "[A-Z]")]
ENDPOINT = re.compile(r"\b(?:https?|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqps?|s3|ssh|ftp)"
                      r"""://[^\s"'<>]{4,}""", re.ASCII)

_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

Span = tuple[str, int, int]


def certain_spans(text: str) -> list[Span]:
    """Assignments of 6 or more characters, access ids of 20 or more, hex runs of 24 or more."""
    found: list[Span] = []
    plain = text.encode().translate(_LOWER)
    if any(name in plain for name in _NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def apart(a: Span, b: Span) -> bool:
    return a[2] <= b[1] or b[2] <= a[1]


def linked_parts(identifiers: list[Span], values: list[Span], endpoints: list[Span],
                 scopes: list[int], reach: int) -> list[Span]:
    """Weak parts that complete a credential: all three within ``reach`` characters in one scope.

    An interval join: for each secret value, the identifiers and endpoints are
    those that start in the interval around it, cut at the scope's bounds.  Parts
    that overlap are one part and don't complete each other.
    ``scopes`` holds the sorted places where a new scope starts.
    """
    found: set[Span] = set()
    starts = [[s[1] for s in part] for part in (identifiers, endpoints)]
    for value in values:
        scope = bisect_right(scopes, value[1])
        low = max(value[1] - reach, scopes[scope - 1] if scope else 0)
        high = min(value[2] + reach, scopes[scope] if scope < len(scopes) else value[2] + reach)
        near = [part[bisect_left(at, low):bisect_left(at, high)]
                for part, at in zip((identifiers, endpoints), starts, strict=True)]
        names, places = ([s for s in part if apart(s, value)] for part in near)
        linked = [(a, b) for a in names for b in places if apart(a, b)]
        if linked:
            found.update([value], *linked)
    return list(found)


def secret_spans(text: str | None, reach: int = 300) -> list[Span]:
    """All spans as ``(kind, start, end)`` in code points, end exclusive, by start and kind.

    Access ids and assigned secrets also serve as parts of a credential, so an
    endpoint and an account name next to them are reported too.  A scope ends
    at an empty line.
    """
    if not text:
        return []
    found = certain_spans(text)
    endpoints = ([("endpoint", *m.span()) for m in ENDPOINT.finditer(text)] if "://" in text else [])
    if endpoints:
        identifiers = [("identifier", *m.span()) for m in IDENTIFIER.finditer(text)]
        identifiers += [s for s in found if s[0] == "access"]
        if identifiers:
            values = [("value", *m.span()) for m in VALUE.finditer(text) if all(k.search(m[0]) for k in MIXED)]
            values += [s for s in found if s[0] in ("assign", "hex")]
            scopes = [m.end() for m in re.finditer(r"\n[ \t\r]*\n", text)]
            found += linked_parts(sorted(identifiers, key=lambda s: s[1]), values, endpoints,
                                  scopes, reach)
    return sorted(set(found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def spans(reach: int = 300, text: str = "text") -> Column:
    """The secrets of every whole text in a column: array of ``kind, start, end``; null has none."""
    def rows(texts: list) -> list[tuple]:
        return [([dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(t, reach)],)
                for t in texts]

    return text_function(rows, "spans array<struct<kind:string, start:int, end:int>>")(text)["spans"]


def scan(docs: DataFrame, reach: int = 300, text: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of each text in ``out``, which replaces a column of that name; all else stays."""
    return docs.withColumn(out, spans(reach, text))


def mask(docs: DataFrame, reach: int = 300, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mark``; spans that overlap become one mark."""
    def rows(texts: list) -> list[tuple]:
        return [(mask_text(t, secret_spans(t, reach), mark),) for t in texts]

    clean = fresh_name(docs, "clean_text")
    with_text = docs.withColumn(clean, text_function(rows, "text string")(text)["text"])
    return replace_text(with_text, F.col(clean), text).drop(clean)


def mask_text(text: str | None, found: list[Span], mark: str = "[secret]") -> str | None:
    if not found:
        return text
    kept, at = [], 0
    for _, start, end in found:
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])
