"""Tokenizing text lines on single spaces.

Only U+0020 separates words; tabs stay inside words; there is no case
folding or punctuation handling.  An empty line gives one empty word, a line
of only spaces gives none, and otherwise trailing spaces are removed and every
single space splits, so leading or doubled spaces give empty words:
``' a  b '`` gives ``'', 'a', '', 'b'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(value) -> Column:
    """``array<string>`` of the words of a line."""
    v = F.col(value) if isinstance(value, str) else value
    stripped = F.regexp_replace(v, r" +\z", "")
    return (F.when(v == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def ddl_fields(schema: str) -> list[str]:
    """The ``name type`` parts of a DDL schema, split at top-level commas only."""
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(schema + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            if schema[start:i].strip():
                parts.append(schema[start:i].strip())
            start = i + 1
    return parts
