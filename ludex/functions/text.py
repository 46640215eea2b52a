"""Text matching and folding.

The store's search box uses SQL LIKE semantics: in the search text `%` is any run of
characters and `_` exactly one, there is no escape character, and only the ASCII letters
A-Z/a-z compare without case. Spark's `like` treats backslash as an escape and `ilike` folds
every script, so the pattern is compiled here into an anchored-free Java regex instead and
matched with `rlike` (a JVM-side, codegen'd expression).
"""

from __future__ import annotations

import re
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _char_class(chars: list[str]) -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


# Every character Python counts as white space (str.isspace), as one Java regex class.
WHITESPACE_CLASS = _char_class([chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace()])


def fold_ascii_case(col: Column) -> Column:
    """Lower-case A-Z only; every other character is left as it is."""
    return F.translate(col, ASCII_UPPER, ASCII_LOWER)


def like_to_regex(pattern: str) -> str:
    """A LIKE pattern without escape character as a Java regex for `find` matching.

    The result is not anchored, so callers pass the text the pattern sits between `%`s in.
    """
    out = ["(?s)"]
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(re.escape(ch) if ch.isascii() else f"\\x{{{ord(ch):x}}}")
    return "".join(out)


def contains_like(col: Column, text: str) -> Column:
    """True when `col` matches `'%' + text + '%'` under the store's LIKE rules."""
    folded = "".join(ASCII_LOWER[ASCII_UPPER.index(c)] if c in ASCII_UPPER else c for c in text)
    return fold_ascii_case(col).rlike(like_to_regex(folded))


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space of any script."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def fold_identity(col: Column) -> Column:
    """The form two identifiers collide under: surrounding white space removed, every letter lower-cased."""
    return F.lower(strip_whitespace(col))
