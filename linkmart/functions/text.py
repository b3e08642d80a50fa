"""Text expressions: blanks and NULLs, concatenation, case-insensitive matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c: str | Column) -> Column:
    """The value, or NULL when it is the empty string."""
    c = col_of(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def strip_trailing_blanks(c: str | Column) -> Column:
    """Remove trailing spaces, as a fixed-width CHAR column is read."""
    return F.rtrim(col_of(c))


def concat_as_text(*parts: str | Column) -> Column:
    """Concatenate, a NULL part counting as empty text (never NULL itself)."""
    return F.concat_ws("", *[col_of(p) for p in parts])


def strip_outer_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def contains_any_ci(c: str | Column, words: list[str]) -> Column:
    """True when the upper-cased text contains any of ``words`` as a plain substring."""
    up = F.upper(col_of(c))
    cond = F.lit(False)
    for w in words:
        cond = cond | up.contains(w.upper())
    return cond


def equals_ci(c: str | Column, value: str) -> Column:
    """Case-insensitive equality with a constant; NULL never matches."""
    return F.upper(col_of(c)) == F.lit(value.upper())


def upper_text(c: str | Column) -> Column:
    """Upper case with the sharp s kept as one letter (capital sharp s), as SQL engines
    with simple case mapping do, instead of Java's expansion to "SS"."""
    return F.upper(F.regexp_replace(col_of(c), "\u00df", "\u1e9e"))


def like_pattern_contains(text: str | Column, pattern: str | Column, literal: bool = False) -> Column:
    """Whether upper(text) contains upper(pattern), with ``%`` and ``_`` in the pattern
    acting as SQL wildcards; every other character, backslash included, matches itself.
    With ``literal=True`` the wildcards are plain characters too.
    """
    pat = upper_text(pattern)
    pat = F.regexp_replace(pat, r"\\", r"\\\\")
    if literal:
        pat = F.regexp_replace(pat, r"([%_])", r"\\$1")
    full = F.concat(F.lit("%"), pat, F.lit("%"))
    return F.like(upper_text(text), full)
