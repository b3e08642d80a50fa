"""Person-name expressions: rebuilt full names and the normalised join key.

The key makes differently written names of one person equal: lower case, no
parenthesised qualifiers, letters only, first and last token, accents folded, tokens
de-duplicated and sorted. It is lossy by design (two people sharing first and last
name collide).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkmart.functions.text import col_of, strip_outer_whitespace

# Accented Latin-1 lower-case letters and the base letters they fold to, in order.
FOLD_FROM = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿø"
FOLD_TO = "aaaaaaceeeeiiiinooooouuuuyyo"
# Latin-1 letters that fold to two letters, or to a different letter.
FOLD_MULTI = {"æ": "ae", "ß": "ss", "þ": "th", "ð": "d"}


def full_name(given: str | Column, family: str | Column) -> Column:
    """``given + ' ' + family``, a missing part as empty text, outer white space
    (spaces, tabs, line breaks) removed; never NULL."""
    joined = F.concat(F.coalesce(col_of(given), F.lit("")), F.lit(" "), F.coalesce(col_of(family), F.lit("")))
    return strip_outer_whitespace(joined)


def fold_accents(c: Column) -> Column:
    """Fold accented Latin-1 letters to their base letters."""
    out = F.translate(c, FOLD_FROM, FOLD_TO)
    for src, dst in FOLD_MULTI.items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def fingerprint(c: str | Column) -> Column:
    """Key that ignores case, accents, punctuation, word order and repeated words; '' when
    nothing is left, NULL for NULL."""
    letters = F.regexp_replace(fold_accents(F.lower(col_of(c))), r"[^\p{L}\p{Nd}\s]", "")
    tokens = F.filter(F.split(letters, r"\s+"), lambda t: t != "")
    return F.array_join(F.array_sort(F.array_distinct(tokens)), " ")


def name_key(c: str | Column) -> Column:
    """Normalised join key of a name; '' when nothing of it is a letter, NULL for NULL."""
    s = F.lower(col_of(c))
    s = F.regexp_replace(s, r"\s*\([^)]*\)\s*", " ")
    s = F.regexp_replace(s, "[^A-Za-zÀ-ÿ\\s]", " ")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    tokens = F.split(s, " ")
    ends = F.when(F.size(tokens) >= 2, F.array(tokens[0], F.element_at(tokens, -1))).otherwise(tokens)
    folded = F.transform(ends, fold_accents)
    return F.array_join(F.array_sort(F.array_distinct(folded)), " ")
