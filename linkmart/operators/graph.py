"""Graph patterns over a flat triple table ``s, p, o, o_kind, o_lang, o_type``.

A pattern is a tuple ``(s, p, o)`` whose items are variables (``"?name"``) or
constants (prefixed names such as ``"kb:ontology/author"`` or full IRIs, or
:class:`Literal`). Matching a pattern is a filter on the triple table; patterns that
share variables are joined on them. A bound variable keeps four columns, ``name``
(the text), ``name__kind``, ``name__lang`` and ``name__type``, and joins compare all
four, so an IRI never equals a literal with the same text. Optional groups are left
joins whose filters sit inside the join, as in well-designed patterns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Namespace prefixes of the graph's vocabulary.
PREFIXES = {
    "kb": "http://kb.example.org/",
    "wd": "http://wd.example.org/",
    "rdf": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs": "http://www.w3.org/2000/01/rdf-schema#",
    "xsd": "http://www.w3.org/2001/XMLSchema#",
}

RDF_TYPE = PREFIXES["rdf"] + "type"
RDFS_LABEL = PREFIXES["rdfs"] + "label"
TERM_PARTS = ("", "__kind", "__lang", "__type")


@dataclass(frozen=True)
class Literal:
    """A literal constant; ``lang`` and ``datatype`` are '' when absent."""

    text: str
    lang: str = ""
    datatype: str = ""


def expand(term: str) -> str:
    """Full IRI of a prefixed name; full IRIs are returned unchanged."""
    if "://" in term:
        return term
    prefix, _, local = term.partition(":")
    if prefix in PREFIXES and _:
        return PREFIXES[prefix] + local
    return term


def is_var(term) -> bool:
    return isinstance(term, str) and term.startswith("?")


def distinct_triples(triples: DataFrame) -> DataFrame:
    """Each triple once: rows equal in all six columns are one triple."""
    return triples.distinct()


def _term_match(value: Column, kind: Column, lang: Column, dtype: Column, term) -> Column:
    if isinstance(term, Literal):
        return (value == term.text) & (kind == "literal") & (lang == term.lang) & (dtype == term.datatype)
    return (value == expand(term)) & (kind == "iri")


def triple_match(triples: DataFrame, s, p, o) -> DataFrame:
    """Bindings of the variables of one pattern; constants become filters.

    A variable repeated inside the pattern must bind the same term in each place.
    """
    iri, empty = F.lit("iri"), F.lit("")
    positions = {
        "s": (F.col("s"), iri, empty, empty),
        "p": (F.col("p"), iri, empty, empty),
        "o": (F.col("o"), F.col("o_kind"), F.col("o_lang"), F.col("o_type")),
    }
    cond = F.lit(True)
    binds: dict[str, tuple[Column, ...]] = {}
    for pos, term in (("s", s), ("p", p), ("o", o)):
        cols = positions[pos]
        if is_var(term):
            name = term[1:]
            if name in binds:
                cond = cond & reduce(lambda a, b: a & b, [x == y for x, y in zip(binds[name], cols)])
            else:
                binds[name] = cols
        else:
            cond = cond & _term_match(*cols, term)
    out = [c.alias(f"{name}{suffix}") for name, cols in binds.items() for c, suffix in zip(cols, TERM_PARTS)]
    return triples.filter(cond).select(*out)


def term_columns(var: str) -> list[str]:
    return [f"{var}{suffix}" for suffix in TERM_PARTS]


def variables(df: DataFrame) -> list[str]:
    return [c for c in df.columns if "__" not in c]


def join_bindings(left: DataFrame, right: DataFrame, how: str = "inner", condition: Column | None = None) -> DataFrame:
    """Join two binding sets on all their shared variables (all four term columns).

    Sets sharing no variable are not joined: a pattern group must be connected.
    """
    shared = [v for v in variables(left) if v in variables(right)]
    if not shared:
        raise ValueError("patterns share no variable; a disconnected group would be a cross product")
    keys = [c for v in shared for c in term_columns(v)]
    if condition is None:
        return left.join(right, keys, how)
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k] == r[f"__r_{k}"] for k in keys]) & condition
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def connected_groups(patterns: list[tuple]) -> list[list[tuple]]:
    """The patterns in groups that share no variable with each other, in the given order."""
    groups: list[list[tuple]] = []
    for pat in patterns:
        names = {t for t in pat if is_var(t)}
        touching = [g for g in groups if any(names & set(other) for other in g)]
        groups = [g for g in groups if g not in touching] + [[p for g in touching for p in g] + [pat]]
    return groups


def solutions(triples: DataFrame, patterns: list[tuple], returned: list[str]) -> DataFrame:
    """Distinct texts of the ``returned`` variables over all solutions of ``patterns``.

    Patterns need not be connected: a group none of whose variables is returned only has to have a
    solution, so it becomes an existence test. Two groups that both return variables would pair every
    solution of one with every solution of the other, and are refused.
    """
    wanted = {f"?{name}" for name in returned}
    answers, tests = [], []
    for group in connected_groups(patterns):
        (answers if any(wanted & set(pat) for pat in group) else tests).append(group)
    if len(answers) != 1:
        raise ValueError("the returned variables must all occur in one connected group of patterns")
    out = pattern_join(triples, answers[0]).select(*returned)
    for group in tests:
        out = out.where(pattern_join(triples, group).exists())
    return out.distinct()


def pattern_join(triples: DataFrame, patterns: list[tuple]) -> DataFrame:
    """Solutions of a basic graph pattern: the patterns' bindings joined on shared
    variables, starting from the pattern with the most constants and then always
    with a pattern connected to those already joined."""
    remaining = sorted(patterns, key=lambda pat: -sum(not is_var(t) for t in pat))
    first = remaining.pop(0)
    bound = {t[1:] for t in first if is_var(t)}
    out = triple_match(triples, *first)
    while remaining:
        idx = next((i for i, pat in enumerate(remaining) if {t[1:] for t in pat if is_var(t)} & bound), None)
        if idx is None:
            raise ValueError("patterns share no variable; a disconnected group would be a cross product")
        pat = remaining.pop(idx)
        bound |= {t[1:] for t in pat if is_var(t)}
        out = join_bindings(out, triple_match(triples, *pat))
    return out


def optional(bindings: DataFrame, group: DataFrame) -> DataFrame:
    """Extend each solution with a compatible solution of ``group`` where one exists;
    otherwise keep it with ``group``'s new variables unbound (NULL)."""
    return join_bindings(bindings, group, "left")


def lang_is(var: str, tag: str) -> Column:
    """The variable is a literal tagged exactly ``tag``."""
    return (F.col(f"{var}__kind") == "literal") & (F.col(f"{var}__lang") == tag)


def numeric_value(var: str) -> Column:
    """The variable's text as a number when it is a plain decimal numeral (optional
    sign, digits, optional fraction), else NULL, whatever its datatype."""
    text = F.col(var)
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), text.cast("double"))


def ask(bindings: DataFrame) -> DataFrame:
    """One row: whether ``bindings`` has any solution (stops at the first one)."""
    return bindings.limit(1).agg((F.count(F.lit(1)) > 0).alias("answer"))


def values(bindings: DataFrame, *vars_: str) -> DataFrame:
    """Project variables to their texts."""
    return bindings.select(*[F.col(v) for v in vars_])
