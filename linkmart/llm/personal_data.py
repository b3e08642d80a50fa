"""Find personal data: exact patterns, and credentials by weak supervision.

Mail addresses, network addresses, card and phone numbers have a form that decides alone.
Credentials have none, so three labelers vote on every word after a credential term and every
long word of letters and digits: its form (regex), a credential term before it (gazetteer) and its punctuation (context). The
votes and a few features of all candidates are counted in one aggregation, whose size the
labelers and features bound. Expectation-maximisation on the counts estimates how reliable
each labeler is and how likely each vote pattern is a credential; those likelihoods train the
span classifier, a naive Bayes model over the features. It runs as a column expression, like
the rest: no text leaves Spark.

Defined results: NULL counts as empty and has no spans; positions are code points, the end
exclusive; texts are searched whole; repeated rows get equal spans. Without candidates the
classifier finds nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.llm.text import let, or_empty, read_table

#: Kind, pattern and a character that every match has. Each pattern starts only where a
#: leftmost match can start, and repeats possessively, so long runs cost linear time. The card
#: pattern takes whole digit runs of 16 to 19.
PATTERNS = (
    ("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    ("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])", ""),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
)
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
SECRET = "secret"
#: Terms that announce a credential.
TERMS = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "private_key", "bearer", "auth")
#: Words that may be credentials: those of 16 characters or more with a letter and a digit, and in texts
#: that name a term also any word after it.
LONG_WORD = r"(?<![A-Za-z0-9_+/-])(?=[0-9_+/-]*+[A-Za-z])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+=*+"
AFTER_TERM = rf"(?<=[\s\"':=])(?<=(?i:{'|'.join(TERMS)})[\s\"':=]{{1,4}})[^\s\"':=,;][^\s\"',;]{{4,}}+"
#: Punctuation before a value that is assigned to something.
MARK = r"[=:]\s*[\"']?$"
#: Characters looked at before a candidate.
CONTEXT = 24
ROUNDS = 50


def _luhn(number: Column) -> Column:
    digits = F.filter(F.split(F.reverse(number), ""), lambda c: c.rlike("[0-9]"))
    double = lambda d, i: d.cast("int") * (1 + i % 2)
    values = F.transform(digits, lambda d, i: double(d, i) - F.when(double(d, i) > 9, 9).otherwise(0))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(8, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """``start, end, value, before, after`` of each match, in order.

    Splitting at the pattern gives the text between matches; lengths add up to positions.
    """

    def placed(found: Column) -> Column:
        values, gaps = found["values"], found["gaps"]
        following = lambda starts, k: F.concat(
            starts, F.array(F.element_at(starts, -1) + F.length(F.get(values, k - 1)) + F.length(F.get(gaps, k)))
        )
        later = F.when(F.size(values) > 1, F.sequence(F.lit(1), F.size(values) - 1)).otherwise(F.array().cast("array<int>"))
        starts = F.aggregate(later, F.array(F.length(F.get(gaps, F.lit(0)))), following)
        one = lambda value, i, starts: F.struct(
            F.get(starts, i).alias("start"),
            (F.get(starts, i) + F.length(value)).alias("end"),
            value.alias("value"),
            F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(gaps, i + 1), F.lit(1)).alias("after"),
        )
        return let(starts, lambda starts: F.transform(values, lambda value, i: one(value, i, starts)))

    found = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps")
    )
    return F.when(text.rlike(pattern), let(found, placed))


def candidates(text: Column) -> Column:
    """The words of a text that the labelers vote on, as :func:`matches`."""
    terms = F.array(*map(F.lit, TERMS))
    announced = let(F.lower(text), lambda lower: F.exists(terms, lambda term: F.contains(lower, term)))
    return F.when(announced, matches(text, f"{AFTER_TERM}|{LONG_WORD}")).otherwise(matches(text, LONG_WORD))


def _votes(span: Column) -> Column:
    """The votes of the labelers: 1 for a credential, 0 against."""
    value, before = span["value"], F.lower(span["before"])
    form = value.rlike("^[0-9a-fA-F]{32,}$") | (F.length(F.regexp_replace(value, "[^0-9]", "")) * 5 >= F.length(value))
    term = before.rlike("(?:" + "|".join(TERMS) + r")[\s\"':=]*$")
    marked = before.rlike(MARK)
    return F.concat(*[vote.cast("int").cast("string") for vote in (form, term, marked)])


def _features(span: Column) -> dict[str, Column]:
    """What the span classifier sees, each with a few values."""
    value = span["value"]
    return {
        "length": F.least(F.length(value) / 8, F.lit(8)).cast("int").cast("string"),
        "digits": (10 * F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value)).cast("int").cast("string"),
        "cases": F.concat(value.rlike("[a-z]").cast("string"), value.rlike("[A-Z]").cast("string")),
        "hex": value.rlike("^[0-9a-fA-F]+$").cast("string"),
        "marked": span["before"].rlike(MARK).cast("string"),
        "term": F.lower(span["before"]).rlike("|".join(TERMS)).cast("string"),
    }


def estimate_labelers(patterns: dict[str, int], rounds: int = ROUNDS) -> dict[str, float]:
    """The likelihood that each vote pattern marks a credential, from the patterns' counts.

    Expectation-maximisation over a model in which the labelers err independently. It starts
    from the majority vote.
    """
    likely = {p: (p.count("1") + 0.5) / (len(p) + 1) for p in patterns}
    total = sum(patterns.values())
    for _ in range(rounds):
        share = (sum(likely[p] * n for p, n in patterns.items()) + 1) / (total + 2)
        rates = []
        for kind in (likely, {p: 1 - q for p, q in likely.items()}):
            mass = sum(kind[p] * n for p, n in patterns.items())
            width = len(next(iter(patterns), ""))
            rates.append(
                [(sum(kind[p] * n for p, n in patterns.items() if p[i] == "1") + 1) / (mass + 2) for i in range(width)]
            )
        for p in patterns:
            yes, no = (
                weight * math.prod(r if v == "1" else 1 - r for v, r in zip(p, rate, strict=True))
                for weight, rate in zip((share, 1 - share), rates, strict=True)
            )
            likely[p] = yes / (yes + no)
    return likely


def train_span_classifier(docs: DataFrame, text_col: str = "text") -> tuple[float, dict[str, dict[str, float]]]:
    """Prior log-odds and each feature value's, from the votes on all candidates of ``docs``."""
    span = docs.select(F.explode(candidates(or_empty(text_col))).alias("span"))
    features = _features(F.col("span"))
    table = span.select(_votes(F.col("span")).alias("votes"), *[v.alias(k) for k, v in features.items()])
    votes = {r["votes"]: r["count"] for r in table.groupBy("votes").count().collect()}
    likely = estimate_labelers(votes)
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("feature"), F.col(k).alias("value")) for k in features]))
    counts = table.select("votes", values.alias("f")).groupBy("votes", "f.feature", "f.value").count().collect()
    mass = [sum(likely[p] * n for p, n in votes.items()), sum((1 - likely[p]) * n for p, n in votes.items())]
    weights: dict = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for r in counts:
        pair = weights[r["feature"]][r["value"]]
        pair[0] += likely[r["votes"]] * r["count"]
        pair[1] += (1 - likely[r["votes"]]) * r["count"]
    odds = {
        k: {v: math.log((yes + 1) / (mass[0] + len(of))) - math.log((no + 1) / (mass[1] + len(of))) for v, (yes, no) in of.items()}
        for k, of in weights.items()
    }
    return math.log((mass[0] + 1) / (mass[1] + 1)), odds


def _is_secret(span: Column, model: tuple[float, dict[str, dict[str, float]]]) -> Column:
    prior, odds = model
    score = F.lit(prior)
    for name, value in _features(span).items():
        known = sorted(odds.get(name, {}).items())
        if known:
            score += F.coalesce(reduce(lambda c, kv, value=value: c.when(value == kv[0], kv[1]), known, F), F.lit(0.0))
    # Where all candidates of a corpus are credentials, the model has seen nothing else: it may reject,
    # but a span that only one labeler votes for is none.
    backed = F.length(F.replace(_votes(span), F.lit("0"), F.lit(""))) >= 2
    return backed & (score > 0) if odds else F.lit(False)


def find_personal_data(docs: DataFrame, model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id and, per kind, an array of ``start, end, value, before, after``."""
    text = or_empty(text_col)
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    found = []
    valid = lambda spans, kind: F.filter(spans, lambda s: _valid(kind, s["value"]))
    for kind, pattern, needs in PATTERNS:
        spans = F.when(text.contains(needs), valid(matches(text, pattern), kind))
        found.append(F.coalesce(spans, none).alias(kind))
    secrets = F.filter(candidates(text), lambda s: _is_secret(s, model))
    return docs.select(id_col, *found, F.coalesce(secrets, none).alias(SECRET))


def _written(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans of ``kinds``, by kind, then start."""
    name = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    return F.array_join(F.concat(*[name(kind) for kind in kinds]), ",")


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    kinds = [kind for kind, _, _ in PATTERNS]
    return find_personal_data(docs, train_span_classifier(docs)).select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(_written(kinds), 256).alias("base_sha256"),
        _written([*kinds, SECRET]).alias("spans"),
    )
