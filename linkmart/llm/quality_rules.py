"""Quality rules: one projection of text measures against a table of thresholds.

``RULES`` names a measure and the range it must lie in. ``measure_quality`` turns the
table into column expressions, so that a single pass over the texts, without a shuffle
and without user functions, measures each document and judges it.

Defined results: a NULL or empty text has no words and is not kept; texts of any length
are measured whole; repeated rows are judged alike; other columns pass through unread.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.llm.text import BLANKS, let, or_empty, read_table, words

#: Words in a window whose recurrence counts as repetition.
WINDOW = 5
#: Fewest words, and the largest share of words in recurring windows, of an acceptable text.
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: Characters that mark up text rather than write it.
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for as with on be at by this are or an from "
    "der die das und in zu den von mit ist im nicht ein eine auf für sich es "
    "le la les de des et en du un une que dans pour est par sur au qui "
    "el los las y a del se no con su al lo por más como una"
).split()
#: A letter that none of these languages uses. Texts that mostly have such words aren't judged by stop words.
OTHER_SCRIPT = r"[\p{L}&&[^\p{IsLatin}]]"
#: Measure, least and largest accepted value (None: no bound). A measure that is NULL is not judged.
RULES = (
    ("words", MIN_WORDS, None),
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
)


def _window_hashes(tokens: Column) -> Column:
    last = F.size(tokens) - WINDOW
    window = lambda i: F.xxhash64(*[F.get(tokens, i + j) for j in range(WINDOW)])
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(
        F.array().cast("array<bigint>")
    )


def _words_in_recurring_windows(hashes: Column) -> Column:
    """Words covered by windows that occur at least twice, given each window's hash.

    Sorting (hash, start) puts equal windows side by side; the starts of those with an equal
    neighbour, sorted again, each cover what the next one does not.
    """

    def recurring(pairs: Column) -> Column:
        def start(pair: Column, i: Column) -> Column:
            same = lambda j: F.coalesce(F.get(pairs, j)["hash"] == pair["hash"], F.lit(False))
            return F.when(same(i - 1) | same(i + 1), pair["start"])

        return F.sort_array(F.array_compact(F.transform(pairs, start)))

    def covered(starts: Column) -> Column:
        step = lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)))
        return F.aggregate(F.transform(starts, step), F.lit(0), lambda total, n: total + n)

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
        let(let(pairs, recurring), covered)
    )


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules=RULES) -> DataFrame:
    """Per row: its id, counts, the measures that ``rules`` may name, and ``kept``."""
    text = or_empty(text_col)
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.regexp_replace(line, BLANKS, "")) > 0)
    split = docs.select(
        F.col(id_col),
        words(text).alias("tokens"),
        lines.alias("lines"),
        (F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
    )
    tokens, n_lines = F.col("tokens"), F.size("lines")
    hashed = split.select(
        id_col,
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        "n_symbols",
        (n_lines - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        n_lines.alias("n_lines"),
        F.size(F.filter(tokens, lambda w: F.lower(w).isin(*dict.fromkeys(STOP_WORDS)))).alias("n_stop_words"),
        (2 * F.size(F.filter(tokens, lambda w: w.rlike(OTHER_SCRIPT))) <= F.size(tokens)).alias("latin"),
        _window_hashes(tokens).alias("hashes"),
    )
    n = F.greatest(F.col("n_words"), F.lit(1))
    measures = {
        "words": F.col("n_words"),
        "mean_word_length": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "stop_word_share": F.when(F.col("latin"), F.col("n_stop_words") / n),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    passes = lambda test: F.coalesce(test, F.lit(True))
    bounds = [passes(measures[m] >= low) for m, low, _ in rules if low is not None]
    bounds += [passes(measures[m] <= high) for m, _, high in rules if high is not None]
    counted = hashed.withColumn("n_repeat_words", _words_in_recurring_windows(F.col("hashes")).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return counted.select(
        id_col,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & reduce(Column.__and__, bounds, F.lit(True))).alias("kept"),
        *[measures[m].cast("double").alias(m) for m in measures if m != "words"],
    )


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    return measure_quality(read_table(spark, root, "documents"))
