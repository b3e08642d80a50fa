"""Language identification by compression.

Per language a bounded sample of labelled texts becomes a raw-content dictionary for
zstandard. A text, in lower case, is compressed with each language's dictionary, block by
block so that a long text does not outgrow them, and the language with the fewest bytes wins. A narrow
margin over the runner-up marks the text as rejected.

Defined results: texts that are NULL or without a letter are ``und``, with score 0, and
rejected; equal sizes go to the alphabetically first language. Without any labelled text
every prediction is ``und``. Repeated rows get equal predictions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.llm.text import free_name, or_empty, read_table

UNKNOWN = "und"
#: Sampled texts per language, and bytes of its dictionary.
SAMPLE_TEXTS, DICTIONARY_BYTES = 128, 96 * 1024
#: Bytes compressed at a time, and the encoder's settings: tables as large as a dictionary
#: and matches from four bytes on, which short texts need.
BLOCK_BYTES = 8 * 1024
ENCODER = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 18,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 4,
    "min_match": 4,
    "write_content_size": 0,
}
#: Least lead over the runner-up, as a share of its size.
MIN_MARGIN = 0.01


def held_out(id_col: str) -> Column:
    """Whether a row is kept away from training: a fifth of the ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def train_dictionaries(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> dict[str, bytes]:
    """A dictionary per language from at most ``SAMPLE_TEXTS`` of its texts.

    The sample is the smallest id hash in each of as many slots, so it is the same on every
    run and found by an aggregation over ids and languages alone.
    """
    hashed = labelled.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col)).alias("hash")
    ).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    slots = hashed.groupBy("lang", F.pmod("hash", F.lit(SAMPLE_TEXTS)).alias("slot")).agg(F.min("hash").alias("hash"))
    share = F.expr(f"left(text, {8 * DICTIONARY_BYTES // SAMPLE_TEXTS})")
    sample = hashed.join(F.broadcast(slots.select("lang", "hash")), ["lang", "hash"]).select("lang", "hash", share)
    found: dict[str, list[bytes]] = {}
    for lang, _, text in sorted(map(tuple, sample.distinct().collect())):
        found.setdefault(lang, []).append(text.lower().encode())
    room = {lang: DICTIONARY_BYTES // len(texts) for lang, texts in found.items()}
    return {lang: b"\n".join(t[: max(room[lang], 1024)] for t in texts)[:DICTIONARY_BYTES] for lang, texts in found.items()}


def _sizes(texts: pd.Series, dictionaries: dict[str, bytes]) -> Iterator[list[int]]:
    encoders, settings = [], zstandard.ZstdCompressionParameters(**ENCODER)
    for _, content in sorted(dictionaries.items()):
        raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(compression_params=settings)
        encoders.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=raw))
    for text in texts:
        data = text.lower().encode()
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        yield [sum(len(e.compress(b)) for b in blocks) for e in encoders]


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", min_margin: float = MIN_MARGIN
) -> DataFrame:
    """The rows of ``docs`` with a struct column ``language``: ``lang``, ``score``, ``rejected``.

    The score compares the two smallest encodings as code lengths: 0.5 for equal sizes,
    towards 1 as the winner saves more bytes.
    """
    langs = sorted(dictionaries)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def smallest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for sizes in _sizes(texts, dictionaries):
                best, *rest = sorted(range(len(sizes)), key=sizes.__getitem__)
                other = sizes[rest[0]] if rest else 2 * sizes[best]
                lead = other - sizes[best]
                rows.append((langs[best], 1 / (1 + 2.0 ** -min(lead, 60)), lead < min_margin * other))
            yield pd.DataFrame(rows, columns=["lang", "score", "rejected"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not langs:
        return docs.withColumn("language", unknown)
    name = free_name(docs, "encoded")
    return (
        docs.withColumn(name, smallest(or_empty(text_col)))
        .withColumn("language", F.when(or_empty(text_col).rlike(r"\p{L}"), F.col(name)).otherwise(unknown))
        .drop(name)
    )


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    dictionaries = train_dictionaries(docs.where(~held_out("doc_id")), "doc_id", "text", "lang")
    return identify_language(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.rejected").alias("rejected"),
    )
