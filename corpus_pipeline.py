"""A training corpus from raw documents: five stages, each written before the next reads it.

Every stage takes the session, the documents that the one before kept, and the folder of the
source tables. All but the last return the columns of ``documents``; the mix adds each row's pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.llm import language_id, line_dedup, mixing, piece_encoding, similarity_join
from linkmart.session import run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear."""
    dictionaries = language_id.train_dictionaries(docs, "doc_id", "text", "lang")
    return language_id.identify_language(docs, dictionaries).where("not language.rejected").select(*COLUMNS)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many sites share; those left without a line go."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return _documents(cleaned.where("n_lines_removed = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near copies."""
    classes = similarity_join.similar_documents(docs)
    first = classes.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in the order of the output shards."""
    taken = mixing.mix_documents(docs, pass_col="pass")
    return taken.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in COLUMNS], "pass")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document, cut anew in each pass."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    return piece_encoding.encode_pieces(docs, piece_encoding.Vocabulary.load(model), pass_col="pass")


STAGES = [
    ("language", known_language),
    ("lines", without_boilerplate),
    ("near copies", one_of_each),
    ("mix", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored in the session's shared work folder."""
    out = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
