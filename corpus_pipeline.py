"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents with the
same columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import benchmark_overlap
from tessera.llm.language import UNKNOWN, identify_languages, learn_languages
from tessera.llm.lines import without_repeated_lines
from tessera.llm.neardup import near_duplicates
from tessera.llm.packing import packed
from tessera.llm.store import written
from tessera.sources.tables import load


def with_row_key(docs: DataFrame) -> DataFrame:
    """Adds row_key, which tells rows apart that share a doc_id or have none."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", F.col("text").cast("string")))


def label_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set lang to the language identified from the text, by a model learnt from the labels
    that the documents came with.  Texts in no language at all are left out.  Where no
    document has a label there is nothing to learn, and all stay as they are."""
    model = learn_languages(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that repeat an earlier one.  No document is left out."""
    found = without_repeated_lines(docs)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near duplicates keep the document with the smallest doc_id."""
    first = near_duplicates(docs).select(F.col("class_key").alias("row_key")).distinct()
    return (with_row_key(docs).join(first, "row_key", "left_semi").dropDuplicates(["row_key"])
            .select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    rows = with_row_key(docs)
    found = benchmark_overlap(rows.select(F.col("row_key").alias("doc_id"), "text"), load(spark, sf_dir, "benchmark"))
    found = found.where("contaminated").select(F.col("doc_id").alias("row_key"))
    return rows.join(found, "row_key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack what is left.  TOKENIZER_DIR names the folder of vocabularies."""
    return packed(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("language", label_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written before the next."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
