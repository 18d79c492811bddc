"""Preparation of a text corpus for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before it
kept. ``run`` applies the stages to the table ``documents`` and writes every result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, without_rows, write_table
from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.language_id import UNKNOWN, identify_languages
from tidemark.llm.packing import pack_documents
from tidemark.llm.queries import tokenizer
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.suffix_dedup import remove_repeated_passages
from tidemark.tables import read_table


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: those without a letter, null texts included. The others stay, and
    those without a ``lang`` get the predicted one, if there are labels to learn languages from."""
    found = identify_languages(spark, docs, keep_row=True)
    known = found.where(F.col("lang_pred").isNull() | (F.col("lang_pred") != UNKNOWN))
    columns = {c: F.col("source")[c] for c in docs.columns}
    return known.select(*(c.alias(name) for name, c in (
        columns | {"lang": F.coalesce(columns["lang"], "lang_pred")}).items()))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that differs in white space only."""
    docs = stored(spark, docs)
    return without_rows(spark, docs, exact_duplicates(spark, docs).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    docs = stored(spark, docs)
    return without_rows(spark, docs, near_duplicates(spark, docs, words=4, radius=4).where("not kept"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds. Every document stays,
    also one of which nothing is left; a null text becomes empty."""
    found = remove_repeated_passages(spark, docs, length=50, keep_row=True)
    cut = found.select(*("text" if c == "text" else F.col("source")[c].alias(c) for c in docs.columns))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return pack_documents(spark, docs, tokenizer("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("language", with_known_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("passage_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, data_dir), name)
    return docs
