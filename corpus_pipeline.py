"""Turns a raw document table into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a table that is written
to the shared folder and read again by the next one.  All stages but the last
return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsrelay.llm.language import keep_languages
from obsrelay.llm.mixing import mix_sources
from obsrelay.llm.packing import pack_documents
from obsrelay.llm.repeated_sentences import remove_repeated_sentences
from obsrelay.llm.simhash import keep_one_of_each_group
from obsrelay.session import materialize
from obsrelay.sources.tables import read_table


def in_wanted_language(
    spark: SparkSession, docs: DataFrame, tables_dir: str, languages: tuple[str, ...] = ("en",)
) -> DataFrame:
    """Documents whose text is in one of the wanted languages; a missing label is filled in."""
    return keep_languages(docs, languages)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return keep_one_of_each_group(docs, width=4, radius=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has already."""
    return remove_repeated_sentences(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents left out or repeated until each source has its share of words."""
    return mix_sources(docs, weights=(1, 2, 3), most=3)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix as token pieces in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", in_wanted_language),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
