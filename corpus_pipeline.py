"""Prepare a corpus for training: filter, remove duplicates, and pack documents into sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custalyst.llm import exact_dedup, near_dedup, packing, passage_dedup, quality_model, quality_rules, tokenizing
from custalyst.llm.storage import stored
from custalyst.sources import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like the trusted ones."""
    return quality_model.good_documents(docs, quality_rules.trusted_documents(spark, data_dir))


def exact_duplicates_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.without_exact_duplicates(docs)


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with nearly the same text."""
    return near_dedup.without_near_duplicates(docs)


def repeated_passages_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with passages that an earlier one holds too cut out."""
    return passage_dedup.without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return packing.packed_documents(docs, tokenizing.english_ranks())


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", exact_duplicates_removed),
    ("near dedup", near_duplicates_removed),
    ("passage dedup", repeated_passages_removed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
