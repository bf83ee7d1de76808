"""A training corpus from raw documents: filter, deduplicate, mix and pack.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame, which is written as Parquet and read again as the next step's ``docs``. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.common import read_corpus_table
from shelfcast.llm.exact_dedup import drop_copies
from shelfcast.llm.mixing import repeat_to_weights
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.quality import keep_good
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.session import staged


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_corpus_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each SimHash component."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return repeat_to_weights(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the documents, placed in sequences of at most 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
