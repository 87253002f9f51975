"""From raw documents to token ids: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the documents its predecessor kept, and the folder
of the other tables. All but the last return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import decontaminate, mixing, quality, simhash, tokens
from shelfwise.llm.common import read_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(spark, docs, read_table(spark, data_dir, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: three-word shingles, at most three differing bits."""
    return simhash.keep_one_of_each(spark, docs, shingle=3, max_distance=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(spark, docs, read_table(spark, data_dir, "benchmark"))


def mixed_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that languages come to their target shares."""
    return mixing.mix(spark, docs, read_table(spark, data_dir, "labels"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the written token table."""
    return tokens.tokenize_documents(spark, docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("mixing to target weights", mixed_languages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
