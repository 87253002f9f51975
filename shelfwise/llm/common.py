"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Byte by byte: A-Z in lower case, other ASCII but digits and letters as a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Cuts the lineage: later stages restart from the files after an executor is lost.
    """
    path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_rows(table: DataFrame) -> DataFrame:
    """``row``, all columns of ``table`` in one, and ``row_key``, a hash of its id and text.

    Helper columns beside ``row`` cannot clash with the table's own, which ``select("row.*")`` gives back.
    """
    return table.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row, from the CRC-32 of its key written as text; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(folds)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_per_class: int, holdout: Column | None = None, max_chars: int = 200_000
) -> pd.DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``max_per_class`` documents of each class.

    The documents are those with the smallest hashed ids, so the sample is the
    same however the tables are partitioned. ``holdout`` marks rows never to
    learn from. Rows without id, text or label are left out, and so are texts of
    more than ``max_chars`` characters. An id with several rows or labels counts once.
    """
    marks = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    if holdout is not None:
        marks = marks.where(~holdout)
    marks = marks.dropDuplicates(["doc_id"]).withColumn("deal", F.xxhash64("doc_id"))
    chosen = [marks.where(F.col("label") == c).orderBy("deal", "doc_id").limit(max_per_class) for c in (0, 1)]
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    picked = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    return picked.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label")).toPandas().sort_values(["doc_id", "text"]).reset_index(drop=True)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def byte_words(text: str | None) -> list[bytes]:
    """The words that ``spaced_words`` joins, as UTF-8, for code that runs inside Python tasks."""
    return (text or "").encode().translate(WORD_BYTES).split()


def spaced_words(text: Column) -> Column:
    """The text's words (runs of digits, letters and non-ASCII characters), lower-cased and joined by one space."""
    return F.trim(F.regexp_replace(ascii_lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def count_words(spaced: Column) -> Column:
    """Number of words in a text whose words are joined by one space."""
    gaps = F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))
    return F.when(spaced == "", F.lit(0)).otherwise(gaps + 1).cast("long")


def shingle_hashes(words: Column, size: int) -> Column:
    """64-bit hashes of all runs of ``size`` words, in text order; empty when there are fewer words.

    ``words`` must be a column of an earlier projection, since each element reads its neighbours. Explode the
    result with an ``_outer`` function: the others add a filter on its size, which computes it a second time
    with the projection written out for every element.
    """
    runs = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, size)]))
    return F.slice(runs, F.lit(1), F.greatest(F.size(words) - F.lit(size - 1), F.lit(0)))
