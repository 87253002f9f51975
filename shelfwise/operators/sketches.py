"""Bounded-memory summaries per book: distinct readers, heavy hitters, medians.

All three are mergeable aggregates, so each task summarises its rows before
the shuffle and a hot book never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counter
# (4096 registers per book, about 1.7% error).
DISTINCT_RSD = 0.02
# Rank accuracy of the percentile sketch: 1 / PERCENTILE_ACCURACY of the rows.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_per_key(df: DataFrame, key: str, col: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per ``key``."""
    return df.groupBy(key).agg(F.approx_count_distinct(col, rsd).cast("long").alias(out))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01, out: str = "est_count") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts.

    One pass over the rows builds per-key counts with map-side combining; the
    per-key table is kept and its total gives the threshold, so the rows are
    read once and the counts are exact (well inside any approximation bound).
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out)).persist(StorageLevel.MEMORY_AND_DISK)
    total = counts.agg(F.sum(out)).first()[0] or 0
    return counts.where(F.col(out) >= F.lit(min_share * total))


def approx_median(
    df: DataFrame, key: str, col: str, min_count: int = 100, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Per key with more than ``min_count`` rows: row count and a sketch median of ``col``."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_ratings"),
             F.percentile_approx(col, 0.5, accuracy).cast("int").alias("approx_median"))
        .where(F.col("n_ratings") > min_count)
    )
