"""Deterministic keyed train/test splits.

A row's side is decided by the MD5 of ``'<seed>:<key>:<key>...'``: its first
32 bits, as 8 lower-case hex digits, are compared with the cumulative weight
scaled to 2^32. The side depends only on the key, so every repeat of a key
lands on the same side, the split is independent of partitioning and task
retries, and it needs no shuffle at all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.oracle_sql import LABELED_RECORDS, RATING_RECORDS, with_ctes

DEFAULT_WEIGHTS = (0.8, 0.2)
DEFAULT_LABELS = ("train", "test")


def hash_prefix(keys: Sequence[str], seed: int) -> Column:
    """First 8 hex digits of MD5 over ``'<seed>:' + key1 + ':' + key2 ...``."""
    parts: list[Column] = [F.lit(f"{seed}:")]
    for i, key in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(F.col(key).cast("string"))
    return F.substring(F.md5(F.concat(*parts)), 1, 8)


def thresholds(weights: Sequence[float]) -> list[str]:
    """Hex cut points for the cumulative normalised weights, all but the last side."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    cuts, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        cuts.append(format(min(math.ceil(acc * 2**32), 2**32 - 1), "08x"))
    return cuts


def split_column(
    keys: Sequence[str], weights: Sequence[float] = DEFAULT_WEIGHTS, seed: int = 0,
    labels: Sequence[str] = DEFAULT_LABELS,
) -> Column:
    """Expression naming the side of each row."""
    if len(labels) != len(weights):
        raise ValueError("one label per weight")
    h = hash_prefix(keys, seed)
    side: Column | None = None
    for cut, label in zip(thresholds(weights), labels):
        side = F.when(h < cut, label) if side is None else side.when(h < cut, label)
    last = F.lit(labels[-1])
    return last if side is None else side.otherwise(last)


def with_split(
    df: DataFrame, keys: Sequence[str], weights: Sequence[float] = DEFAULT_WEIGHTS, seed: int = 0,
    labels: Sequence[str] = DEFAULT_LABELS, out: str = "split",
) -> DataFrame:
    return df.withColumn(out, split_column(keys, weights, seed, labels))


def rating_split(ratings: DataFrame, seed: int = 0) -> DataFrame:
    """80/20 split of rating records keyed on the (book, reader) pair."""
    return with_split(ratings, ["item_id", "user_id"], seed=seed).select(
        "file_name", "line_no", "user_id", "item_id", "rating", "split"
    )


def labeled_split(examples: DataFrame, seed: int = 0) -> DataFrame:
    """80/20 split of labelled examples keyed on ``row_id``."""
    return with_split(examples, ["row_id"], seed=seed)


RATING_SPLIT_SQL = with_ctes(RATING_RECORDS) + """
SELECT file_name, line_no, user_id, item_id, rating,
       CASE WHEN substr(md5('0:' || CAST(item_id AS VARCHAR) || ':' || CAST(user_id AS VARCHAR)), 1, 8) < 'cccccccd'
            THEN 'train' ELSE 'test' END AS split
FROM ratings
"""

LABELED_SPLIT_SQL = with_ctes(LABELED_RECORDS) + """
SELECT row_id, label,
       CASE WHEN substr(md5('0:' || CAST(row_id AS VARCHAR)), 1, 8) < 'cccccccd' THEN 'train' ELSE 'test' END AS split
FROM labeled
"""

# CTE over the rating split, for the queries that build on it.
RATING_SPLIT_CTE = with_ctes(RATING_RECORDS) + """,
split AS (
  SELECT file_name, line_no, user_id, item_id, rating,
         CASE WHEN substr(md5('0:' || CAST(item_id AS VARCHAR) || ':' || CAST(user_id AS VARCHAR)), 1, 8) < 'cccccccd'
              THEN 'train' ELSE 'test' END AS split
  FROM ratings
)
"""
