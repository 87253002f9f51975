"""Draw the documents that look most like a target collection.

Words and word pairs are hashed to a fixed number of buckets. A bucket's gain
says how much more frequent it is in the target than in all documents, and a
document's weight is the mean gain over its features, looked up in one array.
Adding Gumbel noise to the weights makes the highest scores a random draw in
which likelier documents are preferred.

The exact cut between drawn and other documents is found by weighted medians of
medians: every task reports the median of its remaining keys, the median of
these, weighted by how many keys each stands for, splits the rest, and the side
that cannot hold the cut is discarded. Only the drawn documents are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import byte_words, read_table, stored

BUCKETS = 10_000
LONGEST_RUN = 2
MIN_WORDS = 20
PERCENT = 25
SEED = 7
#: Once so few keys can still be the cut, they are sorted at once.
FEW_KEYS = 10_000
SCORED = "doc_id long, n_features long, weight long, score long, eligible boolean"


def feature_buckets(words: list[bytes], buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` words: the CRC-32 of the words joined by one space."""
    found, runs = [], list(map(crc32, words))
    for n in range(1, longest + 1):
        found += runs
        # A checksum can be carried on, so longer runs continue the shorter ones.
        runs = list(map(crc32, words[n:], map(crc32, repeat(b" "), runs)))
    return np.asarray(found, np.int64) % buckets


def bucket_counts(table: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of ``text`` over all rows fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(feature_buckets(byte_words(text.as_py()), buckets, longest), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in table.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in ``target``; every bucket counts once more."""
    n, every, aimed = len(everywhere), int(everywhere.sum()), int(target.sum())
    pairs = zip(everywhere.tolist(), target.tolist(), strict=True)
    return np.asarray([math.floor(1000 * math.log((t + 1) * (every + n) / ((s + 1) * (aimed + n)))) for s, t in pairs], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of Gumbel noise, fixed by the seed and the id (an empty text if null)."""
    draw = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, min_words: int = MIN_WORDS, seed: int = SEED, longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and whether the document is long enough to be drawn."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = byte_words(text.as_py())
                features = feature_buckets(words, len(gains), longest)
                weight = int(gains[features].sum()) // len(features) if len(features) else 0
                rows.append((doc_id, len(features), weight, weight + noise(doc_id, seed), len(words) >= min_words))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.bool_()], strict=True)],
                ["doc_id", "n_features", "weight", "score", "eligible"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORED)


def _middle(low: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[int, int, int]:
    """Weighted median of the keys (``low``, ``ids``), and the sum of ``sizes``."""
    order = np.lexsort((ids, low))
    reached = np.cumsum(sizes[order])
    at = order[int(np.searchsorted(reached, (reached[-1] + 1) // 2))]
    return int(low[at]), int(ids[at]), int(reached[-1])


def _task_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted median of the medians of a task's batches."""
    medians = []
    for batch in batches:
        if batch.num_rows:
            low, ids = (batch.column(c).to_numpy() for c in (0, 1))
            medians.append(_middle(low, ids, np.ones(len(low), np.int64)))
    if medians:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in _middle(*np.asarray(medians).T)], ["low", "id", "n"])


def cut_key(spark: SparkSession, keys: DataFrame, nth: int, few: int = FEW_KEYS) -> tuple[int, int]:
    """The ``nth`` smallest key (``low``, then ``id``, both long and never null) of ``keys``, counted from 1.

    At least an eighth of the remaining keys is discarded each time, mostly half. One key per task
    reaches the driver, and at last ``few`` keys. What remains is written anew once it is an eighth of what is read.
    """
    below = lambda low, i: (F.col("low") < low) | ((F.col("low") == low) & (F.col("id") < i))
    left = read = keys.count()
    if not 1 <= nth <= left:
        raise ValueError(f"there is no key number {nth} among {left}")
    while left > few:
        medians = keys.select("low", "id").mapInArrow(_task_medians, "low long, id long, n long").toPandas()
        low, i, _ = _middle(*(medians[c].to_numpy() for c in ("low", "id", "n")))
        smaller, same = keys.agg(F.count_if(below(low, i)), F.count_if((F.col("low") == low) & (F.col("id") == i))).first()
        if smaller < nth <= smaller + same:
            return low, i
        if nth <= smaller:
            keys, left = keys.where(below(low, i)), smaller
        else:
            keys = keys.where(~below(low, i) & ~((F.col("low") == low) & (F.col("id") == i)))
            nth, left = nth - smaller - same, left - smaller - same
        if 8 * left <= read:
            keys, read = stored(spark, keys, "keys"), left
    last = keys.orderBy("low", "id").limit(nth).collect()[-1]
    return last.low, last.id


def _ranked(spark: SparkSession, rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``rank`` in a global order: sorted in ranges, each of which adds the sizes of those before it."""
    placed = stored(spark, rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    # One row per range.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = F.broadcast(sizes.select("part", F.coalesce(before, F.lit(0)).alias("before")))
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("part", part).join(starts, "part").withColumn("rank", F.col("before") + within + 1).drop("part", "place", "before")


def resample(
    spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, preferring those like the ``text`` of ``target``.

    Returns every row of ``docs`` once: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (1 is the highest score; null if not drawn). Equal
    scores go to the smaller id, rows without an id last; rows that share an id
    are ranked one after the other. Null texts have no features. An empty
    target gives all its buckets the same weight; an empty table gives no rows.
    Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(spark, score_documents(docs, gains, min_words, seed), "scores")
    keys = scored.where("eligible").select((-F.col("score")).alias("low"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"))
    n_drawn = percent * keys.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if n_drawn == 0:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    low, last_id = cut_key(spark, keys, n_drawn)
    key = F.struct((-F.col("score")).alias("low"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"))
    drawn = F.col("eligible") & (key <= F.struct(F.lit(low).cast("long").alias("low"), F.lit(last_id).cast("long").alias("id")))
    winners = _ranked(spark, scored.where(drawn).select(*columns), F.desc("score"), F.asc_nulls_last("doc_id"))
    # Rows that repeat the last key may be more than there are places.
    rank = F.when(F.col("rank") <= n_drawn, F.col("rank"))
    others = scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return winners.select(*columns, rank.alias("rank")).unionByName(others)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark texts; every document with its score."""
    return resample(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
