"""Books with many readers in common.

The books are numbered and dealt into parts. Each part receives the readers of
its books, every reader with all the books they rated, and counts the common
readers of its books and all others in one array of bounded size. Readers
stream through that array, so neither a reader with very many books nor a book
with very many readers has to fit into memory, and only the counted pairs, not
the readers behind them, leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.broadcast import broadcast_if_small
from shelfwise.operators.ranking import DEFAULT_MIN_COUNT, DEFAULT_TOP_K
from shelfwise.sources.oracle_sql import RATING_RECORDS, with_ctes

# Counters that one part of the books holds, of four bytes each.
COUNTERS = 8 << 20
# Pairs of books that are added to the counters at once.
PAIRS_AT_ONCE = 1 << 20


def supported_readers(ratings: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Distinct (``item_id``, ``user_id``) of the books with more than ``min_count`` ratings, repeats included."""
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    supported = broadcast_if_small(counts.where(F.col("n") > min_count).select("item_id"))
    return ratings.join(supported, "item_id", "left_semi").select("item_id", "user_id").distinct()


def _add_pairs(counts: np.ndarray, part: int, n_parts: int, lists: pa.Array) -> None:
    """Add one to ``counts`` (books of the part, all books) for each reader of both, from the readers' lists of book numbers."""
    books, lengths = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    ends = np.cumsum(lengths)
    mine = np.flatnonzero(books % n_parts == part)
    owner = np.searchsorted(ends, mine, side="right")
    first, times, row = (ends - lengths)[owner], lengths[owner], books[mine] // n_parts * counts.shape[1]
    # Each piece is one pair over the limit at most by the length of one list.
    pieces = np.searchsorted(np.cumsum(times), np.arange(PAIRS_AT_ONCE, times.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE))
    low = 0
    for high in np.minimum(pieces + 1, len(mine)):
        n = times[low:high]
        others = np.arange(n.sum()) + np.repeat(first[low:high] - (np.cumsum(n) - n), n)
        np.add.at(counts.reshape(-1), np.repeat(row[low:high], n) + books[others], np.int32(1))
        low = high


def _count_pairs(
    readers: DataFrame, block_books: int | None, found: Callable[[np.ndarray, np.ndarray, int, np.ndarray], dict], schema: str
) -> DataFrame:
    """What ``found`` gives for every book: from all keys and numbers of readers, the book's place and its common readers."""
    sizes = readers.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).orderBy("item_id").toArrow()
    keys, n = (sizes[c].to_numpy() for c in ("item_id", "n"))
    n_parts = -(-len(keys) // (block_books or max(1, COUNTERS // max(1, len(keys))))) or 1
    session = readers.sparkSession
    known = session.sparkContext.broadcast((keys, n))
    numbers = session.createDataFrame(pa.table({"item_id": sizes["item_id"], "number": pa.array(np.arange(len(keys), dtype=np.int64))}))
    lists = readers.join(F.broadcast(numbers), "item_id").groupBy("user_id").agg(F.collect_list("number").alias("books"))
    parts = F.array_distinct(F.transform("books", lambda b: b % n_parts))
    dealt = lists.select(F.explode(parts).alias("part"), "books").repartition(n_parts, "part").sortWithinPartitions("part")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = known.value
        part, counts = None, None

        def result() -> Iterator[pa.RecordBatch]:
            for row in range(0 if part is None else len(range(part, len(keys), n_parts))):
                columns = found(keys, n, part + row * n_parts, counts[row])
                yield pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            at = batch["part"].to_numpy()
            for now in np.unique(at):
                if now != part:
                    yield from result()
                    part, counts = int(now), np.zeros((len(range(int(now), len(keys), n_parts)), len(keys)), np.int32)
                low, high = np.searchsorted(at, (now, now + 1))
                _add_pairs(counts, part, n_parts, batch["books"].slice(low, high - low))
        yield from result()

    return dealt.mapInArrow(count, schema)


def common_readers(readers: DataFrame, block_books: int | None = None) -> DataFrame:
    """``item_a`` < ``item_b`` and ``n_common``, the readers of both, from distinct (``item_id``, ``user_id``).

    ``block_books`` is the number of books that are counted together; by default it follows from ``COUNTERS``.
    """

    def found(keys: np.ndarray, n: np.ndarray, book: int, common: np.ndarray) -> dict:
        others = np.flatnonzero(common[book + 1 :]) + book + 1
        return {"item_a": np.full(len(others), keys[book]), "item_b": keys[others], "n_common": common[others].astype(np.int64)}

    return _count_pairs(readers, block_books, found, "item_a int, item_b int, n_common long")


def similar_books(readers: DataFrame, k: int = DEFAULT_TOP_K, block_books: int | None = None) -> DataFrame:
    """For every book the ``k`` others with the largest share of common readers.

    ``similarity`` is the number of readers of both books over that of readers
    of at least one. Ties go to more common readers, then to the lower key.
    """

    def found(keys: np.ndarray, n: np.ndarray, book: int, common: np.ndarray) -> dict:
        common[book] = 0
        others = np.flatnonzero(common)
        both = common[others].astype(np.int64)
        similarity = both / (n[book] + n[others] - both)
        if len(others) > k:
            near = similarity >= np.partition(similarity, -k)[-k]
            others, both, similarity = others[near], both[near], similarity[near]
        best = np.lexsort((keys[others], -both, -similarity))[:k]
        return {
            "item_id": np.full(len(best), keys[book]), "rank": np.arange(1, len(best) + 1, dtype=np.int32),
            "similar_item_id": keys[others[best]], "n_common": both[best], "similarity": similarity[best],
        }

    return _count_pairs(readers, block_books, found, "item_id int, rank int, similar_item_id int, n_common long, similarity double")


SIMILAR_BOOKS_SQL = with_ctes(RATING_RECORDS) + """,
readers AS (SELECT DISTINCT item_id, user_id FROM ratings
            WHERE item_id IN (SELECT item_id FROM ratings GROUP BY item_id HAVING count(*) > 100)),
sizes AS (SELECT item_id, count(*) AS n FROM readers GROUP BY item_id),
common AS (SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS n_common
           FROM readers a JOIN readers b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
scored AS (SELECT c.*, n_common / (a.n + b.n - n_common) AS similarity
           FROM common c JOIN sizes a ON a.item_id = c.item_id JOIN sizes b ON b.item_id = c.similar_item_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, n_common DESC, similar_item_id) AS INTEGER) AS rank,
       similar_item_id, n_common, similarity
FROM scored QUALIFY rank <= 10
"""
