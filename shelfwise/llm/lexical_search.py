"""The best documents for each of many texts, ranked by the terms they share.

A first pass counts the searched terms in every document and stores the counts.
Searches then run over shards of documents. In a shard a term's list holds the
documents with that term and what it adds to their score. Short lists are
summed into accumulators, term at a time. The accumulators then act as one more
list with a known highest value, and document at a time joins them with the
long lists: once ten documents are found, lists whose highest values together
cannot lift a document into the ten no longer name candidates and are only
looked up for candidates of the others.

Scores are whole numbers, so they do not depend on the order of addition.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import byte_words, count_words, read_table, spaced_words, stored

TOP = 10
#: Influence of a document's length on its score, in hundredths.
LENGTH_PERCENT = 75
#: Words of the texts searched for at once; their terms and lists must fit in a task.
BLOCK_WORDS = 500_000
#: Counted terms that make up a shard, about 60 MB in a task.
SHARD_TERMS = 2_000_000
#: Lists of at most this share of a shard's documents are short.
SHORT_SHARE = 1 / 64
#: Documents taken together when lists are joined document at a time.
STRIDE = 4096
TEXTS_AT_ONCE = 256
COUNTED = "doc_id long, n long, terms array<int>, times array<int>"
NOTHING = np.zeros(0, np.int64)


class Query(NamedTuple):
    item_id: object
    #: Terms by number, and how often the text has each.
    terms: dict[int, int]


def count_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text) and how many ``times`` it has each of the numbered ``terms``."""
    size = max(len(terms), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                words = [byte_words(t) for t in part.column(1).to_pylist()]
                n = np.asarray([len(w) for w in words])
                found = np.fromiter(map(terms.get, chain.from_iterable(words), repeat(-1)), np.int64, int(n.sum()))
                keys = (np.repeat(np.arange(len(n)), n) * size + found)[found >= 0]
                keys, times = np.unique(keys, return_counts=True)
                starts = np.searchsorted(keys, np.arange(len(n) + 1) * size).astype(np.int32)
                lists = [pa.ListArray.from_arrays(starts, pa.array(v.astype(np.int32))) for v in (keys % size, times)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNTED)


class Shard:
    """Lists of some documents: for every term, its documents in ascending order and what one occurrence of it adds."""

    def __init__(self, doc_ids: np.ndarray, owners: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        order = np.argsort(terms, kind="stable")
        self.doc_ids, self.docs, self.values = doc_ids, owners[order], values[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def list_of(self, term: int, weight: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.starts[term], self.starts[term + 1])
        return self.docs[at], self.values[at] * weight


def _summed(docs: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents in ascending order, each once, with the sum of its values."""
    if not len(docs):
        return NOTHING, NOTHING
    order = np.argsort(docs, kind="stable")
    docs, values = docs[order], values[order]
    first = np.flatnonzero(np.diff(docs, prepend=-1))
    return docs[first], np.add.reduceat(values, first)


class Best:
    """The highest scores found so far; equal scores go to the smaller id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, NOTHING, NOTHING

    @property
    def least(self) -> int:
        """A document below this score cannot enter."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]


def search_shard(shard: Shard, weights: dict[int, int], best: Best) -> None:
    """Add the shard's documents with the highest sums of ``weights`` times values to ``best``."""
    n_docs = len(shard.doc_ids)
    lists = [shard.list_of(t, w) for t, w in weights.items() if w > 0]
    short = [x for x in lists if len(x[0]) <= n_docs * SHORT_SHARE]
    lists = [x for x in lists if len(x[0]) > n_docs * SHORT_SHARE]
    if short:
        lists.append(_summed(*map(np.concatenate, zip(*short, strict=True))))
    # Ascending by highest value. ``reach[i]`` is what lists 0 to i - 1 can add together.
    lists = sorted(((int(v.max()), d, v) for d, v in lists if len(d)), key=lambda x: x[0])
    reach = [0, *np.cumsum([top for top, _, _ in lists]).tolist()]
    for low in range(0, n_docs, STRIDE):
        least = best.least
        naming = next((i for i in range(len(lists)) if reach[i + 1] >= least), len(lists))
        if naming == len(lists):
            return
        ranges = [(d, v, *np.searchsorted(d, (low, low + STRIDE))) for _, d, v in lists[naming:]]
        docs, sums = _summed(*(np.concatenate(x) for x in zip(*((d[a:b], v[a:b]) for d, v, a, b in ranges), strict=True)))
        for i in range(naming - 1, -1, -1):
            hopeful = sums + reach[i + 1] >= least
            docs, sums = docs[hopeful], sums[hopeful]
            if not len(docs):
                break
            _, d, v = lists[i]
            at = np.minimum(np.searchsorted(d, docs), len(d) - 1)
            sums = sums + np.where(d[at] == docs, v[at], 0)
        good = sums >= least
        if good.any():
            best.add(sums[good], shard.doc_ids[docs[good]])


def _shards(batches: Iterator[pa.RecordBatch], n_terms: int, n_docs: int, n_all: int) -> Iterator[Shard]:
    """Shards of about ``SHARD_TERMS`` counted terms from rows of ``COUNTED``."""
    parts, held = [], 0
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            lists = [batch.column(c) for c in (2, 3)]
            sizes = np.diff(lists[0].offsets.to_numpy())
            n = np.repeat(batch.column(1).to_numpy(), sizes)
            times = lists[1].flatten().to_numpy().astype(np.int64)
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // n_all
            values = 1_000_000_000 * times // (1000 * times + 8 * length)
            parts.append((batch.column(0).to_numpy(), sizes, lists[0].flatten().to_numpy(), values))
            held += len(times)
        if parts and (batch is None or held >= SHARD_TERMS):
            ids, sizes, terms, values = map(np.concatenate, zip(*parts, strict=True))
            yield Shard(ids, np.repeat(np.arange(len(ids)), sizes), terms, values, n_terms)
            parts, held = [], 0


def _search_block(spark: SparkSession, docs: DataFrame, queries: list[Query], terms: dict[bytes, int], top: int) -> DataFrame:
    """``item`` (a query's place in the list), ``doc_id``, ``score`` and ``rank`` of its best documents."""
    counted = stored(spark, count_terms(docs, terms), "terms")
    n_docs, n_all = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in held.items()}
    weights = [{t: times * weight[t] for t, times in q.terms.items() if t in weight} for q in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in weights]
        for shard in _shards(batches, len(terms), n_docs, n_all):
            for found, wanted in zip(best, weights, strict=True):
                search_shard(shard, wanted, found)
        items = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        columns = [items, *(np.concatenate([NOTHING, *(getattr(b, c) for b in best)]) for c in ("ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    found = counted.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for every row of ``items``.

    Terms are words of letters, digits and non-ASCII characters; A-Z count as
    lower case. Rare terms count more, repeated ones add less and less, and
    long documents need more of them. Only scores above 0 are listed, so an
    item without a known term (null and empty texts too) has no rows, nor has
    an empty table. Items that share an id are searched one by one, each with
    its own ranks. Of documents that share an id each has its place. Documents
    without an id count in the statistics but cannot be listed. Other columns
    are not read.

    ``items`` may be any size: they are searched in blocks of about ``BLOCK_WORDS`` words.
    """
    words = items.select("item_id", spaced_words(F.col("text")).alias("words")).where("words <> ''")
    words = stored(spark, words, "items")
    total = words.agg(F.sum(count_words(F.col("words")))).first()[0] or 0
    n_blocks = total // BLOCK_WORDS + 1
    results = None
    for block in range(n_blocks):
        rows = words.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(n_blocks)) == block).collect()
        counts = [Counter(r.words.encode().split(b" ")) for r in rows]
        terms = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
        queries = [Query(r.item_id, {terms[t]: n for t, n in c.items()}) for r, c in zip(rows, counts, strict=True)]
        names = spark.createDataFrame(list(enumerate(r.item_id for r in rows)), words.select(F.lit(0).cast("long").alias("item"), "item_id").schema)
        found = _search_block(spark, docs, queries, terms, top).join(F.broadcast(names), "item")
        found = found.select("item_id", "rank", "doc_id", "score")
        results = found if results is None else results.unionByName(found)
    return results


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
