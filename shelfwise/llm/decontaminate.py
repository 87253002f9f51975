"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item is short and a document may be long, so their sketches would hardly
ever agree. Items are therefore parted by size, and each part searches windows
of twice its largest item, overlapping by half: an item that a document holds
lies whole in one window and makes up at least a quarter of it. Item and window
are compared by the smallest value of many hash functions over their shingles;
one agreement makes a candidate, and the exact share of the item's shingles in
the document decides.

A window can only agree with an item if it holds the shingle that gives the
item its smallest value. Those shingles are few, so a first broadcast join
leaves only windows that may agree, and only these get sketches.

Items too short for a shingle are looked up among all word runs of their length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import count_words, read_table, shingle_hashes, spaced_words, stored, whole_rows
from shelfwise.operators.broadcast import broadcast_if_small

SHINGLE = 5
THRESHOLD = 0.8
#: Hash functions in a sketch. An item that fills a quarter of its window is missed once in a million times.
N_HASHES = 48
#: Documents with a possible item are broadcast up to this many, and else joined by a shuffle.
MAX_BROADCAST_ROWS = 100_000


def _hashed(table: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the ``shingles`` of ``text``; a text of fewer words has none."""
    words = table.select(*keep, F.split(spaced_words(F.col("text")), " ").alias("words"))
    return words.select(*keep, shingle_hashes(F.col("words"), SHINGLE).alias("shingles"))


def _short_items(docs: DataFrame, items: DataFrame) -> list[DataFrame]:
    """Rows of ``docs`` (``row_key``, ``doc_id``, ``text``) that hold an item of fewer than ``SHINGLE`` words, by its length."""
    spaced = items.select("item_id", spaced_words(F.col("text")).alias("spaced")).where("spaced != ''")
    short = spaced.select("item_id", F.split("spaced", " ").alias("words")).where(F.size("words") < SHINGLE)
    found = []
    for row in short.select(F.size("words").alias("n")).distinct().collect():
        wanted = short.where(F.size("words") == row.n).select("item_id", F.explode_outer(shingle_hashes(F.col("words"), row.n)).alias("run"))
        words = docs.select("row_key", "doc_id", F.split(spaced_words(F.col("text")), " ").alias("words"))
        runs = words.select("row_key", "doc_id", F.explode_outer(shingle_hashes(F.col("words"), row.n)).alias("run"))
        held = runs.join(broadcast_if_small(wanted), "run")
        found.append(held.select("row_key", "doc_id", "item_id", F.lit(1.0).alias("containment")))
    return found


def _sketch(shingle: str) -> list:
    """Smallest value of every hash function over a group of shingles."""
    return [F.min(F.xxhash64(F.col(shingle), F.lit(i))).alias(f"m{i}") for i in range(N_HASHES)]


def _agreements(sketches: DataFrame, *keep: str) -> DataFrame:
    """One row per hash function (``nth``) and smallest value (``least``)."""
    return sketches.select(*keep, F.posexplode(F.array(*[f"m{i}" for i in range(N_HASHES)])).alias("nth", "least"))


def contained_items(spark: SparkSession, docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``row_key`` of documents, ``doc_id``, ``item_id`` and ``containment``: the share of the item's shingles they hold.

    ``row_key`` names a row by its id and text. Items without words match
    nothing; null texts count as empty. Items of fewer than five words match
    where their words stand in a row.
    """
    sized = _hashed(items, "item_id").select("item_id", F.array_distinct("shingles").alias("shingles"), F.size("shingles").alias("n"))
    sized = stored(spark, sized.where("n > 0").withColumn("part", F.ceil(F.log2("n")).cast("int")), "items")
    each = sized.select("item_id", "part", F.explode("shingles").alias("shingle"))
    item_sketches = stored(spark, each.groupBy("item_id", "part").agg(*_sketch("shingle")), "item_sketches")
    # The shingles that give an item one of its smallest values.
    least = _agreements(item_sketches, "item_id", "part")
    values = each.select("item_id", "part", "shingle", F.posexplode(F.array(*[F.xxhash64("shingle", F.lit(i)) for i in range(N_HASHES)])).alias("nth", "least"))
    telling = stored(spark, values.join(least, ["item_id", "part", "nth", "least"]).select("part", "shingle").distinct(), "telling")

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    places = _hashed(keyed, "row_key").select("row_key", F.posexplode_outer("shingles").alias("at", "shingle"))
    # Windows start at every multiple of the part's largest size and are two of it long.
    last = F.expr("at div shiftleft(1, part)")
    hit = places.join(broadcast_if_small(telling), "shingle").select("row_key", "part", F.explode(F.array(last, last - 1)).alias("window"))
    hit = hit.where("window >= 0").groupBy("row_key").agg(F.collect_set(F.struct("part", "window")).alias("windows"))
    hit = broadcast_if_small(stored(spark, hit, "windows"), MAX_BROADCAST_ROWS)
    held = stored(spark, _hashed(keyed.join(hit, "row_key"), "row_key", "doc_id", "windows"), "held")

    size = F.expr("shiftleft(1, w.part)")
    inside = held.select("row_key", "shingles", F.explode("windows").alias("w")).select(
        "row_key", "w.part", "w.window", F.explode_outer(F.slice("shingles", F.col("w.window") * size + 1, 2 * size)).alias("shingle")
    )
    sketches = inside.groupBy("row_key", "part", "window").agg(*_sketch("shingle"))
    agreeing = _agreements(sketches, "row_key", "part").join(broadcast_if_small(least), ["part", "nth", "least"])
    candidates = agreeing.select("row_key", "item_id").distinct().join(sized.select("item_id", F.col("shingles").alias("item")), "item_id")
    share = F.size(F.array_intersect("item", "shingles")) / F.size("item")
    checked = held.join(candidates, "row_key").select("row_key", "doc_id", "item_id", share.alias("containment"))
    return reduce(DataFrame.unionByName, _short_items(keyed, items), checked.where(F.col("containment") >= threshold)).distinct()


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, least_words: int = SHINGLE
) -> DataFrame:
    """The rows of ``docs`` that hold none of ``items``, columns unchanged.

    Items of fewer than ``least_words`` words, such as "Yes", stand in many
    texts by chance and condemn none.
    """
    telling = items.where(count_words(spaced_words(F.col("text"))) >= least_words)
    found = contained_items(spark, docs, telling, threshold).select("row_key").distinct()
    found = broadcast_if_small(stored(spark, found, "contaminated"))
    return whole_rows(docs).join(found, "row_key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that the document holds."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return contained_items(spark, docs, items).select("doc_id", "item_id", "containment")
