"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint's 64 bits are dealt to three segments. The Golay code maps every
23-bit word to the one codeword within three bits, so a segment and all words
one bit away decode to one or six codewords. Two segments that differ in one bit
always share such a codeword. With at most three differing bits over three
segments, either one segment is equal and another differs in at most one bit,
or each differs in exactly one; both cases give a key on which the two
fingerprints meet. Meeting pairs are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import read_table, stored, whole_rows
from shelfwise.llm.components import connected_components

#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101
SEGMENT_BITS = (22, 21, 21)
MAX_DISTANCE = 3
_digest = partial(xxhash.xxh64_digest, seed=42)


def text_fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if more than half of the shingle hashes set it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.frombuffer(b"".join(map(_digest, map(b" ".join, runs))), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at : at + 4096], axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of lower-cased (A-Z) ``shingle``-word runs; 0 for null and wordless texts."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text_fingerprint(t, shingle) for t in batch], dtype="int64")

    return of(text)


class Golay:
    """Nearest codewords of 23-bit words, named by their 12 leading bits."""

    def __init__(self) -> None:
        self.rest = np.zeros((3, 256), np.int64)
        for part in range(3):
            for byte in range(256):
                self.rest[part, byte] = self._remainder(byte << 8 * part) if byte << 8 * part < 1 << 23 else 0
        errors = [0, *(sum(1 << b for b in c) for n in (1, 2, 3) for c in combinations(range(23), n))]
        self.error = np.zeros(2048, np.int64)
        self.error[self._syndrome(np.asarray(errors))] = errors

    @staticmethod
    def _remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << bit - 11
        return word

    def _syndrome(self, words: np.ndarray) -> np.ndarray:
        return self.rest[0, words & 255] ^ self.rest[1, words >> 8 & 255] ^ self.rest[2, words >> 16]

    def nearest(self, words: np.ndarray) -> np.ndarray:
        return (words ^ self.error[self._syndrome(words)]) >> 11

    def around(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codewords of each word and its one-bit neighbours: row numbers and codewords, row by row."""
        near = np.sort(self.nearest(words[:, None] ^ np.append(0, 1 << np.arange(23))), axis=1)
        new = np.diff(near, axis=1, prepend=-1) > 0
        return np.nonzero(new)[0], near[new]


def _segments(prints: np.ndarray) -> list[np.ndarray]:
    at, out = 0, []
    for bits in SEGMENT_BITS:
        out.append((prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << bits) - 1))
        at += bits
    return out


def _keys(prints: np.ndarray, code: Golay, wide: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``prints`` and their keys. Of two prints that link, the ``wide`` keys of either meet the others of the other."""
    parts = _segments(prints)
    single = [(np.arange(len(prints)), code.nearest(p)) for p in parts]
    around = [code.around(p) for p in parts]
    for kind, (same, near) in enumerate(permutations(range(3), 2)):
        rows, words = (around if wide else single)[near]
        yield rows, (kind << 40) | (parts[same][rows] << 12) | words
    # One bit in each segment: one side spreads over the first segment, the other over the other two.
    if wide:
        rows, words = around[0]
        yield rows, (6 << 40) | (words << 24) | (single[1][1][rows] << 12) | single[2][1][rows]
    else:
        (left, second), (right, third) = around[1], around[2]
        counts = np.bincount(right, minlength=len(prints))
        firsts = np.cumsum(counts) - counts
        times = counts[left]
        rows = np.repeat(left, times)
        inner = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times) + firsts[rows]
        yield rows, (6 << 40) | (single[0][1][rows] << 24) | (np.repeat(second, times) << 12) | third[inner]


def golay_keys(prints: DataFrame, wide: bool) -> DataFrame:
    """Join keys (``key``) of each fingerprint (``print``)."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = Golay()
        for batch in batches:
            values = batch["print"].to_numpy(np.int64)
            for at in range(0, len(values), 2000):
                part = values[at : at + 2000]
                for rows, keys in _keys(part, code, wide):
                    yield pd.DataFrame({"key": keys, "print": part[rows]})

    return prints.select("print").mapInPandas(expand, "key long, print long")


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_distance`` (3 or fewer) bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find up to {MAX_DISTANCE} differing bits, not {max_distance}")
    left = golay_keys(prints, wide=True).withColumnRenamed("print", "a")
    # Spark takes the keys for as small as the fingerprints, of which each has dozens, and would broadcast them.
    right = golay_keys(prints, wide=False).withColumnRenamed("print", "b").hint("merge")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return left.join(right, (left["key"] == right["key"]) & (F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def fingerprint_groups(spark: SparkSession, prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``print`` and ``root`` (one fingerprint per group) of every distinct fingerprint in ``prints``.

    Tables with a row per fingerprint are joined by merging, here and by the callers: a broadcast
    would gather them on the driver, whose memory would then have to grow with the documents.
    """
    distinct = stored(spark, prints.select("print").distinct(), "prints")
    groups = connected_components(spark, links(distinct, max_distance)).withColumnRenamed("node", "print")
    return distinct.join(groups.hint("merge"), "print", "left").select("print", F.coalesce("component", "print").alias("root"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    The component is the smallest id reachable over links; a row without an id
    takes part in linking and gets the component of the others (null if none
    has an id). Copies share a fingerprint and are linked once, not in pairs.
    """
    prints = stored(spark, docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "fingerprints")
    groups = fingerprint_groups(spark, prints, max_distance)
    smallest = prints.groupBy("print").agg(F.min("doc_id").alias("first")).join(groups.hint("merge"), "print")
    names = smallest.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(names.hint("merge"), "root").select("print", "component_id")
    return prints.join(named.hint("merge"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of every near-duplicate group, columns unchanged: the one with the smallest id (rows without id last)."""
    key = F.xxhash64("doc_id", "text")
    prints = stored(
        spark, docs.select("doc_id", key.alias("row_key"), fingerprint(F.col("text"), shingle).alias("print")), "fingerprints"
    )
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_key")
    first = prints.groupBy("print").agg(F.min(order).alias("first"))
    groups = fingerprint_groups(spark, prints, max_distance)
    kept = first.join(groups.hint("merge"), "print").groupBy("root").agg(F.min("first").alias("first")).select("first.row_key")
    repeats = Window.partitionBy("row_key").orderBy("row_key")
    rows = whole_rows(docs).join(kept.hint("merge"), "row_key", "left_semi").withColumn("repeat", F.row_number().over(repeats))
    return rows.where("repeat = 1").select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(spark, read_table(spark, data_dir, "documents"))
