"""Document quality by a factorisation machine.

Each text becomes a sparse vector of hashed words, structure statistics and its
length. The machine adds a weight per feature and low-rank weights for all
pairs of features; the sum-of-squares identity makes the pair term linear in
the number of features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import fold, labelled_sample, read_table

BUCKETS = 1 << 15
RANK = 6
GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&", b"|", b"!?", b".,;:", b"<>{}[]()=_/\\", b"\n")
N_STATS = len(GROUPS) + 8


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word buckets, their shares (root-scaled, unit length) and the structure statistics.

    Words are hashed each time they occur: that is faster than looking them up, and keeps no memory in the workers.
    """
    raw = (text or "").encode()
    words = raw.split()
    ids = np.fromiter(map(zlib.crc32, words), dtype=np.int64, count=len(words)) % BUCKETS
    used, counts = np.unique(ids, return_counts=True)
    n = max(len(words), 1)
    shares = np.sqrt(counts / n)
    histogram = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(len(raw), 1)
    lines = raw.split(b"\n")
    stats = [histogram[list(g)].sum() / size * 10 for g in GROUPS]
    stats += [
        np.log1p(len(raw)) / 5,
        np.log1p(len(words)) / 5,
        len(raw) / n / 20,
        len(used) / n,
        float(np.mean(ids[1:] == ids[:-1])) if len(ids) > 1 else 0.0,
        len(set(lines)) / len(lines),
        counts.max(initial=0) / n,
        histogram[128:].sum() / size,
    ]
    return used, shares, np.asarray(stats)


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def rows(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature ids, values and first positions of all texts, one after the other; statistics follow the words."""
        ids, values, starts, n = [], [], [], 0
        own = np.arange(BUCKETS, BUCKETS + N_STATS)
        for text in texts:
            used, shares, stats = text_features(text)
            ids += [used, own]
            values += [shares, np.clip((stats - self.centre) / self.scale, -6, 6)]
            starts.append(n)
            n += len(used) + N_STATS
        return np.concatenate(ids), np.concatenate(values), np.asarray(starts)

    def logits(self, ids: np.ndarray, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weighted = self.factors[ids] * x[:, None]
        sums = np.add.reduceat(weighted, starts)
        squares = np.add.reduceat((weighted**2).sum(1), starts)
        return self.bias + np.add.reduceat(self.linear[ids] * x, starts) + 0.5 * ((sums**2).sum(1) - squares), sums


def fit(texts: list[str], labels: list[int], steps: int = 80, rate: float = 0.04) -> FactorisationMachine:
    """Logistic loss, adaptive gradient steps over the whole sample.

    With one class only, or no texts, the machine answers the class seen (1 without texts).
    """
    y = np.asarray(labels, dtype=float)
    size = BUCKETS + N_STATS
    machine = FactorisationMachine(0.0, np.zeros(size), np.zeros((size, RANK)), np.zeros(N_STATS), np.ones(N_STATS))
    if not len(y) or y.min() == y.max():
        machine.bias = -6.0 if len(y) and y[0] == 0 else 6.0
        return machine
    stats = np.array([text_features(t)[2] for t in texts])
    machine.centre, machine.scale = stats.mean(0), stats.std(0) + 1e-3
    ids, x, starts = machine.rows(texts)
    used, at = np.unique(ids, return_inverse=True)
    of = np.repeat(np.arange(len(y)), np.diff(np.append(starts, len(ids))))
    small = FactorisationMachine(
        0.0, np.zeros(len(used)), np.random.default_rng(7).normal(0, 0.02, (len(used), RANK)), machine.centre, machine.scale
    )
    n = len(used)
    mean, spread = np.zeros((n, RANK + 1)), np.zeros((n, RANK + 1))
    for step in range(1, steps + 1):
        z, sums = small.logits(at, x, starts)
        g = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
        push = g[of] * x
        pair = push[:, None] * (sums[of] - small.factors[at] * x[:, None])
        gradient = np.column_stack(
            [np.bincount(at, push, minlength=n), *(np.bincount(at, pair[:, k], minlength=n) for k in range(RANK))]
        )
        gradient += 1e-4 * np.column_stack([small.linear, small.factors])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        small.linear = small.linear - move[:, 0]
        small.factors = small.factors - move[:, 1:]
        small.bias -= g.sum()
    machine.bias, machine.linear[used], machine.factors[used] = float(small.bias), small.linear, small.factors
    machine.linear, machine.factors = machine.linear.astype(np.float32), machine.factors.astype(np.float32)
    return machine


def score_batches(machine: FactorisationMachine, batches: Iterator[pa.Array], rows_at_once: int) -> Iterator[pa.Array]:
    """Probability of good quality for each text; only ``rows_at_once`` texts become Python strings at a time."""
    for batch in batches:
        z = np.zeros(len(batch))
        for i in range(0, len(batch), rows_at_once):
            z[i : i + rows_at_once] = machine.logits(*machine.rows(batch.slice(i, rows_at_once).to_pylist()))[0]
        yield pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def quality_score(machine: FactorisationMachine, text: Column, rows_at_once: int = 128) -> Column:
    """Probability that a text is of good quality. Null counts as the empty text, which is scored like any other."""

    @F.arrow_udf("double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return score_batches(machine, batches, rows_at_once)

    return judge(text)


def train(docs: DataFrame, labels: DataFrame, holdout: Column | None = None, max_per_class: int = 800) -> FactorisationMachine:
    """Fit on at most ``max_per_class`` labelled documents of each class (``labels.quality``)."""
    sample = labelled_sample(docs, labels, "quality", max_per_class, holdout)
    return fit(sample["text"].tolist(), sample["label"].tolist())


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that training never sees."""
    return F.coalesce(fold(doc_id, 4) == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; good from 0.7."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    machine = train(docs, labels, held_out(F.col("doc_id")))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(machine, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, columns unchanged."""
    machine = train(docs, labels, held_out(F.col("doc_id")))
    return docs.where(quality_score(machine, F.col("text")) >= threshold)
