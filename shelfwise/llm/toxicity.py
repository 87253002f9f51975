"""Toxicity by multiple-instance learning.

A document is a bag of sentences. Each sentence has a probability of being
offensive, and the document's score is their noisy-or: the probability that at
least one is. Only document labels are needed for training, yet the model
learns which sentences are to blame and reports them.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import fold, labelled_sample, read_table

SENTENCE = re.compile(r"[^.!?\n]+")
BUCKETS = 1 << 18
#: Shortest and longest word beginning, in bytes, that counts as a feature of its own.
PREFIX_BYTES = (3, 10)
#: Words remembered per task; the memory is emptied when full and filled anew.
WORD_MEMORY = 400_000
RESULT = "score double, sentences array<struct<start: int, end: int, score: double>>"


def word_features(word: str) -> list[int]:
    """Hash buckets of a word and of its longer beginnings, which inflected forms share."""
    raw = word.lower().strip("\"'()[]{}<>,;:*#$%&|-_").encode()
    shortest, longest = PREFIX_BYTES
    if not raw:
        return []
    code = zlib.crc32(raw[:shortest])
    found = [(zlib.crc32(raw) ^ 0x5BD1E995) % BUCKETS, code % BUCKETS]
    for i in range(shortest, min(len(raw), longest)):
        code = zlib.crc32(raw[i : i + 1], code)
        found.append(code % BUCKETS)
    return found


@dataclass
class SentenceModel:
    """Log-odds of a sentence: ``bias`` and the ``weights`` of the buckets that have one."""

    bias: float
    weights: dict[int, float]


def fit(
    texts: list[str], labels: list[int], steps: int = 100, rate: float = 0.1, evidence: float = 2.5
) -> SentenceModel:
    """Maximise the documents' noisy-or likelihood by gradient steps over all sentences.

    Only features that toxic documents hold more often, by ``evidence`` standard
    errors, take part. With one class only, or no texts, the model answers the class seen (0 without texts).
    """
    y = np.asarray(labels, dtype=bool)
    if not len(y) or y.all() or not y.any():
        return SentenceModel(4.0 if len(y) and y.all() else -12.0, {})
    memory: dict[str, list[int]] = {}
    features, sentence_of, document_of = [], [], []
    for d, text in enumerate(texts):
        for sentence in SENTENCE.findall(text) or [""]:
            for word in set(sentence.split()):
                if word not in memory:
                    memory[word] = word_features(word)
                features += memory[word]
                sentence_of += [len(document_of)] * len(memory[word])
            document_of.append(d)
    used, x = np.unique(np.asarray(features, dtype=np.int64), return_inverse=True)
    s, d = np.asarray(sentence_of, dtype=np.int64), np.asarray(document_of)
    # Keep the features that toxic documents hold more often than chance explains.
    held = np.unique(x * len(y) + d[s])
    toxic = y[held % len(y)]
    with_it = np.bincount(held // len(y), toxic, len(used))
    clean = np.bincount(held // len(y), ~toxic, len(used))
    rate_toxic, rate_clean = with_it / y.sum(), clean / (~y).sum()
    noise = np.sqrt((rate_toxic + 0.5 / y.sum()) / y.sum() + (rate_clean + 0.5 / (~y).sum()) / (~y).sum())
    telling = (with_it >= 3) & (rate_toxic - rate_clean > evidence * noise)
    x, s = x[telling[x]], s[telling[x]]
    n = len(d)
    weights, bias = np.zeros(len(used)), -math.log(n / len(y)) - 1.0
    mean, spread = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    balance = np.where(y, (~y).sum() / y.sum(), 1.0) ** 0.5
    for step in range(1, steps + 1):
        z = np.clip(bias + np.bincount(s, weights[x], minlength=n), -30, 30)
        p = 1 / (1 + np.exp(-z))
        none = np.bincount(d, np.logaddexp(0, z), minlength=len(y))  # -log P(no offensive sentence)
        pull = np.where(y, -1 / np.maximum(np.expm1(np.minimum(none, 50)), 1e-9), 1.0) * balance
        g = np.clip(p * pull[d], -5, 5) / len(y)
        gradient = np.append(np.bincount(x, g[s], minlength=len(used)) + 3e-5 * weights, g.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
    return SentenceModel(float(bias), {int(b): float(w) for b, w in zip(used, weights, strict=True) if abs(w) > 1e-3})


class _WordWeights(dict):
    """Weight of each word, summed over its features on first sight."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weigh = weights.get

    def __missing__(self, word: str) -> float:
        if len(self) >= WORD_MEMORY:
            self.clear()
        value = self[word] = sum(self.weigh(b, 0.0) for b in word_features(word))
        return value


def score_text(text: str | None, model: SentenceModel, weigh: _WordWeights, blame: float) -> tuple[float, list[dict]]:
    none, found = 0.0, []
    for m in SENTENCE.finditer(text or " "):
        z = model.bias + sum(map(weigh.__getitem__, set(m[0].split())))
        none += math.log1p(math.exp(z)) if z < 30 else z
        if z > blame:
            found.append({"start": m.start(), "end": m.end(), "score": 1 / (1 + math.exp(-z))})
    return -math.expm1(-none), found


def toxicity(model: SentenceModel, text: Column, threshold: float = 0.5) -> Column:
    """``score`` of each text and the spans of its ``sentences`` whose own score is above ``threshold``.

    Null and empty texts hold one empty sentence and get its score. Spans count
    code points of the text. Equal texts get equal scores.
    """
    blame = math.log(threshold / (1 - threshold))

    @F.pandas_udf(RESULT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weigh = _WordWeights(model.weights)
        for batch in batches:
            yield pd.DataFrame([score_text(t, model, weigh, blame) for t in batch], columns=["score", "sentences"])

    return judge(text)


def train(docs: DataFrame, labels: DataFrame, holdout: Column | None = None, max_per_class: int = 1200) -> SentenceModel:
    """Fit on at most ``max_per_class`` labelled documents of each class (``labels.toxic``)."""
    sample = labelled_sample(docs, labels, "toxic", max_per_class, holdout)
    return fit(sample["text"].tolist(), sample["label"].tolist())


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the offending sentences; a fifth of the ids is never learned from."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = train(docs, labels, held_out)
    judged = docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("t"))
    score = F.col("t.score")
    return judged.select(
        "doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "t.sentences"
    )
