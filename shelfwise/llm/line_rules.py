"""Quality rules over whole texts, with content lines found by a conditional random field.

The lines of a text form a chain. A linear-chain conditional random field scores
each line as content or boilerplate from its looks and from its neighbours;
Viterbi decoding gives the best labelling of the whole text. A text is kept if
enough of it is content and it passes the counting rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import labelled_sample, read_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&", b"|<>", b"!?", b".,;:")
N_FEATURES = len(CLASSES) + 5
#: Least share of word characters in content lines.
CONTENT_SHARE = 0.5
#: Lines of one text that training looks at together; longer texts give several chains.
CHAIN = 64
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_class_of = np.zeros((256, len(CLASSES) + 1), np.int32)
for _i, _members in enumerate(CLASSES):
    _class_of[list(_members), _i] = 1
_class_of[[b for b in range(256) if b not in SPACES], -1] = 1
_is_symbol = np.isin(np.arange(256), list(SYMBOLS))
_is_space = np.isin(np.arange(256), list(SPACES))
_starts_character = (np.arange(256) & 0xC0) != 0x80


def _repeated_words(ids: np.ndarray) -> int:
    """Words that lie in a three-word window which occurs at least twice."""
    if len(ids) < 4:
        return 0
    base = int(ids.max()) + 1
    windows = (ids[:-2] * base + ids[1:-1]) * base + ids[2:] if base < 1 << 20 else None
    if windows is None:
        _, pairs = np.unique(ids[:-2] * base + ids[1:-1], return_inverse=True)
        windows = pairs * base + ids[2:]
    _, kind, count = np.unique(windows, return_inverse=True, return_counts=True)
    again = count[kind] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift : len(again) + shift] |= again
    return int(covered.sum())


def read_lines(text: str | None) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """Counts of a text, and of its lines that hold a word: features and word characters.

    Null counts as the empty text, which has no lines.
    """
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        n_symbols = 0
        return dict(zip(COUNTS, (0, 0, n_symbols, 0, 0), strict=True)), np.zeros((0, N_FEATURES)), np.zeros(0)
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    data = np.frombuffer(raw, np.uint8)
    space = _is_space[data]
    breaks = np.nonzero(data == 10)[0]
    starts = np.append(0, breaks + 1)
    starts_at = starts[starts < len(data)]
    first = ~space & np.append(True, space[:-1])
    n_line_words = np.add.reduceat(first, starts_at, dtype=np.int64)
    characters = np.add.reduceat(_starts_character[data] & ~space, starts_at, dtype=np.int64)
    totals = np.add.reduceat(_class_of[data], starts_at)
    full = n_line_words > 0
    lines = [line for line, has in zip(raw.split(b"\n"), full, strict=False) if has]
    earlier: set[bytes] = set()
    repeats = np.fromiter((line in earlier or earlier.add(line) is not None for line in lines), bool, len(lines))
    same = np.append(ids[1:] == ids[:-1], False)
    line_of = np.repeat(np.arange(full.sum()), n_line_words[full])
    stutter = np.bincount(line_of, same, minlength=full.sum())
    n, size = n_line_words[full], np.maximum(totals[full, -1], 1)
    features = np.column_stack(
        [
            5 * totals[full, :-1] / size[:, None],
            np.minimum(size / n, 30) / 10,
            np.log1p(n) / 3,
            repeats,
            2 * stutter / n,
            np.ones(len(n)),
        ]
    )
    counts = (len(words), int(characters.sum()), int(_is_symbol[data].sum()), int(repeats.sum()), _repeated_words(ids))
    return dict(zip(COUNTS, counts, strict=True)), features, characters[full]


@dataclass
class LineField:
    """Score of content over boilerplate per line, and of each pair of neighbouring labels."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most probable labelling of one or more lines (Viterbi): True for content."""
        (stay_0, to_1), (to_0, stay_1) = self.moves.tolist()
        first, *rest = (features @ self.weights).tolist()
        bad, good, back = 0.0, first, []
        for z in rest:
            back.append((to_0 + good > stay_0 + bad, stay_1 + good >= to_1 + bad))
            bad, good = max(stay_0 + bad, to_0 + good), max(to_1 + bad, stay_1 + good) + z
        label, labels = good >= bad, []
        for choice in reversed(back):
            labels.append(label)
            label = choice[label]
        return np.asarray([label, *reversed(labels)], dtype=bool)


def fit(texts: list[str], labels: list[int], steps: int = 150, rate: float = 0.1) -> LineField:
    """Maximise the likelihood of line labels, taken from the quality label of each line's text.

    With one class only, or no texts, every line counts as content.
    """
    chains, marks = [], []
    for text, label in zip(texts, labels, strict=True):
        features = read_lines(text)[1]
        for at in range(0, len(features), CHAIN):
            chains.append(features[at : at + CHAIN])
            marks.append(label)
    weights, moves = np.zeros(N_FEATURES), np.zeros((2, 2))
    if len(set(marks)) < 2:
        weights[-1] = 1.0
        return LineField(weights, moves)
    length = np.array([len(c) for c in chains])
    x = np.zeros((len(chains), length.max(), N_FEATURES))
    for i, c in enumerate(chains):
        x[i, : len(c)] = c
    inside = np.arange(x.shape[1]) < length[:, None]
    y = np.asarray(marks)
    # Each text weighs the same, and so does each class.
    weight = 1 / length / np.where(y == 1, (y == 1).sum(), (y == 0).sum())
    mean, spread = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)
    for step in range(1, steps + 1):
        score = np.stack([np.zeros(inside.shape), x @ weights], axis=2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, x.shape[1]):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + score[:, t]
        for t in range(x.shape[1] - 2, -1, -1):
            after = np.logaddexp.reduce(moves + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(inside[:, t + 1, None], after, 0)
        joint = ahead + behind
        p = np.exp(joint[..., 1] - np.logaddexp(joint[..., 0], joint[..., 1]))
        off = (p - y[:, None]) * inside * weight[:, None]
        total = np.logaddexp(joint[..., 0], joint[..., 1])[:, :1, None, None]
        pair = ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - total
        pairs = np.exp(np.minimum(pair, 0)) * (inside[:, 1:] * weight[:, None])[..., None, None]
        seen = np.zeros((2, 2))
        np.add.at(seen, (y, y), weight * (length - 1))
        gradient = np.append(np.einsum("ct,ctf->f", off, x) + 1e-3 * weights, (pairs.sum((0, 1)) - seen).ravel() + 1e-2 * moves.ravel())
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        weights, moves = weights - move[:-4], moves - move[-4:].reshape(2, 2)
    return LineField(weights, moves)


def text_rules(field: LineField, text: Column, content_share: float = CONTENT_SHARE) -> Column:
    """Counts of each text, ``base_failed``, ``content_share`` and ``kept``.

    A text fails the base rules with fewer than 50 words, or if more than half
    of its words lie in repeated three-word windows. Null counts as empty.
    """
    schema = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, content_share double, kept boolean"

    def judge_one(text: str | None) -> tuple:
        counts, features, characters = read_lines(text)
        failed = counts["n_words"] < 50 or 100 * counts["n_repeat_words"] > 50 * counts["n_words"]
        content = float(characters[field.decode(features)].sum() / characters.sum()) if len(features) else 0.0
        return (*counts.values(), failed, content, not failed and content >= content_share)

    @F.pandas_udf(schema)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [*COUNTS, "base_failed", "content_share", "kept"]
        for batch in batches:
            yield pd.DataFrame([judge_one(t) for t in batch], columns=names)

    return judge(text)


def train(docs: DataFrame, labels: DataFrame, max_per_class: int = 600) -> LineField:
    """Fit on at most ``max_per_class`` labelled documents of each class (``labels.quality``)."""
    sample = labelled_sample(docs, labels, "quality", max_per_class)
    return fit(sample["text"].tolist(), sample["label"].tolist())


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    field = train(docs, labels)
    return docs.select("doc_id", text_rules(field, F.col("text")).alias("r")).select("doc_id", "r.*")
