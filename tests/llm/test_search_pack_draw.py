"""Ranked search, packing and resampling against plain restatements, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import encoders, importance, lexical_search, packing

WORDS = "the of and Été été A 9 b# x, long. rare-word THE of\nof unique7 ñ don't <|endoftext|> \t  ".split(" ")
SCHEMA = "doc_id long, text string, rank string, score string, part string"


def made_up_texts(n: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    texts = [" ".join(rng.choices([*WORDS, str(i)], k=rng.choice([0, 1, 3, 25, 60, 300]))) for i in range(n)]
    return [None, "", " \n\t ", "\xa0", texts[5], texts[5], "word " * 30_000, *texts]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and ordinary texts, with repeated rows, rows without an id and columns named like the operators' own."""
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(made_up_texts(150, 1))]
    return spark.createDataFrame([*rows, rows[9], rows[9], (None, "the unique7 one", "x", None, None), (None,) * 5], SCHEMA).repartition(3)


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(docs: list, items: list) -> Counter:
    words = [plain_words(r.text) for r in docs]
    n_docs, total = sum(map(bool, words)), sum(map(len, words))
    df = Counter(t for w in words for t in set(w))
    found = Counter()
    for item_id, text in items:
        scores = []
        for row, has in zip(docs, map(Counter, words), strict=True):
            m = 25 + 75 * sum(has.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * has[t] // (1000 * has[t] + 8 * m))
                for t in plain_words(text)
                if has[t]
            )
            if score > 0 and row.doc_id is not None:
                scores.append((-score, row.doc_id))
        found.update((item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:10], 1))
    return found


ITEMS = [(1, "The rare word of été"), (1, "unique7"), (2, None), (3, ""), (4, "nowhere found"), (5, "9 9 9 the THE ñ 12 13"), (6, "word"), (None, "rare 77")]


def test_search_ranks_like_scoring_every_document(spark, docs, monkeypatch):
    items = spark.createDataFrame([*ITEMS, ITEMS[0]], "item_id long, text string")
    expected = plain_search(docs.collect(), [*ITEMS, ITEMS[0]])
    assert Counter(map(tuple, lexical_search.search(spark, docs, items).collect())) == expected
    # The same in several blocks of items.
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", 10)
    assert Counter(map(tuple, lexical_search.search(spark, docs, items).collect())) == expected
    assert lexical_search.search(spark, docs.limit(0), items).isEmpty()
    assert lexical_search.search(spark, docs, items.limit(0)).isEmpty()


def test_skipping_over_long_lists_loses_no_document(monkeypatch):
    monkeypatch.setattr(lexical_search, "STRIDE", 50)
    rng = np.random.default_rng(3)
    for _ in range(20):
        n_docs, n_terms = 1500, 12
        share = 10.0 ** -rng.uniform(0, 3, n_terms)
        held = rng.random((n_docs, n_terms)) < share
        owners, terms = np.nonzero(held)
        values = rng.integers(1, 6, len(owners))
        ids = rng.permutation(n_docs)
        shard = lexical_search.Shard(ids, owners, terms, values, n_terms)
        weights = {t: int(rng.integers(0, 9)) for t in range(n_terms)}
        best = lexical_search.Best(10)
        lexical_search.search_shard(shard, weights, best)
        table = np.zeros((n_docs, n_terms), np.int64)
        table[owners, terms] = values
        scores = table @ np.asarray(list(weights.values()))
        expected = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist(), strict=True) if s > 0)[:10]
        assert list(zip((-best.scores).tolist(), best.ids.tolist(), strict=True)) == expected


@pytest.mark.parametrize("kind,name", [(encoders.UnspacedEncoder, "word_bpe_49k"), (encoders.SpacedEncoder, "byte_bpe_50k")])
def test_wordwise_ids_equal_the_tokenizer(kind, name, monkeypatch):
    monkeypatch.setattr(encoders, "WORD_MEMORY", 40)
    monkeypatch.setattr(encoders, "PART_MEMORY", 40)
    parts = ["a", "B", "é", "É", " ", "  ", "\n", "\n\n", "\x1c", "\x85", "\xa0", "İ", "Σ", "'s", "'S", "'", "9", "12", "½", "-", "!?"]
    parts += ["<|endoftext|>", "<|startoftext|>", "<|", " ", "中", "\xad", "ß", "Ǆ", "\x00", "\x01", "\t", "\r", "ﬁ", "K", "I'LL", "word"]
    rng = random.Random(2)
    texts = ["", *("".join(rng.choices(parts, k=rng.choice([1, 5, 30]))) for _ in range(2000))]
    encoder = kind(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"))
    for at in range(0, len(texts), 100):
        some = texts[at : at + 100]
        assert encoder.encode(some) == encoder.whole(some)


def test_packed_sequences_hold_every_id_once(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    expected = Counter((r.doc_id, tuple(plain.encode(r.text or "", add_special_tokens=False).ids) + (2,)) for r in docs.collect())
    pieces = packing.pack_documents(docs, path, size=256).collect()
    sequences, texts = defaultdict(list), defaultdict(dict)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[(p.doc_id, p.doc_tokens)].setdefault(p.start, []).append(np.frombuffer(p.ids, "<u4").tolist())
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256 and end.bit_count() == 1
    # Rows that share id and length here are equal, so their pieces can be told apart by start alone.
    found = Counter()
    for (doc_id, n), starts in texts.items():
        ids = {}
        for start, some in starts.items():
            ids |= {start + i: t for i, t in enumerate(some[0])} if len(some[0]) == max(map(len, some)) else {}
            ids |= {start + i: t for s in some for i, t in enumerate(s)}
        found[(doc_id, tuple(ids[i] for i in range(n)))] = sum(len(s) for some in starts.values() for s in some) // n
    assert found == expected
    assert packing.pack_documents(docs.limit(0), path).isEmpty()


def test_packing_leaves_the_smallest_sum_of_squares():
    rng = random.Random(5)
    packer = packing.Packer(size=64, max_open=12)
    full, given = 0, 0
    for i in range(3000):
        n = rng.choice([1, 7, 20, 33, 50, 63, 64, 200])
        if n < 64:
            sums = {}
            for level in [0, *np.flatnonzero(packer.levels[: 65 - n]).tolist()]:
                after = packer.levels.copy()
                after[level] -= level > 0
                if level + n < 64:
                    after[level + n] += 1
                sums[level] = int(after @ after)
            if packer.n_open == 12:
                del sums[0]
            level = packer.best_level(n)
            assert level == -1 and not sums or sums[level] == min(sums.values())
        given += n
        for sequence in packer.add(packing.Piece(i, 0, b"abcd" * n, n)):
            assert sum(len(p.ids) for p in sequence) == 256
            full += 64
        assert packer.n_open <= 12 and packer.n_open == packer.levels.sum()
    assert full + sum(len(p.ids) // 4 for s in packer.close() for p in s) == given


def test_drawn_documents_match_a_full_sort(spark, docs, monkeypatch):
    monkeypatch.setattr(importance, "FEW_KEYS", 5)
    monkeypatch.setattr(importance.cut_key, "__defaults__", (5,))
    target = spark.createDataFrame([("été of the 9 9",), (None,), ("Long, rare",)], "text string")

    def features(text):
        words = plain_words(text)
        return [zlib.crc32(f.encode()) % 10000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]

    rows = docs.collect()
    every, aimed = (Counter(b for r in table for b in features(r.text)) for table in (rows, target.collect()))
    gain = lambda b: math.floor(1000 * math.log((aimed[b] + 1) * (every.total() + 10000) / ((every[b] + 1) * (aimed.total() + 10000))))
    scored = []
    for r in rows:
        has = features(r.text)
        weight = sum(map(gain, has)) // len(has) if has else 0
        h = int(hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((r.doc_id, len(has), weight, score, len(plain_words(r.text)) >= 20))
    able = sorted((s for s in scored if s[4]), key=lambda s: (-s[3], s[0] is None, s[0]))
    n = len(able) // 4
    expected = Counter((*s[:4], i) for i, s in enumerate(able[:n], 1)) + Counter((*s[:4], None) for s in able[n:])
    expected += Counter((*s[:4], None) for s in scored if not s[4])
    assert n > 10
    assert Counter(map(tuple, importance.resample(spark, docs, target).collect())) == expected
    assert importance.resample(spark, docs.limit(0), target).isEmpty()
    assert importance.resample(spark, docs, target.limit(0)).count() == len(rows)


def test_cut_key_is_the_nth_smallest_also_among_repeated_keys(spark):
    rng = random.Random(8)
    keys = [(rng.randint(-5, 5), rng.randint(0, 3)) for _ in range(500)] + [(2, 2)] * 300
    table = spark.createDataFrame(keys, "low long, id long").repartition(7)
    for nth in (1, 2, 399, 400, 600, 800):
        assert importance.cut_key(spark, table, nth, few=20) == sorted(keys)[nth - 1]
