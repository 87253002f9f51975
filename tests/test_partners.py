"""Similar books and the dense core against plain restatements, on ratings made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shelfwise.operators import dense_core, similarity
from shelfwise.plans import books


def made_up_pairs(seed: int, n_users: int = 60, n_books: int = 40) -> list[tuple[int, int]]:
    """Readers of a few books each, and one reader of every book."""
    rng = random.Random(seed)
    pairs = {(u, min(int(rng.expovariate(0.12)), n_books - 1)) for u in range(n_users) for _ in range(rng.choice([1, 3, 6, 12]))}
    return sorted(pairs | {(999, b) for b in range(n_books)})


@pytest.mark.parametrize("block_books", [3, 1000])
def test_similar_books_equal_all_pairs(spark, block_books):
    readers = defaultdict(set)
    for user, book in made_up_pairs(1):
        readers[book].add(user)
    expected = set()
    for a in readers:
        shared = []
        for b in readers:
            if a != b and (n := len(readers[a] & readers[b])):
                shared.append((-n / len(readers[a] | readers[b]), -n, b))
        expected |= {(a, rank, b, -n, -s) for rank, (s, n, b) in enumerate(sorted(shared)[:4], 1)}
    table = spark.createDataFrame(made_up_pairs(1), "user_id int, item_id int").repartition(5)
    assert {tuple(r) for r in similarity.similar_books(table, 4, block_books).collect()} == expected


def test_no_block_of_a_busy_reader_is_large(spark):
    busy = spark.range(3000).selectExpr("1 AS user_id", "CAST(id AS INT) AS item_id")
    pairs = similarity.common_readers(busy, block_books=100)
    assert pairs.count() == 3000 * 2999 // 2
    assert pairs.where("n_common <> 1").isEmpty()


def test_pairs_of_books_are_ranked_where_they_are_counted(spark, capsys):
    table = spark.createDataFrame(made_up_pairs(2), "user_id int, item_id int")
    similarity.similar_books(table, 4).explain()
    counted, below = capsys.readouterr().out.split("MapInArrow", 1)
    assert "Exchange" not in counted and "Exchange" in below


def plain_core(pairs: set, k: int) -> set:
    while True:
        users, items = Counter(u for u, _ in pairs), Counter(i for _, i in pairs)
        left = {(u, i) for u, i in pairs if users[u] >= k and items[i] >= k}
        if left == pairs:
            return left
        pairs = left


@pytest.mark.parametrize("k", [1, 3, 5, 50])
def test_core_is_what_a_plain_loop_leaves(spark, k):
    pairs = made_up_pairs(2) + [(2000 + i, 500 + i // 2) for i in range(20)]
    rows = [(u, i, n) for n, (u, i) in enumerate(pairs + pairs[:50])]
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating int").repartition(4)
    core = dense_core.rating_core(spark, ratings, k)
    left = plain_core(set(pairs), k)
    assert {tuple(r) for r in core.collect()} == {r for r in rows if r[:2] in left}
    assert dense_core.rating_core(spark, core, k).count() == core.count()


def test_core_of_landed_ratings(spark, sf_mid):
    every = books.ratings_table(spark, sf_mid).collect()
    core = books.rating_core(spark, sf_mid).collect()
    left = plain_core({(r.user_id, r.item_id) for r in every}, 5)
    assert len(left) > 1000
    assert {(r.file_name, r.line_no) for r in core} == {(r.file_name, r.line_no) for r in every if (r.user_id, r.item_id) in left}
