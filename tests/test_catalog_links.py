"""Titles over time, one-edit codes and standings against plain restatements, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shelfwise.operators import mistyped, standings, titles


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def test_titles_equal_a_search_per_rating(spark):
    rng = random.Random(3)
    catalog = [(f"b{n % 3}", n, rng.choice("pqr"), day(rng.randrange(8)), rng.choice(["", "old", "new", "newest"])) for n in range(25)]
    ratings = [("r", n, n, rng.choice(["p", "q", "r", "s"]), n % 11, day(rng.randrange(-2, 10))) for n in range(80)]
    expected = set()
    for file, line, user, isbn, rating, at in ratings:
        known = sorted((t, f, n, title) for f, n, i, t, title in catalog if i == isbn)
        then = [k for k in known if k[0] <= at]
        expected.add((file, line, user, isbn, rating, then[-1][3] if then else None, known[-1][3] if known else None))
    r = spark.createDataFrame(ratings, "file_name string, line_no int, user_id int, isbn string, rating int, landed_at timestamp").repartition(4)
    c = spark.createDataFrame(catalog, "file_name string, line_no int, isbn string, landed_at timestamp, title string").repartition(3)
    assert {tuple(row) for row in titles.title_when_rated(r, c).collect()} == expected
    assert {row[5:] for row in map(tuple, titles.title_when_rated(r, c.limit(0)).collect())} == {(None, None)}


def edits(code: str, alphabet: str) -> set[str]:
    """Every text one insertion, deletion or replacement away."""
    cuts = [(code[:i], code[i:]) for i in range(len(code) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + c + b for a, b in cuts for c in alphabet}) - {code}


def test_all_codes_one_edit_away_are_found(spark):
    rng = random.Random(5)
    # With few letters, most codes have several neighbours. The last ones take two and four bytes.
    made_up = lambda n: {"".join(rng.choice("0X-é😀") for _ in range(rng.randrange(1, 6))) for _ in range(n)}
    lost, known = made_up(150), made_up(300)
    known |= {"0065432096", "aab", "aba"}
    lost = (lost | {"0065 432096", "ab", "0056432096"}) - known
    expected = {(code, near) for code in lost for near in edits(code, "0X-é😀ab 5469321") & known}
    pairs = mistyped.one_edit_apart(
        spark.createDataFrame([(c,) for c in lost], "isbn string"), spark.createDataFrame([(c,) for c in known], "catalog_isbn string")
    )
    found = [tuple(p) for p in pairs.collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert ("0065 432096", "0065432096") in expected and not any(a == "0056432096" for a, _ in expected)


def test_keys_of_codes_are_not_gathered_on_the_driver(spark, capsys):
    codes = spark.range(1000).select(F.col("id").cast("string").alias("isbn"))
    mistyped.one_edit_apart(codes, codes.withColumnRenamed("isbn", "catalog_isbn")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_equal_books_share_their_standing(spark):
    rows = [(1, 200, 400), (2, 150, 300), (3, 150, 450), (4, 101, 202), (5, 100, 1000), (6, 1, 10)]
    stats = spark.createDataFrame(rows, "item_id int, n_ratings bigint, rating_sum bigint")
    found = {r.item_id: tuple(r)[3:] for r in standings.book_standings(stats).collect()}
    assert found == {
        1: (1, 500 / 6, 2, 0.0), 2: (2, 50.0, 2, 0.0), 3: (2, 50.0, 1, 75.0), 4: (4, 200 / 6, 2, 0.0),
        5: (5, 100 / 6, None, None), 6: (6, 0.0, None, None),
    }
    assert standings.book_standings(stats.limit(0)).count() == 0
