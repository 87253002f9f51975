"""Ranking order rules, keyed split properties, and plan shape checks."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from shelfwise.operators import splits

# Invented books: (title, mean, count) as in the ranking example.
BOOKS = [("Alder", 10.0, 101), ("Birch", 9.0, 101), ("Cedar", 9.0, 150), ("Dogwood", 9.5, 100), ("Elm", 1.5, 102)]


def _frames(spark):
    catalog_rows = [(i + 1, t, "f", i + 1) for i, (t, _, _) in enumerate(BOOKS)]
    stats_rows = [(i + 1, n, int(round(m * n)), m) for i, (_, m, n) in enumerate(BOOKS)]
    catalog = spark.createDataFrame(catalog_rows, "item_id int, title string, file_name string, line_no int")
    item_stats = spark.createDataFrame(stats_rows, "item_id int, n_ratings long, rating_sum long, avg_rating double")
    return catalog, item_stats


def test_split_matches_md5_rule(spark):
    df = spark.range(200).select(F.col("id").cast("long").alias("row_id"))
    got = {r.row_id: r.split for r in splits.labeled_split(df).collect()}
    for row_id, side in got.items():
        h = hashlib.md5(f"0:{row_id}".encode()).hexdigest()[:8]
        assert side == ("train" if h < "cccccccd" else "test")


def test_split_ignores_partitioning_and_keeps_pairs_together(spark):
    rows = [(i % 17, i % 5, i) for i in range(300)]
    df = spark.createDataFrame(rows, "item_id int, user_id int, rating int")
    a = {(r.item_id, r.user_id, r.rating): r.split for r in splits.with_split(df, ["item_id", "user_id"]).collect()}
    b = {(r.item_id, r.user_id, r.rating): r.split
         for r in splits.with_split(df.repartition(7), ["item_id", "user_id"]).collect()}
    assert a == b
    by_pair = {}
    for (item, user, _), side in a.items():
        by_pair.setdefault((item, user), set()).add(side)
    assert all(len(sides) == 1 for sides in by_pair.values())


def test_thresholds():
    assert splits.thresholds((0.8, 0.2)) == ["cccccccd"]
    assert splits.thresholds((8, 2)) == ["cccccccd"]
