"""Sketch results checked against exact brute-force counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators import sketches
from shelfwise.plans import books
from shelfwise.plans.ingest import ratings_table


def test_distinct_raters_within_bounds(spark, sf_mid):
    est = books.approx_distinct_raters_per_book(spark, sf_mid)
    exact = ratings_table(spark, sf_mid).groupBy("item_id").agg(F.countDistinct("user_id").alias("x"))
    rows = est.join(exact, "item_id", "full").collect()
    assert all(r.est_users is not None and r.x is not None for r in rows)
    within_tight = sum(abs(r.est_users - r.x) <= 0.06 * r.x + 1 for r in rows)
    assert within_tight >= 0.99 * len(rows)
    assert all(abs(r.est_users - r.x) <= 0.15 * r.x + 1 for r in rows)


def test_heavy_hitters_bounds(spark, sf_mid):
    ratings = ratings_table(spark, sf_mid)
    n = ratings.count()
    exact = {r.item_id: r.x for r in ratings.groupBy("item_id").agg(F.count("*").alias("x")).collect()}
    found = {r.item_id: r.est_count for r in books.approx_heavy_hitter_books(spark, sf_mid).collect()}
    for item, x in exact.items():
        if x > 0.01 * n:
            assert item in found
        if x < 0.005 * n:
            assert item not in found
    for item, est in found.items():
        assert abs(est - exact[item]) <= 0.001 * n


def test_medians_are_valid(spark, sf_mid):
    ratings = ratings_table(spark, sf_mid)
    med = books.approx_item_rating_median(spark, sf_mid)
    checked = (
        ratings.join(med, "item_id")
        .groupBy("item_id", "approx_median", "n_ratings")
        .agg(F.sum((F.col("rating") <= F.col("approx_median")).cast("int")).alias("le"),
             F.sum((F.col("rating") >= F.col("approx_median")).cast("int")).alias("ge"),
             F.count("*").alias("n"),
             F.max((F.col("rating") == F.col("approx_median")).cast("int")).alias("occurs"))
        .collect()
    )
    assert checked
    for r in checked:
        assert r.n == r.n_ratings > 100 and r.occurs == 1
        assert r.le >= 0.49 * r.n and r.ge >= 0.49 * r.n
    exact_big = ratings.groupBy("item_id").count().where("count > 100").count()
    assert exact_big == len(checked)


def test_heavy_hitters_on_skewed_rows(spark):
    # A third of the rows on one key, the rest spread thin.
    rows = [(0,)] * 400 + [(i,) for i in range(1, 801)]
    df = spark.createDataFrame(rows, "item_id int")
    got = {r.item_id: r.est_count for r in sketches.heavy_hitters(df, "item_id", 0.01).collect()}
    assert got == {0: 400}
