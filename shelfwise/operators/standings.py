"""Where every rated book stands among all others.

Ranks come from a histogram, not from sorting the books: books with equal
values share a rank, so one running sum over the distinct values ranks them
all. Book counts that differ add up to the number of ratings, so a trillion
ratings have at most 1.4 million distinct ones, and rounded means have 10,001.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ranking import DEFAULT_MIN_COUNT, mean_milli
from shelfwise.sources.oracle_sql import RATING_RECORDS, with_ctes


def value_standings(books: DataFrame, value: str, name: str) -> DataFrame:
    """``<name>_rank`` and ``<name>_percentile`` of every distinct ``value`` in ``books``; the highest ranks first."""
    below = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    counted = books.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    placed = counted.select(
        value, "n", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("below"), F.sum("n").over(Window.partitionBy()).alias("total")
    )
    return placed.select(
        value, (F.col("total") - F.col("below") - F.col("n") + 1).alias(f"{name}_rank"),
        (100 * F.col("below") / F.col("total")).alias(f"{name}_percentile"),
    )


def book_standings(stats: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Rank and percentile of every book by number of ratings and, with more than ``min_count`` of them, by mean rating.

    ``stats`` is read three times, so it should be a written table.
    """
    books = stats.select("item_id", "n_ratings", mean_milli(F.col("rating_sum"), F.col("n_ratings")).alias("mean_milli"))
    supported = F.col("n_ratings") > min_count
    by_count = value_standings(books, "n_ratings", "popularity")
    by_mean = value_standings(books.where(supported), "mean_milli", "rating")
    # Most books share a few small counts: sending the histogram to them avoids a join with hot keys.
    ranked = books.join(F.broadcast(by_count), "n_ratings").join(F.broadcast(by_mean), "mean_milli", "left")
    return ranked.select(
        "item_id", "n_ratings", "mean_milli", "popularity_rank", "popularity_percentile",
        *[F.when(supported, F.col(c)).alias(c) for c in ("rating_rank", "rating_percentile")],
    )


BOOK_STANDINGS_SQL = with_ctes(RATING_RECORDS) + """,
books AS (
  SELECT item_id, count(*) AS n_ratings, CAST(floor((2000 * sum(rating) + count(*)) / (2 * count(*))) AS BIGINT) AS mean_milli
  FROM ratings GROUP BY item_id
),
supported AS (SELECT item_id, rank() OVER (ORDER BY mean_milli DESC) AS rating_rank, rank() OVER (ORDER BY mean_milli) - 1 AS below,
                     count(*) OVER () AS total FROM books WHERE n_ratings > 100)
SELECT b.item_id, n_ratings, mean_milli, rank() OVER (ORDER BY n_ratings DESC) AS popularity_rank,
       100 * (rank() OVER (ORDER BY n_ratings) - 1) / count(*) OVER () AS popularity_percentile,
       rating_rank, 100 * below / total AS rating_percentile
FROM books b LEFT JOIN supported s ON s.item_id = b.item_id
"""
