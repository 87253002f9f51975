"""The title a book carried when a rating landed, beside its title today.

All ratings of a file landed at one time, so titles are looked up once for each
book code and landing time instead of once for each rating. A bestseller then
has at most as many look-ups as there are files, and its ratings are spread over
these when they fetch their titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.oracle_sql import CATALOG_RECORDS, RATING_RECORDS, with_ctes


def titles_at(times: DataFrame, catalog: DataFrame) -> DataFrame:
    """``title_then`` and ``title_now`` for every row of ``times``, distinct (``isbn``, ``landed_at``).

    A catalog record counts from the moment it landed. Of several that landed at
    once, the one with the last file name and line counts.
    """
    title = F.max_by("title", F.struct("file_name", "line_no")).alias("title")
    versions = catalog.groupBy("isbn", "landed_at").agg(title).withColumn("asked", F.lit(False))
    events = versions.unionByName(times.select("isbn", "landed_at", F.lit(None).cast("string").alias("title"), F.lit(True).alias("asked")))
    by_time = Window.partitionBy("isbn").orderBy("landed_at")
    # A range frame includes records of the same time, in whatever order they come.
    until_then = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ever = by_time.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    told = events.select(
        "isbn", "landed_at", "asked",
        F.last("title", ignorenulls=True).over(until_then).alias("title_then"),
        F.last("title", ignorenulls=True).over(ever).alias("title_now"),
    )
    return told.where("asked").drop("asked")


def title_when_rated(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every rating with both titles, null where the catalog had none. ``ratings`` is read twice."""
    titles = titles_at(ratings.select("isbn", "landed_at").distinct(), catalog)
    return ratings.join(titles, ["isbn", "landed_at"], "left").select(
        "file_name", "line_no", "user_id", "isbn", "rating", "title_then", "title_now"
    )


TITLE_WHEN_RATED_SQL = with_ctes(RATING_RECORDS, CATALOG_RECORDS) + """
SELECT r.file_name, r.line_no, r.user_id, r.isbn, r.rating,
       arg_max(c.title, (c.landed_at, c.file_name, c.line_no)) FILTER (WHERE c.landed_at <= r.landed_at) AS title_then,
       arg_max(c.title, (c.landed_at, c.file_name, c.line_no)) AS title_now
FROM ratings r LEFT JOIN catalog c ON c.isbn = r.isbn
GROUP BY r.file_name, r.line_no, r.user_id, r.isbn, r.rating
"""
