"""Catalog codes that are one typing error away from codes the catalog lacks.

Two codes that differ in one character become equal when that place is deleted
from both; if one has a character more, deleting it gives the other. So codes
meet on hashes of what is left after each deletion, and no code is compared with
the whole catalog. Only codes that differ in one and the same place share a
hash, so the groups stay as small as an alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.oracle_sql import CATALOG_RECORDS, RATING_RECORDS, with_ctes

# What a hash without a place stands for: a whole code on one side, a shortened one on the other.
LOST_WHOLE, CATALOG_WHOLE = -1, -2


def deletion_keys(code: Column, whole: int, shortened: int) -> Column:
    """Hashes of ``code``, of each of its shortened forms, and of these with the place of the deletion."""
    places = F.sequence(F.lit(1), F.length(code))
    without = lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code)))
    return F.array_distinct(
        F.concat(
            F.array(F.xxhash64(F.lit(whole), code)),
            F.transform(places, lambda i: F.xxhash64(F.lit(shortened), without(i))),
            F.transform(places, lambda i: F.xxhash64(i, without(i))),
        )
    )


def one_edit_apart(lost: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct pairs of ``lost.isbn`` and ``known.catalog_isbn`` with one character inserted, deleted or replaced.

    Both tables hold distinct, non-empty codes. The work on a code grows with
    the square of its length.
    """
    lost_keys = lost.select("isbn", F.explode(deletion_keys(F.col("isbn"), LOST_WHOLE, CATALOG_WHOLE)).alias("key"))
    known_keys = known.select("catalog_isbn", F.explode(deletion_keys(F.col("catalog_isbn"), CATALOG_WHOLE, LOST_WHOLE)).alias("key"))
    # Spark takes the keys for as small as the codes, of which each has dozens, and would broadcast them.
    met = lost_keys.join(known_keys.hint("merge"), "key").where(F.levenshtein("isbn", "catalog_isbn", 1) == 1)
    return met.select("isbn", "catalog_isbn").distinct()


def mistyped_isbns(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each rated code whose book key the catalog lacks, the catalog codes one edit away, with their current titles.

    ``catalog`` is read twice.
    """
    rated = ratings.groupBy("isbn", "item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    lost = rated.join(catalog.select("item_id").distinct(), "item_id", "left_anti").select("isbn", "n_ratings")
    latest = F.max_by("title", F.struct("landed_at", "file_name", "line_no"))
    known = catalog.groupBy(F.col("isbn").alias("catalog_isbn")).agg(latest.alias("title"))
    pairs = one_edit_apart(lost, known)
    candidates = F.count(F.lit(1)).over(Window.partitionBy("isbn"))
    return pairs.join(known.hint("merge"), "catalog_isbn").join(lost.hint("merge"), "isbn").select(
        "isbn", "catalog_isbn", "title", "n_ratings", candidates.alias("n_candidates")
    )


# DuckDB's levenshtein counts bytes, of which one character has at most four; the list then compares characters.
MISTYPED_ISBNS_SQL = with_ctes(RATING_RECORDS, CATALOG_RECORDS) + """,
lost AS (SELECT isbn AS a, count(*) AS n_ratings FROM ratings WHERE item_id NOT IN (SELECT item_id FROM catalog) GROUP BY isbn),
known AS (SELECT isbn AS b, arg_max(title, (landed_at, file_name, line_no)) AS title FROM catalog GROUP BY isbn)
SELECT a AS isbn, b AS catalog_isbn, title, n_ratings, count(*) OVER (PARTITION BY a) AS n_candidates
FROM lost JOIN known ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) BETWEEN 1 AND 4
WHERE list_bool_or(list_transform(range(0, greatest(length(a), length(b))), lambda i:
  left(a, i) || substr(a, i + 1 + CAST(length(a) >= length(b) AS INTEGER)) = left(b, i) || substr(b, i + 1 + CAST(length(b) >= length(a) AS INTEGER))))
"""
