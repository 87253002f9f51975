"""Book statistics and ranking jobs over the landed rating and catalog lines.

Each job ingests with validation (the same rules as the ingest jobs), then
aggregates. ``run_rankings`` writes the statistics and the ranking tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import dense_core, mistyped, ranking, similarity, sketches, standings, stats, titles
from shelfwise.plans.ingest import catalog_table, ratings_table, stored, stored_catalog, stored_ratings
from shelfwise.session import Workspace


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean rating per book key over all accepted ratings."""
    return stats.item_rating_stats(ratings_table(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_rating_stats(ratings_table(spark, data_dir))


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_value_histogram(ratings_table(spark, data_dir))


def uncatalogued_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.uncatalogued_ratings(ratings_table(spark, data_dir), catalog_table(spark, data_dir))


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.repeated_rating_pairs(ratings_table(spark, data_dir))


def catalog_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title each book code has carried across landings."""
    return stats.title_history(catalog_table(spark, data_dir))


def isbn_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cleaned book code in ratings or catalog with its integer key."""
    return stats.isbn_keys(ratings_table(spark, data_dir), catalog_table(spark, data_dir))


def isbn_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    r = stored(spark, ratings_table(spark, data_dir).select("isbn", "item_id"), "rating_codes")
    c = stored(spark, catalog_table(spark, data_dir).select("isbn", "item_id"), "catalog_codes")
    return stats.isbn_key_collisions(stats.isbn_keys(r, c), r, c)


def titled_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ratings_table(spark, data_dir)
    return ranking.titled_item_stats(catalog_table(spark, data_dir), stats.item_rating_stats(r))


def most_rated_books(spark: SparkSession, data_dir: str, k: int = ranking.DEFAULT_TOP_K) -> DataFrame:
    """The k titled books with the most ratings."""
    r = ratings_table(spark, data_dir)
    return ranking.most_rated(catalog_table(spark, data_dir), stats.item_rating_stats(r), k)


def top_rated_books(
    spark: SparkSession, data_dir: str, k: int = ranking.DEFAULT_TOP_K, min_count: int = ranking.DEFAULT_MIN_COUNT
) -> DataFrame:
    """The k titled books with more than ``min_count`` ratings and the best mean."""
    r = ratings_table(spark, data_dir)
    return ranking.top_rated(catalog_table(spark, data_dir), stats.item_rating_stats(r), k, min_count)


def top_rated_books_lexical(
    spark: SparkSession, data_dir: str, k: int = ranking.DEFAULT_TOP_K, min_count: int = ranking.DEFAULT_MIN_COUNT
) -> DataFrame:
    r = ratings_table(spark, data_dir)
    return ranking.top_rated_lexical(catalog_table(spark, data_dir), stats.item_rating_stats(r), k, min_count)


def similar_books(spark: SparkSession, data_dir: str, k: int = ranking.DEFAULT_TOP_K) -> DataFrame:
    """For every book with more than 100 ratings, the k others that share most of its readers."""
    work = Workspace(spark, "similar")
    ratings = work.stored(ratings_table(spark, data_dir).select("item_id", "user_id"), "ratings")
    return similarity.similar_books(work.stored(similarity.supported_readers(ratings), "readers"), k)


def rating_core(spark: SparkSession, data_dir: str, min_partners: int = dense_core.DEFAULT_MIN_PARTNERS) -> DataFrame:
    """Write the ratings of readers and books that keep at least five partners, and read them back."""
    work = Workspace(spark, "dense")
    ratings = ratings_table(spark, data_dir).select("file_name", "line_no", "user_id", "item_id", "rating")
    ratings = work.stored(ratings, "ratings")
    return work.stored(dense_core.rating_core(spark, ratings, min_partners), "core_ratings")


def book_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per real book, merging the spellings of its code, and read the table back."""
    merged = stats.book_master(ratings_table(spark, data_dir), catalog_table(spark, data_dir))
    return Workspace(spark, "books").stored(merged, "book_master")


def book_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and percentile of every rated book, by number of ratings and by mean rating."""
    rated = Workspace(spark, "standings").stored(stats.item_rating_stats(ratings_table(spark, data_dir)), "item_rating_stats")
    return standings.book_standings(rated)


def title_when_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its book's title when the rating landed, and today's."""
    columns = ["file_name", "line_no", "user_id", "isbn", "rating", "landed_at"]
    rated = Workspace(spark, "titles").stored(ratings_table(spark, data_dir).select(*columns), "ratings")
    return titles.title_when_rated(rated, catalog_table(spark, data_dir))


def mistyped_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog codes one typing error away from the rated codes that the catalog lacks."""
    columns = ["file_name", "line_no", "isbn", "item_id", "title", "landed_at"]
    listed = Workspace(spark, "mistyped").stored(catalog_table(spark, data_dir).select(*columns), "catalog")
    return mistyped.mistyped_isbns(ratings_table(spark, data_dir), listed)


def run_rankings(spark: SparkSession, data_dir: str, out_dir: str, tables_dir: str | None = None) -> None:
    """Write per-book statistics and the two rankings under ``out_dir``.

    With ``tables_dir`` (the output of ``run_ingest``) the stored ratings and
    catalog are used and nothing is parsed again; otherwise the landing
    tables under ``data_dir`` are ingested. The statistics are written first
    and the rankings read them back, so the ratings are aggregated once.
    """
    if tables_dir:
        ratings, cat = stored_ratings(spark, tables_dir), stored_catalog(spark, tables_dir)
    else:
        ratings, cat = ratings_table(spark, data_dir), catalog_table(spark, data_dir)
    stats.item_rating_stats(ratings).write.mode("overwrite").parquet(f"{out_dir}/item_rating_stats")
    written = spark.read.parquet(f"{out_dir}/item_rating_stats")
    ranking.most_rated(cat, written).write.mode("overwrite").parquet(f"{out_dir}/most_rated_books")
    ranking.top_rated(cat, written).write.mode("overwrite").parquet(f"{out_dir}/top_rated_books")


def approx_distinct_raters_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct readers per book with a fixed-size sketch per book."""
    return sketches.approx_distinct_per_key(ratings_table(spark, data_dir), "item_id", "user_id", "est_users")


def approx_heavy_hitter_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books holding at least one percent of all accepted ratings."""
    return sketches.heavy_hitters(ratings_table(spark, data_dir), "item_id", 0.01)


def approx_item_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rating of every book with more than 100 ratings."""
    return sketches.approx_median(ratings_table(spark, data_dir), "item_id", "rating", ranking.DEFAULT_MIN_COUNT)
