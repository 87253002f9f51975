"""Ingest jobs: landing tables in, typed tables, quarantines and reports out.

Each function takes a session and the folder holding the landing tables
(``<data_dir>/<table>.parquet``). Jobs that pass over the records once parse
the lines as they go; those that need several passes store what they reuse in
the shared folder. ``run_ingest`` writes the ratings, catalog and examples
tables with their quarantines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import shared_dir
from shelfwise.sources import audit, catalog, landing, ratings, sites


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_landing_table(spark, data_dir, landing.RATING_LINES)


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_landing_table(spark, data_dir, landing.BOOK_LINES)


def site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_landing_table(spark, data_dir, landing.SITE_LINES)


def parsed_once(classified: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``reason`` of classified records, for one pass over them.

    A filter on ``reason`` would otherwise be pushed below the parse, with the
    parse written out again for every column it names. Filters do not pass an
    exploded column, so wrapping each record in one keeps a single parse.
    """
    record = F.struct(*dict.fromkeys([*columns, "reason"]))
    return classified.select(F.explode(F.array(record)).alias("record")).select("record.*")


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back, for jobs that pass over it several times."""
    path = f"{shared_dir(spark)}/ingest-{uuid.uuid4().hex[:12]}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rating_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = ratings.rating_records(rating_lines(spark, data_dir))
    return parsed_once(records, *ratings.RATING_COLUMNS, "line")


def catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = catalog.catalog_records(book_lines(spark, data_dir))
    return parsed_once(records, *catalog.CATALOG_COLUMNS, "landed_at", "line")


def site_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = sites.site_records(site_lines(spark, data_dir))
    return parsed_once(records, *records.columns)


def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ratings, with ``landed_at`` of their record."""
    records = ratings.rating_records(rating_lines(spark, data_dir))
    accepted = parsed_once(records, *ratings.RATING_COLUMNS, "landed_at").where(F.col("reason").isNull())
    return accepted.drop("reason")


def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted catalog records, with ``landed_at`` and the raw ``line``."""
    return catalog_records(spark, data_dir).where(F.col("reason").isNull()).drop("reason")


def examples_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted labelled examples, stored: models pass over them many times."""
    return stored(spark, sites.split_outcomes(site_records(spark, data_dir)).accepted, "examples")


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings with the derived integer book key, one row per accepted record."""
    return ratings.split_outcomes(rating_records(spark, data_dir)).accepted


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating records that fail validation, with the first rule each breaks."""
    return ratings.split_outcomes(rating_records(spark, data_dir)).rejected


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records with book code, integer key and title."""
    return catalog.split_outcomes(catalog_records(spark, data_dir)).accepted


def catalog_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.split_outcomes(catalog_records(spark, data_dir)).rejected


def ingest_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled examples: thirty attributes and a binary label per accepted site record."""
    return sites.split_outcomes(site_records(spark, data_dir)).accepted


def labeled_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.split_outcomes(site_records(spark, data_dir)).rejected


def catalog_title_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles that a quote-blind split of the catalog line would cut short."""
    return catalog.catalog_title_cuts(catalog_table(spark, data_dir))


def _audits(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        audit.landing_audit(rating_lines(spark, data_dir), ratings.classify_rating_records, "ratings"),
        audit.landing_audit(book_lines(spark, data_dir), catalog.classify_catalog_records, "books"),
        audit.landing_audit(site_lines(spark, data_dir), sites.classify_site_records, "sites"),
    ]


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landing of a file: lines, outcomes, re-landing flag and lateness."""
    return audit.landed_file_audit(_audits(spark, data_dir))


def late_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and nominal week: how many files, and how many of their records, landed a day or more late."""
    return audit.late_landings(landed_file_audit(spark, data_dir))


def ingest_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, records, headers, accepted and rejected records per landing table."""
    parts = [audit.row_counts(a) for a in _audits(spark, data_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted ratings written by ``run_ingest``."""
    return spark.read.parquet(f"{tables_dir}/ratings")


def stored_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted catalog records written by ``run_ingest``."""
    return spark.read.parquet(f"{tables_dir}/catalog")


def _write_outcomes(classified: DataFrame, split, out_dir: str, accepted_name: str, rejected_name: str) -> None:
    outcome = split(classified)
    outcome.accepted.write.mode("overwrite").parquet(f"{out_dir}/{accepted_name}")
    outcome.rejected.write.mode("overwrite").parquet(f"{out_dir}/{rejected_name}")


def run_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ratings, catalog and examples tables and their quarantines under ``out_dir``.

    Each source is parsed once into stored records, which are then split into
    the accepted table and the quarantine.
    """
    _write_outcomes(stored(spark, rating_records(spark, data_dir), "ratings"), ratings.split_outcomes, out_dir, "ratings", "rating_rejects")
    _write_outcomes(stored(spark, catalog_records(spark, data_dir), "catalog"), catalog.split_outcomes, out_dir, "catalog", "catalog_rejects")
    _write_outcomes(stored(spark, site_records(spark, data_dir), "sites"), sites.split_outcomes, out_dir, "examples", "example_rejects")
    landed_file_audit(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/landed_file_audit")
