"""Ingest of landed rating lines into typed ratings, with a quarantine.

Line format: ``"USER";"ISBN";"RATING"``. The line is split at every ';'
(quotes do not protect a separator). Field 1 loses its '"' and is trimmed;
field 2 loses '"' and "'" and is trimmed, keeping its case; field 3 loses
'"' and ',' and is trimmed. Later fields are ignored.

A record is accepted with at least three fields, a user id that is an
optional sign plus ASCII digits within 32 bits, a non-empty book code, and a
rating that is such an integer from 0 to 10. Every other record goes to the
quarantine with the first rule it breaks, so accepted and rejected records
together are all records.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.isbn import isbn_key
from shelfwise.functions.text import clean_field, is_integer_text
from shelfwise.sources import landing
from shelfwise.sources.oracle_sql import RATING_RECORDS, with_ctes

MIN_RATING = 0
MAX_RATING = 10

RATING_COLUMNS = ["line_id", "file_name", "line_no", "user_id", "isbn", "item_id", "rating"]
REJECT_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]


class Ingested(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def classify_rating_records(records: DataFrame) -> DataFrame:
    """Parse records and attach ``reason`` (null when the record is accepted).

    Input columns: the landing schema. Output adds ``user_id``, ``isbn``,
    ``item_id``, ``rating`` (null unless accepted) and ``reason``. Fields are
    cleaned in one projection and checked in the next, so each cleaned field
    is computed once per row.
    """
    fields = F.split(F.col("line"), ";", -1)
    cleaned = records.select(
        "line_id", "file_name", "line_no", "landed_at", "line",
        F.size(fields).alias("n_fields"),
        clean_field(F.get(fields, 0), '"').alias("user_txt"),
        clean_field(F.get(fields, 1), "\"'").alias("isbn"),
        clean_field(F.get(fields, 2), '",').alias("rating_txt"),
    )
    typed = cleaned.select(
        "*",
        F.when(is_integer_text(F.col("user_txt")), F.col("user_txt").try_cast("int")).alias("user_id"),
        F.when(is_integer_text(F.col("rating_txt")), F.col("rating_txt").try_cast("bigint")).alias("rating_long"),
    )
    reason = (
        F.when(F.col("n_fields") < 3, "too_few_fields")
        .when(F.col("user_id").isNull(), "bad_user")
        .when(F.col("isbn") == "", "empty_isbn")
        .when(~F.coalesce(F.col("rating_long").between(MIN_RATING, MAX_RATING), F.lit(False)), "bad_rating")
    )
    return typed.select(
        "line_id", "file_name", "line_no", "landed_at", "line", "user_id", "isbn",
        F.col("rating_long").cast("int").alias("rating"),
        reason.alias("reason"),
    ).withColumn("item_id", F.when(F.col("reason").isNull(), isbn_key(F.col("isbn"))))


def rating_records(lines: DataFrame) -> DataFrame:
    """All non-header records of the first landings, parsed and classified."""
    return classify_rating_records(landing.records(lines))


def split_outcomes(classified: DataFrame) -> Ingested:
    accepted = classified.where(F.col("reason").isNull()).select(*RATING_COLUMNS)
    rejected = classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return Ingested(accepted, rejected)


def ingest_ratings(lines: DataFrame) -> Ingested:
    """Typed ratings and the quarantine of rejected records."""
    return split_outcomes(rating_records(lines))


# DuckDB statement of the same job, for tests.
INGEST_RATINGS_SQL = with_ctes(RATING_RECORDS) + (
    "SELECT line_id, file_name, line_no, user_id, isbn, item_id, rating FROM ratings"
)

RATING_LINE_REJECTS_SQL = with_ctes(RATING_RECORDS) + (
    "SELECT line_id, file_name, line_no, line, reason FROM rating_records WHERE reason IS NOT NULL"
)
