"""Ingest of landed catalog lines into catalog records, with a quarantine.

Line format: ``"ISBN";"TITLE";"AUTHOR";"YEAR";"PUBLISHER"``. Fields are
separated by ';' except inside double quotes: a field that starts with '"'
ends at the first later '"' directly followed by ';' (or runs to the line
end). Field 1 loses '"' and "'" and is trimmed to give the book code; field 2
loses '"' and is trimmed to give the title, keeping apostrophes, entities such
as ``&amp;`` and inner ';'. Later fields are ignored.

A record is accepted with at least two fields and a non-empty book code; an
empty title is allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.isbn import isbn_key
from shelfwise.functions.text import clean_field, leading_field
from shelfwise.sources import landing
from shelfwise.sources.oracle_sql import CATALOG_RECORDS, WS, with_ctes
from shelfwise.sources.ratings import REJECT_COLUMNS, Ingested

CATALOG_COLUMNS = ["line_id", "file_name", "line_no", "isbn", "item_id", "title"]


def classify_catalog_records(records: DataFrame) -> DataFrame:
    """Parse catalog records and attach ``reason`` (null when accepted)."""
    field1, rest = leading_field(F.col("line"))
    field2, _ = leading_field(rest)
    isbn = clean_field(field1, "\"'")
    reason = F.when(rest.isNull(), "too_few_fields").when(isbn == "", "empty_isbn")
    parsed = records.select(
        "line_id",
        "file_name",
        "line_no",
        "landed_at",
        "line",
        isbn.alias("isbn"),
        F.when(rest.isNotNull(), clean_field(field2, '"')).alias("title"),
        reason.alias("reason"),
    )
    return parsed.withColumn("item_id", F.when(F.col("reason").isNull(), isbn_key(F.col("isbn"))))


def catalog_records(lines: DataFrame) -> DataFrame:
    return classify_catalog_records(landing.records(lines))


def split_outcomes(classified: DataFrame) -> Ingested:
    accepted = classified.where(F.col("reason").isNull()).select(*CATALOG_COLUMNS)
    rejected = classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return Ingested(accepted, rejected)


def ingest_catalog(lines: DataFrame) -> Ingested:
    """Catalog records and the quarantine of rejected records."""
    return split_outcomes(catalog_records(lines))


def catalog_title_cuts(accepted: DataFrame) -> DataFrame:
    """Accepted records whose title a quote-blind ';' split would cut differently.

    ``naive_title`` is field 2 of the raw line split at every ';', with '"'
    removed and ASCII whitespace trimmed, or null without a second field.
    Needs the accepted records with their raw ``line``.
    """
    naive = clean_field(F.get(F.split(F.col("line"), ";", -1), 1), '"')
    return (
        accepted.select("file_name", "line_no", "isbn", "title", naive.alias("naive_title"))
        .where(~F.col("naive_title").eqNullSafe(F.col("title")))
    )


INGEST_CATALOG_SQL = with_ctes(CATALOG_RECORDS) + (
    "SELECT line_id, file_name, line_no, isbn, item_id, title FROM catalog"
)

CATALOG_LINE_REJECTS_SQL = with_ctes(CATALOG_RECORDS) + (
    "SELECT line_id, file_name, line_no, line, reason FROM catalog_records WHERE reason IS NOT NULL"
)

CATALOG_TITLE_CUTS_SQL = with_ctes(CATALOG_RECORDS) + f"""
SELECT file_name, line_no, isbn, title, naive_title FROM (
  SELECT c.file_name, c.line_no, c.isbn, c.title,
         trim(replace(string_split(r.line, ';')[2], '"', ''), {WS}) AS naive_title
  FROM catalog c JOIN catalog_records r USING (file_name, line_no)
) WHERE naive_title IS DISTINCT FROM title
"""
