"""Ingest of landed site lines into labelled examples, with a quarantine.

Line format: 31 comma-separated values, 30 attributes then the class. The
line is split at every ','. Each attribute must be a plain decimal number
(ASCII whitespace around it allowed) and becomes a double. The class must be
exactly ``-1`` or ``1``, untrimmed, and maps to label 0.0 or 1.0. Fields after
the 31st are ignored. ``row_id`` is the record's ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import ascii_trim, is_decimal_text
from shelfwise.sources import landing
from shelfwise.sources.oracle_sql import LABELED_RECORDS, with_ctes
from shelfwise.sources.ratings import REJECT_COLUMNS, Ingested

N_ATTRIBUTES = 30

# Class text to label: the exact strings '-1' and '1', nothing else.
CLASS_LABELS = {"-1": 0.0, "1": 1.0}

EXAMPLE_COLUMNS = ["row_id", "file_name", "line_no", "features", "label"]


def classify_site_records(records: DataFrame, n_attributes: int = N_ATTRIBUTES) -> DataFrame:
    """Parse site records and attach ``reason`` (null when accepted)."""
    fields = F.split(F.col("line"), ",", -1)
    attrs = F.slice(fields, 1, n_attributes)
    cls = F.get(fields, n_attributes)
    label = F.lit(None).cast("double")
    for text, value in CLASS_LABELS.items():
        label = F.when(cls == text, F.lit(value)).otherwise(label)
    reason = (
        F.when(F.size(fields) < n_attributes + 1, "too_few_fields")
        .when(~F.forall(attrs, is_decimal_text), "bad_attribute")
        .when(~cls.isin(*CLASS_LABELS), "bad_class")
    )
    return records.select(
        "line_id",
        "file_name",
        "line_no",
        "landed_at",
        "line",
        F.transform(attrs, lambda x: ascii_trim(x).try_cast("double")).alias("features"),
        label.alias("label"),
        reason.alias("reason"),
    )


def site_records(lines: DataFrame) -> DataFrame:
    return classify_site_records(landing.records(lines))


def split_outcomes(classified: DataFrame) -> Ingested:
    accepted = classified.where(F.col("reason").isNull()).select(
        F.col("line_id").alias("row_id"), "file_name", "line_no", "features", "label"
    )
    rejected = classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return Ingested(accepted, rejected)


def ingest_labeled(lines: DataFrame) -> Ingested:
    """Labelled examples and the quarantine of rejected records."""
    return split_outcomes(site_records(lines))


INGEST_LABELED_SQL = with_ctes(LABELED_RECORDS) + "SELECT row_id, file_name, line_no, features, label FROM labeled"

LABELED_LINE_REJECTS_SQL = with_ctes(LABELED_RECORDS) + (
    "SELECT line_id, file_name, line_no, line, reason FROM labeled_records WHERE reason IS NOT NULL"
)
