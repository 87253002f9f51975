"""Validation reports over the landing tables.

Both reports are built from two small aggregates per landing of a file:
all lines per ``(file_name, landed_at)``, and the classified first-landing
lines per landing (headers, accepted and rejected records). Lines are never
shuffled; only one row per landing leaves each task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources import landing
from shelfwise.sources.oracle_sql import (
    CATALOG_RECORDS,
    LABELED_RECORDS,
    RATING_RECORDS,
    with_ctes,
)

MICROS_PER_DAY = 86_400_000_000


def landing_audit(lines: DataFrame, classify: Callable[[DataFrame], DataFrame], source: str) -> DataFrame:
    """One row per landing of a file with its line, header and outcome counts.

    ``classify`` parses landing-schema rows and adds ``reason`` (null when
    accepted). A re-landing gets zero records: they count at the first landing.
    """
    per_landing = lines.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("n_lines"))
    first = classify(landing.first_landing_lines(lines))
    is_record = F.col("line_no") != landing.HEADER_LINE_NO
    outcomes = first.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("n_records_all"),
        F.sum(F.when(~is_record, 1).otherwise(0)).alias("n_headers"),
        F.sum(F.when(is_record & F.col("reason").isNull(), 1).otherwise(0)).alias("n_accepted"),
        F.sum(F.when(is_record & F.col("reason").isNotNull(), 1).otherwise(0)).alias("n_rejected"),
    )
    # One row per landing; a file has only a handful of landings.
    by_file = Window.partitionBy("file_name")
    day = landing.nominal_day(F.col("file_name"))
    lag_micros = F.unix_micros(F.col("landed_at")) - F.unix_date(day).cast("long") * MICROS_PER_DAY
    return (
        per_landing.join(outcomes, ["file_name", "landed_at"], "left")
        .select(
            F.lit(source).alias("source"),
            "file_name",
            "landed_at",
            F.col("n_lines").cast("long").alias("n_lines"),
            (F.col("landed_at") > F.min("landed_at").over(by_file)).alias("relanded"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("n_records_all", "n_headers", "n_accepted", "n_rejected")],
            day.alias("nominal_day"),
            F.floor(lag_micros / F.lit(MICROS_PER_DAY)).cast("int").alias("lag_days"),
        )
    )


AUDIT_COLUMNS = [
    "source", "file_name", "landed_at", "n_lines", "relanded", "n_accepted", "n_rejected", "nominal_day", "lag_days",
]


def landed_file_audit(audits: list[DataFrame]) -> DataFrame:
    """Union of per-table landing audits in the report's columns."""
    out = audits[0].select(*AUDIT_COLUMNS)
    for other in audits[1:]:
        out = out.unionByName(other.select(*AUDIT_COLUMNS))
    return out


def late_landings(audit: DataFrame, min_lag_days: int = 1) -> DataFrame:
    """Per source and nominal week: first landings at least ``min_lag_days`` late and their records.

    Re-landings are left out: lateness is judged on the landing that counts.
    ``week`` is the Monday of the nominal day's ISO week.
    """
    firsts = audit.where(~F.col("relanded") & F.col("nominal_day").isNotNull())
    late = F.col("lag_days") >= min_lag_days
    return firsts.groupBy("source", F.date_trunc("week", F.col("nominal_day")).cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(late.cast("long")).alias("n_late_files"),
        F.sum(F.when(late, F.col("n_accepted") + F.col("n_rejected")).otherwise(0)).cast("long").alias(
            "n_late_records"),
        F.max("lag_days").alias("max_lag_days"),
    )


def row_counts(audit: DataFrame) -> DataFrame:
    """Reconcile one landing table: lines, records, headers, accepted and rejected."""
    return audit.groupBy("source").agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("n_records_all").cast("long").alias("n_records"),
        F.sum("n_headers").cast("long").alias("n_headers"),
        F.sum("n_accepted").cast("long").alias("n_accepted"),
        F.sum("n_rejected").cast("long").alias("n_rejected"),
    )


def _audit_sql(table: str, source: str, records: str) -> str:
    return f"""
SELECT '{source}' AS source, l.file_name, l.landed_at, count(*) AS n_lines,
       l.landed_at > min(l.landed_at) OVER (PARTITION BY l.file_name) AS relanded,
       CAST(coalesce(any_value(o.acc), 0) AS BIGINT) AS n_accepted,
       CAST(coalesce(any_value(o.rej), 0) AS BIGINT) AS n_rejected,
       CAST(regexp_extract(l.file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS nominal_day,
       CAST(floor(date_diff('microsecond',
            CAST(CAST(regexp_extract(l.file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS TIMESTAMP),
            CAST(l.landed_at AS TIMESTAMP)) / 86400000000) AS INTEGER) AS lag_days
FROM {table} l
LEFT JOIN (SELECT file_name, landed_at, count(*) FILTER (WHERE reason IS NULL) AS acc,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS rej
           FROM {records} GROUP BY ALL) o USING (file_name, landed_at)
GROUP BY l.file_name, l.landed_at
"""


LANDED_FILE_AUDIT_SQL = with_ctes(RATING_RECORDS, CATALOG_RECORDS, LABELED_RECORDS) + (
    _audit_sql("rating_lines", "ratings", "rating_records")
    + " UNION ALL "
    + _audit_sql("book_lines", "books", "catalog_records")
    + " UNION ALL "
    + _audit_sql("site_lines", "sites", "labeled_records")
)


def _counts_sql(table: str, source: str, records: str) -> str:
    return f"""
SELECT '{source}' AS source,
       (SELECT count(*) FROM {table}) AS n_lines,
       (SELECT count(*) FROM (SELECT DISTINCT file_name, line_no FROM {table})) AS n_records,
       (SELECT count(*) FROM (SELECT DISTINCT file_name FROM {table} WHERE line_no = 1)) AS n_headers,
       (SELECT count(*) FROM {records} WHERE reason IS NULL) AS n_accepted,
       (SELECT count(*) FROM {records} WHERE reason IS NOT NULL) AS n_rejected
"""


INGEST_ROW_COUNTS_SQL = with_ctes(RATING_RECORDS, CATALOG_RECORDS, LABELED_RECORDS) + (
    _counts_sql("rating_lines", "ratings", "rating_records")
    + " UNION ALL "
    + _counts_sql("book_lines", "books", "catalog_records")
    + " UNION ALL "
    + _counts_sql("site_lines", "sites", "labeled_records")
)

LATE_LANDING_REPORT_SQL = with_ctes(RATING_RECORDS, CATALOG_RECORDS, LABELED_RECORDS) + """,
audit AS (""" + _audit_sql("rating_lines", "ratings", "rating_records") + " UNION ALL " + _audit_sql(
    "book_lines", "books", "catalog_records") + " UNION ALL " + _audit_sql("site_lines", "sites", "labeled_records") + """)
SELECT source, CAST(date_trunc('week', nominal_day) AS DATE) AS week, count(*) AS n_files,
       CAST(count(*) FILTER (WHERE lag_days >= 1) AS BIGINT) AS n_late_files,
       CAST(coalesce(sum(n_accepted + n_rejected) FILTER (WHERE lag_days >= 1), 0) AS BIGINT) AS n_late_records,
       max(lag_days) AS max_lag_days
FROM audit WHERE NOT relanded AND nominal_day IS NOT NULL
GROUP BY ALL
"""
