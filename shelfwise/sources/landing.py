"""Landing tables: the raw lines of delimited files, one row per physical line.

Each landing table has the same declared schema. A file may land more than
once; a record is one ``(file_name, line_no)`` and only the earliest landing
of a file counts. Line 1 of every file is a header.

The first landing of each file is found with a per-file aggregate (one row
per file, computed with map-side partial aggregation) that is joined back to
the lines. The per-file table is tiny next to the lines, so after measuring
it the join is a broadcast hash join and the lines are never shuffled. Only
where a file landed twice at the same instant are its lines grouped, to keep
the one with the smallest ``line_id`` for each record.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.broadcast import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from shelfwise.session import shared_dir

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Landing table names and the source label each one carries in reports.
RATING_LINES = "rating_lines"
BOOK_LINES = "book_lines"
SITE_LINES = "site_lines"
SOURCE_LABELS = {RATING_LINES: "ratings", BOOK_LINES: "books", SITE_LINES: "sites"}

HEADER_LINE_NO = 1


def table_path(data_dir: str, table: str) -> str:
    """Path of a landing table stored as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing table with its declared schema (never inferred)."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def read_landing_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_landing(spark, table_path(data_dir, table))


def file_first_landings(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and the time of its first landing."""
    return lines.groupBy("file_name").agg(F.min("landed_at").alias("first_landed_at"))


def first_landing_lines(lines: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Lines of each file's first landing, header lines included; one row for each line number."""
    # One bit for each line number, 64 to a group; the shift takes the number modulo 64. A repeated number adds no bit.
    numbers = F.bit_count(F.bit_or(F.expr("shiftleft(1L, line_no)")))
    groups = lines.groupBy("file_name", "landed_at", F.expr("line_no div 64").alias("group"))
    repeats = groups.agg((F.count(F.lit(1)) > numbers).alias("repeats"))
    landings = repeats.groupBy("file_name", "landed_at").agg(F.max("repeats").alias("unsure"))
    earliest = F.min(F.struct("landed_at", "unsure")).alias("first")
    firsts = broadcast_if_small(landings.groupBy("file_name").agg(earliest).select("file_name", "first.*"), broadcast_rows)
    keys = ["file_name", "landed_at"]
    if firsts.where("unsure").isEmpty():
        return lines.join(firsts, keys, "left_semi").select(*lines.columns)
    same_record = Window.partitionBy("file_name", "line_no").orderBy("line_id")
    repeated = lines.join(firsts.where("unsure"), keys, "left_semi").withColumn("nth", F.row_number().over(same_record))
    single = lines.join(firsts.where("NOT unsure"), keys, "left_semi")
    return single.select(*lines.columns).unionByName(repeated.where("nth = 1").select(*lines.columns))


def records(lines: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Non-header records: first-landing lines other than line 1."""
    return first_landing_lines(lines, broadcast_rows).where(F.col("line_no") != HEADER_LINE_NO)


def nominal_day(file_name: Column) -> Column:
    """The ``yyyy-mm-dd`` date written in a file name, as a DATE (null if absent)."""
    text = F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def read_text_files(spark: SparkSession, path: str, first_id: int = 0) -> DataFrame:
    """Land delimited text files as landing-schema rows, one per physical line.

    ``file_name`` is the file's base name and ``landed_at`` its modification
    time, unless the files lie in folders that give them, such as
    ``file_name=a.csv/landed_at=2026-03-14 03:00:00/``. Line numbers are computed without gathering a file into one task:
    each input split is read by one task in file order, so a line's number is
    the count of lines in earlier splits of the same file plus its position
    within its split. Only one row per split is aggregated and windowed.

    The raw lines are stored once with their split and position: reading the
    files again could cut them into other splits. Line ids start at ``first_id``.
    """
    text = spark.read.text(path)
    name = "file_name" if "file_name" in text.columns else "_metadata.file_name"
    time = "landed_at" if "landed_at" in text.columns else "_metadata.file_modification_time"
    raw = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col(name).cast("string").alias("file_name"),
        F.col(time).cast("timestamp").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
    )
    stored = f"{shared_dir(spark)}/landing-{uuid.uuid4().hex[:12]}/lines"
    raw.write.parquet(stored)
    raw = spark.read.schema(raw.schema).parquet(stored)
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos")
    )
    # One row per input split: the window spans a file's splits only.
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_path", "block_start", "first_pos", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    # One row per split (about 400k for 100 TB at 256 MB splits): measured, then broadcast.
    offsets = broadcast_if_small(offsets)
    return raw.join(offsets, ["file_path", "block_start"]).select(
        (F.col("pos") + F.lit(first_id)).alias("line_id"),
        "file_name",
        (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).cast("int").alias("line_no"),
        "landed_at",
        "line",
    )


def land_text_files(spark: SparkSession, path: str, table: str, first_id: int = 0) -> None:
    """Append the text files at ``path`` to the landing table stored at ``table``, creating it if needed.

    Line ids start at ``first_id`` in a new table and continue after the largest one in an existing table. A file that the
    table already holds, with the same name and modification time, is left out,
    so a repeated run adds nothing. Run one landing at a time per table.
    """
    try:
        landed = read_landing(spark, table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        read_text_files(spark, path, first_id).write.parquet(table)
        return
    last = landed.agg(F.max("line_id")).first()[0]
    lines = read_text_files(spark, path, first_id=first_id if last is None else last + 1)
    known = landed.select("file_name", "landed_at").distinct()
    lines.join(known, ["file_name", "landed_at"], "left_anti").select(*LANDING_SCHEMA.names).write.mode("append").parquet(table)
