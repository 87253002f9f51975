"""Hand-computed cases for the book key, field cleaning and line classification."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import isbn_key, leading_field
from shelfwise.sources import catalog, landing, ratings, sites

KEY_CASES = [
    ("0195153448", 19515344),
    ("034545104X", 34545104),
    ("0345451040", 34545104),
    ("B0000T6KHI", 600008677),
    ("0-19-515344-8", 41945153),
    ("12X", 128),
    ("12x", 121),
    ("1 2", 132),
    ("é1", 111),
    ("ISBN", 7867),
    ("", None),
]


def test_isbn_key_hand_cases(spark):
    df = spark.createDataFrame([(code,) for code, _ in KEY_CASES], "isbn string")
    got = [r[0] for r in df.select(isbn_key(F.col("isbn"))).collect()]
    assert got == [key for _, key in KEY_CASES]


def test_leading_field_honours_quotes(spark):
    rows = [
        ('"1";"Salt &amp; Iron";"A"', '"1"', '"Salt &amp; Iron"'),
        ("", "", None),
        ('"a;b', '"a;b', None),
        ('x;"t;y"', "x", '"t;y"'),
        ('"";x', '""', "x"),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "line string")
    f1, rest = leading_field(F.col("line"))
    f2, _ = leading_field(rest)
    got = [(r[0], r[1]) for r in df.select(f1, F.when(rest.isNotNull(), f2)).collect()]
    assert got == [(r[1], r[2]) for r in rows]


def _landing(spark, lines, file_name="f_2026-01-01_0.csv"):
    ts = dt.datetime(2026, 1, 1, 3, 0, 0)
    data = [(i, file_name, i + 1, ts, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, landing.LANDING_SCHEMA)


def test_rating_lines_classified(spark):
    # Invented rating lines covering each rule; line 1 is the header.
    lines = [
        '"reader";"isbn";"score"',
        '"7";"034545104X";"5"',
        '"7";"034545104X";"5",,',
        '7;0345451040;5;extra',
        '" 8 ";"\'12x ";" 0 "',
        '"x";"1";"2"',
        '"9";"";"2"',
        '"9";"1";"11"',
        '"9";"1";"5.0"',
        '"9";"1"',
        "",
        '"99999999999";"1";"2"',
        '"+3";"1";"-0"',
    ]
    out = ratings.rating_records(_landing(spark, lines)).orderBy("line_no").collect()
    got = [(r.line_no, r.reason, r.user_id, r.isbn, r.item_id, r.rating) for r in out]
    assert got == [
        (2, None, 7, "034545104X", 34545104, 5),
        (3, None, 7, "034545104X", 34545104, 5),
        (4, None, 7, "0345451040", 34545104, 5),
        (5, None, 8, "12x", 121, 0),
        (6, "bad_user", None, "1", None, 2),
        (7, "empty_isbn", 9, "", None, 2),
        (8, "bad_rating", 9, "1", None, 11),
        (9, "bad_rating", 9, "1", None, None),
        (10, "too_few_fields", 9, "1", None, None),
        (11, "too_few_fields", None, None, None, None),
        (12, "bad_user", None, "1", None, 2),
        (13, None, 3, "1", 1, 0),
    ]


def test_catalog_lines_classified(spark):
    # Invented catalog lines; line 1 is the header.
    lines = [
        '"isbn";"title";"author";"published";"publisher"',
        '"1";"Salt &amp; Iron";"A";"2001";"P"',
        "0086419765;Hush and Lantern;Zeb;1972;North",
        '"0001";',
        '"0002"',
        '"";"No code";"A"',
        '"\'0003 ";"  Spaced  ";"A"',
    ]
    out = catalog.catalog_records(_landing(spark, lines)).orderBy("line_no").collect()
    got = [(r.line_no, r.reason, r.isbn, r.item_id, r.title) for r in out]
    assert got == [
        (2, None, "1", 1, "Salt &amp; Iron"),
        (3, None, "0086419765", 8641976, "Hush and Lantern"),
        (4, None, "0001", 1, ""),
        (5, "too_few_fields", "0002", None, None),
        (6, "empty_isbn", "", None, "No code"),
        (7, None, "0003", 3, "Spaced"),
    ]


def test_site_lines_classified(spark):
    base = ["1"] * 15 + ["-1"] * 15
    lines = [
        ",".join(f"attr_{i:02d}" for i in range(1, 31)) + ",site_class",
        ",".join(base + ["1"]),
        ",".join(base + ["-1", "extra"]),
        ",".join([" 1", "1.0"] + base[2:] + ["-1"]),
        ",".join(["?"] + base[1:] + ["1"]),
        ",".join(base + [" 1"]),
        ",".join(base + ["0"]),
        ",".join(base[:29] + ["1"]),
    ]
    out = sites.site_records(_landing(spark, lines)).orderBy("line_no").collect()
    got = [(r.line_no, r.reason, r.label) for r in out]
    assert got == [
        (2, None, 1.0),
        (3, None, 0.0),
        (4, None, 0.0),
        (5, "bad_attribute", 1.0),
        (6, "bad_class", None),
        (7, "bad_class", None),
        (8, "too_few_fields", None),
    ]
    assert out[2].features[:2] == [1.0, 1.0]


def test_relanded_file_counts_once(spark):
    # The same invented file landing twice: only the earlier landing counts.
    lines = ['"reader";"isbn";"score"', '"1";"0001";"5"', '"2";"0002";"6"']
    first = _landing(spark, lines)
    again = first.select(
        (F.col("line_id") + 100).alias("line_id"), "file_name", "line_no",
        (F.col("landed_at") + F.expr("INTERVAL 3 DAYS")).alias("landed_at"), "line",
    )
    out = ratings.ingest_ratings(again.unionByName(first)).accepted.orderBy("line_no").collect()
    assert [(r.line_id, r.user_id) for r in out] == [(1, 1), (2, 2)]


def test_landings_at_the_same_instant_count_once(spark):
    # An invented file that landed twice at once, and another whose second line is missing.
    lines = ['"reader";"isbn";"score"', '"1";"0001";"5"', '"2";"0002";"6"']
    first = _landing(spark, lines)
    again = first.withColumn("line_id", F.col("line_id") + 100)
    gap = _landing(spark, lines, "g_2026-01-01_0.csv").withColumn("line_id", F.col("line_id") + 200).where("line_no <> 2")
    landed = again.unionByName(first).unionByName(gap)
    out = ratings.ingest_ratings(landed).accepted.collect()
    assert sorted((r.line_id, r.user_id) for r in out) == [(1, 1), (2, 2), (202, 2)]


def test_landings_at_the_same_instant_count_once_where_both_lack_lines(spark):
    # An invented file that landed twice at once, both times without its lines 2 and 3.
    lines = ['"reader";"isbn";"score"'] + [f'"{i}";"000{i}";"5"' for i in (1, 2, 3)]
    first = _landing(spark, lines).where("line_no in (1, 4)")
    landed = first.unionByName(first.withColumn("line_id", F.col("line_id") + 100))
    assert [(r.line_id, r.user_id) for r in ratings.ingest_ratings(landed).accepted.collect()] == [(3, 3)]


@pytest.mark.parametrize("name,expected", [("ratings_2026-03-14_0000041.csv", dt.date(2026, 3, 14)),
                                           ("no_date.csv", None)])
def test_nominal_day(spark, name, expected):
    row = spark.createDataFrame([(name,)], "f string").select(landing.nominal_day(F.col("f"))).first()
    assert row[0] == expected


def test_read_text_files_numbers_lines_across_splits(spark, scratch_dir):
    # Invented rating files written as plain text, read back in tiny splits.
    import os

    files = {
        "ratings_2026-02-01_0.csv": ['"reader";"isbn";"score"'] + [f'"{i}";"000{i % 7}";"{i % 11}"' for i in range(300)],
        "ratings_2026-02-02_1.csv": ['"reader";"isbn";"score"', "", '"5";"0005";"5"'],
    }
    for name, lines in files.items():
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        lines = landing.read_text_files(spark, scratch_dir)
        # The files would now be cut into other splits.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {(r.file_name, r.line_no): r.line for r in rows}
    expected = {(name, i + 1): line for name, lines in files.items() for i, line in enumerate(lines)}
    assert got == expected
    assert len({r.line_id for r in rows}) == len(rows)


def test_later_landings_append_new_files_with_new_ids(spark, scratch_dir):
    # Invented rating files: one lands first, a second joins it for the next two runs.
    import os

    source, table = os.path.join(scratch_dir, "text"), os.path.join(scratch_dir, "rating_lines.parquet")
    os.mkdir(source)
    for name, n_runs in (("ratings_2026-02-01_0.csv", 1), ("ratings_2026-02-02_1.csv", 2)):
        with open(os.path.join(source, name), "w") as fh:
            fh.write('"reader";"isbn";"score"\n"5";"0005";"5"\n')
        for _ in range(n_runs):
            landing.land_text_files(spark, source, table)
    rows = landing.read_landing(spark, table).collect()
    assert sorted((r.file_name, r.line_no) for r in rows) == [
        ("ratings_2026-02-01_0.csv", 1), ("ratings_2026-02-01_0.csv", 2),
        ("ratings_2026-02-02_1.csv", 1), ("ratings_2026-02-02_1.csv", 2),
    ]
    assert len({r.line_id for r in rows}) == 4


def test_book_codes_have_one_spelling(spark):
    from shelfwise.functions.isbn import book_code, is_isbn13

    codes = {
        "034545104X": ("9780345451040", True), "0-345-45104-x": ("9780345451040", True), "9780345451040": ("9780345451040", True),
        "0345451040": ("0345451040", False), "9780345451041": ("9780345451041", False), "B00-a1 ": ("B00A1", False),
        "9990345451040": ("9990345451040", False), "é": ("", False), "0X45451040": ("0X45451040", False),
    }
    rows = spark.createDataFrame([(c,) for c in codes], "isbn string").select("isbn", book_code(F.col("isbn")).alias("code"))
    assert {r.isbn: (r.code, r.valid) for r in rows.withColumn("valid", is_isbn13(F.col("code"))).collect()} == codes
