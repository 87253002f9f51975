"""The command-line runner writes a job's result and the full ingest tables."""

from __future__ import annotations

import os

from shelfwise.__main__ import main


def test_cli_writes_job_and_ingest(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    main(["plans.books:most_rated_books", "--data", sf_small, "--out", out])
    assert spark.read.parquet(out).count() == 10
    tables = os.path.join(scratch_dir, "tables")
    main(["ingest", "--data", sf_small, "--out", tables])
    for name in ("ratings", "rating_rejects", "catalog", "catalog_rejects", "examples", "example_rejects",
                 "landed_file_audit"):
        assert os.path.isdir(os.path.join(tables, name))
    ranked = os.path.join(scratch_dir, "ranked")
    main(["rankings", "--data", sf_small, "--out", ranked, "--tables", tables])
    from_tables = sorted(tuple(r) for r in spark.read.parquet(os.path.join(ranked, "most_rated_books")).collect())
    assert from_tables == sorted(tuple(r) for r in spark.read.parquet(out).collect())


def test_cli_lands_text_files(spark, scratch_dir):
    # Invented rating file, written as plain text and landed as a table.
    src = os.path.join(scratch_dir, "text")
    os.makedirs(src)
    with open(os.path.join(src, "ratings_2026-03-01_0.csv"), "w") as fh:
        fh.write('"reader";"isbn";"score"\n"1";"0001";"5"\n"2";"0002";"x"\n')
    out = os.path.join(scratch_dir, "landing", "rating_lines.parquet")
    main(["land", "--data", src, "--out", out])
    rows = sorted((r.line_no, r.line) for r in spark.read.parquet(out).collect())
    assert rows == [(1, '"reader";"isbn";"score"'), (2, '"1";"0001";"5"'), (3, '"2";"0002";"x"')]
