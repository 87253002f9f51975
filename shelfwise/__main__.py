"""Run one job and write its result.

Usage::

    python -m shelfwise plans.books:top_rated_books --data /path/to/landing --out /path/to/result
    python -m shelfwise ingest --data /path/to/landing --out /path/to/tables
    python -m shelfwise land --data '/path/to/text/ratings_*.csv' --out /path/to/landing/rating_lines.parquet
    python -m shelfwise stream --kind ratings --data /landing/ratings --out /tables --checkpoint /ckpt/ratings

``--data`` is the folder holding ``rating_lines.parquet``, ``book_lines.parquet``
and ``site_lines.parquet``. A job is ``<module>:<function>`` under the
``shelfwise`` package, taking ``(spark, data_dir)``; ``ingest`` and
``rankings`` write the full set of ingest or ranking tables; ``land`` appends
raw delimited text files to a landing table; ``stream`` ingests every
landing file not yet processed from a landing folder (``--kind`` ratings,
books, sites, or board with ``--books`` naming the catalog folder) and
stops, resuming from ``--checkpoint`` on the next run.
"""

from __future__ import annotations

import argparse
import importlib

from shelfwise.plans import books, ingest
from shelfwise.session import build_session
from shelfwise.sources import landing
from shelfwise.streaming import jobs
from shelfwise.streaming.landing_stream import run_to_end


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise")
    parser.add_argument("job", help="'ingest', 'rankings' or <module>:<function>, e.g. plans.books:top_rated_books")
    parser.add_argument("--data", required=True, help="folder with the landing tables")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--master", default=None, help="Spark master; the session default when omitted")
    parser.add_argument("--tables", default=None, help="for 'rankings': tables written by 'ingest', used instead of --data")
    parser.add_argument("--kind", default="ratings", choices=["ratings", "books", "sites", "board"],
                        help="for 'stream': which landing source to ingest")
    parser.add_argument("--books", default=None, help="for 'stream --kind board': the catalog landing folder")
    parser.add_argument("--checkpoint", default=None, help="for 'stream': progress folder")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "stream":
        if not args.checkpoint:
            parser.error("stream needs --checkpoint")
        starters = {
            "ratings": lambda: jobs.start_rating_ingest(spark, args.data, args.out, args.checkpoint),
            "books": lambda: jobs.start_catalog_ingest(spark, args.data, args.out, args.checkpoint),
            "sites": lambda: jobs.start_site_ingest(spark, args.data, args.out, args.checkpoint),
            "board": lambda: jobs.start_top_rated(spark, args.data, args.books, args.out, args.checkpoint),
        }
        run_to_end(starters[args.kind]())
    elif args.job == "land":
        landing.land_text_files(spark, args.data, args.out)
    elif args.job == "ingest":
        ingest.run_ingest(spark, args.data, args.out)
    elif args.job == "rankings":
        books.run_rankings(spark, args.data, args.out, args.tables)
    else:
        module_name, func_name = args.job.split(":")
        job = getattr(importlib.import_module(f"shelfwise.{module_name}"), func_name)
        job(spark, args.data).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
