"""Plan shape: the main jobs stay in the JVM and prune and push down at the scan."""

from __future__ import annotations

import pytest

from shelfwise.plans import books, ingest
from shelfwise.sources import landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    ingest.ingest_ratings, ingest.landed_file_audit, books.item_rating_stats, books.top_rated_books,
    books.user_rating_stats,
])
def test_no_python_evaluation(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_rankings_are_bounded_top_k(spark, sf_small):
    for job in (books.top_rated_books, books.most_rated_books, books.top_rated_books_lexical):
        assert "TakeOrderedAndProject" in _plan(job(spark, sf_small))


def test_one_pass_jobs_parse_once_and_store_nothing(spark, sf_small):
    plan = _plan(books.item_rating_stats(spark, sf_small))
    assert "rating_lines.parquet" in plan
    # One projection splits the lines, and no filter does.
    splitting = [node for node in plan.split("+- ") if "split(line" in node]
    assert len(splitting) == 1 and splitting[0].startswith("Project")


def test_first_landing_never_shuffles_lines(spark, sf_small):
    plan = _plan(landing.first_landing_lines(ingest.rating_lines(spark, sf_small)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
