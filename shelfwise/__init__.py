"""Spark jobs for book-rating analytics and labelled-site classification.

The package turns landed delimited text into typed tables, ranks books by
popularity and mean rating, trains and scores ALS recommenders, and trains
decision-tree and random-forest classifiers (optionally on principal
components), reporting every figure as a DataFrame.

Subpackages:

- ``sources``    landed-line readers and the ingest jobs with their quarantines
- ``functions``  column expressions (field cleaning, the integer book key)
- ``operators``  DataFrame-in / DataFrame-out building blocks
- ``plans``      end-to-end jobs that chain operators and write results
- ``streaming``  exactly-once incremental versions of the ingest and stats jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
