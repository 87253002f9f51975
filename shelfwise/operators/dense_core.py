"""The dense core of the ratings: readers and books that keep enough partners."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.broadcast import DEFAULT_BROADCAST_ROWS
from shelfwise.session import Workspace

DEFAULT_MIN_PARTNERS = 5


def core_pairs(spark: SparkSession, ratings: DataFrame, min_partners: int = DEFAULT_MIN_PARTNERS) -> DataFrame:
    """The largest set of (``user_id``, ``item_id``) pairs in which every reader and book has ``min_partners`` partners.

    Sparse readers go first, then the books that are sparse without them, and
    so on until nothing changes. Each step writes the pairs that are left and
    deletes the table before it, so a step costs what is left. Counting is
    combined inside tasks, so one very active reader or popular book is no more
    work than any other; the keys to drop are few after the first steps and are
    then sent to the pairs instead of shuffling these.
    """
    work, held, settled = Workspace(spark, "core"), "pairs", 0
    pairs = work.stored(ratings.select("user_id", "item_id").distinct(), held)
    for step, side in enumerate(cycle(["user_id", "item_id"])):
        counts = pairs.groupBy(side).agg(F.count(F.lit(1)).alias("n"))
        sparse = work.stored(counts.where(F.col("n") < min_partners).select(side), f"sparse_{step}")
        n_sparse = sparse.count()
        if n_sparse:
            few = F.broadcast(sparse) if n_sparse <= DEFAULT_BROADCAST_ROWS else sparse
            pairs = work.stored(pairs.join(few, side, "left_anti").select("user_id", "item_id"), f"pairs_{step}")
            work.drop(held)
            held = f"pairs_{step}"
        # One side is dense after each step; both are once a step finds nothing to drop.
        settled = 1 if n_sparse else settled + 1
        if settled == 2:
            return pairs


def rating_core(spark: SparkSession, ratings: DataFrame, min_partners: int = DEFAULT_MIN_PARTNERS) -> DataFrame:
    """The ratings whose pair is in the core, unchanged; repeats of a pair all stay but count as one partner."""
    return ratings.join(core_pairs(spark, ratings, min_partners), ["user_id", "item_id"], "left_semi").select(*ratings.columns)
