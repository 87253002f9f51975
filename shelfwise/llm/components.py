"""Connected components of an undirected graph, by spreading the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Each round gives a node the smallest label next to it, then follows that
    label one step further, so long chains shrink quickly. Every round is a
    stored table, joined by merging: nothing is gathered on the driver but
    whether labels changed.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(spark, both.distinct(), "edges")
    labels = stored(
        spark, both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels"
    )
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("nearest"))
        )
        step = labels.join(near.hint("merge"), "node").select(
            "node", F.col("component").alias("old"), F.least("component", "nearest").alias("next")
        )
        further = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        moved = stored(
            spark,
            step.join(further.hint("merge"), "next", "left").select("node", "old", F.least("next", "beyond").alias("component")),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
