"""Mix documents so that the expected tokens of each domain match target shares.

Documents often belong to more than one domain (for example a text with
passages in two languages). A word classifier learned from the labelled
documents gives each document its expected share of every domain. Projected
gradient steps then fit a rate for each document, never below its lower bound,
so that the rated domain totals come to the targets. A step needs only the
totals, one small sum over all documents.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_table, spaced_words, stored, whole_rows
from shelfwise.operators.broadcast import broadcast_if_small

#: Target token shares by language; those of other domains stay as they are.
TARGETS = {"en": 0.55, "fr": 0.15, "de": 0.15, "es": 0.15}


def word_posteriors(spark: SparkSession, labelled: DataFrame, domains: list[str], min_documents: int = 3) -> DataFrame:
    """``word`` and the probability of each domain given the word (``p0``, ``p1``, ...).

    Counted over ``labelled`` (``text``, ``domain``). Each document counts a word
    once; words of fewer than ``min_documents`` documents say too little.
    """
    sample = labelled.where(F.col("domain").isin(domains))
    words = sample.select("domain", F.explode(F.array_distinct(F.split(spaced_words(F.col("text")), " "))).alias("word"))
    held = [F.sum((F.col("domain") == d).cast("double")).alias(f"n{i}") for i, d in enumerate(domains)]
    counts = words.where("word <> ''").groupBy("word").agg(F.count("*").alias("n"), *held).where(F.col("n") >= min_documents)
    sizes = sample.groupBy("domain").count().collect()
    size = {r["domain"]: r["count"] for r in sizes}
    rates = [(F.col(f"n{i}") + 0.1) / (size.get(d, 0) + 1.0) for i, d in enumerate(domains)]
    return stored(spark, counts.select("word", *[(r / sum(rates)).alias(f"p{i}") for i, r in enumerate(rates)]), "words")


def domain_shares(docs: DataFrame, words: DataFrame, unknown: list[float]) -> DataFrame:
    """Mean word posterior (``s0``, ``s1``, ...) of every distinct row of ``docs``, or ``unknown`` without a known word.

    Also ``row_key``, ``doc_id``, ``n_words`` and ``n_rows``, the number of equal rows.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.split(spaced_words(F.col("text")), " ").alias("words"))
    each = texts.select("doc_id", "row_key", F.posexplode_outer("words").alias("at", "word"))
    rows, found = F.count_if(F.col("at") == 0), F.count("p0")
    shares = [F.coalesce(F.sum(f"p{i}") / found, F.lit(u)).alias(f"s{i}") for i, u in enumerate(unknown)]
    return (
        each.join(broadcast_if_small(words), "word", "left")
        .groupBy("row_key", "doc_id")
        .agg(rows.alias("n_rows"), (F.count_if(F.col("word") != "") / rows).cast("long").alias("n_words"), *shares)
    )


def calibration(shares: DataFrame, domains: list[str]) -> np.ndarray:
    """Matrix that turns mean shares into true ones, learned from ``shares`` of texts whose ``doc_id`` is their domain.

    Words that several domains use pull every document towards all domains.
    Row i of the mixing matrix holds the shares that pure texts of domain i get; its inverse takes the pull back.
    A domain without texts, or domains that words do not tell apart, stay as they are.
    """
    weight = F.col("n_rows") * F.col("n_words")
    means = [(F.sum(weight * F.col(f"s{i}")) / F.sum(weight)).alias(f"s{i}") for i in range(len(domains))]
    mixed = np.eye(len(domains))
    for row in shares.where(F.col("n_words") > 0).groupBy("doc_id").agg(*means).collect():
        if row.doc_id in domains:
            mixed[domains.index(row.doc_id)] = [row[f"s{i}"] for i in range(len(domains))]
    return np.linalg.inv(mixed) if np.linalg.cond(mixed) < 100 else np.eye(len(domains))


def calibrated(shares: DataFrame, matrix: np.ndarray) -> DataFrame:
    """``shares`` times ``matrix``, cut at 0 and scaled to a sum of 1."""
    names = [f"s{i}" for i in range(len(matrix))]
    turned = [sum((F.col(s) * float(w) for s, w in zip(names, column, strict=True)), F.lit(0.0)) for column in matrix.T]
    cut = shares.withColumn("turned", F.array(*[F.greatest(t, F.lit(0.0)) for t in turned]))
    total = F.aggregate("turned", F.lit(0.0), lambda a, b: a + b)
    scaled = {s: F.get("turned", F.lit(i)) / total for i, s in enumerate(names)}
    return cut.withColumns(scaled).drop("turned")


def _rate(steps: list[list[float]], shares: list[Column], least: float) -> Column:
    """A document's rate after all ``steps``: from 1, each takes off the step's weight of its domains."""
    if not steps:
        return F.lit(1.0)
    history = F.array(*[F.array(*map(F.lit, s)) for s in steps])
    pull = lambda s: sum((p * F.get(s, F.lit(i)) for i, p in enumerate(shares)), F.lit(0.0))
    return F.aggregate(history, F.lit(1.0), lambda rate, s: F.greatest(F.lit(least), rate - pull(s)))


def document_rates(
    spark: SparkSession,
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float] | None = None,
    least_rate: float = 0.0,
    max_steps: int = 30,
    tolerance: float = 0.002,
) -> DataFrame:
    """``row_key``, ``doc_id``, ``n_words``, ``shares`` (by domain) and ``rate`` of every distinct row of ``docs``.

    The fit lets the rated words of each domain come to its target share of all
    words. With a ``least_rate`` above 0 the total grows as far as no domain has
    to shrink. Documents without a known word (null and empty ones too) belong
    to all domains in the targets' proportion. Warns if the targets are out of
    reach, for example where no document belongs to a domain.
    """
    targets = targets or TARGETS
    domains = sorted(targets)
    goal = [targets[d] / sum(targets.values()) for d in domains]
    words = word_posteriors(spark, labelled, domains)
    pure = domain_shares(labelled.select(F.col("domain").alias("doc_id"), "text"), words, goal)
    table = stored(spark, calibrated(domain_shares(docs, words, goal), calibration(pure, domains)), "shares")
    columns = [F.col(f"s{i}") for i in range(len(domains))]
    steps: list[list[float]] = []
    have = wanted = None
    while len(steps) < max_steps:
        rated = F.col("n_rows") * F.col("n_words") * _rate(steps, columns, least_rate)
        totals = table.agg(*[F.coalesce(F.sum(rated * c), F.lit(0.0)) for c in columns]).first()
        if have is None:
            have = [max(t, 1e-9) for t in totals]
            whole = max(h / g for h, g in zip(have, goal, strict=True)) if least_rate > 0 else sum(have)
            wanted = [g * whole for g in goal]
        off = [(t - w) / h for t, w, h in zip(totals, wanted, have, strict=True)]
        if max(abs(t - w) / max(w, 1e-9) for t, w in zip(totals, wanted, strict=True)) <= tolerance or max(have) <= 1e-9:
            break
        steps.append(off)
    else:
        warnings.warn(f"after {max_steps} steps the domains' words are {totals} instead of {wanted}", stacklevel=2)
    by_domain = F.map_from_arrays(F.array(*map(F.lit, domains)), F.array(*columns))
    return table.select("row_key", "doc_id", "n_words", by_domain.alias("shares"), _rate(steps, columns, least_rate).alias("rate"))


def copies(rate: Column, row_key: Column) -> Column:
    """Whole number of copies whose mean over many rows is ``rate``; fixed for each row."""
    draw = F.pmod(F.xxhash64(row_key, F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")


def labelled_documents(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> DataFrame:
    """Reviewed documents, those in ``labels``, with their language as ``domain``.

    At most ``max_documents``, those with the smallest hashed ids. The ids are
    chosen before any text is read, so only the chosen texts move.
    """
    ids = labels.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    chosen = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    return docs.join(chosen, "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def mix(spark: SparkSession, docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with every row once or more often, so that languages come to their targets; columns unchanged.

    Null and empty texts stay once or are repeated like an average document; equal rows get equal numbers of
    copies. An empty table stays empty.
    """
    rates = document_rates(spark, docs, labelled_documents(docs, labels), targets, least_rate=1.0)
    more = rates.select("row_key", copies(F.col("rate"), F.col("row_key")).alias("copies")).where("copies > 1")
    more = broadcast_if_small(stored(spark, more, "copies"))
    keyed = whole_rows(docs).join(more, "row_key", "left")
    repeat = F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1))))
    return keyed.select("row", repeat.alias("copy_of_row")).select("row.*")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language shares, rate and copies of every document for the target mixture."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    rates = document_rates(spark, docs, labelled_documents(docs, labels))
    return rates.withColumn("copies", copies(F.col("rate"), F.col("row_key"))).drop("row_key")
