"""Classification metrics from a single grouped count of (label, prediction).

The scored rows are reduced to one row per (label, prediction) pair with a
partial aggregate; every metric is then computed from that table of at most
classes^2 rows. The class list comes from the same table, so any number of
classes is handled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per observed (label, prediction) pair, as doubles, with count ``n``."""
    return scored.groupBy(
        F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n"))


def class_labels(counts: DataFrame) -> DataFrame:
    """Distinct classes seen as a label or a prediction, one row each, ascending."""
    return (
        counts.select(F.explode(F.array("label", "prediction")).alias("class"))
        .distinct()
        .orderBy("class")
    )


def _classes_frame(counts: DataFrame, classes: Sequence[float] | None) -> DataFrame:
    """The given classes, or those seen in ``counts``, one row each."""
    if classes is None:
        return counts.select(F.explode(F.array("label", "prediction")).alias("class")).distinct()
    return counts.sparkSession.createDataFrame([(float(c),) for c in classes], "class double")


def confusion_matrix(counts: DataFrame, classes: Sequence[float] | None = None) -> DataFrame:
    """Zero-filled (label, prediction, n) over every pair of classes; rows are true labels."""
    found = _classes_frame(counts, classes)
    # The result has a row for every pair, so the pairs are its size and no more.
    grid = found.withColumnRenamed("class", "label").crossJoin(found.withColumnRenamed("class", "prediction"))
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def _per_class(counts: DataFrame, classes: Sequence[float] | None) -> DataFrame:
    """Per class: true count, predicted count and true positives, plus the grand total."""
    roles = counts.select(
        F.explode(
            F.array(
                F.struct(F.col("label").alias("class"), F.col("n").alias("t"), F.lit(0).cast("long").alias("p"),
                         F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp")),
                F.struct(F.col("prediction").alias("class"), F.lit(0).cast("long").alias("t"), F.col("n").alias("p"),
                         F.lit(0).cast("long").alias("tp")),
            )
        ).alias("r")
    ).select("r.*")
    sums = roles.groupBy("class").agg(
        F.sum("t").alias("n_true"), F.sum("p").alias("n_pred"), F.sum("tp").alias("tp")
    )
    filled = _classes_frame(counts, classes).join(sums, "class", "left").select(
        "class", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_true", "n_pred", "tp")]
    )
    # The window spans the per-class table only: one row per class.
    return filled.withColumn("total", F.sum("n_true").over(Window.partitionBy()))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def class_report(counts: DataFrame, classes: Sequence[float] | None = None) -> DataFrame:
    """Precision, recall and false-positive rate per class (0.0 on a zero denominator)."""
    per = _per_class(counts, classes)
    return per.select(
        "class", "n_true", "n_pred", "tp",
        _ratio(F.col("tp"), F.col("n_pred")).alias("precision"),
        _ratio(F.col("tp"), F.col("n_true")).alias("recall"),
        _ratio(F.col("n_pred") - F.col("tp"), F.col("total") - F.col("n_true")).alias("fpr"),
    )


def accuracy(counts: DataFrame) -> DataFrame:
    """Examples, correct predictions, accuracy and error (null without examples)."""
    correct = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0))
    total = F.sum("n")
    return counts.agg(
        F.coalesce(total, F.lit(0)).cast("long").alias("n"),
        F.coalesce(correct, F.lit(0)).cast("long").alias("n_correct"),
    ).select(
        "n", "n_correct",
        F.when(F.col("n") > 0, F.col("n_correct") / F.col("n")).alias("accuracy"),
        F.when(F.col("n") > 0, 1 - F.col("n_correct") / F.col("n")).alias("error"),
    )


def swapped_report(counts: DataFrame) -> DataFrame:
    """Figures a metrics routine prints when given (label, prediction) in swapped roles.

    With the roles swapped, "precision" of a class is its recall and "false
    positive rate" is FN / (FN + TN); classes never predicted are omitted.
    """
    per = _per_class(counts, None).withColumn("correct", F.sum("tp").over(Window.partitionBy()))
    return per.where(F.col("n_pred") > 0).select(
        "class",
        _ratio(F.col("tp"), F.col("n_true")).alias("shown_precision"),
        _ratio(F.col("n_true") - F.col("tp"), F.col("total") - F.col("n_pred")).alias("shown_fpr"),
        _ratio(F.col("correct"), F.col("total")).alias("shown_accuracy"),
    )


def per_class_metrics(counts: DataFrame, classes: Sequence[float]) -> DataFrame:
    """Experiment report: n_true, n_pred, precision, recall, fpr and overall accuracy per class."""
    report = class_report(counts, classes)
    total = F.sum("n_true").over(Window.partitionBy())
    correct = F.sum("tp").over(Window.partitionBy())
    return report.select(
        "class", "n_true", "n_pred", "precision", "recall", "fpr",
        F.when(total > 0, correct / total).alias("accuracy"),
    )
