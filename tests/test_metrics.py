"""Metric operators on the hand-computed ten-row example and RMSE cases."""

from __future__ import annotations

import math

import pytest

from shelfwise.operators import metrics

TEN_ROWS = [(0.0, 0.0)] * 3 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(1.0, 1.0)] * 4


@pytest.fixture()
def counts(spark):
    df = spark.createDataFrame(TEN_ROWS, "label double, prediction double")
    return metrics.confusion_counts(df)


def test_confusion_matrix(counts):
    got = sorted(tuple(r) for r in metrics.confusion_matrix(counts).collect())
    assert got == [(0.0, 0.0, 3), (0.0, 1.0, 1), (1.0, 0.0, 2), (1.0, 1.0, 4)]


def test_confusion_matrix_zero_fills(spark):
    df = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0)], "label double, prediction double")
    got = sorted(tuple(r) for r in metrics.confusion_matrix(metrics.confusion_counts(df)).collect())
    assert got == [(0.0, 0.0, 1), (0.0, 2.0, 0), (2.0, 0.0, 1), (2.0, 2.0, 0)]


def test_class_report(counts):
    rows = {r["class"]: r for r in metrics.class_report(counts).collect()}
    assert rows[0.0]["precision"] == pytest.approx(0.6)
    assert rows[1.0]["precision"] == pytest.approx(0.8)
    assert rows[0.0]["recall"] == pytest.approx(0.75)
    assert rows[1.0]["recall"] == pytest.approx(2 / 3)
    assert rows[0.0]["fpr"] == pytest.approx(1 / 3)
    assert rows[1.0]["fpr"] == pytest.approx(0.25)


def test_accuracy(counts):
    row = metrics.accuracy(counts).first()
    assert (row["n"], row["n_correct"]) == (10, 7)
    assert row["accuracy"] == pytest.approx(0.7)
    assert row["error"] == pytest.approx(0.3)


def test_accuracy_empty(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    row = metrics.accuracy(metrics.confusion_counts(df)).first()
    assert row["n"] == 0 and row["accuracy"] is None


def test_swapped_report(counts):
    rows = {r["class"]: r for r in metrics.swapped_report(counts).collect()}
    assert rows[0.0]["shown_precision"] == pytest.approx(0.75)
    assert rows[1.0]["shown_precision"] == pytest.approx(2 / 3)
    assert rows[0.0]["shown_fpr"] == pytest.approx(0.2)
    assert rows[1.0]["shown_fpr"] == pytest.approx(0.4)
    assert rows[0.0]["shown_accuracy"] == pytest.approx(0.7)


def test_swapped_report_omits_unpredicted_class(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    assert [r["class"] for r in metrics.swapped_report(metrics.confusion_counts(df)).collect()] == [1.0]


REPEATED = [(1, 1, 2, 3.0), (1, 1, 4, 3.0), (2, 1, 5, 2.0)]


def test_report_of_more_than_a_thousand_classes(spark):
    scored = spark.range(1001).selectExpr("double(id) as label", "double(id) as prediction")
    report = metrics.class_report(metrics.confusion_counts(scored))
    assert report.where("precision = 1 and recall = 1 and fpr = 0").count() == 1001
