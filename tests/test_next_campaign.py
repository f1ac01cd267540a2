"""Models of the earlier campaign used on the later one's clients."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabwise.operators.evaluate import roc_curve
from tabwise.operators.models import choose_on_validation


def test_choice_is_made_on_validation_rows(spark):
    """A model that can only learn the constant loses against one that learns the slope."""
    rows = spark.range(300).select((F.col("id") / 300).alias("x"), (F.col("id") > 150).cast("double").alias("label"))
    models = {"constant": LogisticRegression(maxIter=0), "slope": LogisticRegression(), "same": LogisticRegression()}
    found = choose_on_validation([VectorAssembler(inputCols=["x"], outputCol="features")], models,
                                 BinaryClassificationEvaluator(numBins=0), rows, rows, rows)
    assert found.name == "slope" and found.test_score == 1 and found.validation_scores["constant"] == 0.5


def test_roc_ranges_hold_any_number(spark):
    """More score ranges than scores, infinities and NaN, which is ordered above all numbers."""
    values = [float("-inf"), -2.0, 0.0, 0.5, 1e300, float("inf"), float("nan")]
    scored = spark.createDataFrame([(v, i % 2 == 0) for i, v in enumerate(values)], "score double, y boolean")
    rows = roc_curve(scored, "score", F.col("y")).collect()
    assert [str(r.threshold) for r in rows] == [str(v) for v in reversed(values)]
    assert [r.tpr for r in rows] == [(i // 2 + 1) / 4 for i in range(7)]
