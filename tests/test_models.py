"""Models: held-out quality against trivial predictors, exact least squares, tuning tables, ROC."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tabwise.plans import  subscription, survival
from tabwise.plans import subscription_sql as ssql
from tests.oracle import assert_same, duckdb_rows


def _auc(df):
    scored = df.select(F.when(F.col("label") == "yes", 1.0).otherwise(0.0).alias("label"),
                       F.col("probability").alias("p"))
    return BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label", numBins=0).evaluate(scored)


@pytest.mark.parametrize("job", [subscription.subscription_logistic, subscription.subscription_forest,
                                 subscription.subscription_with_call_counts])
def test_subscription_models(spark, mid_dir, job):
    scored = job(spark, mid_dir)
    test_ids = subscription.subscription_rows(spark, mid_dir).where("side = 'test'").select("contact_id")
    assert sorted(scored.select("contact_id").collect()) == sorted(test_ids.collect())
    assert scored.where(F.col("probability").isNull() | ~F.col("prediction").isin("yes", "no")).count() == 0
    assert _auc(scored) >= 0.80


def test_confusion_agrees_with_predictions(spark, mid_dir):
    scored = subscription.subscription_logistic(spark, mid_dir)
    table = {(r.label, r.prediction): r.n for r in subscription.subscription_confusion(spark, mid_dir).collect()}
    assert sum(table.values()) == scored.count()
    hits = table.get(("yes", "yes"), 0) + table.get(("no", "no"), 0)
    larger = max(sum(n for (lab, _), n in table.items() if lab == c) for c in ("yes", "no"))
    assert hits >= larger


def test_tuned_logistic_table(spark, small_dir):
    rows = subscription.subscription_logistic_tuned(spark, small_dir).collect()
    assert len(rows) == 9 and sum(r.best for r in rows) == 1
    assert all(0.0 <= r.cv_auc <= 1.0 for r in rows)
    best = max(rows, key=lambda r: (r.cv_auc, r.reg_param, -r.max_iter))
    assert best.best


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_duration_roc_and_auc_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(subscription.duration_roc_curve(spark, d), d, ssql.DURATION_ROC_POINTS_SQL, ordered=True)
    assert_same(subscription.duration_auc(spark, d), d, ssql.DURATION_AUC_SQL)


def test_auc_by_brute_force(spark, small_dir):
    _, rows = duckdb_rows(small_dir, "SELECT DISTINCT contact_id, duration, y FROM bank_contacts "
                                     "WHERE duration IS NOT NULL")
    pos = [d for _, d, y in rows if y == "yes"]
    neg = [d for _, d, y in rows if y != "yes"]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    got = subscription.duration_auc(spark, small_dir).first()
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)))
    assert (got.positives, got.negatives) == (len(pos), len(neg))


def test_roc_curve_is_monotone_and_ends_at_one(spark, mid_dir):
    rows = subscription.duration_roc_curve(spark, mid_dir).collect()
    assert [r.threshold for r in rows] == sorted((r.threshold for r in rows), reverse=True)
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(rows, rows[1:]))
    assert rows[-1].fpr == 1.0 and rows[-1].tpr == 1.0


@pytest.mark.parametrize("job", [survival.survival_forest, survival.survival_forest_embarked,
                                 survival.survival_decision_tree])
def test_survival_models(spark, mid_dir, job):
    rows = job(spark, mid_dir).collect()
    total = sum(r.n for r in rows)
    _, n_test = duckdb_rows(mid_dir, "SELECT COUNT(*) FROM passengers_test t JOIN passenger_outcomes o "
                                     "USING (PassengerId)")
    assert total == n_test[0][0]
    assert {r.prediction for r in rows} <= {0, 1}
    assert sum(r.n for r in rows if r.survived == r.prediction) >= 0.78 * total


def test_forest_description(spark, small_dir):
    rows = survival.forest_description(spark, small_dir).collect()
    assert len(rows) == survival.forest_model().getNumTrees()
    assert all(r.nodes >= 1 and "If (" in r.description or r.nodes == 1 for r in rows)


def test_forest_quality_does_not_hinge_on_partitioning(spark, mid_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert _auc(subscription.subscription_forest(spark, mid_dir)) >= 0.80
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_subscription_models_share_test_clients(spark, mid_dir):
    rows = {r.model: r for r in subscription.subscription_model_comparison(spark, mid_dir).collect()}
    n_test = subscription.subscription_rows(spark, mid_dir).where("side = 'test'").count()
    assert set(rows) == {"logistic", "logistic_tuned", "forest"}
    assert len({r.true_positives + r.false_negatives for r in rows.values()}) == 1
    for r in rows.values():
        assert r.true_positives + r.false_positives + r.true_negatives + r.false_negatives == n_test
        assert r.auc > 0.75


def test_survival_follows_from_name_words(spark, mid_dir):
    rows = survival.survival_from_name_words(spark, mid_dir).collect()
    assert len(rows) == spark.read.parquet(f"{mid_dir}/passengers_test.parquet").count()
    assert all(0 <= r.probability <= 1 for r in rows)
    known = [r for r in rows if r.survived is not None]
    assert sum(r.prediction == r.survived for r in known) >= 0.75 * len(known)


def test_converged_fits_stand_for_higher_limits(spark, small_dir, monkeypatch):
    from pyspark.ml.classification import LogisticRegression

    fits, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, rows: fits.append(self.getMaxIter()) or fit(self, rows))
    rows = subscription.subscription_logistic_tuned(spark, small_dir).collect()
    assert len(rows) == 9 and len(fits) < 3 * 9
    for limit in (10, 50):
        assert fits.count(limit) > 0


def test_a_table_kept_for_several_models_stays_kept_after_the_first(spark):
    from tabwise.operators.models import persisted

    rows = spark.range(10).withColumnRenamed("id", "client")
    with persisted(rows):
        with persisted(rows):
            pass
        assert rows.storageLevel.useMemory
    assert not rows.storageLevel.useMemory
