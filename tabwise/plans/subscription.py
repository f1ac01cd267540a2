"""Predicting whether a client of the later campaign subscribes.

The later campaign records birth dates instead of ages.  Features are the age
in completed years at the as-of date, the frequency indexes of six client
categories, and the call duration; missing numbers are filled with training
means and missing or unseen categories get an index of their own, so every
test client is scored.  Note that ``duration`` is only known after the call and
therefore leaks the outcome; it is kept because the campaign exercise uses it.
Clients are split 80/20 by a hash of contact_id; all statistics come from
training clients.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.functions.dates import DEFAULT_AS_OF
from tabwise.operators.evaluate import exact_auc, outcome_table, roc_curve
from tabwise.operators.features import OrderedIndexes
from tabwise.operators.models import Tuned, cross_validate, fit_pipeline, grid, grid_scores, persisted
from tabwise.operators.split import fold_of, split_side
from tabwise.plans.bank import contacts
from tabwise.plans.birthdates import with_age
from tabwise.plans.calls import calls, with_number_of_calls
from tabwise.runtime import fresh_folder

#: Client categories used as indexed features.
INDEXED = ("job", "marital", "education", "default", "housing", "loan")


def subscription_rows(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per client of the later campaign with age, label, side and fold."""
    rows = with_age(contacts(spark, data_dir, "bank_birthdates", columns=["birth_date", "duration", "y", *INDEXED]), as_of)
    return rows.withColumns({
        "age": F.col("age").cast("double"),
        "duration": F.col("duration").cast("double"),
        "label": F.when(F.col("y") == "yes", 1.0).otherwise(0.0),
        "side": split_side("contact_id"),
        "fold": fold_of("contact_id", 3),
    })


def feature_stages(numeric: Sequence[str] = ("age", "duration")) -> list:
    """Mean-fill numbers, index categories (NULL and unseen get their own index), assemble."""
    filled = [f"{c}_filled" for c in numeric]
    indexed = [f"{c}_indexed" for c in INDEXED]
    return [
        Imputer(inputCols=list(numeric), outputCols=filled, strategy="mean"),
        StringIndexer(inputCols=list(INDEXED), outputCols=indexed,
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        VectorAssembler(inputCols=[filled[0]] + indexed + filled[1:], outputCol="features"),
    ]


def logistic_model(reg_param: float = 0.1, max_iter: int = 50) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)


def forest_model() -> RandomForestClassifier:
    """100 trees of depth 6 on sampled features, leaves of at least 10 clients."""
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100, maxDepth=6,
                                  featureSubsetStrategy="sqrt", minInstancesPerNode=10, maxBins=64, seed=7)


def _predictions(model, test: DataFrame, *extra: str) -> DataFrame:
    scored = model.transform(test)
    return scored.select(
        "contact_id", *extra,
        F.when(F.col("label") == 1.0, "yes").otherwise("no").alias("label"),
        F.when(F.col("prediction") == 1.0, "yes").otherwise("no").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"),
    )


def _fit_and_score(spark, data_dir, *stages) -> DataFrame:
    rows = subscription_rows(spark, data_dir)
    train, test = rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")
    return _predictions(fit_pipeline(feature_stages() + list(stages), train), test)


def subscription_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-regression subscription predictions (regularisation 0.1, 50 iterations) for test clients."""
    return _fit_and_score(spark, data_dir, logistic_model())


def subscription_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest subscription predictions for test clients.

    The category indexes are used as ordered numbers, as in the logistic model;
    as nominal features the trees chase category subsets and score worse on
    held-out clients.
    """
    return _fit_and_score(spark, data_dir, OrderedIndexes(inputCol="features"), forest_model())


def subscription_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of observed against predicted subscription for the logistic model's test clients."""
    return outcome_table(subscription_logistic(spark, data_dir), "label", "prediction")


def subscription_logistic_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold area under ROC of each (reg_param, max_iter) setting on training clients."""
    rows = subscription_rows(spark, data_dir)
    model = logistic_model()
    tuned = _tuned_logistic(model, rows.where(F.col("side") == "train"))
    return grid_scores(spark, tuned, [("reg_param", model.regParam, "double"),
                                      ("max_iter", model.maxIter, "int")], "cv_auc")


def _tuned_logistic(model: LogisticRegression, train: DataFrame) -> Tuned:
    # Grid order settles ties: larger reg_param first, then fewer iterations.
    param_maps = grid([(model.regParam, [1.0, 0.1, 0.01]), (model.maxIter, [10, 50, 100])])
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC", numBins=0)
    return cross_validate(feature_stages(), model, param_maps, evaluator, train)


def write_model_scores(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write what each subscription model says of every test client to ``folder/model=<name>``.

    The models are the logistic one, its best setting from tuning, and the forest; all learn from
    training clients only.
    """
    rows = subscription_rows(spark, data_dir)
    train, test = rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")
    with persisted(train), persisted(test):  # all models use the same clients
        models = {
            "logistic": fit_pipeline(feature_stages() + [logistic_model()], train),
            "logistic_tuned": _tuned_logistic(logistic_model(), train).best_model,
            "forest": fit_pipeline(feature_stages() + [OrderedIndexes(inputCol="features"), forest_model()], train),
        }
        for name, model in models.items():
            _predictions(model, test).write.parquet(f"{folder}/model={name}")


def subscription_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under ROC and the four outcome counts of each subscription model on the same test clients."""
    folder = fresh_folder(spark, "subscription_models")
    write_model_scores(spark, data_dir, folder)
    scored = spark.read.parquet(folder)
    yes, said_yes = F.col("label") == "yes", F.col("prediction") == "yes"
    outcomes = {"true_positives": yes & said_yes, "false_positives": ~yes & said_yes,
                "true_negatives": ~yes & ~said_yes, "false_negatives": yes & ~said_yes}
    counts = scored.groupBy("model").agg(*[F.count(F.when(rows, 1)).alias(name) for name, rows in outcomes.items()])
    areas = [exact_auc(scored.where(F.col("model") == name), "probability", yes).select(F.lit(name).alias("model"), "auc")
             for name in ("logistic", "logistic_tuned", "forest")]
    return reduce(DataFrame.unionByName, areas).join(counts, "model", "left").fillna(0, list(outcomes))


def subscription_with_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model with each client's number of distinct calls added as a feature."""
    rows = with_number_of_calls(subscription_rows(spark, data_dir), calls(spark, data_dir, ["contact_id"]))
    rows = rows.withColumn("calls_feature", F.col("calls").cast("double"))
    train, test = rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")
    stages = feature_stages(("age", "duration", "calls_feature")) + [logistic_model()]
    scored = _predictions(fit_pipeline(stages, train), test, "calls")
    return scored.select("contact_id", "calls", "label", "prediction", "probability")


def _durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts(spark, data_dir, columns=["duration", "y"])


def duration_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of call duration as a subscription score, one per distinct duration."""
    return roc_curve(_durations(spark, data_dir), "duration", F.coalesce(F.col("y") == "yes", F.lit(False)))


def duration_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of call duration as a subscription score."""
    return exact_auc(_durations(spark, data_dir), "duration", F.coalesce(F.col("y") == "yes", F.lit(False)))
