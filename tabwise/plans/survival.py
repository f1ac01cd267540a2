"""Predicting passenger survival and describing the fitted models.

Features: ticket class, indexed sex and age with gaps filled by the training
mean; optionally the port of embarkation, filled with the training mode and
one-hot encoded.  The label is ``Survived`` itself (0 or 1), so predictions are
survival values, not class indexes.  Test predictions are joined to observed
outcomes on PassengerId and counted per (survived, prediction) pair.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.operators.clean import ModeImputer
from tabwise.operators.models import fit_pipeline
from tabwise.plans.passengers import name_words, outcome_counts
from tabwise.sources.tables import read_table


def feature_stages(with_port: bool = False) -> list:
    stages = [
        Imputer(inputCols=["Age"], outputCols=["age"], strategy="mean"),
        StringIndexer(inputCol="Sex", outputCol="sex_indexed", handleInvalid="keep"),
    ]
    inputs = ["Pclass", "sex_indexed", "age"]
    if with_port:
        stages += [
            ModeImputer(inputCols=["Embarked"], outputCols=["embarked"], missingValues=[""]),
            StringIndexer(inputCol="embarked", outputCol="embarked_indexed", handleInvalid="keep"),
            OneHotEncoder(inputCol="embarked_indexed", outputCol="embarked_encoded", dropLast=True),
        ]
        inputs.append("embarked_encoded")
    return stages + [VectorAssembler(inputCols=inputs, outputCol="features")]


def _prepared(df: DataFrame) -> DataFrame:
    return df.withColumns({"Age": F.col("Age").cast("double"), "Pclass": F.col("Pclass").cast("double")})


def forest_model() -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=30, maxDepth=6, seed=7)


def tree_model() -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=5, seed=7)


def fit_survival(spark: SparkSession, data_dir: str, estimator, with_port: bool = False):
    train = _prepared(read_table(spark, data_dir, "passengers_train")).withColumn(
        "label", F.col("Survived").cast("double"))
    return fit_pipeline(feature_stages(with_port) + [estimator], train)


def _outcomes(spark: SparkSession, data_dir: str, estimator, with_port: bool = False) -> DataFrame:
    model = fit_survival(spark, data_dir, estimator, with_port)
    test = _prepared(read_table(spark, data_dir, "passengers_test"))
    predicted = model.transform(test).select("PassengerId", "prediction")
    return outcome_counts(predicted, read_table(spark, data_dir, "passenger_outcomes"))


def survival_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of a random forest on class, sex and mean-filled age."""
    return _outcomes(spark, data_dir, forest_model())


def survival_forest_embarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of the forest with the mode-filled, one-hot encoded port added."""
    return _outcomes(spark, data_dir, forest_model(), with_port=True)


def survival_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of a single classification tree on the forest's features."""
    return _outcomes(spark, data_dir, tree_model())


def survival_from_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival of each test passenger predicted from the words of the name alone.

    A name becomes one vector of word counts over the training vocabulary; unknown words are
    ignored, and a name without known words gets the chance that the model gives to no words.
    """
    words = F.coalesce(name_words(F.col("Name")), F.array().cast("array<string>")).alias("words")
    train = read_table(spark, data_dir, "passengers_train").select(words, F.col("Survived").cast("double").alias("label"))
    stages = [CountVectorizer(inputCol="words", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1)]
    test = read_table(spark, data_dir, "passengers_test").select("PassengerId", words)
    outcomes = read_table(spark, data_dir, "passenger_outcomes").select(
        "PassengerId", F.col("Survived").cast("int").alias("survived"))
    return fit_pipeline(stages, train).transform(test).join(outcomes, "PassengerId", "left").select(
        "PassengerId", "survived", F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"))


def forest_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted survival forest, one row per tree: weight, depth, node count and its splits as text."""
    forest = fit_survival(spark, data_dir, forest_model()).stages[-1]
    names = ["Pclass", "sex_indexed", "age"]
    rows = []
    for i, (tree, weight) in enumerate(zip(forest.trees, forest.treeWeights)):
        text = tree.toDebugString
        for j, name in enumerate(names):
            text = text.replace(f"feature {j} ", f"{name} ")
        rows.append((i, float(weight), tree.depth, tree.numNodes, text))
    return spark.createDataFrame(rows, "tree int, weight double, depth int, nodes int, description string")
