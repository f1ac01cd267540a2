"""Passenger survival study: cleaning, counting and a rule-based yardstick.

``passengers_train`` has the outcome ``Survived``; ``passengers_test`` does not,
and ``passenger_outcomes`` holds the observed outcome of each test passenger.
Statistics used to fill gaps (mean age, most frequent port) come from training
rows only and are applied to both tables.
"""

from __future__ import annotations

from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.operators.clean import ModeImputer
from tabwise.operators.stats import column_modes
from tabwise.sources.tables import read_table


def both_sets(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Training and test passengers in one table, with ``set`` = 'train' or 'test'."""
    train = read_table(spark, data_dir, "passengers_train").select(*columns).withColumn("set", F.lit("train"))
    test = read_table(spark, data_dir, "passengers_test").select(*columns).withColumn("set", F.lit("test"))
    return train.unionByName(test)


def passenger_fillers(train: DataFrame):
    """Fitted fillers: mean age (NULL and NaN skipped) and most frequent port (NULL and '' skipped)."""
    age = Imputer(inputCols=["Age"], outputCols=["age"], strategy="mean").fit(
        train.select(F.col("Age").cast("double").alias("Age")))
    port = ModeImputer(inputCols=["Embarked"], outputCols=["embarked"], missingValues=[""]).fit(train)
    return age, port


def passengers_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both passenger tables with missing age and port filled from training statistics."""
    train = read_table(spark, data_dir, "passengers_train")
    age, port = passenger_fillers(train)
    rows = both_sets(spark, data_dir, "PassengerId", "Age", "Embarked").withColumn("Age", F.col("Age").cast("double"))
    filled = port.transform(age.transform(rows))
    return filled.select("PassengerId", "set", "age", "embarked")


def most_frequent_embarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most common port among training passengers, with its count."""
    train = read_table(spark, data_dir, "passengers_train")
    modes = column_modes(train, ["Embarked"], missing=("",))
    return modes.select(F.col("mode").alias("embarked"), "n")


def name_words(name) -> F.Column:
    """Lower-cased maximal runs of Unicode letters of a name."""
    return F.transform(F.regexp_extract_all(name, F.lit(r"\p{L}+"), 0), lambda w: F.lower(w))


def passenger_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per passenger and word of the name, with the word's count in that name.

    Words are counted inside each row, so no shuffle is needed.
    """
    rows = both_sets(spark, data_dir, "PassengerId", "Name").withColumn("words", name_words(F.col("Name")))
    counted = F.transform(
        F.array_distinct("words"),
        lambda w: F.struct(w.alias("word"), F.size(F.filter("words", lambda x: x == w)).alias("n")),
    )
    return rows.select("PassengerId", F.explode(counted).alias("w")).select("PassengerId", "w.word", "w.n")


def count_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per Sex value in each table."""
    rows = both_sets(spark, data_dir, "Sex")
    return rows.groupBy(F.col("Sex").alias("sex")).agg(
        F.count(F.when(F.col("set") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("set") == "test", 1)).alias("n_test"),
    )


def survival_rate_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training passengers who survived, by ticket class and sex."""
    train = read_table(spark, data_dir, "passengers_train")
    rates = train.groupBy(F.col("Pclass").alias("pclass"), F.col("Sex").alias("sex")).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count(F.when(F.col("Survived") == 1, 1)).alias("survivors"),
    ).withColumn("rate", F.col("survivors") / F.col("passengers"))
    return rates.orderBy("pclass", "sex")


def outcome_counts(predicted: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join predictions to observed outcomes by PassengerId and count (survived, prediction) pairs."""
    joined = predicted.join(outcomes, "PassengerId", "inner")
    return joined.groupBy(F.col("Survived").cast("int").alias("survived"),
                          F.col("prediction").cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))


def survival_sex_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of the rule 'women survive, men do not' on test passengers."""
    test = read_table(spark, data_dir, "passengers_test").select(
        "PassengerId", F.when(F.col("Sex") == "female", 1).otherwise(0).alias("prediction"))
    return outcome_counts(test, read_table(spark, data_dir, "passenger_outcomes"))


def survival_rate_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training passengers who survived per port of embarkation as stored (blank and NULL kept)."""
    train = read_table(spark, data_dir, "passengers_train")
    rates = train.groupBy(F.col("Embarked").alias("embarked")).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count(F.when(F.col("Survived") == 1, 1)).alias("survivors"),
    ).withColumn("rate", F.col("survivors") / F.col("passengers"))
    return rates.orderBy(F.asc_nulls_last("embarked"))
