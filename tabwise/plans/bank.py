"""Exploring the bank campaign's client table.

``bank_contacts`` holds one row per client contact; rows that share a
``contact_id`` are exact copies of one contact and count once, so every question
starts from one row per ``contact_id``.  Because copies are exact, removing
duplicate rows over just the columns a question needs gives that: a hash
aggregation (combined map-side) over a scan that reads only those columns.
Values compare exactly: case and trailing spaces make distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.operators.clean import ModeImputer
from tabwise.operators.features import ColumnStandardizer
from tabwise.operators.stats import category_index_map, column_modes
from tabwise.sources.tables import BANK_CATEGORICAL, BANK_NUMERIC, BANK_PREDICTORS, read_table


def contacts(spark: SparkSession, data_dir: str, table: str = "bank_contacts",
             columns: Sequence[str] | None = None) -> DataFrame:
    """One row per contact_id of a bank campaign table, with ``columns`` (all when None)."""
    rows = read_table(spark, data_dir, table)
    if columns is not None:
        rows = rows.select("contact_id", *[c for c in columns if c != "contact_id"])
    return rows.distinct()


def average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the known ages over distinct contacts."""
    return contacts(spark, data_dir, columns=["age"]).agg(F.avg("age").alias("avg_age"))


def distinct_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job values clients have, in ascending code-point order."""
    jobs = read_table(spark, data_dir, "bank_contacts").select("job").where(F.col("job").isNotNull()).distinct()
    return jobs.orderBy("job")


def count_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct contacts per job (NULL is its own group)."""
    return contacts(spark, data_dir, columns=["job"]).groupBy("job").agg(F.count(F.lit(1)).alias("n"))


def average_age_by_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean known age and number of contacts per marital status."""
    return contacts(spark, data_dir, columns=["marital", "age"]).groupBy("marital").agg(
        F.avg("age").alias("avg_age"), F.count(F.lit(1)).alias("n"))


def subscription_rate_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of contacts who subscribed, per job, best-responding jobs first."""
    rates = contacts(spark, data_dir, columns=["job", "y"]).groupBy("job").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count(F.when(F.col("y") == "yes", 1)).alias("subscribed"),
    ).withColumn("rate", F.col("subscribed") / F.col("contacts"))
    return rates.orderBy(F.desc("rate"), F.asc_nulls_last("job"))


def bank_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of the ten numeric client columns, in one aggregation."""
    return contacts(spark, data_dir, columns=BANK_NUMERIC).agg(*[F.avg(c).alias(c) for c in BANK_NUMERIC])


def bank_category_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent known value of each categorical column, with its count."""
    modes = column_modes(contacts(spark, data_dir, columns=BANK_CATEGORICAL), BANK_CATEGORICAL, ("unknown",))
    return modes.select("column_name", "mode", "n")


def flag(column: str):
    """'yes' is true, 'no' is false, anything else (including 'unknown') is NULL."""
    c = F.col(column)
    return F.when(c == "yes", F.lit(True)).when(c == "no", F.lit(False))


def bank_flags_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yes/no/unknown credit flags of each contact as booleans."""
    credit = ("default", "housing", "loan")
    return contacts(spark, data_dir, columns=credit).select(
        "contact_id", *[flag(c).alias(f"{c}_flag") for c in credit])


def approx_age_quartiles_by_marital(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate age quartiles per marital status from mergeable quantile sketches (no sort)."""
    known = contacts(spark, data_dir, columns=["marital", "age"]).where(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return known.groupBy("marital").agg(q.alias("q"), F.count(F.lit(1)).alias("n")).select(
        "marital", F.col("q")[0].cast("int").alias("q1"), F.col("q")[1].cast("int").alias("median"),
        F.col("q")[2].cast("int").alias("q3"), "n")


def bank_unknown_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contact with 'unknown' and NULL categories replaced by the column's mode."""
    categories = contacts(spark, data_dir, columns=BANK_CATEGORICAL)
    return ModeImputer(inputCols=list(BANK_CATEGORICAL)).fit(categories).transform(contacts(spark, data_dir))


def bank_category_index_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category value's frequency rank among the imputed contacts."""
    categories = contacts(spark, data_dir, columns=BANK_CATEGORICAL)
    filled = ModeImputer(inputCols=list(BANK_CATEGORICAL)).fit(categories).transform(categories)
    return category_index_map(filled, BANK_CATEGORICAL)


def bank_numeric_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine numeric predictors of each contact, standardised, one row per contact and column."""
    table = contacts(spark, data_dir, columns=BANK_PREDICTORS)
    scaled = ColumnStandardizer(inputCols=list(BANK_PREDICTORS), outputCols=list(BANK_PREDICTORS)).fit(table)
    wide = scaled.transform(table.select("contact_id", *BANK_PREDICTORS))
    return wide.unpivot(["contact_id"], list(BANK_PREDICTORS), "column_name", "scaled")


def subscription_rate_by_age_band(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Share of contacts who subscribed per age band (``width`` years wide), youngest band first.

    Contacts without an age are left out; a band starts at a multiple of ``width``.
    """
    aged = contacts(spark, data_dir, columns=["age", "y"]).where(F.col("age").isNotNull())
    banded = aged.withColumn("age_band", (F.floor(F.col("age") / width) * width).cast("int"))
    rates = banded.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count(F.when(F.col("y") == "yes", 1)).alias("subscribed"),
    ).withColumn("rate", F.col("subscribed") / F.col("contacts"))
    return rates.orderBy("age_band")
