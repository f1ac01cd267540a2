"""The street-tree register: species counts, heights and typed columns.

The register stores numbers and dates as text; typing uses strict conversions
that turn bad values into NULL and names the columns that failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.functions.parsing import (
    bad_columns, decimal_number, failed, iso_or_day_first_date, non_negative_int,
)
from tabwise.sources.tables import read_table


def named_species(trees: DataFrame) -> DataFrame:
    """Trees whose species is neither NULL nor the empty string, with ``species`` as stored."""
    return trees.where(F.col("espece").isNotNull() & (F.col("espece") != "")).withColumnRenamed("espece", "species")


def count_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees per named species, in ascending order of species."""
    trees = named_species(read_table(spark, data_dir, "street_trees").select("espece"))
    return trees.groupBy("species").agg(F.count(F.lit(1)).alias("n")).orderBy("species")


def count_by_species_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees per species value as stored, blank and NULL included, NULL last."""
    trees = read_table(spark, data_dir, "street_trees").select(F.col("espece").alias("species"))
    return trees.groupBy("species").agg(F.count(F.lit(1)).alias("n")).orderBy(F.asc_nulls_last("species"))


def height_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees, measured trees (height above 0) and their mean height per named species."""
    trees = named_species(read_table(spark, data_dir, "street_trees").select("espece", "hauteurenm"))
    measured = F.col("hauteurenm") > 0
    return trees.groupBy("species").agg(
        F.count(F.lit(1)).alias("trees"),
        F.count(F.when(measured, 1)).alias("measured"),
        F.avg(F.when(measured, F.col("hauteurenm").cast("double"))).alias("mean_height"),
    )


def street_trees_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed circumference, coordinates and planting date, with the list of columns that failed."""
    trees = read_table(spark, data_dir, "street_trees").select("tree_id", "circonfere", "geom_x_y", "dateplanta")
    parts = F.split(F.col("geom_x_y"), ",")
    two = F.size(parts) == 2
    typed = trees.select(
        "tree_id", "circonfere", "geom_x_y", "dateplanta",
        non_negative_int("circonfere").alias("circumference"),
        F.when(two, decimal_number(parts.getItem(0))).alias("latitude"),
        F.when(two, decimal_number(parts.getItem(1))).alias("longitude"),
        iso_or_day_first_date("dateplanta").alias("planted"),
    )
    flags = bad_columns([
        ("circonfere", failed("circonfere", F.col("circumference"))),
        ("geom_x_y", failed("geom_x_y", F.col("latitude")) | failed("geom_x_y", F.col("longitude"))),
        ("dateplanta", failed("dateplanta", F.col("planted"))),
    ])
    return typed.select("tree_id", "circumference", "latitude", "longitude", "planted", flags.alias("bad_columns"))
