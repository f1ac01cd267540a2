"""Which client attributes a subscription model relies on.

A column matters as much as the model's ranking of held-out clients suffers when that column's
values are dealt out among them at random.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.operators.features import encoded_feature_stages
from tabwise.operators.models import fit_pipeline
from tabwise.operators.split import split_side
from tabwise.plans.bank import contacts
from tabwise.sources.tables import BANK_CATEGORICAL, BANK_NUMERIC

CATEGORIES = (*[c for c in BANK_CATEGORICAL if c != "y"], "month")

#: rows that exchange values with each other, so that no task orders more than about this many
GROUP_ROWS = 50_000

#: digits of a score; each column then has at most 10 to this power scores to order
SCORE_DIGITS = 5


def with_shuffled(rows: DataFrame, key: str, columns: tuple[str, ...], name: str = "other") -> DataFrame:
    """Add a struct of ``columns`` taken from another row, each row giving its values once.

    Rows meet by hash of the unique ``key`` in groups of about ``GROUP_ROWS``; within a group, the
    receiving and the giving order are two independent random orders.
    """
    groups = rows.count() // GROUP_ROWS + 1
    group = F.pmod(F.xxhash64(F.lit("group"), key), F.lit(groups)).alias("_group")

    def placed(kind: str):
        order = Window.partitionBy("_group").orderBy(F.xxhash64(F.lit(kind), key), key)
        return F.row_number().over(order).alias("_place")

    receiving = rows.select("*", group).select("*", placed("receives"))
    giving = rows.select(key, group, F.struct(*columns).alias(name)).select("_group", placed("gives"), name)
    return receiving.join(giving, ["_group", "_place"]).drop("_group", "_place")


def areas_by_column(scored: DataFrame) -> DataFrame:
    """(column_name, auc) of rows with ``column_name``, ``score`` and ``label`` (1.0 or 0.0).

    The area is the chance that a positive outscores a negative, ties counting half; NULL if a class
    is empty.
    """
    counts = scored.groupBy("column_name", F.round("score", SCORE_DIGITS).alias("score")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    above = F.sum("pos").over(Window.partitionBy("column_name").orderBy(F.desc("score"))) - F.col("pos")
    wins = F.col("neg") * (above + F.col("pos") / 2)
    sums = counts.withColumn("wins", wins).groupBy("column_name").agg(
        F.sum("wins").alias("wins"), (F.sum("pos").cast("double") * F.sum("neg")).alias("pairs"))
    return sums.select("column_name", F.try_divide("wins", "pairs").alias("auc"))


def subscription_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse a logistic model ranks test clients when one of their attributes is shuffled.

    The model learns from training clients once and scores every test client once as they are and
    once for each shuffled column, all in one pass.
    """
    columns = (*CATEGORIES, *BANK_NUMERIC)
    rows = contacts(spark, data_dir).withColumn("label", F.coalesce(F.col("y") == "yes", F.lit(False)).cast("double"))
    side = split_side("contact_id")
    model = fit_pipeline([*encoded_feature_stages(CATEGORIES, BANK_NUMERIC, unseen="mode"),
                          LogisticRegression(labelCol="label", regParam=0.01)], rows.where(side == "train"))
    test = with_shuffled(rows.where(side == "test").select("contact_id", "label", *columns), "contact_id", columns)
    varied = test.withColumn("column_name", F.explode(F.array(F.lit(""), *map(F.lit, columns))))
    cases = varied.withColumns({c: F.when(F.col("column_name") == c, F.col(f"other.{c}")).otherwise(F.col(c)) for c in columns})
    scored = model.transform(cases.drop("other")).select("column_name", "label", vector_to_array("probability")[1].alias("score"))
    names = spark.createDataFrame([(c,) for c in ("", *columns)], "column_name string")
    base = F.max(F.when(F.col("column_name") == "", F.col("auc"))).over(Window.partitionBy())  # over one row for each column
    areas = names.join(areas_by_column(scored), "column_name", "left").withColumn("base_auc", base)
    return areas.where("column_name != ''").select(
        "column_name", "base_auc", (F.col("base_auc") - F.col("auc")).alias("auc_drop")).orderBy(F.desc("auc_drop"), "column_name")
