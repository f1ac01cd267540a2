"""Looking at columns before they are cleaned or learned from: their gaps, values and drift."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tabwise.functions.dates import DEFAULT_AS_OF
from tabwise.plans.bank import contacts
from tabwise.plans.birthdates import with_age
from tabwise.sources.tables import BANK_CATEGORICAL, BANK_NUMERIC, TABLES, read_table

#: parts of a numeric column's span whose running totals are added up apart from each other
SPANS = 64


def _comparable(column: Column, kind) -> Column:
    """The value as text, equal for equal values; NaN becomes NULL and -0.0 becomes 0.0."""
    if isinstance(kind, (FloatType, DoubleType)):
        column = F.when(~F.isnan(column), column + F.lit(0).cast(kind))
    return column.cast("string")


def column_profiles(table: DataFrame) -> DataFrame:
    """One row per column: rows, gaps, kinds of text, exact number of distinct values, and numeric range.

    Equal values of a column are counted together first, map-side, so that every question is asked
    once per distinct value, and a value that fills most of the table reaches no task as rows.
    """
    cells = [F.struct(
        F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, StringType)).alias("is_text"),
        _comparable(F.col(f"`{f.name}`"), f.dataType).alias("value"),
        (F.nanvl(F.col(f"`{f.name}`").cast("double"), F.lit(None)) if isinstance(f.dataType, NumericType)
         else F.lit(None).cast("double")).alias("number"),
    ) for f in table.schema.fields]
    values = table.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n")).select("cell.*", "n")
    blank, spaced = F.trim("value") == "", F.col("value").startswith(" ") | F.col("value").endswith(" ")
    kinds = {"blanks": blank, "unknowns": F.lower(F.trim("value")) == "unknown", "padded": spaced & ~blank}
    counts = {"rows": F.lit(True), "nulls": F.col("value").isNull()} | {k: F.col("is_text") & x for k, x in kinds.items()}
    profiles = values.groupBy("column_name").agg(
        *[F.sum(F.when(x, F.col("n"))).alias(name) for name, x in counts.items()],
        F.count("value").alias("distinct_values"), F.min("number").alias("smallest"), F.max("number").alias("largest"),
    )
    names = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")  # also of an empty table
    return names.join(profiles, "column_name", "left").fillna(0, [*counts, "distinct_values"])


def table_profiles(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """The profile of every column of every input table."""
    found = [column_profiles(read_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in tables]
    return reduce(DataFrame.unionByName, found)


def _value_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, earlier, later): how many clients of each campaign have each value."""
    return rows.unpivot(["is_later"], columns, "column_name", "value").groupBy("column_name", "value").agg(
        F.count_if(~F.col("is_later")).alias("earlier"), F.count_if(F.col("is_later")).alias("later"))


def _gap(earlier: str, later: str) -> Column:
    """Difference between two counts as shares of the clients with a known value; NULL if there are none."""
    return F.abs(F.try_divide(F.col(earlier), F.col("earlier_known")) - F.try_divide(F.col(later), F.col("later_known")))


def _totals(counts: DataFrame, known: Column) -> DataFrame:
    sums = [F.coalesce(F.sum(F.when(known, F.col(side)) if only else F.col(side)), F.lit(0)).alias(name)
            for side in ("earlier", "later") for only, name in ((True, f"{side}_known"), (False, f"{side}_all"))]
    return counts.groupBy("column_name").agg(*sums, F.min(F.when(known, F.col("value"))).alias("least"),
                                             F.max(F.when(known, F.col("value"))).alias("most"))


def _text_distances(counts: DataFrame) -> DataFrame:
    known = F.col("value").isNotNull() & (F.col("value") != "unknown")
    totals = _totals(counts, known).drop("least", "most")
    distances = counts.where(known).join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        (F.sum(_gap("earlier", "later")) / 2).alias("distance"))
    return totals.join(distances, "column_name", "left")


def _number_distances(counts: DataFrame) -> DataFrame:
    """The largest gap between the running shares, summed within spans of the values and then over them."""
    known = F.col("value").isNotNull() & ~F.isnan("value")
    totals = _totals(counts, known)
    spans = counts.where(known).join(F.broadcast(totals), "column_name").withColumn(
        "span", F.coalesce(F.width_bucket("value", "least", "most", F.lit(SPANS)), F.lit(0)))
    before = Window.partitionBy("column_name").orderBy("span")  # at most SPANS + 2 rows a column
    sides = ("earlier", "later")
    offsets = spans.groupBy("column_name", "span").agg(*[F.sum(x).alias(x) for x in sides]).select(
        "column_name", "span", *[(F.sum(x).over(before) - F.col(x)).alias(f"{x}_before") for x in sides])
    within = Window.partitionBy("column_name", "span").orderBy("value")
    running = spans.join(F.broadcast(offsets), ["column_name", "span"]).withColumns(
        {f"{x}_so_far": F.sum(x).over(within) + F.col(f"{x}_before") for x in sides})
    distances = running.groupBy("column_name").agg(F.max(_gap("earlier_so_far", "later_so_far")).alias("distance"))
    return totals.drop("least", "most").join(distances, "column_name", "left")


def campaign_drift(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How much the clients of the later campaign differ from those of the earlier one, column by column.

    The distance of text columns is half the sum of the differences between the shares of each value,
    that of numbers the largest difference between the shares of values up to any number.
    """
    text, numbers = [*BANK_CATEGORICAL, "month"], [c for c in BANK_NUMERIC if c != "age"]
    earlier = contacts(spark, data_dir, columns=[*text, *numbers, "age"])
    later = with_age(contacts(spark, data_dir, "bank_birthdates", columns=[*text, *numbers, "birth_date"]), as_of)
    both = earlier.withColumn("is_later", F.lit(False)).unionByName(
        later.select(*earlier.columns).withColumn("is_later", F.lit(True)))
    numeric = both.select("is_later", *[F.col(c).cast("double").alias(c) for c in [*numbers, "age"]])
    found = _text_distances(_value_counts(both, text)).unionByName(_number_distances(_value_counts(numeric, [*numbers, "age"])))
    missing = [(1 - F.try_divide(F.col(f"{x}_known"), F.col(f"{x}_all"))).alias(f"missing_{x}") for x in ("earlier", "later")]
    return found.select("column_name", *missing, "distance").orderBy(F.desc_nulls_last("distance"), "column_name")
