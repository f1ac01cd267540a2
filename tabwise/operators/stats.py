"""Column statistics computed in one pass over many columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_value(column: str, missing: Sequence[str] = ("unknown",)):
    """The column's value, or NULL where it is NULL or one of the missing markers."""
    c = F.col(column)
    return F.when(c.isNull() | c.isin(*missing), F.lit(None)).otherwise(c) if missing else c


def long_values(df: DataFrame, columns: Sequence[str], name: str = "column_name",
                value: str = "value") -> DataFrame:
    """Unpivot string columns into (column_name, value) rows."""
    return df.select(*columns).unpivot([], list(columns), name, value)


def column_modes(df: DataFrame, columns: Sequence[str],
                 missing: Sequence[str] = ("unknown",)) -> DataFrame:
    """(column_name, mode, n) for each column: the most frequent known value and its count.

    NULL and the missing markers never compete; ties go to the smallest value
    (byte order of UTF-8, which is code-point order).  A column with no known
    value gets mode NULL and n 0.  All columns share one unpivot and one
    aggregation, whose partial counts are combined map-side.
    """
    long = long_values(df.select(*[known_value(c, missing).alias(c) for c in columns]), columns)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    rank_key = F.struct(F.col("value").isNull(), -F.col("n"), F.col("value"))
    modes = counts.groupBy("column_name").agg(
        F.min_by("value", rank_key).alias("mode"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n"),
    )
    # an empty table has no counts, but its columns still get their rows
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(modes, "column_name", "left").select(
        "column_name", "mode", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def category_index_map(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n, category_index): each value's position by frequency, ties by value.

    The same order as ``StringIndexer(stringOrderType="frequencyDesc")``.  The
    window runs over distinct values per column, not over rows.
    """
    counts = (long_values(df, columns)
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))
