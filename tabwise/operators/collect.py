"""Gathering many values per key without moving every row into one group.

A single page or client can hold a large share of all rows.  Instead of
``collect_list`` over raw rows, values are first counted per (key, value) --
Spark combines those counts map-side before the shuffle -- and the sorted list
is rebuilt from (value, count) pairs, so the per-key work grows with the number
of distinct values, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys..., value, n): how often each value occurs per key, NULL values included."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))


def sorted_values_from_counts(value: str, count: str = "n") -> Column:
    """Aggregate expression: all non-NULL values, repeated by their counts, ascending.

    Use over the output of :func:`value_counts` grouped by the keys.  Keys whose
    values are all NULL get an empty array.
    """
    pairs = F.sort_array(
        F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col(count).alias("c"))))
    )
    return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["c"].cast("int"))))


def group_values(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """One row per key with the ascending list of all its non-NULL values (repeats kept)."""
    counted = value_counts(df.select(*keys, value), keys, value)
    return counted.groupBy(*keys).agg(sorted_values_from_counts(value).alias(out))


def cogroup(left: DataFrame, right: DataFrame, keys: Sequence[str],
            left_value: str, right_value: str,
            left_out: str, right_out: str) -> DataFrame:
    """Both sides' values per key, with an empty list where a side has no row.

    Each side is grouped on the keys first, so the full outer join that follows
    meets at most one row per key and side.
    """
    lhs = group_values(left, keys, left_value, left_out)
    rhs = group_values(right, keys, right_value, right_out)
    joined = lhs.join(rhs, list(keys), "full")
    return joined.select(
        *keys,
        F.coalesce(F.col(left_out), F.array().cast(lhs.schema[left_out].dataType)).alias(left_out),
        F.coalesce(F.col(right_out), F.array().cast(rhs.schema[right_out].dataType)).alias(right_out),
    )
