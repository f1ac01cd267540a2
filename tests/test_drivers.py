"""Shuffled columns and what they cost a subscription model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabwise.operators.evaluate import exact_auc
from tabwise.plans import drivers


def test_drivers_of_subscriptions(spark, mid_dir):
    rows = drivers.subscription_drivers(spark, mid_dir).collect()
    assert sorted(r.column_name for r in rows) == sorted([*drivers.CATEGORIES, *drivers.BANK_NUMERIC]) and len(rows) == 20
    assert len({r.base_auc for r in rows}) == 1 and rows[0].base_auc >= 0.85
    assert rows[0].column_name == "duration" and rows[0].auc_drop >= 0.1
    assert rows == sorted(rows, key=lambda r: (-r.auc_drop, r.column_name))


@pytest.mark.parametrize("group_rows", [100, 50_000])
def test_shuffling_keeps_all_values(spark, monkeypatch, group_rows):
    monkeypatch.setattr(drivers, "GROUP_ROWS", group_rows)
    rows = drivers.with_shuffled(spark.range(1000).withColumn("x", F.col("id") * 2), "id", ("x",)).collect()
    assert sorted(r.id for r in rows) == list(range(1000)) and sorted(r.other.x for r in rows) == [2 * i for i in range(1000)]
    assert sum(r.x == r.other.x for r in rows) < 100


def test_areas_equal_the_exact_one(spark):
    scored = spark.range(500).select(F.lit("c").alias("column_name"), (F.col("id") % 50 / 50).alias("score"),
                                     F.when(F.rand(3) < F.col("id") % 50 / 50, 1.0).otherwise(0.0).alias("label"))
    scored = spark.createDataFrame(scored.collect())
    assert drivers.areas_by_column(scored).first().auc == pytest.approx(exact_auc(scored, "score", F.col("label") == 1).first().auc)
    assert drivers.areas_by_column(scored.where("label = 1")).first().auc is None
