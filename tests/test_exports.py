"""Exports replace their earlier version whole, and nothing else."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tabwise.sources.exports import replace_export

ANOTHER_RUN = """
import sys
from pyspark.sql import SparkSession
from tabwise.sources.exports import replace_export
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
replace_export(spark.range(3), sys.argv[1])
"""


def test_another_process_replaces_the_export(spark, tmp_path):
    folder = f"{tmp_path}/numbers"
    assert replace_export(spark.range(10), folder) is None
    subprocess.run([sys.executable, "-c", ANOTHER_RUN, folder], check=True, cwd=os.getcwd(), capture_output=True)
    assert sorted(r.id for r in spark.read.parquet(folder).collect()) == [0, 1, 2]
    earlier = replace_export(spark.read.parquet(folder).where("id > 0"), folder)
    assert spark.read.parquet(folder).count() == 2 and spark.read.parquet(earlier).count() == 3


def test_failed_export_leaves_the_earlier_one(spark, tmp_path):
    folder = f"{tmp_path}/numbers"
    replace_export(spark.range(10), folder)
    with pytest.raises(Exception, match="made up"):
        replace_export(spark.range(5).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id")), folder)
    assert spark.read.parquet(folder).count() == 10


def test_foreign_folders_are_refused(spark, tmp_path):
    folder = f"{tmp_path}/foreign"
    spark.range(4).write.parquet(folder)
    with pytest.raises(FileExistsError):
        replace_export(spark.range(10), folder)
    assert spark.read.parquet(folder).count() == 4 and os.listdir(tmp_path) == ["foreign"]
