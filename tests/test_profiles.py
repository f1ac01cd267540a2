"""Column profiles, drift between campaigns, clients to call back and unlisted pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tabwise.plans import calls, calls_sql, pages, profiles, profiles_sql
from tests.oracle import assert_same

PROFILED = {"bank_contacts": ("job", "euribor3m"), "passengers_train": ("Cabin", "Age"), "street_trees": ("espece", "hauteurenm"), "page_views": ("url", "views")}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clients_to_call_back(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(calls.clients_to_call_back(spark, d), d, calls_sql.CLIENTS_TO_CALL_BACK_SQL)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_campaign_drift(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(profiles.campaign_drift(spark, d), d, profiles_sql.CAMPAIGN_DRIFT_SQL)


def test_table_profiles(spark, odd_dir):
    found = profiles.table_profiles(spark, odd_dir, tuple(PROFILED))
    for table, (text, number) in PROFILED.items():
        for column, sql in ((text, profiles_sql.profile_of_text_sql), (number, profiles_sql.profile_of_numbers_sql)):
            assert_same(found.where((F.col("table_name") == table) & (F.col("column_name") == column)), odd_dir, sql(table, column))


def test_profile_of_odd_values(spark):
    nan = float("nan")
    rows = [(" ", 0.0), ("", -0.0), (" Unknown", nan), ("a ", None), ("a", 2.5), (None, 2.5)]  # made up for the test
    table = spark.createDataFrame(rows, "t string, `x.y` double")
    found = {r.column_name: r for r in profiles.column_profiles(table).collect()}
    assert tuple(found["t"])[1:8] == (6, 1, 2, 1, 2, 5, None)
    assert tuple(found["x.y"])[1:] == (6, 2, 0, 0, 0, 2, 0.0, 2.5)
    assert {tuple(r)[1:] for r in profiles.column_profiles(table.limit(0)).collect()} == {(0, 0, 0, 0, 0, 0, None, None)}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
