"""Bank-campaign exploration jobs against DuckDB statements and brute force."""

from __future__ import annotations

import pytest

from tabwise.plans import bank
from tabwise.plans import bank_sql as sql
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (bank.average_age, sql.AVERAGE_AGE_SQL, False),
    (bank.distinct_jobs, sql.DISTINCT_JOBS_SQL, True),
    (bank.count_by_job, sql.CONTACTS_PER_JOB_SQL, False),
    (bank.average_age_by_marital, sql.AGE_BY_MARITAL_SQL, False),
    (bank.subscription_rate_by_job, sql.SUBSCRIPTION_RATE_BY_JOB_SQL, True),
    (bank.bank_numeric_means, sql.NUMERIC_MEANS_SQL, False),
    (bank.bank_category_modes, sql.CATEGORY_MODES_SQL, False),
    (bank.bank_flags_boolean, sql.CREDIT_FLAGS_SQL, False),
    (bank.bank_unknown_imputed, sql.UNKNOWN_CATEGORIES_FILLED_SQL, False),
    (bank.bank_category_index_map, sql.CATEGORY_INDEX_MAP_SQL, False),
    (bank.bank_numeric_scaled, sql.SCALED_PREDICTORS_SQL, False),
    (bank.subscription_rate_by_age_band, sql.SUBSCRIPTION_RATE_BY_AGE_BAND_SQL, True),
]


@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_bank_jobs_match_sql(spark, request, folder, job, statement, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, statement, ordered=ordered)


def test_imputing_twice_equals_once(spark, odd_dir):
    from tabwise.operators.clean import ModeImputer
    from tabwise.sources.tables import BANK_CATEGORICAL

    once = bank.bank_unknown_imputed(spark, odd_dir)
    twice = ModeImputer(inputCols=list(BANK_CATEGORICAL)).fit(once).transform(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_quartiles_within_rank_error(spark, mid_dir):
    got = {r.marital: r for r in bank.approx_age_quartiles_by_marital(spark, mid_dir).collect()}
    _, rows = duckdb_rows(mid_dir, "SELECT marital, age FROM (SELECT DISTINCT * FROM bank_contacts) "
                                   "WHERE age IS NOT NULL")
    by_group: dict[str, list[int]] = {}
    for marital, age in rows:
        by_group.setdefault(marital, []).append(age)
    assert set(got) == set(by_group)
    for marital, ages in by_group.items():
        ages.sort()
        n = len(ages)
        r = got[marital]
        assert r.n == n
        for value, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            lo = ages.index(value)
            hi = n - 1 - ages[::-1].index(value)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_no_python_in_plans(spark, small_dir):
    for job, _, _ in CASES:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_table_schemas_match_sql(spark, request, folder):
    from tabwise.sources.tables import table_schemas
    from tabwise.sources.tables_sql import TABLE_COLUMNS_SQL

    data_dir = request.getfixturevalue(folder)
    assert_same(table_schemas(spark, data_dir), data_dir, TABLE_COLUMNS_SQL)


def test_copies_removed_by_hash_aggregation_over_pruned_scan(spark, small_dir):
    plan = bank.count_by_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert "ReadSchema: struct<contact_id:bigint,job:string>" in plan
