"""Passenger and street-tree jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from tabwise.plans import passengers, trees
from tabwise.plans import passengers_sql as psql
from tabwise.plans import trees_sql as tsql
from tests.oracle import assert_same

CASES = [
    (passengers.passengers_cleaned, psql.PASSENGERS_FILLED_SQL, False),
    (passengers.most_frequent_embarked, psql.MOST_COMMON_PORT_SQL, False),
    (passengers.passenger_name_words, psql.NAME_WORD_COUNTS_SQL, False),
    (passengers.count_by_sex, psql.PASSENGERS_BY_SEX_SQL, False),
    (passengers.survival_rate_by_class_sex, psql.SURVIVAL_RATE_BY_CLASS_SEX_SQL, True),
    (passengers.survival_sex_baseline, psql.WOMEN_SURVIVE_OUTCOMES_SQL, False),
    (passengers.survival_rate_by_port, psql.SURVIVAL_RATE_BY_PORT_SQL, True),
    (trees.count_by_species, tsql.TREES_PER_SPECIES_SQL, True),
    (trees.count_by_species_all, tsql.TREES_PER_SPECIES_VALUE_SQL, True),
    (trees.height_by_species, tsql.HEIGHT_BY_SPECIES_SQL, False),
    (trees.street_trees_typed, tsql.TYPED_TREES_SQL, False),
]


@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, folder, job, statement, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, statement, ordered=ordered)


def test_name_words_on_odd_names(spark):
    # Names made up for the test: quotes, a nickname, accents, digits and padding.
    rows = [(1, ' O\'Brien, Mr. "Jack" Łukasz  Łukasz '), (2, "123 ..."), (3, "Ünal-Ünal, Mme. Zoë")]
    df = spark.createDataFrame(rows, "PassengerId long, Name string")
    words = passengers.name_words(df["Name"])
    got = {r.PassengerId: r.w for r in df.select("PassengerId", words.alias("w")).collect()}
    assert got[1] == ["o", "brien", "mr", "jack", "łukasz", "łukasz"]
    assert got[2] == []
    assert got[3] == ["ünal", "ünal", "mme", "zoë"]
