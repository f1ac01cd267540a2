"""Column names and types of the tables, used to read text files under a fixed schema
or to bring inferred types back to the table's own types."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType(), "double": DoubleType()}


def _schema(columns: str) -> StructType:
    """A schema from 'name type, name type, ...' text (no session needed)."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

#: bank_contacts: one row per client contact of the phone campaign.
BANK_CONTACTS = _schema(
    "contact_id bigint, age int, job string, marital string, education string, default string, "
    "housing string, loan string, contact string, month string, day_of_week string, duration int, "
    "campaign int, pdays int, previous int, poutcome string, emp_var_rate double, cons_price_idx double, "
    "cons_conf_idx double, euribor3m double, nr_employed double, y string")

#: bank_birthdates: the later campaign, with birth dates as text instead of ages.
BANK_BIRTHDATES = _schema(
    "contact_id bigint, job string, marital string, education string, default string, "
    "housing string, loan string, contact string, month string, day_of_week string, duration int, "
    "campaign int, pdays int, previous int, poutcome string, emp_var_rate double, cons_price_idx double, "
    "cons_conf_idx double, euribor3m double, nr_employed double, y string, birth_date string")

#: passengers_test: passengers to score (passengers_train adds Survived after PassengerId).
PASSENGERS_TEST = _schema(
    "PassengerId bigint, Pclass int, Name string, Sex string, Age double, SibSp int, Parch int, "
    "Ticket string, Fare double, Cabin string, Embarked string")

#: Fields of one hourly page-count log line: site, url, views, size.
PAGE_LOG_LINE = _schema("site string, url string, views string, size string")

#: The page list: site, language, readable page name, logged title.
PAGE_LIST = _schema("site string, language string, pagename string, url string")
