"""The input tables, stored as one Parquet file (or folder) each under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables this library works on.
TABLES = (
    "page_views",
    "page_names",
    "bank_contacts",
    "bank_birthdates",
    "call_log",
    "passengers_train",
    "passengers_test",
    "passenger_outcomes",
    "street_trees",
)

#: Categorical client columns of the bank campaign tables, in feature order.
BANK_CATEGORICAL = (
    "job", "marital", "education", "default", "housing",
    "loan", "contact", "day_of_week", "poutcome", "y",
)

#: Numeric client columns of bank_contacts; ``age`` is the regression target.
BANK_NUMERIC = (
    "age", "duration", "campaign", "pdays", "previous",
    "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed",
)

#: Numeric predictor columns: the numeric columns without the age target.
BANK_PREDICTORS = BANK_NUMERIC[1:]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; filters and column selections reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_schemas(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """(table_name, position, column_name, data_type) for every column of the input tables.

    Only the Parquet footers are read; ``data_type`` is Spark's short type name
    (``string``, ``int``, ``bigint``, ``double``, ``float``, ``timestamp_ntz``...).
    """
    rows = []
    for name in tables:
        for position, field in enumerate(read_table(spark, data_dir, name).schema.fields, start=1):
            rows.append((name, position, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")
