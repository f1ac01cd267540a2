"""Jobs that read or write files: extracts as delimited text, exports, the feature table.

Readers take the path of the files; writers take the folder to write.  The
``(spark, data_dir)`` jobs that export write into a fresh folder under the
session's shared checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os
import zlib

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tabwise.functions.dates import DEFAULT_AS_OF, years_before
from tabwise.operators.features import encoded_feature_stages
from tabwise.operators.models import fit_pipeline
from tabwise.plans.bank import contacts
from tabwise.plans.trees import count_by_species
from tabwise.runtime import checkpoint_root, fresh_folder
from tabwise.sources.delimited import conform, read_delimited, read_keeping_text, underscore_names, write_delimited
from tabwise.sources.exports import replace_export
from tabwise.sources.lines import drop_header_lines, field, integer_field, read_lines
from tabwise.sources.schemas import BANK_BIRTHDATES, BANK_CONTACTS, PASSENGERS_TEST
from tabwise.sources.tables import BANK_CATEGORICAL, BANK_PREDICTORS, read_table

#: Indicator columns whose names are spelled with dots in the campaign's text extracts.
DOTTED_INDICATORS = {
    "emp_var_rate": "emp.var.rate",
    "cons_price_idx": "cons.price.idx",
    "cons_conf_idx": "cons.conf.idx",
    "nr_employed": "nr.employed",
}


def load_bank_extract(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """The client extract from ';'-separated files with a header, typed as bank_contacts.

    With ``infer`` the types are inferred from the text (one extra pass) and then
    brought to the table's types; without it the table's schema is applied directly.
    Dotted indicator names become underscored.
    """
    if not infer:
        header_names = [DOTTED_INDICATORS.get(f.name, f.name) for f in BANK_CONTACTS.fields]
        raw = read_delimited(spark, path, ";", schema=_renamed(BANK_CONTACTS, header_names))
        return underscore_names(raw)
    return conform(underscore_names(read_keeping_text(spark, path, ";", BANK_CONTACTS)), BANK_CONTACTS)


def _renamed(schema: StructType, names: list[str]) -> StructType:
    return StructType([StructField(n, f.dataType, True) for n, f in zip(names, schema.fields)])


def load_campaign_extract(spark: SparkSession, path: str) -> DataFrame:
    """The later campaign from ';'-separated files with a header; birth dates stay text as written."""
    return conform(underscore_names(read_keeping_text(spark, path, ";", BANK_BIRTHDATES)), BANK_BIRTHDATES)


def load_passengers(spark: SparkSession, path: str) -> DataFrame:
    """Passengers from ','-separated files with a header (CRLF or LF), quoted names with doubled quotes."""
    return conform(read_keeping_text(spark, path, ",", PASSENGERS_TEST), PASSENGERS_TEST)


def average_age_of_lines(spark: SparkSession, path: str, header: str, sep: str = ";",
                         age_position: int = 1) -> DataFrame:
    """Number of data lines and mean of the age field, from raw lines of many files.

    Every file's header line is dropped; ``age`` is the field at ``age_position``,
    counted where it is an integer.
    """
    lines = drop_header_lines(read_lines(spark, path), header)
    age = integer_field(field("value", age_position, sep))
    return lines.agg(F.count(F.lit(1)).alias("lines"), F.avg(age).alias("avg_age"))


def export_birth_dates(df: DataFrame, path: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the extract with ``birth_date`` (as_of minus age years) in place of age; return it read back.

    Files are ';'-separated with a header; an existing path is refused.
    """
    out = df.select(*[c for c in df.columns if c != "age"], years_before("age", as_of).alias("birth_date"))
    write_delimited(out, path, ";")
    return read_delimited(df.sparkSession, path, ";", schema=out.schema)


def birth_date_export(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The whole client table, copies kept, exported with birth dates instead of ages."""
    return export_birth_dates(read_table(spark, data_dir, "bank_contacts"), fresh_folder(spark, "birth_dates"), as_of)


def export_species_counts(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write the per-species tree counts as Parquet and return them read back.

    They take the place of an earlier export in ``folder``, also one of another run; a folder that
    holds anything else is refused (see :func:`tabwise.sources.exports.replace_export`).
    """
    replace_export(count_by_species(spark, data_dir), folder)
    return spark.read.parquet(folder)


def count_by_species_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-species tree counts in the export folder of this data folder, read back.

    Each run replaces the export of the one before.
    """
    name = f"{os.path.basename(data_dir.rstrip('/'))}-{zlib.crc32(data_dir.rstrip('/').encode()):08x}"
    return export_species_counts(spark, data_dir, f"{checkpoint_root(spark)}/tabwise/exports/species_counts/{name}")


def feature_table(table: DataFrame) -> DataFrame:
    """(contact_id, features, age_label) with features fitted on the whole given table.

    One-hot blocks of the ten categories (k-1 slots each, missing values filled
    with the mode) followed by the nine standardised numbers.
    """
    model = fit_pipeline(encoded_feature_stages(BANK_CATEGORICAL, BANK_PREDICTORS, unseen="error"), table)
    return model.transform(table).select(
        "contact_id", vector_to_array("features").alias("features"), F.col("age").cast("double").alias("age_label"))


def write_feature_table(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Build the feature table of the client extract, store it as Parquet and return it read back."""
    feature_table(contacts(spark, data_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def bank_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready feature table, stored in a fresh folder and read back."""
    return write_feature_table(spark, data_dir, fresh_folder(spark, "feature_table"))
