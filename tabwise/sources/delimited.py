"""Delimited text: reading with inferred or fixed schemas, writing with headers.

Text written by other tools has its own habits: dotted column names, values
with leading or trailing spaces, quoted fields with doubled quotes, CRLF line
ends, empty fields for NULL.  The readers and writers here set Spark's CSV
options so that such values come back exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_delimited(spark: SparkSession, path: str, sep: str, header: bool = True,
                   schema: StructType | None = None, quote: str = '"') -> DataFrame:
    """Read delimited files; types are inferred from all rows unless a schema is given.

    Quoted fields may hold the separator and doubled quotes; spaces around
    values are kept; empty unquoted fields are NULL.
    """
    reader = spark.read.options(
        sep=sep, header=header, quote=quote, multiLine=False,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="PERMISSIVE",
    )
    if quote:
        reader = reader.option("escape", quote)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).option("samplingRatio", 1.0).csv(path)


def read_keeping_text(spark: SparkSession, path: str, sep: str, target: StructType) -> DataFrame:
    """Read delimited files with inferred types, but every column that ``target`` has as text as it is written.

    Inferring alone would turn a text column of digits into numbers and lose leading zeros.
    """
    text = {f.name for f in target.fields if isinstance(f.dataType, StringType)}
    inferred = read_delimited(spark, path, sep).schema
    fixed = [StructField(f.name, StringType() if f.name.replace(".", "_") in text else f.dataType) for f in inferred.fields]
    return read_delimited(spark, path, sep, schema=StructType(fixed))


def underscore_names(df: DataFrame) -> DataFrame:
    """Replace dots in column names by underscores, so columns can be selected by name."""
    return df.toDF(*[c.replace(".", "_") for c in df.columns])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and bring each to the schema's type.

    Inferred types can be narrower (int for an id column) or wider (date for a
    text column that happens to parse); values that do not convert become NULL.
    """
    return df.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def write_delimited(df: DataFrame, path: str, sep: str, header: bool = True, mode: str = "errorifexists",
                    line_sep: str = "\n", dotted: dict[str, str] | None = None) -> None:
    """Write delimited files with a header line per file.

    Fields holding the separator or a quote are quoted with inner quotes
    doubled, spaces are written as they are and NULL becomes an empty field.
    The default mode refuses an existing path.  ``dotted`` renames columns on
    the way out (for example ``{"emp_var_rate": "emp.var.rate"}``).
    """
    out = df
    if dotted:
        out = df.select(*[F.col(f"`{c}`").alias(dotted.get(c, c)) for c in df.columns])
    (out.write.mode(mode)
        .options(sep=sep, header=header, quote='"', escape='"', lineSep=line_sep,
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, nullValue="")
        .csv(path))
