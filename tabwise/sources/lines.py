"""Plain text lines: one record per line, fields taken by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the matching files as a single ``value`` column."""
    return spark.read.text(path)


def drop_header_lines(lines: DataFrame, header: str) -> DataFrame:
    """Remove every line equal to the header, so a header at the top of each file disappears.

    Comparing the whole line, not a prefix, keeps data lines that merely start
    like the header.
    """
    return lines.where(F.col("value") != F.lit(header))


def field(line: Column | str, position: int, sep: str) -> Column:
    """The field at a 0-based position of a line split at ``sep`` (a literal), NULL if absent.

    Quoting is ignored: this is a positional split, as for machine-written logs.
    """
    c = F.col(line) if isinstance(line, str) else line
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.get(F.split(c, pattern, -1), position)


def integer_field(text: Column) -> Column:
    """The text as an int when it is a plain (optionally signed) integer, else NULL."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("int"))
