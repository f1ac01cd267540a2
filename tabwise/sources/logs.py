"""Hourly page-count log files and the page list, read under fixed schemas.

A log file holds one line per page and site for one hour: ``site url views
size``, space-separated, with no header.  Titles may start with a double quote,
so quoting is switched off and ``"`` is plain data.  The hour a line belongs to
is taken from the file name (``...YYYYMMDD-HHMMSS...``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.sources.delimited import read_delimited
from tabwise.sources.schemas import PAGE_LIST, PAGE_LOG_LINE

#: How the hour appears in a log file's path; folders further up may be dated too, so the last one counts.
HOUR_IN_NAME = r".*([0-9]{8}-[0-9]{6})"


def read_page_logs(spark: SparkSession, pattern: str) -> DataFrame:
    """(site, url, views, size, hour) for every line of the matching log files.

    ``views`` and ``size`` are NULL where the field is not an integer (``-``
    marks a missing count); a title is never turned into NULL, since ``-`` is
    also a real page title.  Identical lines are all kept.
    """
    raw = (spark.read.options(sep=" ", header=False, quote="",
                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
           .schema(PAGE_LOG_LINE).csv(pattern))
    name_hour = F.regexp_extract(F.col("_metadata.file_path"), HOUR_IN_NAME, 1)
    return raw.select(
        "site", "url",
        F.when(F.col("views").rlike(r"^-?[0-9]+$"), F.col("views").try_cast("bigint")).alias("views"),
        F.when(F.col("size").rlike(r"^-?[0-9]+$"), F.col("size").try_cast("bigint")).alias("size"),
        F.to_timestamp_ntz(name_hour, F.lit("yyyyMMdd-HHmmss")).alias("hour"),
    )


def read_page_list(spark: SparkSession, path: str) -> DataFrame:
    """The page list from a headerless tab-separated file: site, language, pagename, url by position."""
    return read_delimited(spark, path, sep="\t", header=False, schema=PAGE_LIST, quote="")
