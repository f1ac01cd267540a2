"""Exports that take the place of their earlier version.

An export's folder carries a marker file, which readers of Parquet skip.  Only folders with that
marker are replaced, so a path that holds anything else is refused.  Nothing is deleted: the earlier
version stays beside the new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_tabwise_export"


def _path(spark: SparkSession, name: str):
    return spark._jvm.org.apache.hadoop.fs.Path(name)


def replace_export(rows: DataFrame, folder: str) -> str | None:
    """Write ``rows`` as Parquet to ``folder``, in place of an earlier export there.

    The files are complete before the folder changes hands by renaming, so a failed run leaves the
    earlier version.  That version is kept as ``<folder>.replaced-<id>``, whose path is returned
    (None if there was none); remove it when no reader needs it.  A folder that is not an export
    raises ``FileExistsError`` and stays as it is.
    """
    spark, folder, run = rows.sparkSession, folder.rstrip("/"), uuid.uuid4().hex
    place, new, earlier = (_path(spark, x) for x in (folder, f"{folder}.new-{run}", f"{folder}.replaced-{run}"))
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())

    def refuse_foreign() -> None:
        if files.exists(place) and not files.exists(_path(spark, f"{folder}/{MARKER}")):
            raise FileExistsError(f"{folder} exists and is not an export, so it is not replaced")

    refuse_foreign()
    rows.write.parquet(new.toString())
    files.create(_path(spark, f"{new.toString()}/{MARKER}"), False).close()
    refuse_foreign()  # writing can take long
    replaces = files.exists(place)
    if replaces and not files.rename(place, earlier):
        raise OSError(f"{folder} could not be moved aside; the new version is in {new.toString()}")
    if not files.rename(new, place):
        if replaces:
            files.rename(earlier, place)
        raise OSError(f"{new.toString()} could not be moved to {folder}")
    return earlier.toString() if replaces else None
