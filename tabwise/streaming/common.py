"""Shared pieces of the streaming jobs: sources, outputs, running to the end of input.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off.  Outputs are either Spark's file sink (exactly-once through
its commit log) or per-micro-batch folders written with overwrite, so that a
batch replayed after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def watched_path(path: str) -> str:
    """A pattern a file stream can watch: folders are watched as they are, and a
    table stored as a single file is matched by a pattern naming only it."""
    path = path.rstrip("/")
    return path if any(ch in path for ch in "*?[") else f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, taking new files as they appear."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(watched_path(path))


def run_to_end(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write what one micro-batch adds to ``folder``; a replayed batch replaces its own part."""
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def write_partitioned_batch(rows: DataFrame, folder: str, batch_id: int, *columns: str) -> None:
    """Write what one micro-batch adds to ``folder``, partitioned by ``columns`` and then the batch.

    Rows are gathered by ``columns`` so that a task writes few folders; adaptive execution splits only
    the values that are large.  A replayed batch replaces its own parts.
    """
    (rows.hint("rebalance", *map(F.col, columns)).withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns, "batch").parquet(folder))


def latest_version(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The newest ``version=N`` sub-folder of a folder of complete result versions.

    The version is found from the listed file paths, without reading any data,
    and only that version's files are read.
    """
    paths = spark.read.schema(schema).parquet(folder).inputFiles()
    numbers = [int(m.group(1)) for m in (re.search(r"/version=(\d+)/", p) for p in paths) if m]
    if not numbers:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/version={max(numbers)}")
