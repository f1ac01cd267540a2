"""Streaming jobs over call records, in whatever order their files arrive.

* :func:`ingest_calls` keeps one row per call (redeliveries dropped), lower-cases
  the channel and sets calls to unknown clients aside.
* :func:`stream_daily_calls` counts calls per client and day; records arriving
  more than two days after the day ended go to a late output.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwise.runtime import fresh_folder
from tabwise.sources.tables import read_table, table_path
from tabwise.streaming.common import read_stream, run_to_end, write_batch, write_partitioned_batch

CALL_COLUMNS = ["call_id", "contact_id", "call_ts", "duration_s", "channel", "outcome", "agent", "logged_at"]


def known_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contact ids of both campaign tables, flagged as known."""
    ids = (read_table(spark, data_dir, "bank_contacts").select("contact_id")
           .union(read_table(spark, data_dir, "bank_birthdates").select("contact_id")).distinct())
    return ids.withColumn("known", F.lit(True))


def _new_calls(batch: DataFrame, folders: list[str], batch_id: int) -> DataFrame:
    """One row per call of the batch that no other batch has stored in ``folders``.

    Copies of a call start at the same time, so only stored calls of the days in the batch are read.
    """
    days = [r[0] for r in batch.select(F.to_date("call_ts")).distinct().collect()]
    stored = [
        batch.sparkSession.read.schema("call_id bigint, call_date date, batch int").parquet(folder)
        .where((F.col("batch") != batch_id) & F.col("call_date").isin(days))
        .select("call_id")
        for folder in folders
    ]
    return batch.dropDuplicates(["call_id"]).join(reduce(DataFrame.union, stored), "call_id", "left_anti")


def _prepare(spark: SparkSession, folders: list[str], schema: StructType) -> None:
    """Give each folder an empty first part, so that it can be read before any batch is written."""
    for folder in folders:
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/call_date=1970-01-01/batch=-1")


def _store(calls: DataFrame, folder: str, batch_id: int) -> None:
    """Add the batch's calls to ``folder``, partitioned by their day."""
    dated = calls.select(*CALL_COLUMNS, F.to_date("call_ts").alias("call_date"))
    write_partitioned_batch(dated, folder, batch_id, "call_date")


def ingest_calls(spark: SparkSession, source: str, contacts: DataFrame, folder: str,
                 files_per_batch: int | None = None) -> None:
    """Merge new calls into ``folder/calls``; calls to unknown clients go to ``folder/quarantine``.

    A call is stored once, however often and in whatever order its records arrive: each micro-batch
    drops the calls that earlier ones have stored.  Batches write ``batch=<id>`` folders inside those of
    the day with overwrite, so a replayed batch replaces its own output and a restart neither loses nor repeats a
    call.
    """
    schema = spark.read.parquet(source).schema
    folders = [f"{folder}/calls", f"{folder}/quarantine"]
    _prepare(spark, folders, schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Joined per micro-batch as a batch query, so adaptive execution can
        # broadcast a small client list or split a client holding many calls.
        new = _new_calls(batch, folders, batch_id).withColumn("channel", F.lower("channel"))
        checked = new.join(contacts, "contact_id", "left").persist()
        try:
            _store(checked.where(F.col("known")), folders[0], batch_id)
            _store(checked.where(F.col("known").isNull()), folders[1], batch_id)
        finally:
            checked.unpersist()

    run_to_end(read_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(merge)
               .option("checkpointLocation", f"{folder}/_checkpoints/calls"))


def read_calls(spark: SparkSession, folder: str, schema, part: str = "calls") -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{part}").select(*CALL_COLUMNS)


def call_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean call table built by the streaming ingest: one row per call to a known client."""
    folder = fresh_folder(spark, "call_log_ingest")
    source = table_path(data_dir, "call_log")
    ingest_calls(spark, source, known_contacts(spark, data_dir), folder)
    return read_calls(spark, folder, spark.read.parquet(source).schema)


#: A call counts when its record arrives at most this long after its call day ends.
ALLOWED_DELAY = dt.timedelta(hours=48)


def _with_day(rows: DataFrame) -> DataFrame:
    day = F.to_date("call_ts")
    deadline = day.cast("timestamp_ntz") + F.make_interval(hours=F.lit(24 + int(ALLOWED_DELAY.total_seconds() // 3600)))
    return rows.withColumns({"call_date": day, "on_time": F.col("logged_at") <= deadline})


def _daily_totals(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("contact_id", *keys).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("outcome") == "answered", 1)).alias("answered"),
        F.coalesce(F.sum("duration_s"), F.lit(0)).cast("bigint").alias("talk_seconds"))


def stream_daily_calls(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None) -> None:
    """Store calls whose records came in time in ``folder/on_time``, once each, others in ``folder/late``.

    Whether a record is late follows from its own times, not from what arrived before it, so every
    record counts once in whatever order files arrive.
    """
    schema = spark.read.parquet(source).schema
    kept = f"{folder}/on_time"
    _prepare(spark, [kept], schema)

    def store(batch: DataFrame, batch_id: int) -> None:
        dated = _with_day(batch).persist()
        try:
            on_time = dated.where(F.col("on_time")).select(*CALL_COLUMNS)
            _store(_new_calls(on_time, [kept], batch_id), kept, batch_id)
            write_batch(dated.where(~F.col("on_time")).select(*CALL_COLUMNS), f"{folder}/late", batch_id)
        finally:
            dated.unpersist()

    run_to_end(read_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(store)
               .option("checkpointLocation", f"{folder}/_checkpoints/calls"))


def daily_calls(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Calls per client and day over all micro-batches so far."""
    stored = _with_day(read_calls(spark, folder, schema, "on_time"))
    return _daily_totals(stored, "call_date").select("contact_id", "call_date", "calls", "answered", "talk_seconds")


def calls_per_contact_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily call counts per client from the streaming job, late records set aside."""
    folder = fresh_folder(spark, "daily_calls_stream")
    source = table_path(data_dir, "call_log")
    stream_daily_calls(spark, source, folder)
    return daily_calls(spark, folder, spark.read.parquet(source).schema)
