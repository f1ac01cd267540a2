"""Streaming jobs over hourly page-view logs arriving in load order.

* :func:`ingest_page_views` appends good log rows to a table partitioned by
  hour and sets rows without a view count or size aside.
* :func:`stream_topic_totals` keeps the per-language topic totals complete as
  rows arrive; late rows count whenever they come.
* :func:`stream_hourly_site_totals` adds up each (site, hour); rows arriving more
  than a day after the hour ended go to a late-rows output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tabwise.plans.pages import PAGE_KEY, topic_pages
from tabwise.runtime import fresh_folder
from tabwise.sources.tables import table_path
from tabwise.streaming.common import latest_version, read_stream, run_to_end, write_batch, write_partitioned_batch

LOG_COLUMNS = ["site", "url", "views", "size", "hour", "loaded_at"]

TOTALS_SCHEMA = StructType([StructField("language", StringType()), StructField("pagename", StringType()),
                            StructField("total_views", LongType())])


def ingest_page_views(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None) -> None:
    """Append the log's rows to ``folder/log``, partitioned by ``part`` and hour.

    ``part`` is 'good' for rows with views and size and 'quarantine' for others, so one pass writes
    both.  Progress lives in ``folder/_checkpoints``; rerunning resumes.
    """
    schema = spark.read.parquet(source).schema
    good = F.col("views").isNotNull() & F.col("size").isNotNull()
    rows = read_stream(spark, source, schema, files_per_batch).withColumn(
        "part", F.when(good, "good").otherwise("quarantine"))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_partitioned_batch(batch, f"{folder}/log", batch_id, "part", "hour")

    run_to_end(rows.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/_checkpoints/log"))


def read_ingested(spark: SparkSession, folder: str, schema: StructType, part: str = "good") -> DataFrame:
    """The committed rows of one part of the ingested log, columns in log order."""
    stored = StructType([*schema.fields, StructField("part", StringType())])
    return spark.read.schema(stored).parquet(f"{folder}/log").where(F.col("part") == part).select(*LOG_COLUMNS)


def page_views_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the page-view log as a stream; return the good rows of the hour-partitioned table."""
    folder = fresh_folder(spark, "page_views_ingest")
    source = table_path(data_dir, "page_views")
    ingest_page_views(spark, source, folder)
    return read_ingested(spark, folder, spark.read.parquet(source).schema)


def stream_topic_totals(spark: SparkSession, source: str, pages: DataFrame, folder: str,
                        files_per_batch: int | None = None) -> None:
    """Maintain total views per (language, pagename) of the topic pages as log rows arrive.

    The page list is a fixed lookup joined to each micro-batch.  Every batch
    writes the complete result as ``folder/result/version=<batch>``.
    """
    schema = spark.read.parquet(source).schema
    matched = read_stream(spark, source, schema, files_per_batch).select(*PAGE_KEY, "views").join(pages, PAGE_KEY)
    totals = matched.groupBy("language", "pagename").agg(F.sum("views").alias("total_views"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/result/version={batch_id}")

    run_to_end(totals.writeStream.outputMode("complete").foreachBatch(publish)
               .option("checkpointLocation", f"{folder}/_checkpoints/totals"))


def read_topic_totals(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_version(spark, f"{folder}/result", TOTALS_SCHEMA)
    return latest.orderBy(F.desc_nulls_last("total_views"), "language", "pagename")


def page_views_by_language_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-language topic totals kept by a streaming job over the page-view log."""
    folder = fresh_folder(spark, "topic_totals_stream")
    stream_topic_totals(spark, table_path(data_dir, "page_views"), topic_pages(spark, data_dir), folder)
    return read_topic_totals(spark, folder)


#: A row is on time when it arrives at most this long after its hour ends.
ALLOWED_DELAY_HOURS = 24


def _on_time(hours: int = ALLOWED_DELAY_HOURS):
    return F.col("loaded_at") <= F.col("hour") + F.make_interval(hours=F.lit(hours + 1))


def _hourly_totals(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("site", *keys).agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
        F.count(F.lit(1)).alias("rows"))


def stream_hourly_site_totals(spark: SparkSession, source: str, folder: str,
                              files_per_batch: int | None = None) -> None:
    """Add up the views of each site and hour as log rows arrive, in whatever order.

    Each micro-batch writes its sums of rows on time to ``folder/sums``; rows arriving more than a
    day after their hour ended go to ``folder/late``.  Whether a row is late follows from its own
    times, so every row reaches exactly one of the two, and no state grows with the history.

    Once the log has rows that arrived later than a day after an hour ended, the hour is closed: its
    totals are appended to ``folder/closed``, once.  Rows on time whose file came only after that
    still count in the sums.
    """
    schema = spark.read.parquet(source).schema

    def close_hours(arrived: DataFrame, batch_id: int) -> None:
        """Append the hours whose day has passed since the batch before; ``clock`` keeps how far each batch came."""
        before = None
        if batch_id:
            before = spark.read.schema("latest timestamp_ntz").parquet(f"{folder}/clock/batch={batch_id - 1}").first()["latest"]
        now = max((x for x in (before, arrived.first()["latest"]) if x is not None), default=None)
        write_batch(spark.createDataFrame([(now,)], "latest timestamp_ntz"), f"{folder}/clock", batch_id)
        deadline = F.col("hour") + F.make_interval(hours=F.lit(ALLOWED_DELAY_HOURS + 1))
        day_after = F.date_add("day", 3).cast("timestamp_ntz")  # later than the deadline of each of its hours
        passed = deadline < F.lit(now).cast("timestamp_ntz")
        if before is not None:
            passed &= (deadline >= F.lit(before).cast("timestamp_ntz")) & (day_after >= F.lit(before).cast("timestamp_ntz"))
        write_batch(_added_up(_stored_sums(spark, folder).where(passed)), f"{folder}/closed", batch_id)

    def add(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sums = _hourly_totals(batch.where(_on_time()), "hour").withColumn("day", F.to_date("hour"))
            write_partitioned_batch(sums, f"{folder}/sums", batch_id, "day")
            write_batch(batch.where(~_on_time()), f"{folder}/late", batch_id)
            close_hours(batch.agg(F.max("loaded_at").alias("latest")), batch_id)
        finally:
            batch.unpersist()

    run_to_end(read_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(add)
               .option("checkpointLocation", f"{folder}/_checkpoints/sums"))


def _stored_sums(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("site string, hour timestamp_ntz, views bigint, rows bigint, day date").parquet(f"{folder}/sums")


def _added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy("site", "hour").agg(F.sum("views").alias("views"), F.sum("rows").alias("rows"))


def hourly_site_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Views and rows per site and hour over all micro-batches so far."""
    return _added_up(_stored_sums(spark, folder))


def closed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The totals of hours that have been closed, each appended once."""
    columns = "site string, hour timestamp_ntz, views bigint, rows bigint"
    return spark.read.schema(columns).parquet(f"{folder}/closed").select("site", "hour", "views", "rows")


def hourly_views_by_site_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly view totals per site from the streaming job, late rows set aside."""
    folder = fresh_folder(spark, "hourly_site_stream")
    stream_hourly_site_totals(spark, table_path(data_dir, "page_views"), folder)
    return hourly_site_totals(spark, folder)
