"""Contiguous shards of nearly equal size in bytes.

Rows are put in order once, as range partitions of a stored table.  The total of each partition
then tells where its rows lie in the whole, so that only partitions that a cut falls into need
running sums, and these over sizes alone.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwise.llm.packed import bucket_count
from tabwise.runtime import fresh_folder

#: a stored row's place is its partition in the upper bits and its position in the lower ones
PLACE_BITS = 33


def text_bytes(text: str = "text", per_row: int = 8) -> Column:
    """UTF-8 bytes of a text and ``per_row`` more; NULL texts have none of their own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + per_row).cast("long")


def _stored_in_order(rows: DataFrame, size: Column, order: tuple[str, ...]) -> DataFrame:
    """``rows`` as a stored table of ``row``, ``size``, ``place`` and ``part``, sorted by place.

    Rows that are equal in ``order`` may be spread over partitions, so none grows with a common key.
    """
    spark, keys = rows.sparkSession, [F.col(f"row.{name}") for name in order]
    placed = (
        rows.select(F.struct("*").alias("row"), size.alias("size"), F.monotonically_increasing_id().alias("read"))
        .repartitionByRange(bucket_count(spark), *keys, "read")
        .sortWithinPartitions(*keys, "read")
        .select("row", "size", F.monotonically_increasing_id().alias("place"))
    )
    folder = fresh_folder(spark, "ordered-rows")
    placed.write.parquet(folder)
    return spark.read.schema(placed.schema).parquet(folder).withColumn("part", F.shiftright("place", PLACE_BITS))


def _shard_at(middle: str, shards: int) -> Column:
    """The shard that a point lies in, given twice its distance in bytes from the start."""
    return F.expr(f"least({shards} - 1, {middle} * {shards} div (2 * greatest(total, 1)))").cast("int")


def _stretches(stored: DataFrame, shards: int) -> DataFrame:
    """For each partition the stretches of rows that go to one shard, in order.

    A stretch has the place it starts at, its shard, and the rows of that shard before it.
    """
    in_order = Window.orderBy("part")  # over one row for each partition
    everything = Window.partitionBy()
    parts = (
        stored.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .withColumn("before", F.sum("bytes").over(in_order) - F.col("bytes"))
        .withColumn("total", F.sum("bytes").over(everything))
        .withColumn("shard", _shard_at("(2 * before)", shards))
        .withColumn("last_shard", _shard_at("(2 * (before + bytes))", shards))
    )
    whole = parts.where("shard = last_shard").select(
        "part", F.shiftleft("part", PLACE_BITS).alias("first"), "shard", "n"
    )
    cut = F.broadcast(parts.where("shard < last_shard").select("part", "before", "total"))
    earlier = F.sum("size").over(Window.partitionBy("part").orderBy("place")) - F.col("size")
    divided = (
        stored.select("part", "place", "size")
        .join(cut, "part")
        .withColumn("before", F.col("before") + earlier)
        .withColumn("shard", _shard_at("(2 * before + size)", shards))
        .groupBy("part", "shard")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
    )
    ahead = F.sum("n").over(Window.partitionBy("shard").orderBy("first")) - F.col("n")
    return (
        whole.unionByName(divided)
        .withColumn("ahead", ahead)
        .groupBy("part")
        .agg(F.sort_array(F.collect_list(F.struct("first", "shard", "ahead"))).alias("stretches"))
    )


def balanced_shards(
    rows: DataFrame, shards: int, size: Column | None = None, order: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0) added.

    In the order of ``order`` (NULL first), each shard holds a run of rows whose ``size`` adds up to
    nearly the same: a row goes where its middle lies, so a shard misses its target by less than
    one row at each end, and a row larger than a target can leave shards empty.  ``size`` is a whole
    number from 0, by default that of :func:`text_bytes`.  Repeated rows each get a slot; rows that
    are equal in ``order`` follow the order in which they were read.  Columns named ``shard`` or
    ``slot`` are replaced.  An empty table stays empty.
    """
    kept = rows.drop("shard", "slot")
    stored = _stored_in_order(kept, text_bytes() if size is None else size, order)
    # at most one row for each partition, whose arrays have one entry for each shard that starts there and one more
    found = stored.join(F.broadcast(_stretches(stored, shards)), "part").withColumn(
        "stretch", F.element_at(F.filter("stretches", lambda x: x["first"] <= F.col("place")), -1)
    )
    slot = F.col("stretch.ahead") + F.col("place") - F.col("stretch.first")
    return found.select("row.*", F.col("stretch.shard").alias("shard"), slot.alias("slot"))


def write_shards(rows: DataFrame, folder: str, shards: int) -> None:
    """Write ``rows`` as Parquet files, in one folder ``shard=N`` for each shard.

    Each task writes the stretches that it holds, so rows are not moved again.
    """
    balanced_shards(rows, shards).write.partitionBy("shard").parquet(folder)
