"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.runtime import fresh_folder


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node is connected with.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and loops don't matter.
    Returns ``node`` and ``component`` for every node with an edge to another one.  Each round links
    nodes to the least of their neighbours, first among larger nodes, then among smaller ones, until
    all links lead to the least node of a component; rounds grow with the logarithm of the size.
    """
    spark, before = edges.sparkSession, None
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    while True:
        folder = fresh_folder(spark, "components")
        links.distinct().write.parquet(folder)
        links = spark.read.parquet(folder)
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = (
            larger.join(least, "a")
            .where("b != m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionAll(least.select("a", F.col("m").alias("b")))
        )
