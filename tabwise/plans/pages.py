"""Questions about hourly page-view logs and the list of topic pages.

``page_views`` holds one row per line of an hourly log: views of one page of one
site in one hour.  ``page_names`` lists the topic page in each language.  A log
row belongs to a topic page when both ``site`` and ``url`` are equal exactly --
case-sensitive, with no decoding or trimming.  Identical log rows are separate
counts and are never deduplicated; exact copies in the page list count once.

The page list is small and is joined without a hint: Spark broadcasts it when
its estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a shuffled join otherwise, with adaptive execution splitting a hot site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.functions.parsing import plain_title
from tabwise.operators.collect import cogroup, sorted_values_from_counts, value_counts
from tabwise.sources.tables import read_table

#: The two columns that identify a page in both tables.
PAGE_KEY = ["site", "url"]


def topic_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page list with exact copies removed."""
    return read_table(spark, data_dir, "page_names").select("site", "language", "pagename", "url").distinct()


def matched_views(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Log rows of topic pages, each with its page's language and readable name."""
    logs = read_table(spark, data_dir, "page_views").select(*PAGE_KEY, *columns)
    return logs.join(topic_pages(spark, data_dir), PAGE_KEY, "inner")


def page_views_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total views of the topic page in each language, most viewed first."""
    totals = (matched_views(spark, data_dir, "views")
              .groupBy("language", "pagename")
              .agg(F.sum("views").alias("total_views")))
    return totals.orderBy(F.desc_nulls_last("total_views"), "language", "pagename")


#: Spark SQL form of page_views_by_language over the two registered tables.
TOPIC_VIEWS_BY_LANGUAGE_SPARK_SQL = """
SELECT n.language, n.pagename, SUM(v.views) AS total_views
FROM page_views v
JOIN (SELECT DISTINCT site, language, pagename, url FROM page_names) n
  ON v.site = n.site AND v.url = n.url
GROUP BY n.language, n.pagename
ORDER BY total_views DESC NULLS LAST, n.language, n.pagename
"""


def page_views_by_language_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """page_views_by_language asked as one SQL statement over tables registered by name."""
    read_table(spark, data_dir, "page_views").createOrReplaceTempView("page_views")
    read_table(spark, data_dir, "page_names").createOrReplaceTempView("page_names")
    return spark.sql(TOPIC_VIEWS_BY_LANGUAGE_SPARK_SQL)


def page_views_by_language_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched log rows grouped by language and by the hourly view count itself."""
    grouped = (matched_views(spark, data_dir, "views")
               .groupBy("language", "views")
               .agg(F.sum("views").alias("total_views"), F.count(F.lit(1)).alias("rows")))
    return grouped.orderBy("language", F.asc_nulls_last("views"))


def topic_views_by_language_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views of the topic page in each language."""
    rows = matched_views(spark, data_dir, "views", "hour").withColumn("day", F.to_date("hour"))
    return rows.groupBy("language", "pagename", "day").agg(F.sum("views").alias("views"))


def page_views_by_language_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic views per language with titles decoded and anchors dropped before matching.

    ``exact_views`` is the part that the titles as stored match too, ``missed_views`` the rest.
    """
    names = (topic_pages(spark, data_dir)
             .groupBy("site", plain_title("url").alias("title"), "language", "pagename")
             .agg(F.collect_set("url").alias("urls")))
    logs = read_table(spark, data_dir, "page_views").select(*PAGE_KEY, "views", plain_title("url").alias("title"))
    exact = F.when(F.array_contains("urls", F.col("url")), F.col("views"))
    totals = logs.join(names, ["site", "title"]).groupBy("language", "pagename").agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("total_views"),
        F.coalesce(F.sum(exact), F.lit(0)).cast("bigint").alias("exact_views"),
    )
    missed = totals.withColumn("missed_views", F.col("total_views") - F.col("exact_views"))
    return missed.orderBy(F.desc("total_views"), "language", "pagename")


def unlisted_topic_pages(spark: SparkSession, data_dir: str, most_edits: int = 2) -> DataFrame:
    """Logged pages whose title is nearly that of a listed page in the same language, but that are not listed.

    Titles are compared decoded, without anchors and in lower case; the language is the site's part
    before the first dot.  Each page comes once, with its nearest listed page.
    """
    language = F.substring_index("site", ".", 1).alias("site_language")
    listed = topic_pages(spark, data_dir)
    titles = listed.select(language, F.lower(plain_title("url")).alias("listed_title"), "language", "pagename").distinct()
    pages = (read_table(spark, data_dir, "page_views").groupBy(*PAGE_KEY)
             .agg(F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("total_views"))
             .join(listed, PAGE_KEY, "left_anti")
             .select(*PAGE_KEY, "total_views", language, F.lower(plain_title("url")).alias("title")))
    alike = (pages.join(titles, "site_language")
             .where(F.abs(F.length("title") - F.length("listed_title")) <= most_edits)
             .withColumn("distance", F.levenshtein("title", "listed_title", most_edits))
             .where("distance >= 0"))
    nearest = alike.groupBy(*PAGE_KEY, "total_views").agg(F.min(F.struct("distance", "language", "pagename")).alias("nearest"))
    return nearest.select(*PAGE_KEY, "nearest.language", "nearest.pagename", "nearest.distance", "total_views").orderBy(
        F.desc("total_views"), *PAGE_KEY)


def rising_pages_by_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pages of each day whose views rose most since the day before; ties by site, then url.

    A day is listed when the log has rows of the day before, a page when its views rose.
    """
    logs = read_table(spark, data_dir, "page_views").select(*PAGE_KEY, "views", F.to_date("hour").alias("day"))
    daily = logs.groupBy(*PAGE_KEY, "day").agg(F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"))
    earlier = Window.partitionBy(*PAGE_KEY).orderBy("day")
    follows = F.lag("day").over(earlier) == F.date_sub("day", 1)
    rises = daily.withColumn("views_before", F.when(follows, F.lag("views").over(earlier)).otherwise(F.lit(0)))
    comparable = daily.select(F.date_add("day", 1).alias("day")).distinct()
    rising = rises.withColumn("rise", F.col("views") - F.col("views_before")).where("rise > 0")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "site", "url"))
    return (rising.join(comparable, "day", "left_semi").withColumn("position", rank).where(F.col("position") <= k)
            .select("day", "position", *PAGE_KEY, "views", "views_before", "rise"))


def page_views_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (site, url): every logged view count beside every listed page name."""
    logs = read_table(spark, data_dir, "page_views").select(*PAGE_KEY, "views")
    names = topic_pages(spark, data_dir).select(*PAGE_KEY, "pagename")
    return cogroup(logs, names, PAGE_KEY, "views", "pagename", "views", "pagenames")


def page_hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: the number of distinct hours logged and all its view counts, ascending."""
    logs = read_table(spark, data_dir, "page_views").select(*PAGE_KEY, "hour", "views")
    counted = value_counts(logs, [*PAGE_KEY, "hour"], "views")
    return counted.groupBy(*PAGE_KEY).agg(
        F.size(F.collect_set("hour")).cast("bigint").alias("hours"),
        sorted_values_from_counts("views").alias("views"),
    )


def page_views_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global number of log rows, rows with a count, total views and total bytes."""
    logs = read_table(spark, data_dir, "page_views")
    return logs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("views").alias("counted_rows"),
        F.sum("views").alias("total_views"),
        F.sum("size").alias("total_size"),
    )


def top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most viewed pages; ties broken by site, then url."""
    totals = (read_table(spark, data_dir, "page_views")
              .groupBy(*PAGE_KEY)
              .agg(F.sum("views").alias("total_views"))
              .where(F.col("total_views").isNotNull()))
    order = [F.desc("total_views"), F.asc("site"), F.asc("url")]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *PAGE_KEY, "total_views")


def page_title_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levenshtein distance, in code points, between each page's readable name and its logged title."""
    names = read_table(spark, data_dir, "page_names").select("site", "url", "pagename").distinct()
    return names.withColumn("distance", F.levenshtein("pagename", "url"))


def approx_distinct_urls_by_site(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pages per site (HyperLogLog++ sketches merged map-side) and exact row counts."""
    logs = read_table(spark, data_dir, "page_views").select("site", "url")
    return logs.groupBy("site").agg(
        F.approx_count_distinct("url", rsd).alias("distinct_urls"),
        F.count(F.lit(1)).alias("rows"),
    )


def late_page_views_by_site(spark: SparkSession, data_dir: str, allowed_hours: int = 24) -> DataFrame:
    """Log rows that reached the store more than ``allowed_hours`` after their hour ended, per site."""
    logs = read_table(spark, data_dir, "page_views").select("site", "views", "hour", "loaded_at")
    deadline = F.col("hour") + F.make_interval(hours=F.lit(allowed_hours + 1))
    late = logs.where(F.col("loaded_at") > deadline)
    return late.groupBy("site").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("late_views"),
        F.max(F.timestamp_diff("HOUR", F.col("hour"), F.col("loaded_at"))).cast("bigint").alias("max_delay_hours"),
    )
