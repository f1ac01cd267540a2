"""The call log: turning call records into per-client features and agent reach.

Rows sharing a ``call_id`` are redeliveries of one call and count once.  One
client can receive a large share of all calls, so per-client counts are built
from partial aggregates combined map-side, never from gathered call lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.plans.bank import contacts
from tabwise.sources.tables import read_table


def calls(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per call_id of the call log, with ``columns`` (all when None).

    Redeliveries are exact copies, so removing duplicate rows over the needed
    columns gives one row per call from a pruned scan and a hash aggregation.
    """
    rows = read_table(spark, data_dir, "call_log")
    if columns is not None:
        rows = rows.select("call_id", *[c for c in columns if c != "call_id"])
    return rows.distinct()


#: Call-log columns the per-client counts use.
COUNTED = ["contact_id", "call_ts", "outcome"]


def calls_per_contact(call_rows: DataFrame) -> DataFrame:
    """(contact_id, calls, answered, last_call_ts) over distinct calls."""
    return call_rows.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("outcome") == "answered", 1)).alias("answered"),
        F.max("call_ts").alias("last_call_ts"),
    )


def with_call_counts(clients: DataFrame, call_rows: DataFrame) -> DataFrame:
    """Clients with their call counts; clients never called get 0 calls and NULL last_call_ts.

    Calls to ids that are not in ``clients`` are dropped by the left join.
    """
    counts = calls_per_contact(call_rows)
    joined = clients.join(counts, "contact_id", "left")
    return joined.withColumns({
        "calls": F.coalesce(F.col("calls"), F.lit(0)).cast("bigint"),
        "answered": F.coalesce(F.col("answered"), F.lit(0)).cast("bigint"),
    })


def with_number_of_calls(clients: DataFrame, call_rows: DataFrame) -> DataFrame:
    """Clients with their number of calls alone; of the calls only ``contact_id`` is needed."""
    counts = call_rows.groupBy("contact_id").agg(F.count(F.lit(1)).alias("calls"))
    joined = clients.join(counts, "contact_id", "left")
    return joined.withColumn("calls", F.coalesce(F.col("calls"), F.lit(0)).cast("bigint"))


def contact_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct calls, answered calls and the last call time of each client."""
    clients = contacts(spark, data_dir, columns=[])
    return with_call_counts(clients, calls(spark, data_dir, COUNTED)).select(
        "contact_id", "calls", "answered", "last_call_ts")


def subscription_rate_by_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription rate of clients grouped by how many calls they received."""
    clients = contacts(spark, data_dir, columns=["y"])
    rates = with_number_of_calls(clients, calls(spark, data_dir, ["contact_id"])).groupBy("calls").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count(F.when(F.col("y") == "yes", 1)).alias("subscribed"),
    ).withColumn("rate", F.col("subscribed") / F.col("contacts"))
    return rates.orderBy("calls")


def call_outcomes_by_agent_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of calls answered per agent and hour of day, over all days together, for staffing.

    A call without a recorded outcome counts as not answered.
    """
    rows = calls(spark, data_dir, ["agent", "call_ts", "outcome"])
    return rows.groupBy("agent", F.hour("call_ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("outcome") == "answered", 1)).alias("answered"),
    ).withColumn("answered_share", F.col("answered") / F.col("calls"))


def approx_calls_per_agent(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact distinct calls and estimated distinct clients per agent."""
    return calls(spark, data_dir, ["agent", "contact_id"]).groupBy("agent").agg(
        F.count(F.lit(1)).alias("calls"),
        F.approx_count_distinct("contact_id", rsd).alias("clients"),
    )


def clients_to_call_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose latest call did not reach them and who have not subscribed, with the attempts since the last success.

    Calls are ordered by their start, then id.  Only clients who are due are joined with the call
    log again, to count their attempts; the counts are combined map-side, so a client with very many
    calls is no burden.
    """
    subscribed = F.max(F.coalesce(F.col("y") == "yes", F.lit(False)))
    clients = (contacts(spark, data_dir, columns=["y"]).union(contacts(spark, data_dir, "bank_birthdates", columns=["y"]))
               .groupBy("contact_id").agg(subscribed.alias("subscribed")).where(~F.col("subscribed")))
    log = calls(spark, data_dir, COUNTED).select("contact_id", F.struct("call_ts", "call_id", "outcome").alias("call"))
    reached = F.coalesce(F.col("call.outcome") == "answered", F.lit(False))
    due = (log.groupBy("contact_id")
           .agg(F.max("call").alias("last_call"), F.max(F.when(reached, F.col("call"))).alias("last_reached"))
           .where(~F.coalesce(F.col("last_call.outcome") == "answered", F.lit(False)))
           .join(clients, "contact_id", "left_semi"))
    since = log.join(due, "contact_id").where(F.col("last_reached").isNull() | (F.col("call") > F.col("last_reached")))
    return since.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("last_reached.call_ts").alias("last_reached_ts"),
        F.max("last_call.call_ts").alias("last_call_ts"),
        F.max("last_call.outcome").alias("last_outcome"),
    )
