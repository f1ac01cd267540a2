"""Scoring predictions: error measures, ROC curves and the exact area under them.

ROC points need running totals over the whole score order.  A window over the
whole table would put every row into one task, so the running totals are split:
scores are cut into ranges at approximate quantiles (a bounded list of cut
points), each range is summed on its own, and the few range totals become
offsets added back to the per-range running sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwise.runtime import checkpoint_root


def rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: the root mean square error and the number of rows scored."""
    err = F.col(prediction) - F.col(label)
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("rows"))


def _with_range(df: DataFrame, order: str, cuts: Sequence) -> DataFrame:
    """Add ``_range``, the place of the score range that holds ``order``, found by binary search.

    NaN, which Spark orders above all numbers, gets the last range of its own.
    """
    ends = [float("-inf"), *sorted({float(c) for c in cuts} - {float("-inf"), float("inf")}), float("inf")]
    score = df.withColumn("_score", F.col(order).cast("double"))
    ranged = Bucketizer(splits=ends, inputCol="_score", outputCol="_range", handleInvalid="keep").transform(score)
    return ranged.withColumn("_range", F.col("_range").cast("int")).drop("_score")


def descending_running_totals(df: DataFrame, order: str, values: Sequence[str],
                              ranges: int | None = None) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over all rows whose ``order`` is at least this row's.

    ``df`` must hold one row per distinct ``order`` value.  Work is spread over
    up to ``ranges`` tasks, by default the session's number of shuffle partitions;
    only ``ranges`` cut points and range totals reach the Spark driver.
    """
    ranges = max(2, ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(order, probs, 10_000)).first()[0] or []
    ranged = _with_range(df, order, [c for c in cuts if c is not None and c == c])
    totals = ranged.groupBy("_range").agg(*[F.sum(v).alias(v) for v in values]).collect()
    totals = sorted(totals, key=lambda r: r["_range"])
    out = ranged
    w = Window.partitionBy("_range").orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for v in values:
        offsets, above = [0] * (len(cuts) + 2), 0
        for r in reversed(totals):
            offsets[r["_range"]] = above
            above += r[v] or 0
        offset = F.array(*[F.lit(x).cast("bigint") for x in offsets])[F.col("_range")]
        out = out.withColumn(f"cum_{v}", F.sum(v).over(w) + offset)
    return out.drop("_range")


def score_counts(scored: DataFrame, score: str, positive: Column) -> DataFrame:
    """(score, pos, neg): positives and negatives per distinct score, combined map-side.

    The counts are read several times (cut points, range totals, running sums),
    so they are checkpointed to the session's shared checkpoint folder: one
    pass over the scored rows, and no lineage to recompute after a lost executor.
    """
    checkpoint_root(scored.sparkSession)
    counts = (scored.where(F.col(score).isNotNull())
              .groupBy(score)
              .agg(F.count(F.when(positive, 1)).alias("pos"), F.count(F.when(~positive, 1)).alias("neg")))
    return counts.checkpoint(eager=True)


def _share(column: str, total: int) -> Column:
    return F.col(column) / F.lit(total) if total else F.lit(None).cast("double")


def roc_curve(scored: DataFrame, score: str, positive: Column, threshold: str = "threshold") -> DataFrame:
    """One row per distinct score t: false and true positive rates of predicting positive when score >= t.

    Rates are NULL when their class is empty.  Rows come by threshold descending.
    """
    counts = score_counts(scored, score, positive)
    class_sizes = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p, n = class_sizes["P"] or 0, class_sizes["N"] or 0
    cum = descending_running_totals(counts, score, ["pos", "neg"])
    return cum.select(F.col(score).alias(threshold), _share("cum_neg", n).alias("fpr"),
                      _share("cum_pos", p).alias("tpr")).orderBy(F.desc(threshold))


def exact_auc(scored: DataFrame, score: str, positive: Column) -> DataFrame:
    """One row: the probability that a random positive outscores a random negative (ties count half).

    Also returns the class sizes; the area is NULL when either class is empty.
    """
    counts = score_counts(scored, score, positive)
    cum = descending_running_totals(counts, score, ["pos"])
    # Positives strictly above a score are the running total minus those at the score itself.
    wins = F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0)
    agg = cum.agg(F.sum(wins).alias("wins"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return agg.select(
        F.when(pairs > 0, F.col("wins") / pairs).alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
    )


def outcome_table(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Confusion counts: one row per (label, prediction) pair that occurs."""
    return scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))
