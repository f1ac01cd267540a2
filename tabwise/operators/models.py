"""Fitting, tuning and scoring ``pyspark.ml`` models on prepared tables.

Training rows are persisted while a model is fitted, since fitting passes over
them many times, and released afterwards; the returned scored tables are lazy
and recompute from their sources if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.param import Param
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` in memory (spilling to disk) for the duration of a fit, partitioned as it is.

    A table that is kept already is used as it is, and stays for whoever keeps it.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


#: Rows for which a task of their own pays off in each pass of an iterative fit.
ROWS_PER_TASK = 20_000


def for_many_passes(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in partitions that suit a model which passes over it hundreds of times.

    Every pass starts a task per partition, and a tree model sends statistics of every node from each.
    So there are no more partitions than the cluster has cores, and fewer for a small table.
    """
    return df.coalesce(max(1, min(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))))


def fit_pipeline(stages: Sequence, train: DataFrame, many_passes: bool = False) -> PipelineModel:
    """Fit the stages in order on the training rows.

    The preparation stages are fitted on the cached rows; their output is
    cached too before the last stage (usually an iterative model) is fitted, so
    its passes do not recompute the features.  With ``many_passes`` that output
    gets partitions as by :func:`for_many_passes`.  Models that draw random rows
    per partition, such as forests, then draw others.
    """
    stages = list(stages)
    if not isinstance(stages[-1], Estimator):
        with persisted(train) as rows:
            return Pipeline(stages=stages).fit(rows)
    with persisted(train) as rows:
        prepared = Pipeline(stages=stages[:-1]).fit(rows)
        features = prepared.transform(rows)
        with persisted(for_many_passes(features, rows.count()) if many_passes else features) as ready:
            last = stages[-1].fit(ready)
    return PipelineModel(prepared.stages + [last])


def grid(axes: Sequence[tuple[Param, Sequence]]) -> list[dict]:
    """Every combination of the values, the first axis varying slowest."""
    builder = ParamGridBuilder()
    for param, values in axes:
        builder = builder.addGrid(param, list(values))
    maps = builder.build()
    order = [[v for v in values] for _, values in axes]
    params = [p for p, _ in axes]
    return sorted(maps, key=lambda m: [order[i].index(m[p]) for i, p in enumerate(params)])


@dataclass
class Tuned:
    """Result of cross-validation: the grid, mean fold scores, and the best setting refitted."""

    param_maps: list[dict]
    scores: list[float]
    best_index: int
    best_model: PipelineModel


def _same_but_iterations(param_maps: list[dict]) -> list[list[int]]:
    """Indexes of the settings, together when they differ in ``maxIter`` alone, fewest iterations first."""
    alike: dict[frozenset, list[tuple[int, int]]] = {}
    for i, setting in enumerate(param_maps):
        rest = frozenset((p.name, v) for p, v in setting.items() if p.name != "maxIter")
        limit = next((v for p, v in setting.items() if p.name == "maxIter"), 0)
        alike.setdefault(rest, []).append((limit, i))
    return [[i for _, i in sorted(group)] for group in alike.values()]


def _converged(fitted) -> bool:
    """Whether the fit stopped before its limit of iterations, so that a higher limit gives the same model."""
    return getattr(fitted, "hasSummary", False) and fitted.summary.totalIterations < fitted.getMaxIter()


def cross_validate(features: Sequence, model, param_maps: list[dict], evaluator, train: DataFrame,
                   fold_col: str = "fold", parallelism: int = 12) -> Tuned:
    """k-fold cross-validation over the distinct values of ``fold_col``; refits the best setting.

    Inside each fold the feature stages are fitted on the fold's training rows
    only -- no statistic of the validation rows leaks in -- and fitted once for
    all grid settings.  The training rows are cached until then; what stays
    cached while the models are fitted are the label and the features of each
    fold.  The fits then run concurrently: as many as keep the cores busy, since
    each holds a copy of its rows, and up to ``parallelism``.  A fit that
    converged also stands for the settings that only allow more iterations.  On
    equal mean scores the earlier grid point wins.  The best setting is refitted, features included, on all training rows.
    """
    needed = [model.getFeaturesCol(), model.getLabelCol()]
    with ExitStack() as cached:
        prepared, most = [], 1
        with persisted(train) as rows:
            sizes = {r[0]: r[1] for r in rows.groupBy(fold_col).count().collect()}
            folds = sorted(sizes)
            for fold in folds:
                inside = F.col(fold_col) != fold
                stages = Pipeline(stages=list(features)).fit(rows.where(inside))
                counts = sum(sizes.values()) - sizes[fold], sizes[fold]
                sides = [for_many_passes(stages.transform(rows.where(side)).select(*needed), n)
                         for side, n in zip((inside, ~inside), counts, strict=True)]
                prepared.append([cached.enter_context(persisted(side)) for side in sides])
                for side in sides:
                    side.count()  # fills the cache while the rows it comes from are still there
                most = max(most, sides[0].rdd.getNumPartitions())

        def scores(task: tuple[int, list[int]]) -> list[tuple[int, float]]:
            fold, settings = task
            fit_rows, eval_rows = prepared[fold]
            found, fitted = [], None
            for setting in settings:
                if fitted is None or not _converged(fitted):
                    fitted = model.copy(param_maps[setting]).fit(fit_rows)
                    value = evaluator.evaluate(fitted.transform(eval_rows))
                found.append((setting, value))
            return found

        totals = [0.0] * len(param_maps)
        tasks = [(f, alike) for f in range(len(folds)) for alike in _same_but_iterations(param_maps)]
        busy = -(-2 * train.sparkSession.sparkContext.defaultParallelism // most)
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, busy))) as pool:
            for found in pool.map(scores, tasks):
                for setting, value in found:
                    totals[setting] += value
        means = [t / len(folds) for t in totals]
        pick = max if evaluator.isLargerBetter() else min
        best = means.index(pick(means))
    best_model = fit_pipeline(list(features) + [model.copy(param_maps[best])], train, many_passes=True)
    return Tuned(param_maps, means, best, best_model)


@dataclass
class Chosen:
    """The model that scored best on validation rows, all validation scores by name, and its score on test rows."""

    name: str
    model: PipelineModel
    validation_scores: dict[str, float]
    test_score: float


def choose_on_validation(features: Sequence, models: dict[str, Estimator], evaluator, train: DataFrame,
                         validation: DataFrame, test: DataFrame, parallelism: int = 4) -> Chosen:
    """Fit each model on the training rows and choose the one that scores best on the validation rows.

    On equal scores the earlier model wins.  Feature stages are fitted once, on training rows, and the
    test rows are scored by the chosen model alone.
    """
    with persisted(train) as rows:
        prepared = Pipeline(stages=list(features)).fit(rows)
        with persisted(prepared.transform(rows)) as ready, persisted(prepared.transform(validation)) as unseen:
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                fitted = dict(zip(models, pool.map(lambda model: model.fit(ready), models.values()), strict=True))
            scores = {name: evaluator.evaluate(model.transform(unseen)) for name, model in fitted.items()}
    best = (max if evaluator.isLargerBetter() else min)(scores, key=scores.get)
    model = PipelineModel([*prepared.stages, fitted[best]])
    return Chosen(best, model, scores, evaluator.evaluate(model.transform(test)))


def grid_scores(spark: SparkSession, tuned: Tuned, columns: Sequence[tuple[str, Param, str]],
                metric: str) -> DataFrame:
    """One row per grid point with its mean fold score and ``best`` on the winning row.

    ``columns`` names each output column, its param and its SQL type.
    """
    rows = [tuple([m[p] for _, p, _ in columns] + [float(s), i == tuned.best_index])
            for i, (m, s) in enumerate(zip(tuned.param_maps, tuned.scores))]
    schema = ", ".join([f"{name} {sql_type}" for name, _, sql_type in columns] + [f"{metric} double", "best boolean"])
    return spark.createDataFrame(rows, schema)
