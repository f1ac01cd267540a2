"""Where jobs keep the files they write while they run.

Jobs that write intermediate or exported files put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster), never in a machine-local temporary folder.  Only when the session has
no such setting -- a local test session -- is a private folder created and
registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally if missing.

    The folder named by ``spark.checkpoint.dir`` is also registered as the
    context's checkpoint directory when none is set, so iterative models
    (boosted trees) can cut their lineage there.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    if not root:
        root = context.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="tabwise-checkpoints-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/tabwise/{purpose}/{uuid.uuid4().hex}"


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """``table``, computed once and read from a fresh folder."""
    return _stored_in(fresh_folder(table.sparkSession, purpose), table)


def _stored_in(folder: str, table: DataFrame) -> DataFrame:
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Has Spark remove the shuffled files of each query in the block when the query ends, not some time later."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like :func:`stored`, whose tables last until the block ends.

    Then the folders that it made are removed, so nothing computed later may read them.
    """
    made: list[str] = []

    def store(table: DataFrame, purpose: str) -> DataFrame:
        made.append(fresh_folder(spark, purpose))
        with shuffles_removed(spark):
            return _stored_in(made[-1], table)

    try:
        yield store
    finally:
        for folder in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(folder)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
