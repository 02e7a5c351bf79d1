"""Session settings and the shared work folder used by jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Run jobs with a UTC session zone.

    Wall-clock text is parsed to timestamps whose UTC rendering equals the text,
    and converted to instants with an explicit zone, so results never depend on
    the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local session without the setting gets a fresh temporary folder, so tests
    and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="blotter-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared checkpoint folder; Spark's writers create it."""
    root = checkpoint_root(spark)
    return f"{root}/blotter/{job}/{uuid.uuid4().hex}"


# Spark's setting to delete a query's shuffle files as soon as it ends, instead of some time after.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside delete their shuffle files when they end."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def written(df: DataFrame, path: str, **options: str) -> DataFrame:
    """``df`` written as Parquet and read back.

    Later steps then neither repeat the work before them nor carry its plan, and the planner knows
    the true size. The files outlive the executors that wrote them. The shuffle files behind them are
    not needed again, so they go at once: jobs of many steps hold the shuffles of one step only.
    """
    with freed_shuffles(df.sparkSession):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that this run wrote for itself and has read for the last time."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
