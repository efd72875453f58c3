"""Session helpers: shared scratch space and the settings the jobs are tuned for."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage, and a missing setting is an error.  A session
    that runs in one process, as in tests, gets a fresh local folder instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared checkpoint folder for one job's written tables."""
    return f"{checkpoint_root(spark)}/starmart-{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """``df`` written to ``path``, or to a new shared scratch folder, and read back."""
    path = path or scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_meanwhile(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written to a new shared scratch folder and read back, for the length of a ``with`` block.

    Its rows are then computed once, survive the loss of executors and leave no copy behind.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        yield written(df, label, path)
    finally:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def few_rows_at_once(spark: SparkSession, rows: int = 16) -> Iterator[None]:
    """Jobs run in the ``with`` block hand Python at most so many rows at a time, for rows of a megabyte or more."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def many_files_per_task(spark: SparkSession) -> Iterator[None]:
    """Folders listed and files read in the ``with`` block may hold millions of small files.

    A task then takes up to a thousand of them instead of 32, and Spark's driver gets no block locations,
    which say nothing about a task that reads so many files.
    """
    wanted = {"spark.sql.files.openCostInBytes": str(128 * 1024), "spark.sql.sources.ignoreDataLocality": "true"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
