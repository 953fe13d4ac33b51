"""Persist intermediate results to shared storage so that they survive executor loss."""

import functools
import gc
import tempfile
import time
from collections.abc import Iterator
from typing import Any

from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession

from matchcast.sources.files import HadoopDirectory, generate_unique_name

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Python notifies the JVM of released object references once per second.
_CLEANUP_WAIT_SECONDS = 1.2


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = _get_run_dir(spark, tempfile.gettempdir()).path
    if active_dir is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@functools.cache
def _get_run_dir(spark: SparkSession, parent: str) -> HadoopDirectory:
    run_dir = HadoopDirectory(spark, f"{parent}/{generate_unique_name('matchcast')}")
    run_dir.create_for_this_run()
    return run_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage that is deleted when the application exits."""
    return _get_run_dir(spark, get_checkpoint_dir(spark)).child(
        generate_unique_name(label)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitions and row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_rdd(spark: SparkSession, rdd: RDD) -> RDD:
    """Eagerly checkpoint an RDD of Python objects, computing it once. See :func:`checkpoint`."""
    get_checkpoint_dir(spark)
    rdd.checkpoint()
    # Spark writes the checkpoint after the RDD's first job, even if that job runs no partitions.
    rdd.context.runJob(rdd, list, partitions=[])
    # Rewrap the RDD: a Python RDD references its ancestors, which keeps their checkpoints on disk.
    return RDD(rdd._jrdd, rdd.context, rdd._jrdd_deserializer)


def materialize_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as a scratch Parquet table and read it back.

    Prefer this to :func:`checkpoint` for large results that are scanned repeatedly: the copy is
    compressed, supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def trigger_cleanup(spark: SparkSession, wait: bool = True) -> None:
    """Trigger Spark's cleanup of unreferenced shuffle files and checkpoints.

    Cleanup runs only after garbage collection, which is rare on a mostly idle driver. This call
    takes over a second, so use it between large steps. Checkpoints are deleted only if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is enabled. With ``wait=False`` it returns
    quickly, leaving references released in the last second for the next call.
    """
    gc.collect()
    if wait:
        time.sleep(_CLEANUP_WAIT_SECONDS)
    spark._jvm.System.gc()


def iter_period_partitions(
    rows: DataFrame, period: Column
) -> Iterator[tuple[Any, DataFrame]]:
    """Yield each value of ``period``, such as a day, with its rows, in ascending order.

    ``period`` must not be null. The data is partitioned up front, so iterating over all periods
    reads each row once.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("period", period)
    path = new_scratch_path(spark, "periods")
    rows.write.parquet(path, partitionBy="period")
    staged_df = spark.read.schema(rows.schema).parquet(path)
    for (value,) in sorted(staged_df.select("period").distinct().collect()):
        yield value, staged_df.filter(staged_df["period"] == value).drop("period")
