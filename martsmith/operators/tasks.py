"""Helpers for sizing tasks and batches and for distributing compute-heavy work across executors."""

from contextlib import AbstractContextManager
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from martsmith.session import changed_setting

_LEAST_BYTES_PER_TASK = 64 << 10
_MOST_BYTES_PER_TASK = 128 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a stored table, it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files to increase parallelism. Tiny and large scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // _LEAST_BYTES_PER_TASK)
    has_idle_cores = (
        size_bytes < num_cores * _MOST_BYTES_PER_TASK
        and len(df.inputFiles()) < num_partitions
    )
    return df.repartition(num_partitions) if has_idle_cores else df


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size if none is configured, since each task holds several copies off-heap."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def small_arrow_batches(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Return a context manager that lowers the Arrow batch size limit to ``max_bytes`` if it is higher."""
    return changed_setting(
        spark, _BATCH_SETTING, str(min(max_bytes, spark._jconf.arrowMaxBytesPerBatch()))
    )


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a module's functions with the tasks that use them, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(module)
