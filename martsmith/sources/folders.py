"""Utilities for folders on any Hadoop file system and scratch space on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Write options that force a ``_SUCCESS`` marker even if the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_owned_folders: set[str] = set()
_scoped_folders: ContextVar[list[str]] = ContextVar(
    "scratch folders made in the current scope"
)
_compression: ContextVar[str | None] = ContextVar(
    "codec of the scratch tables in the current scope", default=None
)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a ``_SUCCESS`` marker."""
    file_system, marker_pattern = _get_filesystem_and_path(
        spark, f"{folder}/*/_SUCCESS"
    )
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_pattern) or ()
    )


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Atomically create a ``_SUCCESS`` marker in a folder."""
    file_system, marker_path = _get_filesystem_and_path(spark, f"{folder}/_SUCCESS")
    file_system.create(marker_path).close()


def change_extension(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of a folder's newly written files from ``old_ext`` to ``new_ext``."""
    file_system, pattern = _get_filesystem_and_path(spark, f"{folder}/*{old_ext}")
    for path in (status.getPath() for status in file_system.globStatus(pattern)):
        file_system.rename(
            path,
            _get_filesystem_and_path(
                spark, f"{folder}/{path.getName().removesuffix(old_ext)}{new_ext}"
            )[1],
        )


def write_owned_folder(
    spark: SparkSession, folder: str, write_fn: Callable[[str], Any]
) -> None:
    """Call ``write_fn`` to create a folder, which must not already exist, and track it as owned by this run."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    write_fn(folder)
    _owned_folders.add(folder)


def remove_if_owned(spark: SparkSession, folder: str) -> None:
    """Delete a folder only if this run created it."""
    if folder in _owned_folders:
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
        _owned_folders.remove(folder)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martsmith-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named scratch folder on shared storage.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    folder = f"{_get_shared_folder(spark)}/martsmith-{purpose}-{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _owned_folders.add(folder)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def compressed_scratch(compression: str | None) -> Iterator[None]:
    """Set the Parquet codec for tables materialized in the block. ``None`` uses the session's codec."""
    token = _compression.set(compression)
    try:
        yield
    finally:
        _compression.reset(token)


@contextmanager
def scratch_scope(
    spark: SparkSession, compression: str | None = None
) -> Iterator[None]:
    """Delete scratch folders created in the block on exit. DataFrames that read them must not outlive the block.

    ``compression`` is the Parquet codec for tables materialized in the block, and defaults to the session's codec.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        with compressed_scratch(compression):
            yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            remove_if_owned(spark, folder)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path, partitionBy=partition_by, compression=_compression.get())
    return spark.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    write_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list[Any]]:
    """Return the result of ``write_fn(rows)`` and the values of the SQL aggregates observed during that write."""
    observation = Observation()
    metric_names = [f"measure_{index}" for index in range(len(aggregates))]
    stored_df = write_fn(
        rows.observe(
            observation,
            *(F.expr(sql).alias(name) for sql, name in zip(aggregates, metric_names)),
        )
    )
    metrics = observation.get
    return stored_df, [metrics[name] for name in metric_names]


def materialize_measuring(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list[Any]]:
    """Materialize ``rows`` and evaluate SQL aggregates over them in the same job."""
    return write_with_metrics(materialize, rows, *aggregates)
