"""Helpers that reduce disk usage and shuffling in jobs with several materialized steps."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.session import changed_setting
from martsmith.sources.folders import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BROADCAST_ENTRIES = 1_000_000


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes each query's shuffle files as soon as it finishes."""
    return changed_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame], compression: str | None = None
) -> DataFrame:
    """Materialize the result of ``job`` as a scratch table and delete its intermediate scratch tables.

    Each step of the job writes a table to shared storage, so its shuffle files are not needed afterwards.
    Spark is configured to delete them immediately instead of waiting for garbage collection.
    ``compression`` is the Parquet codec for all these tables and defaults to the session's codec.
    """
    path = f"{create_scratch_folder(spark, 'result')}/rows"
    with eager_shuffle_cleanup(spark), scratch_scope(spark, compression):
        result_df = job()
        result_df.write.parquet(path, compression=compression)
    return spark.read.schema(result_df.schema).parquet(path)


def broadcast_if_small(stored: DataFrame, count_expr: str = "count(*)") -> DataFrame:
    """Add a broadcast hint to a materialized table if it has at most a million small, fixed-width entries.

    ``count_expr`` is the SQL aggregate that counts the entries. Broadcasting lets documents join the table
    map-side; above the threshold, the join shuffles them.
    """
    entry_count = stored.selectExpr(count_expr).first()[0] or 0
    return F.broadcast(stored) if entry_count <= _MAX_BROADCAST_ENTRIES else stored
