"""Assign row numbers and unique IDs without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.sources.folders import materialize

_KEY_BUCKETS = 65_536


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: Column | int = 1,
) -> DataFrame:
    """Number the rows consecutively from ``start`` in the given order.

    The rows are sorted globally and materialized with their position within their partition. Positions
    are then offset by the row count of all preceding partitions. Materializing first fixes the
    partition boundaries, which Spark would otherwise resample for every job.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _place",
        )
    )
    # One row per shuffle partition, regardless of the data size.
    partition_offsets = (
        sorted_df.groupBy("_part")
        .agg(F.expr("count(*) AS size"), F.expr("min(_place) AS first_place"))
        .selectExpr(
            "_part", "sum(size) OVER (ORDER BY _part) - size - first_place AS _shift"
        )
    )
    joined = sorted_df.join(F.broadcast(partition_offsets), "_part")
    return joined.withColumn(output_col, F.expr("_place + _shift") + start).drop(
        "_part", "_place", "_shift"
    )


def generate_unique_id(key: Sequence[str]) -> Column:
    """Generate a unique positive ID for each row. Rows must be unique by ``key``.

    Rows are hashed into buckets and numbered within each bucket, and the buckets are interleaved. This leaves
    some gaps but, unlike ``number_rows``, takes a single pass. IDs are deterministic across task retries.
    """
    columns = ", ".join(key)
    bucket = f"pmod(xxhash64({columns}), {_KEY_BUCKETS})"
    return F.expr(
        f"(row_number() OVER (PARTITION BY {bucket} ORDER BY {columns}) - 1L) * {_KEY_BUCKETS} + {bucket} + 1"
    )


def max_assigned_id(df: DataFrame, id_col: str) -> Column:
    """Return a scalar subquery for the highest ID assigned so far, or 0 if there is none."""
    return df.selectExpr(f"greatest(max({id_col}), 0L)").scalar()
