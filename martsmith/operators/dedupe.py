"""Deduplicate rows by key.

Spark plans a filter on a window's first row as a group limit: each task keeps one row per key before
the shuffle, so a hot key costs no more than any other. Columns that the caller never uses are pruned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def first_per_key(df: DataFrame, key: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key, sorted by the SQL expressions in ``order_by``. Ties must be exact duplicates."""
    row_number = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def last_per_key(df: DataFrame, key: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row per key, sorted by the ``order_by`` columns. Ties must be exact duplicates."""
    return first_per_key(df, key, *(f"{name} DESC" for name in order_by))
