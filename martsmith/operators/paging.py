"""Offset-based pagination of sorted results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.operators.numbering import number_rows


def get_page(
    df: DataFrame,
    order_by: Sequence[Column | str],
    offset: int,
    limit: int,
    position_col: str,
    max_top_k: int = 10_000,
) -> DataFrame:
    """Return up to ``limit`` rows after skipping ``offset``, with their one-based overall position in ``position_col``.

    A page within the first ``max_top_k`` rows uses a top-k query to avoid a full sort. Deeper pages use
    distributed row numbering, because top-k would send too many rows to a single task.
    """
    end = offset + limit
    if end <= max_top_k:
        numbered = (
            df.orderBy(*order_by)
            .limit(end)
            .withColumn(position_col, F.row_number().over(Window.orderBy(*order_by)))
        )
    else:
        numbered = number_rows(df, order_by, position_col)
    return numbered.filter(F.col(position_col).between(offset + 1, end)).withColumn(
        position_col, F.col(position_col).cast("bigint")
    )
