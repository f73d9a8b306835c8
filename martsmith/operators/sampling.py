"""Reproducible random sampling with an exact sample size."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.numbering import number_rows

_COPIES_PER_CHUNK = 100_000


def sample_exactly(
    df: DataFrame, fraction: Fraction, seed: int, position_col: str = "sample_position"
) -> DataFrame:
    """Sample ``fraction`` of the rows (rounded up) without replacement, numbered from 1 in random order.

    Each row is hashed on its content, its index among duplicate rows and the seed, and the lowest hashes
    are selected. The sample is therefore independent of row order, file layout and task retries. Only
    candidate rows whose hash falls below a cutoff are sorted.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must be between 0 and 1, not {fraction}")
    row_count = df.count()
    sample_size = math.ceil(row_count * fraction)
    hashed = _with_copy_numbers(df).withColumn(
        "_draw", F.xxhash64(F.lit(seed), F.to_json(F.struct(*df.columns)), "_copy")
    )
    quantile = F.col("_draw") / 2.0**64 + 0.5
    # Oversample by six standard deviations. If that yields too few rows, fall back to sorting all rows.
    for cutoff in (
        (sample_size + 6 * math.sqrt(sample_size) + 36) / max(row_count, 1),
        1.0,
    ):
        ranked = number_rows(
            hashed.filter(quantile <= cutoff), ["_draw", *df.columns], position_col
        )
        if cutoff >= 1 or ranked.count() >= sample_size:
            break
    return ranked.filter(F.col(position_col) <= sample_size).select(
        position_col, *df.columns
    )


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Number duplicate rows in ``_copy``. Duplicates are counted, then regenerated in chunks to avoid skew."""
    duplicate_counts = df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies"))
    first_chunks = duplicate_counts.selectExpr("*", "1L AS _first")
    remaining_chunks = (
        duplicate_counts.filter(F.col("_copies") > _COPIES_PER_CHUNK)
        .selectExpr(
            "*",
            f"explode(sequence({_COPIES_PER_CHUNK + 1}L, _copies, {_COPIES_PER_CHUNK}L)) AS _first",
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first", *df.columns
        )
    )
    return first_chunks.union(remaining_chunks).selectExpr(
        "* EXCEPT (_copies, _first)",
        f"explode(sequence(_first, least(_first + {_COPIES_PER_CHUNK - 1}, _copies))) AS _copy",
    )
