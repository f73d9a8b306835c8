"""Skew-aware running aggregates over the preceding rows of each key.

A window partitioned by key only works while every key fits in one task, so key sizes are measured first. If
a key is too large, the ordering column is split into range buckets. The window then runs within each bucket,
and the result is combined with a one-row aggregate of the preceding buckets.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import lookup
from martsmith.sources.folders import materialize, materialize_measuring

# Up to this many rows, processing a key in a single task is faster than bucketing it.
_MIN_HOT_KEY_ROWS = 100_000
_MAX_SLICES = 4096


def find_hot_key_split_points(
    df: DataFrame, key_cols: Sequence[str], order_col: str, max_rows: int | None = None
) -> list[float]:
    """Return values of the numeric ``order_col`` that split hot-key rows evenly, or an empty list if no key is hot.

    A key is hot if it has more than ``max_rows`` rows. The default is the average row count per shuffle
    partition, but at least ``_MIN_HOT_KEY_ROWS``.
    """
    key_counts = df.groupBy(*key_cols).count()
    total_rows, max_key_rows = key_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_rows = max_rows or max(_MIN_HOT_KEY_ROWS, total_rows // num_partitions)
    if max_key_rows <= max_rows:
        return []
    hot_keys, [hot_row_count] = materialize_measuring(
        key_counts.filter(F.col("count") > max_rows), "sum(count)"
    )
    num_buckets = min(math.ceil(hot_row_count / max_rows), _MAX_SLICES)
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    return sorted(
        set(
            lookup(df, hot_keys, key_cols, "left_semi").approxQuantile(
                order_col, quantiles, 0.1 / num_buckets
            )
        )
    )


@dataclass(frozen=True)
class History:
    """A window partitioned by non-null ``key`` and sorted by ascending ``order``.

    ``cuts`` are the split points for range bucketing. They affect performance but not the result.
    """

    key: Sequence[str]
    order: str
    cuts: Sequence[float] = ()

    def last_before(self, df: DataFrame, value_expr: str, output_col: str) -> DataFrame:
        """Add the last non-null value of the SQL expression over the key's preceding rows."""
        last_value_expr = (
            f"max_by({value_expr}, nvl2({value_expr}, {self.order}, NULL))"
        )
        return self._scan(
            df,
            output_col,
            "last({}, true)",
            value_expr,
            last_value_expr,
            "coalesce(_within, _carried)",
        )

    def total_before(
        self, df: DataFrame, value_expr: str, output_col: str
    ) -> DataFrame:
        """Add the sum of the SQL expression over the key's rows with a smaller ``order``, or null if there are none."""
        merge_expr = "coalesce(_within + _carried, _within, _carried)"
        return self._scan(
            df, output_col, "sum({})", value_expr, f"sum({value_expr})", merge_expr
        )

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        agg_template: str,
        value_expr: str,
        bucket_agg: str,
        merge_expr: str,
    ) -> DataFrame:
        if not self.cuts:
            return df.selectExpr(
                "*",
                f"{agg_template.format(value_expr)} {_preceding_window_sql(self.key, self.order)} AS {output_col}",
            )
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol=self.order,
            outputCol="_slice",
        )
        bucketed_df = materialize(
            bucketizer.transform(df).withColumn("_slice", F.expr("int(_slice)"))
        )
        bucket_key = [*self.key, "_slice"]
        prefix_df = (
            bucketed_df.groupBy(*bucket_key)
            .agg(F.expr(f"{bucket_agg} AS _summary"))
            .selectExpr(
                *bucket_key,
                f"{agg_template.format('_summary')} {_preceding_window_sql(self.key, '_slice')} AS _carried",
            )
        )
        windowed_df = bucketed_df.selectExpr(
            "*",
            f"{agg_template.format(value_expr)} {_preceding_window_sql(bucket_key, self.order)} AS _within",
        )
        return windowed_df.join(prefix_df, bucket_key).selectExpr(
            *df.columns, f"{merge_expr} AS {output_col}"
        )


def _preceding_window_sql(key_cols: Sequence[str], order_col: str) -> str:
    return f"OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {order_col} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
