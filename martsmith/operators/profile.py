"""Table profiling: row counts, and per-column counts in a single scan."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import union_all
from martsmith.sources.table import Table, TableReader

_ROW_COUNTS = Table("row_counts", {"table_name": "string", "row_count": "bigint"})


def row_counts(reader: TableReader, tables: Iterable[Table]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty ones, using a single aggregation."""
    tables = list(tables)
    zeros = _ROW_COUNTS.of(
        reader.spark, [{"table_name": table.name, "row_count": 0} for table in tables]
    )
    ones = (
        reader.read(table).selectExpr(
            f"'{table.name}' AS table_name", "1L AS row_count"
        )
        for table in tables
    )
    return (
        union_all([zeros, *ones])
        .groupBy("table_name")
        .agg(F.expr("sum(row_count) AS row_count"))
    )


def profile_columns(
    df: DataFrame, metrics: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Return one row per column with ``column_name``, ``data_type``, ``row_count`` and a match count per metric."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.expr("count(*) AS row_count"),
            *(
                F.count_if(predicate(df[f"`{name}`"])).alias(metric)
                for metric, predicate in metrics.items()
            ),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(F.array(*column_stats).alias("columns")).selectExpr("inline(columns)")
