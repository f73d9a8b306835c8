"""Read and write wide CSV files with one column per array element.

Cells stay in a single array column on both read and write, so the query plan does not grow with the array length.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.sources.csv_records import read_records
from martsmith.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    change_extension,
    write_success_marker,
)

_COMMA_AND_CELL = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell),
        F.lit(""),
    )


def _quote(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike('[,"\r\n]'), quoted).otherwise(F.coalesce(cell, F.lit("")))


def read_wide_csv(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the column names and a DataFrame of each row's ``place`` (position in file order) and ``cells``.

    Trailing empty cells are dropped and other empty cells are null. Raises ``ValueError`` if the headers differ.
    """
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), F.rtrim("record", F.lit(","))), F.lit(_COMMA_AND_CELL), 1
    )
    records = read_records(spark, path).withColumn(
        "cells", F.transform(raw_cells, _unquote)
    )
    headers = records.filter("is_header").select("cells").distinct().head(2)
    if len(headers) != 1:
        raise ValueError(f"The CSV files in {path} must all have the same header")
    return [name or "" for name in headers[0].cells], records.filter(
        "NOT is_header"
    ).select("place", "cells")


def write_wide_csv(rows: DataFrame, folder: str) -> str:
    """Write CSV to a new directory and return its path. The last column, an array ``x``, expands to ``x1``..``xN``."""
    *fixed_cols, array_col = rows.columns
    row_count, max_size = rows.select(
        F.count("*"), F.coalesce(F.max(F.array_size(array_col)), F.lit(0))
    ).first()
    header = ",".join(
        [*fixed_cols, *(f"{array_col}{i}" for i in range(1, max_size + 1))]
    )
    elements = F.coalesce(F.col(array_col).cast("array<string>"), F.array())
    cells = F.concat(
        F.array(*(F.col(name).cast("string") for name in fixed_cols)), elements
    )
    line = F.concat(
        F.array_join(F.transform(cells, _quote), ","),
        F.repeat(F.lit(","), max_size - F.size(elements)),
    )
    header_line = F.when(
        F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0, header
    )
    lines = (
        rows.select(F.concat_ws("\n", header_line, line))
        if row_count
        else rows.sparkSession.sql("SELECT ?", [header])
    )
    lines.toDF("line").write.options(
        **dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")
    ).text(folder)
    change_extension(rows.sparkSession, folder, ".txt", ".csv")
    write_success_marker(rows.sparkSession, folder)
    return folder
