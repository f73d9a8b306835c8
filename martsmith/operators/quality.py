"""Declarative data quality checks, evaluated together in one Spark query."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from martsmith.operators.joins import union_all

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class RowCheck:
    """Counts the rows for which an SQL condition is true."""

    table: str
    name: str
    violated_if: str
    column: str = ""


@dataclass(frozen=True)
class UniqueCheck:
    """Counts the duplicated values of ``columns`` in the rows that match the SQL filter ``among``."""

    table: str
    name: str
    columns: tuple[str, ...]
    among: str = "true"

    @property
    def column(self) -> str:
        return ", ".join(self.columns)


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Counts the rows whose non-null value doesn't occur in the target column."""

    table: str
    column: str
    target_table: str
    target_column: str
    name: str = "reference"


@dataclass(frozen=True)
class Expected:
    """Counts the expected values that are missing from the column."""

    table: str
    name: str
    column: str
    values: tuple[str, ...]


Check = RowCheck | UniqueCheck | ForeignKeyCheck | Expected


def required(table: str, column: str) -> RowCheck:
    """Build a check that counts the nulls in a column."""
    return RowCheck(table, "required", f"{column} IS NULL", column)


def run_checks(read_table: TableReader, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check, including checks that pass. ``read_table`` reads a table by name.

    Columns: ``table_name``, ``check_name``, ``column_name``, ``rows_checked``, ``violations``, and
    ``offending_values``, the number of distinct values that violate a uniqueness or foreign key check.
    """
    read_table = cache(read_table)
    results = [
        *_run_single_scan_checks(read_table, checks),
        *_run_foreign_key_checks(read_table, checks),
    ]
    if any(isinstance(check, UniqueCheck) for check in checks):
        count_exprs = (
            "0L AS rows_checked",
            "1L AS violations",
            "1L AS offending_values",
        )
        results.append(
            find_duplicate_keys(read_table, checks).selectExpr(
                *_LABEL_COLUMNS, *count_exprs
            )
        )
    totals = (
        F.expr(f"sum({name}) AS {name}")
        for name in ("rows_checked", "violations", "offending_values")
    )
    return union_all(results).groupBy(*_LABEL_COLUMNS).agg(*totals)


def find_duplicate_keys(read_table: TableReader, checks: Sequence[Check]) -> DataFrame:
    """Return each key that violates a ``UniqueCheck`` as ``key_value``, with its ``row_count``."""
    return union_all(
        read_table(check.table)
        .filter(check.among)
        .groupBy(*check.columns)
        .agg(F.expr("count(*) AS row_count"))
        .filter("row_count > 1")
        .selectExpr(
            *_label_exprs(check),
            f"concat_ws('/', {check.column}) AS key_value",
            "row_count",
        )
        for check in checks
        if isinstance(check, UniqueCheck)
    )


_LABEL_COLUMNS = ("table_name", "check_name", "column_name")


def _label_exprs(check: Check) -> list[str]:
    return [
        f"{value!r} AS {label}"
        for value, label in zip((check.table, check.name, check.column), _LABEL_COLUMNS)
    ]


def _run_single_scan_checks(
    read_table: TableReader, checks: Sequence[Check]
) -> Iterator[DataFrame]:
    """Scan each table once to count its rows and evaluate all checks that need no shuffle."""
    exprs_by_table: dict[str, list[Column]] = defaultdict(list)
    for check in checks:
        if isinstance(check, RowCheck):
            violations = f"count_if({check.violated_if})"
        elif isinstance(check, Expected):
            violations = " + ".join(
                f"if(count_if({check.column} = {value!r}) = 0, 1L, 0L)"
                for value in check.values
            )
        else:
            violations = "0L"
        count_exprs = [
            "count(*) AS rows_checked",
            f"{violations} AS violations",
            "0L AS offending_values",
        ]
        exprs_by_table[check.table].append(
            F.expr(f"struct({', '.join(_label_exprs(check) + count_exprs)})")
        )
    for table, result_exprs in exprs_by_table.items():
        yield read_table(table).agg(
            F.array(*result_exprs).alias("findings")
        ).selectExpr("inline(findings)")


def _run_foreign_key_checks(
    read_table: TableReader, checks: Sequence[Check]
) -> Iterator[DataFrame]:
    """Count orphaned foreign keys by unioning them with the referenced keys, in one aggregation per data type.

    Avoiding a join makes this resilient to key skew on either side.
    """
    checks_by_type: dict[str, list[ForeignKeyCheck]] = defaultdict(list)
    for check in checks:
        if isinstance(check, ForeignKeyCheck):
            data_type = read_table(check.table).schema[check.column].dataType
            checks_by_type[
                (
                    "bigint"
                    if isinstance(data_type, IntegralType)
                    else data_type.simpleString()
                )
            ].append(check)
    for data_type, fk_checks in checks_by_type.items():
        targets = list(
            dict.fromkeys(
                (check.target_table, check.target_column) for check in fk_checks
            )
        )
        columns = [
            (*target, target_no, "NULL") for target_no, target in enumerate(targets)
        ] + [
            (
                check.table,
                check.column,
                targets.index((check.target_table, check.target_column)),
                check_no,
            )
            for check_no, check in enumerate(fk_checks)
        ]
        values = union_all(
            read_table(table).selectExpr(
                f"CAST({column} AS {data_type}) AS value",
                f"{target_no} AS target_no",
                f"{check_no} AS check_no",
            )
            for table, column, target_no, check_no in columns
        )
        reference_counts = ", ".join(
            f"struct({', '.join(_label_exprs(check))}, count_if(check_no = {check_no}) AS violations)"
            for check_no, check in enumerate(fk_checks)
        )
        yield (
            values.filter("value IS NOT NULL")
            .groupBy("target_no", "value")
            .agg(
                F.expr("any(check_no IS NULL) AS in_target"),
                F.expr(f"array({reference_counts}) AS uses"),
            )
            .filter("NOT in_target")
            .selectExpr("inline(uses)", "0L AS rows_checked", "1L AS offending_values")
            .filter("violations > 0")
        )
