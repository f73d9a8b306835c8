"""Helpers for building small test inputs and comparing results against reference SQL."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martsmith.plain_sql import build_statement

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


def write_table(data_dir, table, records=()):
    """Write records as a Parquet source table, filling missing columns with nulls."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    pq.write_table(
        pa.Table.from_pylist(list(records), schema), f"{data_dir}/{table.name}.parquet"
    )


def _sort_key(row):
    return [
        repr(round(value, 6) if isinstance(value, float) else value) for value in row
    ]


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame's rows as a sorted list of tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql, data_dir):
    """Query a directory of Parquet tables with DuckDB and return (column name, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, query_name, data_dir, surrogate_key=None):
    """Assert that column names, types and rows match the reference SQL.

    Surrogate key values only need to be unique and either positive or -1.
    """
    expected_dtypes, expected_rows = run_sql(build_statement(query_name), data_dir)
    rows = df.collect()
    if surrogate_key:
        assert df.dtypes[0] == (surrogate_key, "bigint")
        keys = [row[0] for row in rows]
        assert len(set(keys)) == len(keys) and all(key > 0 or key == -1 for key in keys)
        df, rows = df.drop(surrogate_key), [row[1:] for row in rows]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(rows, expected_rows)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def create_df(spark, schema, rows):
    """Create a small DataFrame from tuples, using Arrow so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate_expression(spark, dtype, expression, values):
    """Evaluate an expression over the ``value`` column and return the results in input order."""
    return [
        row[0]
        for row in create_df(spark, f"value {dtype}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
