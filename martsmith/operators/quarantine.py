"""Quarantine source rows rejected by a load, so that they can be inspected and resubmitted."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numbers import valid_amount_or_null, finite_or_null
from martsmith.operators.joins import union_all
from martsmith.sources.store import Store
from martsmith.sources.table import Table

QUARANTINE = Table(
    "quarantine",
    {
        "source_table": "string",
        "key_value": "string",
        "reason": "string",
        "record": "string",
    },
    key=("source_table", "key_value"),
)


def find_incomplete_rows(
    table: Table, df: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Return the key, rejection reason and JSON content of each raw row with a missing or invalid required value.

    Required double columns are amounts: missing unless finite, and out of range if they overflow the money type.
    """

    def format_reason(label: str, conditions: Mapping[str, Column]) -> Column:
        names = F.concat_ws(
            ", ", *(F.when(condition, name) for name, condition in conditions.items())
        )
        return F.concat(F.lit(f"{label} "), F.nullif(names, F.lit("")))

    amount_cols = [name for name in required_cols if table.columns[name] == "double"]
    missing = {
        name: F.isnull(finite_or_null(name) if name in amount_cols else name)
        for name in required_cols
    }
    out_of_range = {
        name: ~missing[name] & valid_amount_or_null(name).isNull()
        for name in amount_cols
    }
    return df.filter(reduce(or_, [*missing.values(), *out_of_range.values()])).select(
        F.lit(table.name).alias("source_table"),
        F.concat_ws("/", *table.key).alias("key_value"),
        F.concat_ws(
            "; ",
            format_reason("missing", missing),
            format_reason("out of range", out_of_range),
        ).alias("reason"),
        F.to_json(F.struct("*")).alias("record"),
    )


def quarantine(store: Store, rejects: Sequence[DataFrame]) -> None:
    """Insert rows from ``find_incomplete_rows`` into the quarantine table, skipping duplicates and existing rows."""
    if rejects:
        store.insert_absent(QUARANTINE, union_all(rejects).distinct())
