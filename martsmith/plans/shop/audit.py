"""Audit the shop warehouse's key integrity and report how much revenue inner joins would drop.

Only the payment method dimension has an Unknown member, so a sale without a known customer, product, branch,
currency or date has an orphaned foreign key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numbers import MONEY
from martsmith.operators.joins import fetch_by_key, union_all
from martsmith.operators.quality import UniqueCheck, run_checks
from martsmith.plans.shop import schema
from martsmith.sources.store import Store
from martsmith.sources.table import Table

AUDIT = Table(
    "shop_audit",
    {
        **dict.fromkeys(("table_name", "column_name", "rule_name"), "string"),
        **dict.fromkeys(("rows_checked", "violations"), "bigint"),
        "affected_sales_base": MONEY,
    },
    key=("table_name", "column_name", "rule_name"),
)


def _check_foreign_keys(store: Store, fact: Table) -> DataFrame:
    """Check all foreign keys of a fact table in one scan. For sales, an extra ``any`` row covers all keys combined."""
    fact_df = store.read(fact)
    violation_conditions = {}
    for dimension in schema.DIMENSIONS:
        if (key := dimension.surrogate_key) in fact.columns:
            fact_df = fetch_by_key(
                fact_df, store.read(dimension).select(key).distinct(), key, f"has_{key}"
            )
            violation_conditions[key] = f"NOT has_{key}"
    if is_sales := fact is schema.FACT_SALES:
        violation_conditions["any"] = " OR ".join(violation_conditions.values())
    affected_sales_sql = (
        "coalesce(sum(if({}, sales_amount_base, NULL)), 0)" if is_sales else "NULL"
    )
    findings = (
        F.expr(
            f"struct('{fact.name}', '{name}', 'reference', count(*), count_if({condition}), {affected_sales_sql.format(condition)})"
        )
        for name, condition in violation_conditions.items()
    )
    return (
        fact_df.agg(F.array(*findings).alias("findings"))
        .selectExpr("inline(findings)")
        .toDF(*AUDIT.columns)
    )


def _check_duplicate_keys(store: Store) -> DataFrame:
    tables = {dimension.name: store.read(dimension) for dimension in schema.DIMENSIONS}
    checks = [
        UniqueCheck(dimension.name, "unique", (dimension.surrogate_key,))
        for dimension in schema.DIMENSIONS
    ]
    return run_checks(tables.get, checks).selectExpr(
        "*", "check_name AS rule_name", "NULL AS affected_sales_base"
    )


def audit_warehouse(store: Store, reports: Store) -> DataFrame:
    """Check foreign keys and dimension key uniqueness, write one row per check to ``reports``, and return the rows."""
    findings = [
        *(_check_foreign_keys(store, fact) for fact in schema.FACTS),
        _check_duplicate_keys(store),
    ]
    return reports.replace(AUDIT, union_all(map(AUDIT.conform, findings)))
