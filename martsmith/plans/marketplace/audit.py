"""Post-load data quality checks. They read the warehouse tables without modifying them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.dimensions import UNKNOWN_KEY, Dimension
from martsmith.operators.quality import (
    Check,
    Expected,
    ForeignKeyCheck,
    RowCheck,
    TableReader,
    UniqueCheck,
    find_duplicate_keys,
    run_checks,
)
from martsmith.plans.marketplace import schema
from martsmith.sources.store import Store
from martsmith.sources.table import Table
from martsmith.sources.watermarks import CONTROL


def _foreign_key_check(
    fact: Table, column: str, dimension: Dimension
) -> ForeignKeyCheck:
    return ForeignKeyCheck(fact.name, column, dimension.name, dimension.surrogate_key)


KEY_CHECKS = (
    *(
        UniqueCheck(table.name, "duplicate_key", table.key)
        for table in (*schema.FACTS, schema.DIM_CUSTOMER, schema.DIM_SELLER)
    ),
    UniqueCheck("dim_product", "multiple_current", ("product_id",), among="is_current"),
    RowCheck(
        "dim_product", "invalid_date_range", "effective_to_date <= effective_from_date"
    ),
    RowCheck(
        "dim_product",
        "current_with_end",
        "is_current AND effective_to_date IS NOT NULL",
    ),
    Expected(
        CONTROL.name,
        "missing_entry",
        "table_name",
        tuple(fact.name for fact in schema.FACTS),
    ),
)

REFERENCE_CHECKS = (
    _foreign_key_check(schema.FACT_SALES, "purchase_date_key", schema.DIM_DATE),
    _foreign_key_check(schema.FACT_SALES, "customer_key", schema.DIM_CUSTOMER),
    _foreign_key_check(schema.FACT_SALES, "seller_key", schema.DIM_SELLER),
    _foreign_key_check(schema.FACT_SALES, "product_key", schema.DIM_PRODUCT),
    _foreign_key_check(schema.FACT_SALES, "origin_location_key", schema.DIM_LOCATION),
    _foreign_key_check(
        schema.FACT_SALES, "destination_location_key", schema.DIM_LOCATION
    ),
    _foreign_key_check(schema.FACT_FULFILLMENT, "purchase_date_key", schema.DIM_DATE),
    _foreign_key_check(schema.FACT_FULFILLMENT, "customer_key", schema.DIM_CUSTOMER),
    _foreign_key_check(
        schema.FACT_FULFILLMENT, "destination_location_key", schema.DIM_LOCATION
    ),
    _foreign_key_check(schema.FACT_PAYMENTS, "customer_key", schema.DIM_CUSTOMER),
    _foreign_key_check(
        schema.FACT_PAYMENTS, "payment_type_key", schema.DIM_PAYMENT_TYPE
    ),
    _foreign_key_check(schema.FACT_REVIEWS, "customer_key", schema.DIM_CUSTOMER),
    ForeignKeyCheck("fact_reviews", "order_id", "fact_fulfillment", "order_id"),
    _foreign_key_check(schema.FACT_LEADS, "lead_key", schema.DIM_LEAD),
    _foreign_key_check(schema.FACT_LEADS, "first_contact_date_key", schema.DIM_DATE),
)

RULE_CHECKS = (
    RowCheck(
        "fact_fulfillment",
        "delivered_flag",
        "order_status = 'delivered' AND NOT is_delivered",
    ),
    RowCheck("fact_fulfillment", "on_time_flag", "is_on_time AND days_late > 0"),
    RowCheck("fact_reviews", "score_range", "review_score NOT BETWEEN 1 AND 5"),
    RowCheck("fact_payments", "negative_value", "payment_value < 0"),
    RowCheck("fact_payments", "zero_flag", "payment_value = 0 AND NOT is_zero_value"),
    RowCheck("fact_payments", "zero_installments", "payment_installments = 0"),
    RowCheck(
        "fact_leads",
        "closed_without_date",
        f"is_closed AND nullif(won_date_key, {UNKNOWN_KEY}) IS NULL",
    ),
    RowCheck(
        "fact_leads", "closed_without_days", "is_closed AND days_to_close IS NULL"
    ),
    RowCheck("fact_leads", "seller_key_range", f"seller_key < {UNKNOWN_KEY}"),
)

ALL_CHECKS = KEY_CHECKS + REFERENCE_CHECKS + RULE_CHECKS

_CHECK_COLUMNS = dict.fromkeys(("table_name", "check_name", "column_name"), "string")
AUDIT_RESULTS = Table(
    "audit_results",
    {**_CHECK_COLUMNS, "rows_checked": "bigint", "violations": "bigint"},
)
AUDIT_DUPLICATES = Table(
    "audit_duplicate_keys",
    {**_CHECK_COLUMNS, "key_value": "string", "row_count": "bigint"},
)


def _make_table_reader(warehouse: Store) -> TableReader:
    tables_by_name = {
        table.name: table for table in (*schema.DIMENSIONS, *schema.FACTS, CONTROL)
    }
    return lambda name: warehouse.read(tables_by_name[name])


def check_warehouse(
    warehouse: Store, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Run the checks and return one row per check, without writing anything."""
    return run_checks(_make_table_reader(warehouse), checks)


def audit_warehouse(
    warehouse: Store, reports: Store, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Write the check results and all duplicate keys to ``reports``, and return one row per check.

    Duplicate keys are queried only for failed uniqueness checks, so a table that passes is aggregated only once.
    """
    results = reports.replace(AUDIT_RESULTS, check_warehouse(warehouse, checks))
    failures = {
        (row.table_name, row.check_name)
        for row in results.filter("violations > 0").collect()
    }
    failed_unique_checks = [
        c
        for c in checks
        if isinstance(c, UniqueCheck) and (c.table, c.name) in failures
    ]
    duplicates = (
        find_duplicate_keys(_make_table_reader(warehouse), failed_unique_checks)
        if failed_unique_checks
        else AUDIT_DUPLICATES.of(reports.spark)
    )
    reports.replace(AUDIT_DUPLICATES, duplicates)
    return results


def summarize_check_results(results: DataFrame) -> DataFrame:
    """Aggregate check results per table."""
    return results.groupBy("table_name").agg(
        F.expr("max(rows_checked) AS row_count"),
        F.expr("count(*) AS checks_run"),
        F.expr("count_if(violations > 0) AS checks_failed"),
        F.expr("sum(violations) AS violations"),
        F.expr("every(violations = 0) AS passed"),
    )
