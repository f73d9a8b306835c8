"""Pre-load data quality checks on the raw marketplace tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numbers import to_money, money_sum
from martsmith.operators.joins import fetch_by_key, union_all
from martsmith.operators.quality import ForeignKeyCheck, required, run_checks
from martsmith.plans.marketplace.source import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SELLERS,
    SOURCE_TABLES,
    Source,
)
from martsmith.sources.table import Table
from martsmith.sources.watermarks import INITIAL_WATERMARK

IDENTIFIERS = {
    ORDERS: ("order_id",),
    REVIEWS: ("review_id",),
    ORDER_ITEMS: ORDER_ITEMS.key,
    PAYMENTS: PAYMENTS.key,
}

SOURCE_REFERENCES = (
    ForeignKeyCheck("mkt_order_items", "order_id", "mkt_orders", "order_id"),
    ForeignKeyCheck("mkt_order_items", "product_id", "mkt_products", "product_id"),
    ForeignKeyCheck("mkt_order_items", "seller_id", "mkt_sellers", "seller_id"),
    ForeignKeyCheck("mkt_payments", "order_id", "mkt_orders", "order_id"),
    ForeignKeyCheck("mkt_reviews", "order_id", "mkt_orders", "order_id"),
    ForeignKeyCheck("mkt_orders", "customer_id", "mkt_customers", "customer_id"),
    ForeignKeyCheck("mkt_leads", "seller_id", "mkt_sellers", "seller_id"),
    ForeignKeyCheck("mkt_leads", "mql_id", "qualified_leads", "mql_id"),
)

# Load outcomes for a deduplicated order item. The first matching condition applies.
_ITEM_OUTCOMES = {
    "unknown_order": "NOT order_found",
    "unknown_customer": "NOT customer_found",
    "unknown_seller": "NOT seller_found",
    "bad_purchase_time": f"(purchase_time > TIMESTAMP_NTZ '{INITIAL_WATERMARK}') IS NOT TRUE",
    "missing_amount": "price IS NULL OR freight_value IS NULL",
    "loaded": "true",
}


def find_duplicate_identifiers(source: Source) -> DataFrame:
    """Return identifiers that occur in more than one row. ``distinct_rows`` is 1 for exact duplicates."""
    return union_all(
        source.raw(table)
        .groupBy(*table.columns)
        .count()
        .groupBy(*key_cols)
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(*) AS distinct_rows"))
        .filter("row_count > 1")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"concat_ws('/', {', '.join(key_cols)}) AS key_value",
            "row_count",
            "distinct_rows",
        )
        for table, key_cols in IDENTIFIERS.items()
    )


def count_orphan_references(source: Source) -> DataFrame:
    """Count null rows, orphan rows and orphan keys per foreign key. For leads, only closed rows are checked."""

    def read_table(name: str) -> DataFrame:
        if name == "qualified_leads":
            return source.raw(SOURCE_TABLES["mkt_leads"]).filter(
                "lead_stage = 'qualified'"
            )
        return (
            source.closed_leads()
            if name == "mkt_leads"
            else source.raw(SOURCE_TABLES[name])
        )

    null_checks = [
        required(fk_check.table, fk_check.column) for fk_check in SOURCE_REFERENCES
    ]
    return (
        run_checks(read_table, [*SOURCE_REFERENCES, *null_checks])
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("max(rows_checked) AS rows_checked"),
            F.expr("sum(if(check_name = 'required', violations, 0)) AS null_rows"),
            F.expr("sum(if(check_name = 'reference', violations, 0)) AS orphan_rows"),
            F.expr("sum(offending_values) AS orphan_keys"),
        )
    )


def reconcile_sales(source: Source) -> DataFrame:
    """Return source item row counts and price totals by outcome: loaded as a sale, or the reason for exclusion."""
    orders = fetch_by_key(
        source.orders(),
        source.raw(CUSTOMERS).select("customer_id"),
        "customer_id",
        "customer_found",
    )
    items = (
        source.items()
        .groupBy(*ORDER_ITEMS.key, "seller_id", "price", "freight_value")
        .count()
    )
    items = fetch_by_key(
        items, source.raw(SELLERS).select("seller_id"), "seller_id", "seller_found"
    )
    items = fetch_by_key(items, orders, "order_id", "order_found")

    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in _ITEM_OUTCOMES.items()
    )
    item_counts = items.selectExpr(
        f"stack(2, CASE {when_clauses} END, 1L, 'repeat', count - 1) AS (outcome, copies)",
        "price",
    )
    zero_counts = Table(
        "outcomes", {"outcome": "string", "copies": "bigint", "price": "int"}
    ).of(
        source.tables.spark,
        [
            {"outcome": outcome, "copies": 0, "price": 0}
            for outcome in ("repeat", *_ITEM_OUTCOMES)
        ],
    )
    return (
        item_counts.unionByName(zero_counts)
        .groupBy("outcome")
        .agg(
            F.expr("sum(copies) AS row_count"),
            money_sum(to_money("price") * F.col("copies")).alias("price_total"),
        )
    )
