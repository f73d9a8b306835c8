"""Test warehouse contents, idempotency and failure recovery on a small edge-case dataset."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from martsmith.operators.quarantine import QUARANTINE
from martsmith.plans.marketplace import audit, load_queries, report_queries, schema
from martsmith.plans.marketplace.load import LoadError, load_dimensions, load_warehouse
from martsmith.plans.marketplace.marts import SourceMarts, WarehouseMarts
from martsmith.plans.marketplace.order_history import ORDER_STATUS, merge_order_states
from martsmith.plans.marketplace.reports import (
    delivery,
    leads,
    payments,
    reviews,
    sales,
)
from martsmith.plans.marketplace.source import SOURCE_TABLES, Source
from martsmith.sources.store import Store
from martsmith.sources.table import Landing
from martsmith.sources.watermarks import CONTROL
from tests.marketplace_rows import write_marketplace
from tests.support import assert_matches_sql, collect_sorted_rows, write_table

REPORTS = {
    "monthly_revenue": sales.monthly_revenue,
    "daily_revenue_moving_average": sales.daily_revenue_moving_average,
    "top_customers_by_value": sales.top_customers_by_value,
    "top_customers_by_city": sales.top_customers_by_city,
    "customer_frequency_segments": sales.customer_frequency_segments,
    "top_categories_by_revenue": sales.top_categories_by_revenue,
    "top_products_by_revenue": sales.top_products_by_revenue,
    "category_revenue_at_sale_time": partial(
        sales.category_revenue_at_sale_time, category="Health & Beauty"
    ),
    "payment_type_usage": payments.payment_type_usage,
    "card_installment_distribution": partial(
        payments.installment_distribution, payment_type="credit_card"
    ),
    "order_payment_balance": payments.order_payment_balance,
    "monthly_delivery_performance": delivery.monthly_delivery_performance,
    "delivery_by_state": delivery.delivery_by_state,
    "seller_delivery_performance": delivery.seller_delivery_performance,
    "monthly_review_scores": reviews.monthly_review_scores,
    "review_score_distribution": reviews.review_score_distribution,
    "delay_vs_review_score": reviews.delay_vs_review_score,
    "review_score_delay_model": reviews.review_score_delay_model,
    "lead_conversion_by_origin": leads.lead_conversion_by_origin,
    "revenue_by_lead_origin": leads.revenue_by_lead_origin,
    "sales_cycle_by_segment": leads.sales_cycle_by_segment,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_marketplace(tmp_path_factory.mktemp("marketplace"))


@pytest.fixture(scope="module")
def source(spark, folder):
    return Source(Landing(spark, folder))


@pytest.fixture(scope="module")
def warehouse(spark, source, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    load_warehouse(source, store)
    return store


def test_sales_reference_correct_dimension_members(warehouse):
    columns = (
        "order_id",
        "order_item_id",
        "product_id",
        "product_from_date",
        "origin_zip",
        "destination_zip",
        "price",
    )
    assert collect_sorted_rows(
        load_queries.read_denormalized_sales(warehouse), *columns
    ) == [
        ("blank", 1, "UNKNOWN", date(2016, 1, 1), 0, 0, Decimal("1.00")),
        ("late", 1, "p2", date(2016, 1, 1), 400, 100, Decimal("4.00")),
        ("o1", 1, "p1", date(2016, 1, 1), 100, 100, Decimal("10.01")),
        ("o1", 2, "UNKNOWN", date(2016, 1, 1), 0, 100, Decimal("5.00")),
        ("o2", 1, "p1", date(2018, 2, 1), 100, 200, Decimal("20.00")),
        ("old", 1, "UNKNOWN", date(2016, 1, 1), 100, 0, Decimal("8.00")),
    ]


def test_incomplete_rows_are_quarantined_once(warehouse):
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "key_value", "reason") == [
        ("c4", "missing customer_city"),
        ("c5", "missing customer_zip_code_prefix"),
        ("o1/3", "missing price"),
        ("o2/2", "missing payment_installments"),
        ("o2/3", "missing freight_value"),
        ("r4/late", "missing review_score"),
        ("s2", "missing seller_zip_code_prefix, seller_city, seller_state"),
    ]


def test_only_unknown_title_and_message_map_to_unknown_comment_key(warehouse):
    unknown_df = warehouse.read(schema.FACT_REVIEWS).filter("review_comment_key = -1")
    assert collect_sorted_rows(unknown_df, "review_id") == [("r3",)]


@pytest.mark.parametrize("name", REPORTS)
def test_warehouse_reports_match_reference_sql(warehouse, folder, name):
    assert_matches_sql(REPORTS[name](WarehouseMarts(warehouse)), name, folder)


@pytest.mark.parametrize(
    "name", ["top_customers_by_city", "top_products_by_revenue", "delivery_by_state"]
)
def test_source_marts_use_same_lookup_fallbacks_as_warehouse(source, folder, name):
    assert_matches_sql(REPORTS[name](SourceMarts(source)), name, folder)


def test_review_is_counted_once_per_item(warehouse):
    worst_sellers_df = reviews.worst_reviewed_sellers(
        WarehouseMarts(warehouse), min_reviews=2
    )
    assert collect_sorted_rows(worst_sellers_df) == [("s1", 4, 5.0, 3)]


@pytest.mark.parametrize(
    "query",
    [
        report_queries.sales_load_reconciliation,
        report_queries.late_orders_skipped,
        report_queries.product_parcel_measures,
    ],
)
def test_source_queries_match_reference_sql_on_edge_cases(spark, folder, query):
    assert_matches_sql(query(spark, folder), query.__name__, folder)


def test_warehouse_load_is_idempotent(source, warehouse):
    tables = (*schema.DIMENSIONS, *schema.FACTS, CONTROL, QUARANTINE)
    rows_before = [collect_sorted_rows(warehouse.read(table)) for table in tables]
    assert set(load_warehouse(source, warehouse).values()) == {0}
    assert [
        collect_sorted_rows(warehouse.read(table)) for table in tables
    ] == rows_before


def test_failed_run_preserves_watermark_and_can_be_restarted(source, store):
    def simulate_failure(_):
        raise OSError("executor lost")

    def read_control_state():
        return collect_sorted_rows(store.read(CONTROL), "watermark", "status")

    facts = [schema.FACT_PAYMENTS]
    assert load_warehouse(Source(source.tables, date(2018, 1, 1)), store, facts) == {
        "fact_payments": 2
    }
    with pytest.raises(LoadError, match="fact_payments"):
        load_warehouse(source, store, facts, on_rows_stored=simulate_failure)
    assert read_control_state() == [(datetime(2017, 5, 1, 23), "FAILED")]
    after_failure = [
        collect_sorted_rows(store.read(table))
        for table in (schema.FACT_PAYMENTS, schema.DIM_CUSTOMER)
    ]

    assert load_warehouse(source, store, facts) == {"fact_payments": 0}
    assert read_control_state() == [(datetime(2018, 2, 1, 8), "SUCCESS")]
    assert [
        collect_sorted_rows(store.read(table))
        for table in (schema.FACT_PAYMENTS, schema.DIM_CUSTOMER)
    ] == after_failure
    assert len(after_failure[0]) == 3


def test_load_adds_only_unknown_member_to_populated_date_dimension(
    spark, source, store
):
    store.replace(schema.DIM_DATE, schema.DIM_DATE.of(spark, [{"date_key": 20170101}]))
    load_dimensions(source, store, [schema.DIM_DATE])
    assert collect_sorted_rows(store.read(schema.DIM_DATE), "date_key") == [
        (-1,),
        (20170101,),
    ]


def test_merge_order_states_is_idempotent(source, store):
    states_df = source.order_states()
    merge_order_states(store, states_df)
    merged_rows = collect_sorted_rows(store.read(ORDER_STATUS))
    merge_order_states(store, states_df.filter("received_at >= '2018-01-01'"))
    assert collect_sorted_rows(store.read(ORDER_STATUS)) == merged_rows


def test_audit_detects_injected_violations(warehouse, store):
    payment_df = warehouse.read(schema.FACT_PAYMENTS).filter(
        "order_id = 'o1' AND payment_sequential = 1"
    )
    store.replace(schema.DIM_PAYMENT_TYPE, warehouse.read(schema.DIM_PAYMENT_TYPE))
    store.replace(
        schema.FACT_PAYMENTS,
        payment_df.union(payment_df.withColumn("payment_installments", F.lit(0))),
    )
    results_df = audit.audit_warehouse(store, store)
    assert collect_sorted_rows(
        results_df.filter("violations > 0"), "table_name", "check_name", "violations"
    ) == [
        ("etl_control", "missing_entry", 5),
        ("fact_payments", "duplicate_key", 1),
        ("fact_payments", "reference", 2),
        ("fact_payments", "zero_installments", 1),
    ]
    assert collect_sorted_rows(
        store.read(audit.AUDIT_DUPLICATES), "key_value", "row_count"
    ) == [("o1/1", 2)]
    assert results_df.count() == 35


def test_empty_source_loads_only_date_dimension_and_unknown_members(spark, tmp_path):
    for table in SOURCE_TABLES.values():
        write_table(tmp_path, table)
    assert_matches_sql(
        load_queries.warehouse_initial_load(spark, str(tmp_path)),
        "warehouse_initial_load",
        tmp_path,
    )
