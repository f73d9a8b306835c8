"""Compare every marketplace query with its reference SQL on the full test dataset."""

import pytest

from martsmith.plain_sql import build_statement
from martsmith.plans.marketplace import load_queries as loads
from martsmith.plans.marketplace import report_queries as reports
from tests.support import assert_matches_sql, get_executed_plan, run_sql

EXACT_MATCH_QUERIES = [
    loads.warehouse_initial_load,
    loads.warehouse_incremental_load,
    loads.warehouse_restart_after_stop,
    loads.warehouse_fulfillment_update,
    loads.warehouse_late_row_backfill,
    loads.warehouse_report_suite,
    loads.warehouse_quarantine_summary,
    loads.warehouse_quality_audit,
    loads.warehouse_audit_keys,
    loads.warehouse_audit_references,
    loads.warehouse_audit_rules,
    loads.dim_date_load,
    loads.customer_key_assignment,
    loads.fact_sales_load,
    loads.fact_fulfillment_load,
    loads.fact_payments_load,
    loads.fact_reviews_load,
    loads.fact_leads_load,
    loads.fulfillment_status_merge,
    reports.monthly_revenue,
    reports.daily_revenue_moving_average,
    reports.top_customers_by_value,
    reports.top_customers_by_city,
    reports.customer_frequency_segments,
    reports.top_categories_by_revenue,
    reports.top_products_by_revenue,
    reports.category_revenue_at_sale_time,
    reports.payment_type_usage,
    reports.card_installment_distribution,
    reports.order_payment_balance,
    reports.monthly_delivery_performance,
    reports.delivery_by_state,
    reports.seller_delivery_performance,
    reports.monthly_review_scores,
    reports.review_score_distribution,
    reports.worst_reviewed_sellers,
    reports.delay_vs_review_score,
    reports.review_score_delay_model,
    reports.lead_conversion_by_origin,
    reports.revenue_by_lead_origin,
    reports.sales_cycle_by_segment,
    reports.product_parcel_measures,
    reports.order_dates_parse,
    reports.late_orders_skipped,
    reports.source_duplicate_keys,
    reports.source_orphan_references,
    reports.sales_load_reconciliation,
]

SURROGATE_KEYS = {
    loads.dim_payment_type_load: "payment_type_key",
    loads.dim_location_load: "location_key",
    loads.dim_review_comment_load: "review_comment_key",
    loads.dim_customer_load: "customer_key",
    loads.dim_seller_load: "seller_key",
    loads.dim_lead_load: "lead_key",
    loads.dim_product_load: "product_key",
}


@pytest.mark.parametrize("query", [*EXACT_MATCH_QUERIES, *SURROGATE_KEYS])
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), query.__name__, data_dir, SURROGATE_KEYS.get(query)
    )


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = {
        period: counts
        for period, *counts in run_sql(
            build_statement("monthly_distinct_counts"), data_dir
        )[1]
    }
    estimated = {
        period: counts
        for period, *counts in reports.monthly_distinct_estimates(
            spark, data_dir
        ).collect()
    }
    assert estimated.keys() == exact.keys()
    for period, (item_count, *distinct_counts) in exact.items():
        assert estimated[period][0] == item_count
        assert estimated[period][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_report_prunes_unused_columns(spark, data_dir):
    plan = get_executed_plan(reports.review_score_distribution(spark, data_dir))
    assert "review_score" in plan
    assert not any(
        column in plan
        for column in ("review_comment_message", "order_approved_at", "customer_city")
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.delay_vs_review_score,
        reports.seller_delivery_performance,
        reports.worst_reviewed_sellers,
    ],
)
def test_report_on_two_facts_reuses_materialized_orders(spark, data_dir, query):
    assert not [
        path
        for path in query(spark, data_dir).inputFiles()
        if "mkt_orders" in path or "mkt_customers" in path
    ]
