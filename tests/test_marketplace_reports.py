"""Test the standard reports against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from martsmith.plans.marketplace import schema
from martsmith.plans.marketplace.load import load_warehouse
from martsmith.plans.marketplace.marts import WarehouseMarts
from martsmith.plans.marketplace.reports import leads, payments, reviews, sales
from martsmith.plans.marketplace.reports.suite import (
    REPORTS,
    extract_headline_metrics,
    publish_reports,
)
from martsmith.plans.marketplace.source import Source
from martsmith.sources.store import Store
from martsmith.sources.table import Landing
from tests.marketplace_rows import write_marketplace
from tests.support import assert_same_rows, create_df, collect_sorted_rows

JANUARY = (2016, 1, "January")
MAY = (2017, 5, "May")
FEBRUARY = (2018, 2, "February")
AUGUST = (2018, 8, "August")
EXPECTED_REPORT_ROWS = {
    "monthly_revenue": [(*MAY, 19.01, 2, 3), (*FEBRUARY, 20, 1, 1), (*AUGUST, 1, 1, 1)],
    "daily_revenue_moving_average": [
        (date(2017, 5, 1), 19.01, 19.01),
        (date(2018, 2, 1), 20, 19.505),
        (date(2018, 8, 2), 1, 40.01 / 3),
    ],
    "top_customers_by_value": [
        ("ana", 2, 38.01, 35.01, 12.67),
        ("bo", 1, 5, 4, 5),
        ("cy", 1, 9, 8, 9),
        ("ed", 1, 2, 1, 2),
    ],
    "customer_frequency_segments": [("One-time", 3, 16), ("Repeat (2-5)", 1, 38.01)],
    "top_categories_by_revenue": [
        ("Gaming PC", 1, 1, 10.01, 20.85),
        ("Health & Beauty", 1, 1, 20, 41.66),
        ("UNKNOWN", 4, 4, 18, 37.49),
    ],
    "top_products_by_revenue": [
        ("UNKNOWN", "UNKNOWN", 3, 14),
        ("p1", "Gaming PC", 1, 10.01),
        ("p1", "Health & Beauty", 1, 20),
        ("p2", "UNKNOWN", 1, 4),
    ],
    "category_revenue_at_sale_time": [(*FEBRUARY, "Health & Beauty", 20)],
    "monthly_delivery_performance": [(*MAY, 2, 50, 0, 9), (*FEBRUARY, 1, 0, 6, 19)],
    "delivery_by_state": [("SX", 2, 50, 9), ("RJ", 1, 0, 19)],
    "payment_type_usage": [
        ("credit_card", 1, 1, 16.01, 1, 16.01),
        ("UNKNOWN", 2, 2, -5, 2, -2.5),
    ],
    "card_installment_distribution": [(1, 1, 16.01, 16.01)],
    "monthly_review_scores": [
        (*JANUARY, 1, 1, 0),
        (*MAY, 1, 5, 100),
        (*FEBRUARY, 2, 7, 100),
    ],
    "review_score_distribution": [(1, 1, 25), (5, 2, 50), (9, 1, 25)],
    "worst_reviewed_sellers": [],
    "delay_vs_review_score": [
        ("On time / Early", 1, 5, 0),
        ("Late 6-10 days", 2, 7, 6),
    ],
    "lead_conversion_by_origin": [(None, 1, 1, 100, -2), ("ad", 1, 1, 100, None)],
    "revenue_by_lead_origin": [(None, 1, 38.01)],
    "sales_cycle_by_segment": [("toys", 1, -2, None)],
}


def assert_report_rows(report_df, expected):
    actual = [
        [float(value) if isinstance(value, Decimal) else value for value in row]
        for row in report_df.collect()
    ]
    assert_same_rows(actual, expected)


def make_marts(df):
    """Return stub marts that use `df` for every fact. It must already include all dimension attributes."""
    facts = dict.fromkeys(("sales", "payments", "reviews", "leads"), lambda: df)
    lookups = dict.fromkeys(
        ("with_customer", "with_seller", "with_product", "with_payment_type"),
        lambda fact_df: fact_df,
    )
    return SimpleNamespace(**facts, **lookups)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    warehouse = Store.scratch(spark)
    load_warehouse(
        Source(
            Landing(spark, write_marketplace(tmp_path_factory.mktemp("marketplace")))
        ),
        warehouse,
    )
    return publish_reports(warehouse, Store.scratch(spark))


@pytest.mark.parametrize("name", REPORTS)
def test_published_report_matches_expected_rows(published, name):
    assert_report_rows(published[name], EXPECTED_REPORT_ROWS[name])


def test_headline_metrics_format_keys_as_strings(published):
    assert set(collect_sorted_rows(extract_headline_metrics(published))) >= {
        ("monthly_revenue", "2017/5", 19.01),
        ("daily_revenue_moving_average", "2017-05-01", 19.01),
        ("top_products_by_revenue", "p1/Gaming PC", 10.01),
        ("revenue_by_lead_origin", None, 38.01),
    }


@pytest.mark.parametrize(
    "report",
    [
        sales.top_customers_by_value,
        sales.top_categories_by_revenue,
        sales.top_products_by_revenue,
        reviews.worst_reviewed_sellers,
    ],
)
def test_top_ten_breaks_ties_by_code_point(spark, report):
    schema_ddl = "order_id string, customer_unique_id string, product_id string, category string, seller_id string"
    df = create_df(
        spark, schema_ddl, [(name,) * 5 for name in "éjihgfedcbaZ"] * 5
    ).selectExpr("*", "1.00 AS price", "0.00 AS freight_value", "3 AS review_score")
    assert sorted(row[0] for row in report(make_marts(df)).collect()) == list(
        "Zabcdefghi"
    )


@pytest.mark.parametrize(
    "report",
    [
        sales.top_customers_by_value,
        sales.customer_frequency_segments,
        sales.top_products_by_revenue,
        reviews.worst_reviewed_sellers,
        leads.revenue_by_lead_origin,
    ],
)
def test_warehouse_sales_are_aggregated_before_dimension_join(store, report):
    with patch.object(
        WarehouseMarts, "_attach", autospec=True, side_effect=WarehouseMarts._attach
    ) as attach_spy:
        report(WarehouseMarts(store))
    assert not any(
        set(schema.FACT_SALES.key) <= set(call.args[1].columns)
        for call in attach_spy.call_args_list
    )


def test_reports_round_half_away_from_zero(spark):
    payment_rows = [
        ("o", "up", count, Decimal(value))
        for count, value in [(1, "0.02"), (1, 0), (1, 0), (2, 0)]
    ]
    payment_rows += [("o", "down", 1, Decimal(value)) for value in ("-0.01", 0)]
    schema_ddl = "order_id string, payment_type_code string, payment_installments int, payment_value decimal(18,2)"
    usage_df = payments.payment_type_usage(
        make_marts(create_df(spark, schema_ddl, payment_rows))
    )
    assert_report_rows(
        usage_df, [("up", 4, 1, 0.02, 1.3, 0.01), ("down", 2, 1, -0.01, 1, -0.01)]
    )

    review_rows = [(datetime(2017, 5, 1), score) for score in [5] + [1] * 31]
    monthly_df = reviews.monthly_review_scores(
        make_marts(
            create_df(spark, "source_time timestamp_ntz, review_score int", review_rows)
        )
    )
    assert_report_rows(monthly_df, [(*MAY, 32, 1.13, 3.13)])


def test_mean_declared_revenue_includes_extreme_values(spark):
    deals = [
        ("huge", 0, 1e20),
        ("huge", 0, 5.0),
        ("even", 0, 1e20),
        ("even", 0, -1e20),
        (None, 0, 1.0),
    ]
    deals += [("half", days, 0.005) for days in (-1, 0, 0, 0)]
    deals_df = create_df(
        spark,
        "business_segment string, days_to_close int, declared_monthly_revenue double",
        deals,
    )
    sales_cycle_df = leads.sales_cycle_by_segment(
        make_marts(deals_df.selectExpr("*", "true AS is_closed"))
    )
    assert_report_rows(
        sales_cycle_df,
        [("huge", 2, 0, None), ("even", 2, 0, 0), ("half", 4, -0.3, 0.01)],
    )
