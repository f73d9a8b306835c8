"""Publish the standard business reports from the stored star schema in a single run."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from martsmith.operators.joins import union_all
from martsmith.plans.marketplace.marts import Marts, WarehouseMarts
from martsmith.plans.marketplace.reports import (
    delivery,
    leads,
    payments,
    reviews,
    sales,
)
from martsmith.session import run_concurrently
from martsmith.sources.store import Store
from martsmith.sources.table import Table


class Report(NamedTuple):
    """A report definition: its builder function, key columns and headline metric column."""

    make: Callable[[Marts], DataFrame]
    key: tuple[str, ...]
    headline: str


_MONTH_KEY = ("year", "month")
_featured_category = partial(
    sales.category_revenue_at_sale_time, category="Health & Beauty"
)
_card_installments = partial(
    payments.installment_distribution, payment_type="credit_card"
)

REPORTS = {
    "monthly_revenue": Report(sales.monthly_revenue, _MONTH_KEY, "total_revenue"),
    "daily_revenue_moving_average": Report(
        sales.daily_revenue_moving_average, ("full_date",), "moving_avg_7d"
    ),
    "top_customers_by_value": Report(
        sales.top_customers_by_value, ("customer_unique_id",), "lifetime_value"
    ),
    "customer_frequency_segments": Report(
        sales.customer_frequency_segments,
        ("order_count_bucket",),
        "total_revenue_in_bucket",
    ),
    "top_categories_by_revenue": Report(
        sales.top_categories_by_revenue, ("category",), "total_revenue"
    ),
    "top_products_by_revenue": Report(
        sales.top_products_by_revenue, ("product_id", "category"), "revenue"
    ),
    "category_revenue_at_sale_time": Report(_featured_category, _MONTH_KEY, "revenue"),
    "monthly_delivery_performance": Report(
        delivery.monthly_delivery_performance, _MONTH_KEY, "on_time_pct"
    ),
    "delivery_by_state": Report(delivery.delivery_by_state, ("state",), "on_time_pct"),
    "payment_type_usage": Report(
        payments.payment_type_usage, ("payment_type_code",), "total_amount"
    ),
    "card_installment_distribution": Report(
        _card_installments, ("payment_installments",), "total_value"
    ),
    "monthly_review_scores": Report(
        reviews.monthly_review_scores, _MONTH_KEY, "avg_score"
    ),
    "review_score_distribution": Report(
        reviews.review_score_distribution, ("review_score",), "review_count"
    ),
    "worst_reviewed_sellers": Report(
        reviews.worst_reviewed_sellers, ("seller_id",), "avg_score"
    ),
    "delay_vs_review_score": Report(
        reviews.delay_vs_review_score, ("delay_category",), "avg_review_score"
    ),
    "lead_conversion_by_origin": Report(
        leads.lead_conversion_by_origin, ("origin",), "conversion_pct"
    ),
    "revenue_by_lead_origin": Report(
        leads.revenue_by_lead_origin, ("origin",), "total_revenue_generated"
    ),
    "sales_cycle_by_segment": Report(
        leads.sales_cycle_by_segment, ("business_segment",), "avg_days_to_close"
    ),
}


def publish_reports(warehouse: Store, output: Store) -> dict[str, DataFrame]:
    """Publish all ``REPORTS`` as tables, replacing the previous set as a unit, and return the stored DataFrames."""

    def write_report(staging: Store, name: str) -> DataFrame:
        df = REPORTS[name].make(WarehouseMarts(warehouse))
        return staging.replace(Table(name, dict(df.dtypes)), df)

    with output.edition() as staging:
        return dict(
            zip(
                REPORTS,
                run_concurrently(
                    output.spark,
                    *(partial(write_report, staging, name) for name in REPORTS),
                ),
            )
        )


def extract_headline_metrics(published_reports: dict[str, DataFrame]) -> DataFrame:
    """Return ``report_name``, ``row_key`` (the concatenated key) and ``headline_value`` for every report row."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS report_name",
            " || '/' || ".join(f"string({column})" for column in REPORTS[name].key)
            + " AS row_key",
            f"double({REPORTS[name].headline}) AS headline_value",
        )
        for name, df in published_reports.items()
    )
