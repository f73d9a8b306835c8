"""Entry points that run the marketplace reports and source checks directly on a directory of source tables.

To run a report on a loaded warehouse instead, call it in ``reports`` with ``WarehouseMarts(store)``.
"""

from pyspark.sql import DataFrame, SparkSession

from martsmith.plans.marketplace import dimensions, order_history, source_checks
from martsmith.plans.marketplace.marts import SourceMarts
from martsmith.plans.marketplace.reports import (
    delivery,
    leads,
    payments,
    products,
    reviews,
    sales,
)
from martsmith.plans.marketplace.source import Source
from martsmith.sources.table import Landing


def _create_source(spark: SparkSession, data_dir: str) -> Source:
    return Source(Landing(spark, data_dir))


def _create_marts(spark: SparkSession, data_dir: str) -> SourceMarts:
    return SourceMarts(_create_source(spark, data_dir))


def _create_two_fact_marts(spark: SparkSession, data_dir: str) -> SourceMarts:
    return SourceMarts.for_two_facts(_create_source(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and items sold per month, across all order statuses."""
    return sales.monthly_revenue(_create_marts(spark, data_dir))


def monthly_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct order and customer counts, per month and overall, for quick trend analysis."""
    return sales.estimate_monthly_distinct_counts(_create_marts(spark, data_dir))


def daily_revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and its moving average over the last seven days with sales."""
    return sales.daily_revenue_moving_average(_create_marts(spark, data_dir))


def top_customers_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by lifetime value, including freight."""
    return sales.top_customers_by_value(_create_marts(spark, data_dir))


def top_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by lifetime value in each city, based on their current location."""
    return sales.top_customers_by_city(_create_marts(spark, data_dir))


def customer_frequency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and total spend for the one-time, repeat and loyal segments."""
    return sales.customer_frequency_segments(_create_marts(spark, data_dir))


def top_categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by revenue, with their share of total revenue."""
    return sales.top_categories_by_revenue(_create_marts(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue, using their category at the time of sale."""
    return sales.top_products_by_revenue(_create_marts(spark, data_dir))


def category_revenue_at_sale_time(
    spark: SparkSession, data_dir: str, category: str = "Health & Beauty"
) -> DataFrame:
    """Return monthly revenue for a category. Recategorizing a product doesn't reassign its past sales."""
    return sales.category_revenue_at_sale_time(_create_marts(spark, data_dir), category)


def payment_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage, amount and installment metrics per payment type."""
    return payments.payment_type_usage(_create_marts(spark, data_dir))


def card_installment_distribution(
    spark: SparkSession, data_dir: str, payment_type: str = "credit_card"
) -> DataFrame:
    """Return the distribution of payments by installment count for a payment type."""
    return payments.installment_distribution(
        _create_marts(spark, data_dir), payment_type
    )


def order_payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the billed and paid amounts for each order."""
    return payments.order_payment_balance(_create_two_fact_marts(spark, data_dir))


def monthly_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time rate and delivery times per purchase month."""
    return delivery.monthly_delivery_performance(_create_marts(spark, data_dir))


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery performance for the top ten states by delivered orders."""
    return delivery.delivery_by_state(_create_marts(spark, data_dir))


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time rate and average delivery time per seller."""
    return delivery.seller_delivery_performance(_create_two_fact_marts(spark, data_dir))


def monthly_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average review score and percentage of positive reviews per month."""
    return reviews.monthly_review_scores(_create_marts(spark, data_dir))


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of reviews per score."""
    return reviews.review_score_distribution(_create_marts(spark, data_dir))


def worst_reviewed_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sellers with the lowest average score, among those with at least five reviewed items."""
    return reviews.worst_reviewed_sellers(_create_two_fact_marts(spark, data_dir))


def delay_vs_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average review score per delivery delay bucket."""
    return reviews.delay_vs_review_score(_create_two_fact_marts(spark, data_dir))


def review_score_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of review score on delivery delay in days."""
    return reviews.review_score_delay_model(_create_two_fact_marts(spark, data_dir))


def lead_conversion_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead-to-seller conversion rate per marketing origin."""
    return leads.lead_conversion_by_origin(_create_marts(spark, data_dir))


def revenue_by_lead_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue of sellers acquired through each marketing origin."""
    return leads.revenue_by_lead_origin(_create_marts(spark, data_dir))


def sales_cycle_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average days to close a deal per business segment."""
    return leads.sales_cycle_by_segment(_create_marts(spark, data_dir))


def product_parcel_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's diagonal, volumes and billed weight."""
    return products.compute_parcel_measures(
        dimensions.build_product_snapshots(_create_source(spark, data_dir))
    )


def order_dates_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's mixed-format purchase time into a timestamp, date key, display date and month."""
    return order_history.derive_purchase_dates(_create_source(spark, data_dir).orders())


def late_orders_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving orders that a daily watermark-based load would skip."""
    return order_history.find_late_arriving_orders(
        _create_source(spark, data_dir).order_states()
    )


def source_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the source tables, distinguishing exact duplicates from conflicting rows."""
    return source_checks.find_duplicate_identifiers(_create_source(spark, data_dir))


def source_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows that reference a missing order, customer, product, seller or lead."""
    return source_checks.count_orphan_references(_create_source(spark, data_dir))


def sales_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source items with the sales fact, classifying each as loaded or excluded with a reason."""
    return source_checks.reconcile_sales(_create_source(spark, data_dir))
