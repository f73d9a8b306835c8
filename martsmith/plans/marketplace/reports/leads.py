"""Seller acquisition funnel reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numbers import to_money, money_sum, percentage, rounded_mean
from martsmith.operators.joins import lookup
from martsmith.plans.marketplace.facts import resolve_key_column
from martsmith.plans.marketplace.marts import Marts


def lead_conversion_by_origin(marts: Marts) -> DataFrame:
    """Return lead counts, conversion rate and average days to close per marketing origin."""
    return (
        marts.leads()
        .groupBy("origin")
        .agg(
            F.expr("count(*) AS leads_qualified"),
            F.expr("count_if(is_closed) AS leads_closed"),
            percentage("count_if(is_closed)", "count(*)").alias("conversion_pct"),
            F.expr("avg(days_to_close) AS avg_days_to_close"),
        )
    )


def revenue_by_lead_origin(marts: Marts) -> DataFrame:
    """Attribute seller revenue to marketing origins. A seller's full revenue counts once per closed lead."""
    sales = marts.sales()
    revenue_by_key = sales.groupBy(
        resolve_key_column(sales, "seller_key", "seller_id")
    ).agg(money_sum("price").alias("revenue"))
    seller_revenue = marts.with_seller(revenue_by_key).select("seller_id", "revenue")
    closed_leads = marts.with_seller(marts.leads().filter("is_closed"))
    return (
        lookup(closed_leads, seller_revenue, "seller_id", "inner")
        .groupBy("origin")
        .agg(
            F.expr("count(DISTINCT seller_id) AS sellers_acquired"),
            money_sum("revenue").alias("total_revenue_generated"),
        )
    )


def sales_cycle_by_segment(marts: Marts) -> DataFrame:
    """Return the average days to close and average declared revenue of closed leads per business segment.

    All declared values are included in the average, which is null if it overflows the money type.
    """
    decimal_revenue = "try_cast(declared_monthly_revenue AS decimal(32,12))"
    all_fit_decimal = F.expr(
        f"count({decimal_revenue}) = count(declared_monthly_revenue)"
    )
    avg_revenue = F.when(
        all_fit_decimal, to_money(f"avg({decimal_revenue})")
    ).otherwise(to_money("avg(declared_monthly_revenue)"))
    return (
        marts.leads()
        .filter("is_closed AND business_segment IS NOT NULL")
        .groupBy("business_segment")
        .agg(
            F.expr("count(*) AS closed_leads"),
            rounded_mean("days_to_close", 1).cast("double").alias("avg_days_to_close"),
            avg_revenue.alias("avg_declared_monthly_revenue"),
        )
    )
