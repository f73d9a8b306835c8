"""Delivery performance reports. Orders with an unknown delay don't count as on time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numbers import percentage
from martsmith.operators.joins import lookup
from martsmith.plans.marketplace.marts import Marts
from martsmith.plans.marketplace.reports.periods import aggregate_by_month


def get_delivered_orders(marts: Marts) -> DataFrame:
    """Return the fulfillment rows for delivered orders."""
    return marts.fulfillment().filter("is_delivered")


def _on_time_pct() -> Column:
    return percentage("count_if(is_on_time)", "count(*)").alias("on_time_pct")


def _avg_delivery_days() -> Column:
    return F.expr("avg(days_to_customer) AS avg_delivery_days")


def monthly_delivery_performance(marts: Marts) -> DataFrame:
    """Return the on-time rate, average delay (negative if early) and average delivery time per purchase month."""
    return aggregate_by_month(
        get_delivered_orders(marts),
        F.expr("count(*) AS delivered_orders"),
        _on_time_pct(),
        F.expr("avg(days_late) AS avg_days_late"),
        _avg_delivery_days(),
    )


def delivery_by_state(marts: Marts, top: int = 10) -> DataFrame:
    """Return the on-time rate and average delivery time for the states with the most delivered orders."""
    return (
        marts.with_place(get_delivered_orders(marts), "destination")
        .groupBy(F.expr("destination_state AS state"))
        .agg(F.expr("count(*) AS order_count"), _on_time_pct(), _avg_delivery_days())
        .orderBy(F.desc("order_count"), "state")
        .limit(top)
    )


def seller_delivery_performance(marts: Marts) -> DataFrame:
    """Return delivery metrics per seller. An order counts once for each of its sellers, regardless of item count."""
    order_sellers = (
        marts.with_seller(marts.sales()).select("order_id", "seller_id").distinct()
    )
    deliveries = get_delivered_orders(marts).select(
        "order_id", "is_on_time", "days_to_customer"
    )
    return (
        lookup(order_sellers, deliveries, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.expr("count(*) AS delivered_orders"), _on_time_pct(), _avg_delivery_days()
        )
    )
