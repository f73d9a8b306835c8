"""Sales reports by period, customer and product. Revenue excludes freight; customer lifetime value includes it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numbers import money_sum, percentage, rounded_mean
from martsmith.plans.marketplace.facts import resolve_key_column
from martsmith.plans.marketplace.marts import Marts
from martsmith.plans.marketplace.reports.periods import (
    aggregate_by_month,
    filter_to_calendar,
)

# An HLL sketch with 2^14 registers has a standard error of 0.8% and uses at most 16 KB.
_SKETCH_BITS = 14


def monthly_revenue(marts: Marts) -> DataFrame:
    """Return revenue, distinct order count and items sold per purchase month."""
    return aggregate_by_month(
        marts.sales(),
        money_sum("price").alias("total_revenue"),
        F.expr("count(DISTINCT order_id) AS order_count"),
        F.expr("count(*) AS items_sold"),
    )


def estimate_monthly_distinct_counts(marts: Marts) -> DataFrame:
    """Estimate distinct orders and customers per month using HyperLogLog sketches.

    The 'all' period merges the monthly sketches instead of rescanning the sales.
    """
    monthly_sketches = aggregate_by_month(
        marts.with_customer(marts.sales()),
        F.expr("count(*) AS items"),
        F.expr(f"hll_sketch_agg(xxhash64(order_id), {_SKETCH_BITS}) AS orders"),
        F.expr(
            f"hll_sketch_agg(xxhash64(customer_unique_id), {_SKETCH_BITS}) AS customers"
        ),
    )
    period_sketches = monthly_sketches.selectExpr(
        "*", "explode(array(format_string('%d-%02d', year, month), 'all')) AS period"
    )
    return period_sketches.groupBy("period").agg(
        F.expr("sum(items) AS items_sold"),
        F.expr("hll_sketch_estimate(hll_union_agg(orders)) AS order_estimate"),
        F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS customer_estimate"),
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Compute revenue and items sold for each day with sales in the date dimension's range."""
    by_day = filter_to_calendar(sales).groupBy(
        F.expr("to_date(source_time) AS full_date")
    )
    return by_day.agg(
        money_sum("price").alias("daily_revenue"), F.expr("count(*) AS items_sold")
    )


def daily_revenue_moving_average(marts: Marts) -> DataFrame:
    """Return daily revenue and its moving average over the last seven days with sales.

    The unpartitioned window has at most one row per day in the date dimension.
    """
    window = "OVER (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return daily_revenue(marts.sales()).selectExpr(
        "full_date",
        "daily_revenue",
        f"double(sum(daily_revenue) {window}) / count(*) {window} AS moving_avg_7d",
    )


def _aggregate_by_customer(sales: DataFrame) -> DataFrame:
    """Aggregate sales by the available customer key, so only the aggregated rows are joined to the dimension."""
    return sales.groupBy(
        resolve_key_column(sales, "customer_key", "customer_unique_id")
    ).agg(
        F.expr("count(DISTINCT order_id) AS order_count"),
        money_sum("price + freight_value").alias("lifetime_value"),
        money_sum("price").alias("total_product_spend"),
        rounded_mean("price + freight_value").alias("avg_order_value"),
    )


def compute_customer_metrics(marts: Marts) -> DataFrame:
    """Compute metrics for each customer with sales. ``avg_order_value`` is a per-item average, including freight."""
    metrics = _aggregate_by_customer(marts.sales())
    return marts.with_customer(metrics).select(
        "customer_unique_id", *metrics.columns[1:]
    )


def top_customers_by_value(marts: Marts, top: int = 10) -> DataFrame:
    """Return the top customers by lifetime value, breaking ties by ascending customer ID."""
    return (
        compute_customer_metrics(marts)
        .orderBy(F.desc("lifetime_value"), "customer_unique_id")
        .limit(top)
    )


def top_customers_by_city(marts: Marts, top: int = 10) -> DataFrame:
    """Return the top customers by lifetime value in each city, based on their current location.

    Spark applies the per-city limit within each task before the shuffle, so large cities don't cause skew.
    """
    locations = marts.customer_places().selectExpr(
        "customer_unique_id", "current_state AS state", "current_city AS city"
    )
    rank_expr = "row_number() OVER (PARTITION BY state, city ORDER BY lifetime_value DESC, customer_unique_id)"
    return (
        compute_customer_metrics(marts)
        .join(locations, "customer_unique_id")
        .selectExpr(
            "state",
            "city",
            f"{rank_expr} AS rank_no",
            "customer_unique_id",
            "lifetime_value",
        )
        .filter(F.col("rank_no") <= top)
    )


def customer_frequency_segments(marts: Marts) -> DataFrame:
    """Return customer count and total lifetime value per order frequency segment: 1, 2-5 or 6+ orders."""
    order_count = F.col("order_count")
    segment = (
        F.when(order_count == 1, "One-time")
        .when(order_count <= 5, "Repeat (2-5)")
        .otherwise("Loyal (6+)")
    )
    return (
        _aggregate_by_customer(marts.sales())
        .groupBy(segment.alias("order_count_bucket"))
        .agg(
            F.expr("count(*) AS customer_count"),
            money_sum("lifetime_value").alias("total_revenue_in_bucket"),
        )
    )


def top_categories_by_revenue(marts: Marts, top: int = 10) -> DataFrame:
    """Return the top categories by revenue, with their share of total revenue.

    The rollup's grand total is kept as an extra row in the top-k, so the sales are computed only once.
    """
    category_totals = (
        marts.with_product(marts.sales())
        .groupBy("category")
        .agg(
            F.expr("count(DISTINCT order_id) AS orders"),
            F.expr("count(*) AS items"),
            F.expr("sum(price) AS revenue"),
        )
    )
    top_with_total = (
        category_totals.rollup("category")
        .agg(
            F.expr("grouping(category) = 1 AS is_total"),
            F.expr("sum(orders) AS order_count"),
            F.expr("sum(items) AS items_sold"),
            money_sum("revenue").alias("total_revenue"),
        )
        .orderBy(F.desc("is_total"), F.desc("total_revenue"), "category")
        .limit(top + 1)
    )
    return (
        top_with_total.selectExpr(
            "*", "max(if(is_total, total_revenue, NULL)) OVER () AS all_revenue"
        )
        .filter("NOT is_total")
        .withColumn("revenue_pct", percentage("total_revenue", "all_revenue"))
        .drop("is_total", "all_revenue")
    )


def _aggregate_by_product_version(sales: DataFrame) -> DataFrame:
    """Aggregate item count and price by ``product_key`` if present; otherwise set ``items`` to 1 on each row."""
    if "product_key" not in sales.columns:
        return sales.withColumn("items", F.lit(1))
    return sales.groupBy("product_key").agg(
        F.expr("count(*) AS items"), F.expr("sum(price) AS price")
    )


def top_products_by_revenue(marts: Marts, top: int = 10) -> DataFrame:
    """Return the top products by revenue. A product sold under multiple categories is ranked separately for each."""
    return (
        marts.with_product(_aggregate_by_product_version(marts.sales()))
        .groupBy("product_id", "category")
        .agg(F.expr("sum(items) AS items_sold"), money_sum("price").alias("revenue"))
        .orderBy(F.desc("revenue"), "product_id", "category")
        .limit(top)
    )


def category_revenue_at_sale_time(marts: Marts, category: str) -> DataFrame:
    """Return monthly revenue for a category, using each product's category as of the purchase date."""
    sales = marts.with_product(marts.sales()).filter(F.col("category") == category)
    return aggregate_by_month(
        sales,
        F.lit(category).alias("category_at_sale_time"),
        money_sum("price").alias("revenue"),
    )
