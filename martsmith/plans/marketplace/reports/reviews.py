"""Review score reports: overall, by seller and by delivery delay. A review counts once per order it covers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numbers import percentage, rounded_mean, rounded_ratio
from martsmith.operators.joins import lookup
from martsmith.plans.marketplace.facts import resolve_key_column
from martsmith.plans.marketplace.marts import Marts
from martsmith.plans.marketplace.reports.delivery import get_delivered_orders
from martsmith.plans.marketplace.reports.periods import aggregate_by_month


def _mean_score() -> Column:
    return rounded_mean("review_score").cast("double")


def _reviews_with_delay(marts: Marts) -> DataFrame:
    return lookup(
        marts.reviews(),
        get_delivered_orders(marts).select("order_id", "days_late"),
        "order_id",
        "inner",
    )


def monthly_review_scores(marts: Marts) -> DataFrame:
    """Return the average score and percentage of positive reviews (4 or higher) per review creation month."""
    return aggregate_by_month(
        marts.reviews(),
        F.expr("count(*) AS review_count"),
        _mean_score().alias("avg_score"),
        percentage("count_if(review_score >= 4)", "count(*)").alias("positive_pct"),
    )


def review_score_distribution(marts: Marts) -> DataFrame:
    """Return the count and percentage of reviews per score. The unpartitioned window has only one row per score."""
    counts = (
        marts.reviews().groupBy("review_score").agg(F.expr("count(*) AS review_count"))
    )
    return counts.withColumn(
        "percentage", percentage("review_count", "sum(review_count) OVER ()")
    )


def worst_reviewed_sellers(
    marts: Marts, top: int = 10, min_reviews: int = 5
) -> DataFrame:
    """Return the sellers with the lowest average score, counting each review once per item in its order.

    Items and reviews are pre-aggregated per order and their counts multiplied to avoid a many-to-many join.
    """
    sales = marts.sales()
    seller_col = resolve_key_column(sales, "seller_key", "seller_id")
    item_counts = sales.groupBy("order_id", seller_col).agg(F.expr("count(*) AS items"))
    review_totals = (
        marts.reviews()
        .groupBy("order_id")
        .agg(F.expr("count(*) AS reviews"), F.expr("sum(review_score) AS points"))
    )
    seller_scores = (
        lookup(item_counts, review_totals, "order_id", "inner")
        .groupBy(seller_col)
        .agg(
            F.expr("sum(items * reviews) AS review_count"),
            rounded_ratio("sum(items * points)", "sum(items * reviews)")
            .cast("double")
            .alias("avg_score"),
            F.expr("count(*) AS orders_fulfilled"),
        )
        .filter(F.col("review_count") >= min_reviews)
    )
    scores_with_id = marts.with_seller(seller_scores).select(
        "seller_id", *seller_scores.columns[1:]
    )
    return scores_with_id.orderBy("avg_score", "seller_id").limit(top)


def delay_vs_review_score(marts: Marts) -> DataFrame:
    """Return review metrics per delivery delay bucket. Unknown delays fall into the "Late >10 days" bucket."""
    days_late = F.col("days_late")
    delay_bucket = (
        F.when(days_late <= 0, "On time / Early")
        .when(days_late <= 5, "Late 1-5 days")
        .when(days_late <= 10, "Late 6-10 days")
        .otherwise("Late >10 days")
    )
    return (
        _reviews_with_delay(marts)
        .groupBy(delay_bucket.alias("delay_category"))
        .agg(
            F.expr("count(*) AS review_count"),
            _mean_score().alias("avg_review_score"),
            rounded_mean("days_late", 1).cast("double").alias("avg_days_late"),
        )
    )


def review_score_delay_model(marts: Marts) -> DataFrame:
    """Fit a least-squares regression of review score on days late, in a single aggregation over valid scores."""
    moments = (
        _reviews_with_delay(marts)
        .filter("days_late IS NOT NULL AND review_score BETWEEN 1 AND 5")
        .selectExpr(
            "count(*) AS review_count",
            "avg(days_late) AS mean_delay",
            "avg(review_score) AS mean_score",
            "covar_pop(days_late, review_score) AS covariance",
            "if(min(days_late) < max(days_late), var_pop(days_late), NULL) AS delay_variance",
            "if(min(review_score) < max(review_score), var_pop(review_score), NULL) AS score_variance",
        )
    )
    return moments.selectExpr(
        "review_count",
        "mean_score - covariance / delay_variance * mean_delay AS intercept",
        "covariance / delay_variance AS slope",
        "covariance / sqrt(delay_variance * score_variance) AS correlation",
    )
