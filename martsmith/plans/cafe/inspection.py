"""Data profiling for raw exports, before any cleaning rules are applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.profile import profile_columns
from martsmith.plans.cafe.cleaning import PLACEHOLDERS, parse_transactions
from martsmith.sources.folders import materialize_measuring


def profile_placeholders(raw_df: DataFrame) -> DataFrame:
    """Count the missing, ``ERROR``, ``UNKNOWN`` and other values in each column."""
    predicates = {
        "missing_count": lambda col: col.isNull() | (col == ""),
        "error_count": lambda col: col == "ERROR",
        "unknown_count": lambda col: col == "UNKNOWN",
        "other_count": lambda col: ~col.isin(*PLACEHOLDERS),
    }
    return profile_columns(raw_df, predicates)


def infer_prices(raw_df: DataFrame, min_frequency_pct: int = 1) -> DataFrame:
    """Return each item's most frequent price and whether that price uniquely identifies the item.

    Only items in at least ``min_frequency_pct`` percent of the priced rows count towards uniqueness, so a rare
    misspelling doesn't make a price ambiguous. This also limits the window to 100 / ``min_frequency_pct`` rows.
    """
    price_counts = (
        parse_transactions(raw_df)
        .filter("item IS NOT NULL AND price_per_unit > 0")
        .groupBy("item", "price_per_unit")
        .count()
    )
    item_stats = price_counts.groupBy("item").agg(
        F.expr("min_by(price_per_unit, struct(-count, price_per_unit)) AS usual_price"),
        F.expr("sum(count) AS row_count"),
        F.expr("max(count) / sum(count) AS support"),
    )
    item_stats, [total_rows] = materialize_measuring(
        item_stats, "coalesce(sum(row_count), 0)"
    )
    is_frequent = F.col("row_count") * 100 >= min_frequency_pct * total_rows
    frequent_items = item_stats.filter(is_frequent).selectExpr(
        "*", "count(*) OVER (PARTITION BY usual_price) = 1 AS identifies_item"
    )
    return frequent_items.union(
        item_stats.filter(~is_frequent).selectExpr("*", "false")
    )
