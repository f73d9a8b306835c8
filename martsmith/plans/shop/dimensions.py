"""Build the shop dimensions. Null or unmatched foreign keys produce null attributes and never drop a member."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.chains import resolve_hierarchy
from martsmith.operators.dimensions import build_calendar
from martsmith.operators.joins import lookup
from martsmith.plans.shop import schema
from martsmith.plans.shop.source import BRANDS, CATEGORIES, PRODUCTS, USERS, ShopSource

WEEKEND = ("Friday", "Saturday")

# Fixed-date public holidays (22 February and 23 September) for every year in the date dimension.
FIXED_HOLIDAYS = tuple(
    date(year, month, day)
    for year in range(schema.FIRST_DAY.year, schema.LAST_DAY.year + 1)
    for month, day in ((2, 22), (9, 23))
)


def build_dates(
    spark: SparkSession, holidays: Collection[date] = FIXED_HOLIDAYS
) -> DataFrame:
    """Build the date dimension, flagging the shop's weekend days and the given holidays."""
    day_name = F.date_format("full_date", "EEEE")
    return build_calendar(spark, schema.FIRST_DAY, schema.LAST_DAY).withColumns(
        {
            "day_name": day_name,
            "is_weekend": day_name.isin(*WEEKEND),
            "is_holiday": F.col("date_key").isin(
                [int(f"{holiday:%Y%m%d}") for holiday in holidays]
            ),
        }
    )


def customers(source: ShopSource) -> DataFrame:
    """Return users enriched with their preferred currency code."""
    currencies = source.currencies.selectExpr(
        "currency_id AS preferred_currency_id",
        "currency_code AS preferred_currency_code",
    )
    return lookup(source.read(USERS), currencies, "preferred_currency_id")


def products(source: ShopSource) -> DataFrame:
    """Return products enriched with their brand, category and direct parent category."""
    categories = source.read(CATEGORIES)
    parent_categories = categories.selectExpr(
        "category_id AS parent_category_id", "category_name AS parent_category_name"
    )
    products_with_brand = lookup(
        source.read(PRODUCTS), source.read(BRANDS).drop("created_at"), "brand_id"
    )
    return lookup(
        products_with_brand,
        lookup(categories, parent_categories, "parent_category_id"),
        "category_id",
    )


def build_category_paths(source: ShopSource) -> DataFrame:
    """Return each category's root, depth and name path from the root, or nulls if its ancestry contains a cycle."""
    nodes = source.read(CATEGORIES).selectExpr(
        "category_id AS node", "parent_category_id AS parent", "category_name AS label"
    )
    return resolve_hierarchy(nodes).selectExpr(
        "node AS category_id",
        "root AS root_category_id",
        "array_size(path) - 1 AS depth",
        "path AS path_names",
        "root IS NULL AS reaches_cycle",
    )
