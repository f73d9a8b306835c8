"""Row-level cleaning rules. They need no shuffle and also work on streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numbers import finite_or_null, parse_number
from martsmith.functions.text import map_value
from martsmith.functions.times import parse_date
from martsmith.sources.table import Table

CLEAN_SALES = Table(
    "cafe_sales",
    {
        "transaction_id": "string",
        "item": "string",
        "quantity": "bigint",
        "price_per_unit": "double",
        "total_spent": "double",
        "payment_method": "string",
        "sale_location": "string",
        "transaction_date": "date",
        "season": "string",
    },
)
TRANSACTIONS = Table(
    "cafe_transactions",
    {name: "string" for name in CLEAN_SALES.columns if name != "season"},
)

# Sentinel values that the POS system writes for missing data.
PLACEHOLDERS = ("", "ERROR", "UNKNOWN")

# The cafe's price list.
MENU = {
    "Cookie": 1.0,
    "Tea": 1.5,
    "Coffee": 2.0,
    "Cake": 3.0,
    "Juice": 3.0,
    "Sandwich": 4.0,
    "Smoothie": 4.0,
    "Salad": 5.0,
}

# The seasons in order, three months each, starting with December.
SEASONS = ("Winter", "Spring", "Summer", "Fall")

# Expressions that derive each numeric column from the other two. Nulls are imputed in this order.
_IMPUTATION_EXPRS = {
    "total_spent": "quantity * price_per_unit",
    "quantity": "try_divide(total_spent, price_per_unit)",
    "price_per_unit": "try_divide(total_spent, quantity)",
}


def parse_transactions(raw_df: DataFrame) -> DataFrame:
    """Parse the numeric and date columns from strings, replacing placeholders and unparseable values with null."""
    numeric_cols = {name: parse_number(name) for name in _IMPUTATION_EXPRS}
    return raw_df.replace(list(PLACEHOLDERS), None).withColumns(
        {**numeric_cols, "transaction_date": parse_date("transaction_date")}
    )


def clean_transactions(
    raw_df: DataFrame, menu: Mapping[str, float] = MENU
) -> DataFrame:
    """Impute missing values from the menu and other columns, drop rows that remain incomplete, and add the season.

    A missing item is imputed only if its price is unique on the menu. Extra columns pass through. A quantity
    that overflows a bigint becomes null; the row is kept and the null is counted in the cleaning report.
    """
    prices = list(menu.values())
    item_by_price = {
        price: item for item, price in menu.items() if prices.count(price) == 1
    }
    imputations = [
        ("item", map_value("price_per_unit", item_by_price)),
        ("price_per_unit", map_value("item", menu)),
        *((name, finite_or_null(expr)) for name, expr in _IMPUTATION_EXPRS.items()),
    ]
    df = parse_transactions(raw_df)
    for name, imputed_value in imputations:
        df = df.withColumn(name, F.coalesce(name, imputed_value))
    is_complete = " AND ".join(
        f"{name} IS NOT NULL"
        for name in ("transaction_date", "item", *_IMPUTATION_EXPRS)
    )
    # Filter with explode to prevent predicate pushdown, which would evaluate each imputation many times.
    complete_df = df.selectExpr(
        "*", f"explode(if({is_complete}, array(true), NULL)) AS _complete"
    ).drop("_complete")
    return complete_df.fillna(
        "Unknown", ["payment_method", "sale_location"]
    ).withColumns(
        {
            "quantity": F.expr("try_cast(quantity AS bigint)"),
            "season": F.get(
                F.lit(list(SEASONS)), F.expr("int(month(transaction_date) % 12 div 3)")
            ),
        }
    )
