"""Build the shop's fact rows and measures, using source IDs that are resolved to surrogate keys later."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numbers import to_money
from martsmith.functions.times import date_key
from martsmith.operators.dedupe import first_per_key
from martsmith.operators.joins import lookup
from martsmith.plans.shop.source import ORDER_ITEMS, ORDERS, PAYMENTS, ShopSource

_LOCAL_AMOUNTS = {
    "sales_amount": "quantity * unit_sale_price_local",
    "cost_amount": "quantity * unit_purchase_price_local",
    "net_profit": "quantity * (unit_sale_price_local - unit_purchase_price_local)",
}


def _safe_divide(dividend: str, divisor: str) -> Column:
    """Divide and round to cents, returning null on division by zero.

    With these types, Spark keeps at least 13 decimal places. A ten-digit divisor can't produce a quotient
    that close to a half cent without equaling it, so the result matches rounding the exact quotient.
    """
    return to_money(f"try_divide(try_cast({dividend} AS decimal(25,4)), {divisor})")


def get_orders_with_exchange_rates(source: ShopSource) -> DataFrame:
    """Return orders with their date key and exchange rate, in local currency units per base unit."""
    orders = source.read(ORDERS).withColumnRenamed("status", "order_status")
    rates = source.currencies.select("currency_id", "exchange_rate_to_base")
    return lookup(orders, rates, "currency_id").withColumn(
        "date_key", date_key("order_date")
    )


def with_payment_method(source: ShopSource, orders: DataFrame) -> DataFrame:
    """Add the ``method_id`` of each order's first payment, so multiple payments can't cause join fan-out."""
    first_payments = first_per_key(source.read(PAYMENTS), ["order_id"], "payment_id")
    return orders.join(
        first_payments.select("order_id", "method_id"), "order_id", "left"
    )


def sales(source: ShopSource, orders: DataFrame) -> DataFrame:
    """Return one row per order item with local and base currency amounts. ``orders`` must include exchange rates.

    Order tax is allocated to items in proportion to their share of the subtotal. Each amount is computed
    exactly and rounded to cents once. Base amounts are null without a usable exchange rate.
    """
    items = source.read(ORDER_ITEMS).withColumnsRenamed(
        {
            "unit_sale_price": "unit_sale_price_local",
            "unit_purchase_price": "unit_purchase_price_local",
        }
    )
    local_sales = lookup(items, orders, "order_id", "inner").withColumns(
        {
            f"{amount}_local": to_money(formula)
            for amount, formula in _LOCAL_AMOUNTS.items()
        }
    )
    allocated_tax = _safe_divide("sales_amount_local * tax_amount", "subtotal")
    return local_sales.withColumns(
        {
            "allocated_tax_amount_local": F.when(
                F.col("subtotal") > 0, allocated_tax
            ).otherwise(to_money("0")),
            **{
                f"{amount}_base": _safe_divide(
                    f"{amount}_local", "exchange_rate_to_base"
                )
                for amount in _LOCAL_AMOUNTS
            },
        }
    )


def build_stock_snapshot(products: DataFrame, snapshot_date: date) -> DataFrame:
    """Build the inventory snapshot for a date. Stock at or below its minimum level is flagged as low."""
    return products.selectExpr(
        f"{snapshot_date:%Y%m%d} AS date_key",
        "*",
        "(stock_quantity <= min_stock_level) IS TRUE AS is_below_min_stock",
    )
