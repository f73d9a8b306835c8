"""Shop reports and analyst-facing views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numbers import money_sum
from martsmith.operators.dimensions import Dimension
from martsmith.operators.joins import lookup
from martsmith.plans.shop import schema
from martsmith.plans.shop.source import ORDER_ITEMS, ORDERS, ShopSource
from martsmith.sources.store import Store

CANCELLED = "cancelled"

_IN_CALENDAR = (
    f"date_key BETWEEN {schema.FIRST_DAY:%Y%m%d} AND {schema.LAST_DAY:%Y%m%d}"
)
_REPORTABLE_ORDER_FILTER = f"order_status != '{CANCELLED}' AND {_IN_CALENDAR}"
_DATE_FROM_KEY = (
    "make_date(int(date_key div 10000), int(date_key div 100 % 100), date_key % 100)"
)

# Maps each sales breakdown to its dimension and the SQL expression that labels a member.
BREAKDOWNS = {
    "month": (schema.DIM_DATE, "date_format(full_date, 'yyyy-MM')"),
    "branch": (schema.DIM_BRANCH, "branch_id"),
    "customer": (schema.DIM_CUSTOMER, "user_id"),
    "category": (schema.DIM_PRODUCT, "category_name"),
    "currency": (schema.DIM_CURRENCY, "currency_code"),
    "payment_method": (schema.DIM_PAYMENT_METHOD, "method_name"),
}
_TOTALS = {
    "sales_amount_base": "total_sales_base",
    "cost_amount_base": "total_cost_base",
    "net_profit_base": "total_net_profit_base",
}


def compute_order_profit(sales: DataFrame) -> DataFrame:
    """Compute base currency totals per non-cancelled order in the calendar range. Tax stays in the order's currency."""
    totals = (
        sales.filter(_REPORTABLE_ORDER_FILTER)
        .groupBy("order_id", "date_key")
        .agg(
            *(
                money_sum(amount_col).alias(total_col)
                for amount_col, total_col in _TOTALS.items()
            ),
            money_sum("allocated_tax_amount_local").alias("total_tax_local"),
        )
    )
    return totals.selectExpr(
        "order_id", f"{_DATE_FROM_KEY} AS order_date", "* EXCEPT (order_id, date_key)"
    )


def compute_source_order_profit(source: ShopSource) -> DataFrame:
    """Compute local currency totals per non-cancelled order. Items are aggregated before the join to orders."""
    totals = (
        source.read(ORDER_ITEMS)
        .groupBy("order_id")
        .agg(
            money_sum("quantity * unit_sale_price").alias("total_sales"),
            money_sum("quantity * unit_purchase_price").alias("total_cost"),
            money_sum("quantity * (unit_sale_price - unit_purchase_price)").alias(
                "net_profit"
            ),
        )
    )
    orders = source.read(ORDERS).filter(f"status != '{CANCELLED}'")
    return orders.select("order_id", "order_date").join(totals, "order_id")


def build_low_stock_alerts(inventory: DataFrame) -> DataFrame:
    """Return the products to reorder, given inventory snapshot rows joined with product attributes."""
    return inventory.filter(f"is_below_min_stock AND {_IN_CALENDAR}").selectExpr(
        f"{_DATE_FROM_KEY} AS snapshot_date",
        "product_id",
        "product_name",
        "category_name",
        "stock_quantity",
        "min_stock_level",
    )


def build_dimension_view(store: Store, dimension: Dimension) -> DataFrame:
    """Read a versioned dimension and add the derived ``is_current`` flag."""
    return store.read(dimension).selectExpr(
        "*", "effective_end_date IS NULL AS is_current"
    )


def build_views(store: Store) -> dict[str, DataFrame]:
    """Build the semantic layer over a refreshed warehouse, keyed by view name."""
    views = {
        f"vw_{dimension.name}": build_dimension_view(store, dimension)
        for dimension in schema.VERSIONED_DIMENSIONS
    }
    views |= {f"vw_{fact.name}": store.read(fact) for fact in schema.FACTS}
    inventory = views["vw_fact_inventory_snapshot"].join(
        views["vw_dim_product"].filter("is_current"), "product_key"
    )
    return views | {
        "vw_rpt_sales_profit": compute_order_profit(views["vw_fact_sales"]),
        "vw_rpt_low_stock_alerts": build_low_stock_alerts(inventory),
    }


def compute_profit_by_dimension(store: Store) -> DataFrame:
    """Aggregate the sales covered by ``compute_order_profit`` for each of the ``BREAKDOWNS`` in one fact table scan.

    Sales with an unmatched key or a null member label form a null group, so every breakdown covers all sales.
    """
    views = build_views(store)
    sales = views["vw_fact_sales"].filter(_REPORTABLE_ORDER_FILTER)
    for name, (dimension, label_expr) in BREAKDOWNS.items():
        dimension_df = (
            views[f"vw_{dimension.name}"]
            if dimension in schema.VERSIONED_DIMENSIONS
            else store.read(dimension)
        )
        join_key = dimension.surrogate_key
        sales = lookup(
            sales,
            dimension_df.selectExpr(join_key, f"string({label_expr}) AS {name}"),
            join_key,
        )
    unpivoted_df = sales.unpivot(
        ["order_id", *_TOTALS], list(BREAKDOWNS), "breakdown", "member"
    )
    return unpivoted_df.groupBy("breakdown", "member").agg(
        F.expr("count(DISTINCT order_id) AS order_count"),
        F.expr("count(*) AS line_count"),
        *(
            money_sum(amount_col).alias(total_col)
            for amount_col, total_col in _TOTALS.items()
        ),
    )


def register_views(store: Store) -> None:
    """Register the semantic layer as temporary views for ``spark.sql`` in this session."""
    for name, df in build_views(store).items():
        df.createOrReplaceTempView(name)
