"""Raw marketplace table definitions and typed views over them.

Sources may deliver a row more than once. Rows that share a table's key are exact duplicates.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numbers import valid_amount_or_null
from martsmith.functions.times import parse_time, time_literal
from martsmith.operators.dedupe import last_per_key
from martsmith.operators.joins import lookup, prefilter_by_keys, union_all
from martsmith.sources.folders import materialize
from martsmith.sources.table import Table, TableReader

# Maps each order milestone to the source column that holds its timestamp as a string.
MILESTONES = {
    "purchase": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "delivered_carrier": "order_delivered_carrier_date",
    "delivered_customer": "order_delivered_customer_date",
    "estimated_delivery": "order_estimated_delivery_date",
}

# Maps each product measure to its source column name, including the source's misspellings.
PRODUCT_MEASURES = {
    "product_name_length": "product_name_lenght",
    "product_description_length": "product_description_lenght",
    "product_photos_qty": "product_photos_qty",
    "product_weight_g": "product_weight_g",
    "product_length_cm": "product_length_cm",
    "product_height_cm": "product_height_cm",
    "product_width_cm": "product_width_cm",
}

CUSTOMERS = Table(
    "mkt_customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "int",
        "customer_city": "string",
        "customer_state": "string",
        "received_at": "timestamp_ntz",
    },
    key=("customer_id",),
)
SELLERS = Table(
    "mkt_sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "int",
        "seller_city": "string",
        "seller_state": "string",
    },
    key=("seller_id",),
)
ORDERS = Table(
    "mkt_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        **dict.fromkeys(MILESTONES.values(), "string"),
        "received_at": "timestamp_ntz",
    },
    key=("order_id", "received_at"),
)
ORDER_ITEMS = Table(
    "mkt_order_items",
    {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "price": "double",
        "freight_value": "double",
        "received_at": "timestamp_ntz",
    },
    key=("order_id", "order_item_id"),
)
PAYMENTS = Table(
    "mkt_payments",
    {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
        "received_at": "timestamp_ntz",
    },
    key=("order_id", "payment_sequential"),
)
REVIEWS = Table(
    "mkt_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
        "received_at": "timestamp_ntz",
    },
    key=("review_id", "order_id"),
)
PRODUCTS = Table(
    "mkt_products",
    {
        "product_id": "string",
        "snapshot_date": "date",
        "product_category_name": "string",
        "product_category_name_english": "string",
        **dict.fromkeys(PRODUCT_MEASURES.values(), "double"),
    },
    key=("product_id", "snapshot_date"),
)
LEADS = Table(
    "mkt_leads",
    {
        "mql_id": "string",
        "lead_stage": "string",
        "first_contact_date": "date",
        "landing_page_id": "string",
        "origin": "string",
        "seller_id": "string",
        "won_date": "string",
        "business_segment": "string",
        "lead_type": "string",
        "lead_behaviour_profile": "string",
        "has_company": "string",
        "has_gtin": "string",
        "average_stock": "string",
        "business_type": "string",
        "declared_product_catalog_size": "string",
        "declared_monthly_revenue": "string",
        "received_at": "timestamp_ntz",
    },
    key=("mql_id", "lead_stage"),
)

SOURCE_TABLES = {
    table.name: table
    for table in (
        CUSTOMERS,
        SELLERS,
        ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        REVIEWS,
        PRODUCTS,
        LEADS,
    )
}

_QUALIFIED_COLUMNS = ("first_contact_date", "landing_page_id", "origin")


def get_arrival_column(table: Table) -> str | None:
    """Return the name of the table's arrival time column, or None if it has none (sellers)."""
    return next(
        (name for name in ("received_at", "snapshot_date") if name in table.columns),
        None,
    )


def parse_order_states(orders: DataFrame) -> DataFrame:
    """Parse each order timestamp string into a ``<milestone>_time`` column, null if it cannot be parsed."""
    time_cols = (
        parse_time(source_col).alias(f"{milestone}_time")
        for milestone, source_col in MILESTONES.items()
    )
    return orders.select(
        "order_id", "customer_id", "order_status", "received_at", *time_cols
    )


def parse_items(items: DataFrame) -> DataFrame:
    """Replace invalid monetary amounts, such as NaN, with null in raw order items."""
    return items.withColumns(
        {
            "price": valid_amount_or_null("price"),
            "freight_value": valid_amount_or_null("freight_value"),
        }
    )


@dataclass(frozen=True)
class Source:
    """Reader for the marketplace tables, optionally limited to rows received before a cutoff date.

    ``received_since`` maps table names to a lower bound on arrival time. Both filters are pushed down to the scans.
    ``keyed_sellers`` overrides ``seller_zips`` once a load has looked up the sellers' dimension keys.
    """

    tables: TableReader
    received_before: date | None = None
    received_since: Mapping[str, datetime] = field(default_factory=dict)
    wanted_orders: DataFrame | None = None
    keyed_sellers: DataFrame | None = None

    def raw(self, table: Table) -> DataFrame:
        """Read a table with this source's filters applied, without deduplicating."""
        df = self.tables.read(table)
        arrival_col = get_arrival_column(table)
        if arrival_col and self.received_before:
            df = df.filter(
                F.col(arrival_col)
                < time_literal(self.received_before).cast(table.columns[arrival_col])
            )
        if arrival_col and (since := self.received_since.get(table.name)):
            df = df.filter(
                F.col(arrival_col)
                >= time_literal(since).cast(table.columns[arrival_col])
            )
        if self.wanted_orders is not None and "order_id" in table.columns:
            df = prefilter_by_keys(self.wanted_orders, df, "order_id")
        return df

    def for_orders(self, orders: DataFrame) -> "Source":
        """Return a source prefiltered for a join with the materialized ``orders``. Some unmatched rows may remain."""
        return replace(self, wanted_orders=orders)

    def whole(self) -> "Source":
        """Return a source without the ``received_since`` and order filters."""
        return replace(self, received_since={}, wanted_orders=None)

    def touched(
        self, table: Table, key_col: str, extra_keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the full history of every ``key_col`` value in the current increment or in ``extra_keys``."""
        if table.name not in self.received_since:
            return self.raw(table)
        keys = union_all(
            df.select(key_col) for df in (self.raw(table), extra_keys) if df is not None
        )
        return (
            self.whole()
            .raw(table)
            .join(materialize(keys.distinct()), key_col, "left_semi")
        )

    def items(self) -> DataFrame:
        return parse_items(self.raw(ORDER_ITEMS))

    def payments(self) -> DataFrame:
        return self.raw(PAYMENTS).withColumn(
            "payment_value", valid_amount_or_null("payment_value")
        )

    def order_states(self) -> DataFrame:
        return parse_order_states(self.raw(ORDERS))

    def orders(self) -> DataFrame:
        """Return the latest received state of each order."""
        return last_per_key(self.order_states(), ["order_id"], "received_at").drop(
            "received_at"
        )

    def customer_orders(
        self,
        among: DataFrame | None = None,
        keyed: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Inner join orders to customers, adding ``customer_unique_id`` and ``destination_zip``.

        ``among`` restricts the result to its ``order_id`` values. Most other orders and customers are dropped
        at scan time and never shuffled. ``keyed`` can replace the two added columns with dimension keys.
        It is applied before the join because customer rows are much narrower than order rows.
        """
        customers = self.whole().raw(CUSTOMERS)
        customers = customers.selectExpr(
            "customer_id",
            "customer_unique_id",
            "customer_zip_code_prefix AS destination_zip",
        )
        if among is None:
            return lookup(self.orders(), keyed(customers), "customer_id", "inner")
        order_ids = materialize(among.select("order_id").distinct())
        orders = materialize(
            self.for_orders(order_ids).orders().join(order_ids, "order_id")
        )
        return lookup(
            orders,
            keyed(materialize(prefilter_by_keys(orders, customers, "customer_id"))),
            "customer_id",
            "inner",
        )

    def seller_zips(self) -> DataFrame:
        if self.keyed_sellers is not None:
            return self.keyed_sellers
        return self.raw(SELLERS).selectExpr(
            "seller_id", "seller_zip_code_prefix AS origin_zip"
        )

    def closed_leads(self) -> DataFrame:
        """Return all closed lead rows, with or without a matching qualified row, ignoring ``received_since``."""
        return (
            self.whole()
            .raw(LEADS)
            .filter("lead_stage = 'closed'")
            .drop("lead_stage", *_QUALIFIED_COLUMNS)
        )

    def leads(self) -> DataFrame:
        """Return one row per qualified lead, with the columns of its closed deal if there is one."""
        agg_exprs = (
            F.expr(
                f"max(if(lead_stage = '{'qualified' if name in _QUALIFIED_COLUMNS else 'closed'}', {name}, NULL))"
            ).alias(name)
            for name in LEADS.columns
            if name not in (*LEADS.key, "received_at")
        )
        by_lead = self.touched(LEADS, "mql_id").groupBy("mql_id")
        combined = by_lead.agg(
            F.expr("any(lead_stage = 'qualified') AS qualified"), *agg_exprs
        )
        return combined.filter("qualified").drop("qualified")
