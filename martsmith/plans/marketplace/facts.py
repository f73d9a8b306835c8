"""The marketplace facts, each in two steps.

The first step picks the rows and works out their measures. It keeps natural identifiers, needs no
warehouse, and gives each row its ``source_time``. The second swaps the identifiers for dimension keys.

Items, payments and reviews are shuffled by order once: they meet their order and lose their repeats in the same task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numbers import to_money, parse_number
from martsmith.functions.times import date_key, parse_time, time_literal
from martsmith.operators.dimensions import UNKNOWN_KEY, Dimension, lookup_surrogate_key
from martsmith.operators.joins import lookup, lookup_as_of, narrowed_to
from martsmith.operators.quarantine import find_incomplete_rows
from martsmith.plans.marketplace import schema
from martsmith.plans.marketplace.dimensions import with_location_key
from martsmith.plans.marketplace.source import (
    MILESTONES,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    Source,
)
from martsmith.sources.folders import materialize, write_with_metrics
from martsmith.sources.store import Store
from martsmith.sources.table import Table
from martsmith.sources.watermarks import INITIAL_WATERMARK

# Orders in these states never entered fulfillment.
UNFULFILLED_STATUSES = ("canceled", "created")

ITEM_AMOUNTS = ("price", "freight_value")
PAYMENT_AMOUNTS = ("payment_installments", "payment_value")

# Reviews are matched to their comment by this digest, so that long texts aren't shuffled with the fact.
_COMMENT_DIGEST = (
    "unhex(sha2(to_json(struct(review_comment_title, review_comment_message)), 256))"
)

DimensionReader = Callable[[Dimension], DataFrame]


def filter_after_watermark(
    rows: DataFrame, watermark: datetime = INITIAL_WATERMARK, time: str = "source_time"
) -> DataFrame:
    """The rows whose time is readable and strictly after the watermark."""
    return rows.filter(F.col(time) > time_literal(watermark))


def _drop_nulls(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def resolve_key_column(rows: DataFrame, key: str, identifier: str) -> str:
    """The column that names a member: its dimension key if the rows have that already, or else its identifier."""
    return key if key in rows.columns else identifier


def _resolve_customer_column(orders: DataFrame) -> str:
    return resolve_key_column(orders, "customer_key", "customer_unique_id")


def build_sales_rows(
    items: DataFrame, seller_zips: DataFrame, orders: DataFrame
) -> DataFrame:
    """One row per priced item of a known seller and one of the given customer orders."""
    offered = lookup(
        _drop_nulls(items, ITEM_AMOUNTS), seller_zips, "seller_id", "inner"
    )
    sold = offered.join(orders, "order_id").selectExpr(
        *ORDER_ITEMS.key,
        "purchase_time AS source_time",
        "customer_id AS order_customer_id",
        _resolve_customer_column(orders),
        resolve_key_column(seller_zips, "seller_key", "seller_id"),
        "product_id",
        resolve_key_column(seller_zips, "origin_location_key", "origin_zip"),
        resolve_key_column(orders, "destination_location_key", "destination_zip"),
        *ITEM_AMOUNTS,
    )
    measures = {
        "purchase_date_key": date_key("source_time"),
        **{name: to_money(name) for name in ITEM_AMOUNTS},
    }
    return sold.dropDuplicates(list(ORDER_ITEMS.key)).withColumns(measures)


def sales(source: Source, orders: DataFrame) -> DataFrame:
    """``sales_of`` the source's items."""
    return build_sales_rows(source.items(), source.seller_zips(), orders)


def build_fulfillment_rows(orders: DataFrame) -> DataFrame:
    """The orders that entered fulfillment, with milestone date keys and delivery measures in calendar days."""
    return (
        orders.filter(~F.col("order_status").isin(*UNFULFILLED_STATUSES))
        .withColumns(
            {
                f"{milestone}_date_key": date_key(f"{milestone}_time")
                for milestone in MILESTONES
            }
        )
        .selectExpr(
            "*",
            "purchase_time AS source_time",
            "datediff(delivered_carrier_time, approved_time) AS days_to_carrier",
            "datediff(delivered_customer_time, purchase_time) AS days_to_customer",
            "datediff(delivered_customer_time, estimated_delivery_time) AS days_late",
            "order_status = 'delivered' AS is_delivered",
        )
        .selectExpr("*", "(is_delivered AND days_late <= 0) IS TRUE AS is_on_time")
    )


def fulfillment(source: Source, orders: DataFrame) -> DataFrame:
    """``fulfillment_of`` the given orders, with the signature that all facts share."""
    return build_fulfillment_rows(orders)


def payments(source: Source, orders: DataFrame) -> DataFrame:
    """One row per complete payment of one of the given customer orders. 0 instalments mean one."""
    paid = (
        _drop_nulls(source.payments(), PAYMENT_AMOUNTS)
        .join(orders, "order_id")
        .selectExpr(
            *PAYMENTS.key,
            "purchase_time AS source_time",
            _resolve_customer_column(orders),
            f"coalesce(payment_type, '{schema.UNKNOWN_CODE}') AS payment_type_code",
            "if(payment_installments = 0, 1, payment_installments) AS payment_installments",
            "payment_value",
        )
    )
    rounded = paid.dropDuplicates(list(PAYMENTS.key)).withColumn(
        "payment_value", to_money("payment_value")
    )
    return rounded.selectExpr("*", "payment_value <= 0 AS is_zero_value")


def reviews(source: Source, orders: DataFrame) -> DataFrame:
    """One row per scored review and one of the given customer orders."""
    scored = _drop_nulls(source.raw(REVIEWS), ("review_score",)).select(
        *REVIEWS.key,
        "review_score",
        parse_time("review_creation_date").alias("source_time"),
        parse_time("review_answer_timestamp").alias("answer_time"),
        F.expr(f"{_COMMENT_DIGEST} AS comment_digest"),
    )
    reviewed = scored.join(
        orders.select("order_id", _resolve_customer_column(orders)), "order_id"
    )
    # Copies agree in their time too. Naming it lets a watermark filter apply before the shuffle.
    return reviewed.dropDuplicates([*REVIEWS.key, "source_time"]).withColumns(
        {
            "review_creation_date_key": date_key("source_time"),
            "review_answer_date_key": date_key("answer_time"),
        }
    )


def leads(source: Source, orders: DataFrame | None = None) -> DataFrame:
    """One row per qualified lead. It is closed as soon as it has a won date, readable or not."""
    typed = source.leads().withColumns(
        {
            "source_time": F.expr("CAST(first_contact_date AS timestamp_ntz)"),
            "won_time": parse_time("won_date"),
            "is_closed": F.isnotnull("won_date"),
            "declared_product_catalog_size": parse_number(
                "declared_product_catalog_size"
            ),
            "declared_monthly_revenue": parse_number("declared_monthly_revenue"),
        }
    )
    return typed.withColumns(
        {
            "first_contact_date_key": date_key("first_contact_date"),
            "won_date_key": date_key("won_time"),
            "days_to_close": F.datediff("won_time", "first_contact_date"),
        }
    )


def find_incomplete_items(items: DataFrame) -> DataFrame:
    """The raw items that lack price or freight, as quarantine rows."""
    return find_incomplete_rows(ORDER_ITEMS, items, ITEM_AMOUNTS)


def _with_keys(
    rows: DataFrame, members: DimensionReader, *dimensions: Dimension
) -> DataFrame:
    for dimension in dimensions:
        if dimension.surrogate_key not in rows.columns:
            rows = lookup_surrogate_key(
                rows,
                members(dimension),
                _get_join_key(dimension),
                dimension.surrogate_key,
            )
    return rows


def _with_location_keys(
    rows: DataFrame, members: DimensionReader, *roles: str
) -> DataFrame:
    for role in roles:
        if f"{role}_location_key" not in rows.columns:
            rows = with_location_key(rows, members(schema.DIM_LOCATION), role).drop(
                f"{role}_zip"
            )
    return rows


def sales_keys(rows: DataFrame, members: DimensionReader) -> DataFrame:
    """A sale points to the product version of its purchase day, and to where it came from and went."""
    versions = (
        members(schema.DIM_PRODUCT)
        .filter(f"product_key != {UNKNOWN_KEY}")
        .select("product_id", "effective_from_date", "effective_to_date", "product_key")
    )
    rows = lookup_as_of(rows, versions, "product_id", "to_date(source_time)").fillna(
        {"product_key": UNKNOWN_KEY}
    )
    rows = _with_location_keys(rows, members, "origin", "destination")
    return _with_keys(rows, members, schema.DIM_SELLER, schema.DIM_CUSTOMER)


def fulfillment_keys(rows: DataFrame, members: DimensionReader) -> DataFrame:
    """An order points to its customer and its destination."""
    placed = _with_location_keys(rows, members, "destination")
    return _with_keys(placed, members, schema.DIM_CUSTOMER)


def payment_keys(rows: DataFrame, members: DimensionReader) -> DataFrame:
    """A payment points to its type and its customer."""
    return _with_keys(rows, members, schema.DIM_PAYMENT_TYPE, schema.DIM_CUSTOMER)


def review_keys(rows: DataFrame, members: DimensionReader) -> DataFrame:
    """A review points to its texts and its customer."""
    return _with_keys(rows, members, schema.DIM_REVIEW_COMMENT, schema.DIM_CUSTOMER)


def lead_keys(rows: DataFrame, members: DimensionReader) -> DataFrame:
    """A lead points to its attributes and its seller, who is Unknown if open or missing."""
    return _with_keys(rows, members, schema.DIM_LEAD, schema.DIM_SELLER)


def _get_join_key(dimension: Dimension) -> str:
    return (
        "comment_digest" if dimension is schema.DIM_REVIEW_COMMENT else dimension.key[0]
    )


def _read_dimension_for_batch(
    batch: DataFrame, store: Store, dimension: Dimension
) -> DataFrame:
    on = _get_join_key(dimension)
    if dimension is schema.DIM_REVIEW_COMMENT:
        return narrowed_to(
            batch, store.read(dimension).withColumn(on, F.expr(_COMMENT_DIGEST)), on
        )
    return (
        store.read(dimension, partial(narrowed_to, batch, on=on))
        if on in batch.columns
        else store.read(dimension)
    )


@dataclass(frozen=True)
class FactLoad:
    """A fact's two steps, the dimensions it points to, and the source rows it has to set aside."""

    rows: Callable[[Source, DataFrame], DataFrame]
    with_keys: Callable[[DataFrame, DimensionReader], DataFrame]
    dimensions: tuple[Dimension, ...]
    follows_purchase_time: bool
    rejects: Callable[[Source], DataFrame] | None = None


FACT_LOADS: dict[Table, FactLoad] = {
    schema.FACT_SALES: FactLoad(
        sales,
        sales_keys,
        (
            schema.DIM_DATE,
            schema.DIM_LOCATION,
            schema.DIM_CUSTOMER,
            schema.DIM_SELLER,
            schema.DIM_PRODUCT,
        ),
        follows_purchase_time=True,
        rejects=lambda source: find_incomplete_items(source.raw(ORDER_ITEMS)),
    ),
    schema.FACT_FULFILLMENT: FactLoad(
        fulfillment,
        fulfillment_keys,
        (schema.DIM_DATE, schema.DIM_LOCATION, schema.DIM_CUSTOMER),
        follows_purchase_time=True,
    ),
    schema.FACT_PAYMENTS: FactLoad(
        payments,
        payment_keys,
        (schema.DIM_PAYMENT_TYPE, schema.DIM_CUSTOMER),
        follows_purchase_time=True,
        rejects=lambda source: find_incomplete_rows(
            PAYMENTS, source.raw(PAYMENTS), PAYMENT_AMOUNTS
        ),
    ),
    schema.FACT_REVIEWS: FactLoad(
        reviews,
        review_keys,
        (schema.DIM_DATE, schema.DIM_REVIEW_COMMENT, schema.DIM_CUSTOMER),
        follows_purchase_time=False,
        rejects=lambda source: find_incomplete_rows(
            REVIEWS, source.raw(REVIEWS), ("review_score",)
        ),
    ),
    schema.FACT_LEADS: FactLoad(
        leads,
        lead_keys,
        (schema.DIM_DATE, schema.DIM_LEAD, schema.DIM_SELLER),
        follows_purchase_time=False,
    ),
}


def with_customer_keys(store: Store, buyers: DataFrame) -> DataFrame:
    """Customers or their orders, stored with the keys of person and destination, so no fact is shuffled for those."""
    members = partial(_read_dimension_for_batch, buyers, store)
    keyed = _with_keys(buyers, members, schema.DIM_CUSTOMER).drop("customer_unique_id")
    return materialize(_with_location_keys(keyed, members, "destination"))


def with_seller_keys(store: Store, seller_zips: DataFrame) -> DataFrame:
    """The sellers, stored with their own key and that of their origin, so that no sale is shuffled for those."""
    members = partial(_read_dimension_for_batch, seller_zips, store)
    return materialize(
        _with_location_keys(
            _with_keys(seller_zips, members, schema.DIM_SELLER), members, "origin"
        )
    )


def with_dimension_keys(
    store: Store, fact: Table, rows: DataFrame, batch: DataFrame
) -> DataFrame:
    """The second step, for ``rows`` out of a ``batch``. Only the members that the batch can need are shuffled."""
    keyed = FACT_LOADS[fact].with_keys(
        rows, partial(_read_dimension_for_batch, batch, store)
    )
    return keyed.withColumn("source_year", F.year("source_time"))


def append_fact(
    store: Store, fact: Table, rows: DataFrame
) -> tuple[int, datetime | None]:
    """Store the first step's rows whose key is new, with dimension keys; return their number and latest time."""
    keyed = with_dimension_keys(store, fact, store.absent(fact, rows), rows)
    _, [inserted, latest] = write_with_metrics(
        partial(store.append, fact), keyed, "count(*)", "max(source_time)"
    )
    return inserted, latest
