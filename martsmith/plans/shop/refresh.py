"""Full refresh: rebuild the dimensions with new surrogate keys, then rebuild the fact tables against them."""

from collections.abc import Collection
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.times import time_literal
from martsmith.operators.dimensions import (
    Dimension,
    insert_members,
    replace_members,
    lookup_surrogate_key,
)
from martsmith.plans.shop import dimensions, facts, schema
from martsmith.plans.shop.reports import build_dimension_view, register_views
from martsmith.plans.shop.source import (
    BRANCHES,
    CURRENCIES,
    PAYMENT_METHODS,
    PRODUCTS,
    ShopSource,
)
from martsmith.session import run_concurrently
from martsmith.sources.store import Store
from martsmith.sources.table import SnapshotReader

_DIMENSION_BUILDERS = {
    schema.DIM_CURRENCY: lambda source: source.read(CURRENCIES),
    schema.DIM_PAYMENT_METHOD: lambda source: source.read(PAYMENT_METHODS),
    schema.DIM_BRANCH: lambda source: source.read(BRANCHES),
    schema.DIM_CUSTOMER: dimensions.customers,
    schema.DIM_PRODUCT: dimensions.products,
}


def refresh_warehouse(
    source: ShopSource,
    store: Store,
    load_time: datetime,
    holidays: Collection[date] = dimensions.FIXED_HOLIDAYS,
) -> None:
    """Replace every table except an already populated date dimension, then register the views. Errors propagate.

    Surrogate keys are regenerated, so all tables are published atomically: a failed refresh leaves the last one intact.
    """
    source = ShopSource(SnapshotReader(source.tables))
    with store.edition() as staging_store:
        run_concurrently(
            store.spark,
            partial(load_dates, staging_store, holidays),
            partial(replace_dimensions, source, staging_store, load_time),
        )
        run_concurrently(
            store.spark,
            partial(replace_sales, source, staging_store),
            lambda: staging_store.replace(
                schema.FACT_INVENTORY_SNAPSHOT,
                _build_inventory_fact(source, staging_store, load_time.date()),
            ),
        )
    register_views(store)


def load_dates(
    store: Store, holidays: Collection[date] = dimensions.FIXED_HOLIDAYS
) -> None:
    """Load the date dimension if it is missing or empty."""
    if not store.exists(schema.DIM_DATE) or store.read(schema.DIM_DATE).isEmpty():
        store.replace(schema.DIM_DATE, dimensions.build_dates(store.spark, holidays))


def replace_dimensions(
    source: ShopSource,
    store: Store,
    load_time: datetime,
    which: Collection[Dimension] = tuple(_DIMENSION_BUILDERS),
) -> None:
    """Rebuild the given dimensions. Versioned ones get one current version per member, effective from ``load_time``."""

    def replace_dimension(dimension: Dimension) -> None:
        replace_members(
            store, dimension, _build_current_versions(source, dimension, load_time)
        )

    run_concurrently(
        store.spark, *(partial(replace_dimension, dimension) for dimension in which)
    )


def replace_sales(source: ShopSource, store: Store) -> None:
    """Rebuild the sales fact table. Order-level keys are looked up before the join to items increases the row count."""
    orders = facts.with_payment_method(
        source, facts.get_orders_with_exchange_rates(source)
    )
    for dimension in (
        schema.DIM_CURRENCY,
        schema.DIM_PAYMENT_METHOD,
        schema.DIM_BRANCH,
        schema.DIM_CUSTOMER,
    ):
        orders = _with_current_key(orders, store, dimension)
    sales = _with_current_key(facts.sales(source, orders), store, schema.DIM_PRODUCT)
    store.replace(
        schema.FACT_SALES, sales.withColumn("order_year", F.year("order_date"))
    )


def take_inventory_snapshot(
    source: ShopSource, store: Store, snapshot_date: date
) -> None:
    """Append a daily inventory snapshot between refreshes. Rerunning for the same date is idempotent.

    Products added since the last refresh are inserted into the dimension first, so each gets its own surrogate key.
    """
    source = ShopSource(SnapshotReader(source.tables))
    product_dimension = schema.DIM_PRODUCT
    insert_members(
        store,
        product_dimension,
        _build_current_versions(
            source, product_dimension, datetime.combine(snapshot_date, time.min)
        ),
    )
    store.insert_absent(
        schema.FACT_INVENTORY_SNAPSHOT,
        _build_inventory_fact(source, store, snapshot_date),
    )


def _build_current_versions(
    source: ShopSource, dimension: Dimension, effective_start: datetime
) -> DataFrame:
    validity_columns = {
        "effective_start_date": time_literal(effective_start),
        "effective_end_date": F.lit(None),
    }
    return _DIMENSION_BUILDERS[dimension](source).withColumns(validity_columns)


def _build_inventory_fact(
    source: ShopSource, store: Store, snapshot_date: date
) -> DataFrame:
    return _with_current_key(
        facts.build_stock_snapshot(source.read(PRODUCTS), snapshot_date),
        store,
        schema.DIM_PRODUCT,
    )


def _with_current_key(df: DataFrame, store: Store, dimension: Dimension) -> DataFrame:
    is_versioned = dimension in schema.VERSIONED_DIMENSIONS
    dimension_df = (
        build_dimension_view(store, dimension).filter("is_current")
        if is_versioned
        else store.read(dimension)
    )
    return lookup_surrogate_key(
        df, dimension_df, dimension.key[0], dimension.surrogate_key
    )
