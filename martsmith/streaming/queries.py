"""Self-contained runs of the streaming queries against a directory of source tables.

Each function replays its table into an inbox in batches and runs the query to completion after each batch,
so every run after the first resumes from the checkpoint. It returns the final stored result.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.plans.cafe.cleaning import TRANSACTIONS
from martsmith.plans.marketplace.facts import (
    FACT_LOADS,
    with_customer_keys,
    with_seller_keys,
)
from martsmith.plans.marketplace.load import load_dimensions
from martsmith.plans.marketplace.load_queries import read_denormalized_sales
from martsmith.plans.marketplace.order_history import get_fulfillment_status
from martsmith.plans.marketplace.schema import FACT_CODEC, FACT_SALES
from martsmith.plans.marketplace.source import ORDER_ITEMS, ORDERS, Source
from martsmith.plans.school.registry import read_stored_records
from martsmith.plans.school.schema import CHANGES
from martsmith.session import run_concurrently
from martsmith.sources.folders import materialize, scratch_scope
from martsmith.sources.store import Store
from martsmith.sources.table import Landing, Table
from martsmith.streaming import cafe, marketplace, school
from martsmith.streaming.inbox import Inbox, replay_in_batches

NUM_BATCHES = 3


def _replay_table(
    spark: SparkSession, data_dir: str, table: Table, parts: int
) -> Iterator[Inbox]:
    """Replay the table in batches ordered by ``received_at``, or by row hash if it has no such column."""
    has_received_at = "received_at" in table.columns
    order_col = (
        F.expr("unix_micros(timestamp(received_at))")
        if has_received_at
        else F.xxhash64(*table.columns)
    )
    return replay_in_batches(Landing(spark, data_dir).read(table), order_col, parts)


def fact_sales_stream(
    spark: SparkSession, data_dir: str, parts: int = NUM_BATCHES
) -> DataFrame:
    """Load the sales fact from a stream of order items. The result matches a batch load."""
    source = Source(Landing(spark, data_dir))
    store = Store.scratch(spark)
    required_cols = (
        "order_id",
        "customer_id",
        "purchase_time",
        "customer_key",
        "destination_location_key",
    )
    with scratch_scope(spark, FACT_CODEC):
        load_dimensions(source, store, FACT_LOADS[FACT_SALES].dimensions)
        orders, sellers = run_concurrently(
            spark,
            lambda: materialize(
                source.customer_orders(keyed=partial(with_customer_keys, store)).select(
                    *required_cols
                )
            ),
            partial(with_seller_keys, store, source.seller_zips()),
        )
        for inbox in _replay_table(spark, data_dir, ORDER_ITEMS, parts):
            marketplace.stream_sales(inbox, store, sellers, orders).awaitTermination()
    return read_denormalized_sales(store)


def daily_revenue_stream(
    spark: SparkSession, data_dir: str, parts: int = NUM_BATCHES
) -> DataFrame:
    """Aggregate revenue and items sold per purchase date from a stream of order items."""
    source = Source(Landing(spark, data_dir))
    store = Store.scratch(spark)
    orders = materialize(source.customer_orders())
    for inbox in _replay_table(spark, data_dir, ORDER_ITEMS, parts):
        marketplace.stream_daily_revenue(
            inbox, store, source.seller_zips(), orders
        ).awaitTermination()
    return store.read(marketplace.DAILY_REVENUE).drop("batch_no")


def fulfillment_status_stream(
    spark: SparkSession, data_dir: str, parts: int = NUM_BATCHES
) -> DataFrame:
    """Track each order's status and milestones from a stream of order updates."""
    store = Store.scratch(spark)
    for inbox in _replay_table(spark, data_dir, ORDERS, parts):
        marketplace.stream_order_status(inbox, store).awaitTermination()
    return get_fulfillment_status(store, marketplace.STREAMED_ORDER_STATUS)


def registry_change_stream(
    spark: SparkSession, data_dir: str, parts: int = NUM_BATCHES
) -> DataFrame:
    """Update students, courses and enrollments from a stream of CDC events that may arrive out of order."""
    store = Store.scratch(spark)
    for inbox in _replay_table(spark, data_dir, CHANGES, parts):
        school.stream_changes(inbox, store).awaitTermination()
    return read_stored_records(store)


def cafe_clean_stream(
    spark: SparkSession, data_dir: str, parts: int = NUM_BATCHES
) -> DataFrame:
    """Clean the cafe's sales from a stream of point-of-sale files."""
    store = Store.scratch(spark)
    for inbox in _replay_table(spark, data_dir, TRANSACTIONS, parts):
        cafe.stream_clean_sales(inbox, store).awaitTermination()
    return cafe.read_streamed_sales(store)
