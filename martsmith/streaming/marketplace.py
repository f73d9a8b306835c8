"""Marketplace streaming queries. State is never evicted, so late data is never dropped."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martsmith.functions.numbers import MONEY
from martsmith.operators.quarantine import quarantine
from martsmith.plans.marketplace import facts
from martsmith.plans.marketplace.order_history import (
    ORDER_STATUS,
    to_snapshot_rows,
    get_latest_values,
)
from martsmith.plans.marketplace.reports.sales import daily_revenue
from martsmith.plans.marketplace.schema import FACT_CODEC, FACT_SALES
from martsmith.plans.marketplace.source import (
    ORDER_ITEMS,
    ORDERS,
    parse_items,
    parse_order_states,
)
from martsmith.session import run_concurrently
from martsmith.sources.folders import compressed_scratch, materialize
from martsmith.sources.store import Store
from martsmith.sources.table import Table
from martsmith.streaming.inbox import Inbox

# ``batch_no`` is the ID of the last micro-batch included in the totals.
DAILY_REVENUE = Table(
    "daily_revenue",
    {
        "full_date": "date",
        "daily_revenue": MONEY,
        "items_sold": "bigint",
        "batch_no": "bigint",
    },
    key=("full_date",),
)
# This table is derived from streaming state, so it is separate from the snapshot that batch loads merge into.
STREAMED_ORDER_STATUS = replace(ORDER_STATUS, name="streamed_order_status")


def stream_sales(
    inbox: Inbox, store: Store, seller_zips: DataFrame, orders: DataFrame
) -> StreamingQuery:
    """Append incoming order items to the sales fact, deduplicated by key. The dimensions must be loaded first.

    Pass orders from ``facts.with_customer_keys`` and sellers from ``facts.with_seller_keys`` to avoid four
    dimension lookups per micro-batch.
    """

    def load_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            store.spark,
            lambda: facts.append_fact(
                store,
                FACT_SALES,
                _materialize_sales(parse_items(batch_df), seller_zips, orders),
            ),
            partial(quarantine, store, [facts.find_incomplete_items(batch_df)]),
        )

    return inbox.apply_batches(ORDER_ITEMS, store, FACT_SALES.name, load_batch)


def stream_daily_revenue(
    inbox: Inbox, store: Store, seller_zips: DataFrame, orders: DataFrame
) -> StreamingQuery:
    """Incrementally update revenue per purchase date. Late items count toward their original purchase date.

    Stateful deduplication avoids rereading items that were already counted. Replaying a batch is idempotent.
    """

    def add_to_totals(new_items: DataFrame, batch_id: int) -> None:
        totals = store.read(DAILY_REVENUE)
        if totals.filter(F.col("batch_no") >= batch_id).isEmpty():
            merged = (
                daily_revenue(
                    _materialize_sales(parse_items(new_items), seller_zips, orders)
                )
                .unionByName(totals.drop("batch_no"))
                .groupBy("full_date")
                .agg(
                    F.expr("sum(daily_revenue) AS daily_revenue"),
                    F.expr("sum(items_sold) AS items_sold"),
                )
            )
            store.replace(DAILY_REVENUE, merged.withColumn("batch_no", F.lit(batch_id)))

    deduplicated_items = inbox.rows(store.spark, ORDER_ITEMS).dropDuplicates(
        list(ORDER_ITEMS.key)
    )
    return inbox.apply_updates(
        deduplicated_items, store, DAILY_REVENUE.name, add_to_totals
    )


def stream_order_status(inbox: Inbox, store: Store) -> StreamingQuery:
    """Track orders in streaming state and upsert those in each micro-batch. Older records only fill in nulls."""
    latest = get_latest_values(
        to_snapshot_rows(parse_order_states(inbox.rows(store.spark, ORDERS)))
    )
    table = STREAMED_ORDER_STATUS
    return inbox.apply_updates(
        latest, store, table.name, lambda updates_df, _: store.upsert(table, updates_df)
    )


def _materialize_sales(
    items: DataFrame, seller_zips: DataFrame, orders: DataFrame
) -> DataFrame:
    with compressed_scratch(FACT_CODEC):
        return materialize(
            facts.filter_after_watermark(
                facts.build_sales_rows(items, seller_zips, orders)
            )
        )
