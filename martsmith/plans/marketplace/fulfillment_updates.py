"""Upsert the fulfillment fact as orders change state, as an alternative to append-only loading."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.times import time_literal
from martsmith.operators.joins import prefilter_by_keys
from martsmith.plans.marketplace.facts import (
    filter_after_watermark,
    build_fulfillment_rows,
    with_dimension_keys,
)
from martsmith.plans.marketplace.schema import FACT_FULFILLMENT
from martsmith.plans.marketplace.source import ORDERS, Source
from martsmith.session import run_concurrently
from martsmith.sources.folders import materialize, materialize_measuring
from martsmith.sources.store import Store
from martsmith.sources.table import Table

# Tracks each processed order's latest arrival time and the update runs that last processed, inserted and wrote it.
ORDER_UPDATES = Table(
    "fulfillment_updates",
    {
        "order_id": "string",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(("seen_run_no", "inserted_run_no", "written_run_no"), "int"),
    },
    key=("order_id",),
)


def find_unprocessed_order_keys(source: Source, store: Store) -> DataFrame:
    """Return the keys of source order rows that no update run has processed yet."""
    processed_orders = store.read(ORDER_UPDATES)
    source_keys = source.raw(ORDERS).select(*ORDERS.key)
    [max_received_at] = processed_orders.selectExpr("max(received_at)").first()
    if not max_received_at:
        return source_keys
    is_recent = F.col("received_at") >= time_literal(max_received_at)
    return source_keys.filter(is_recent).join(
        processed_orders.filter(is_recent), list(ORDERS.key), "left_anti"
    )


def update_fulfillment(
    source: Source,
    store: Store,
    run_no: int | None = None,
    orders: DataFrame | None = None,
) -> tuple[int, datetime | None]:
    """Upsert the fact row of each order with a new source row; return the insert count and latest purchase time.

    Orders that no longer qualify, such as canceled ones, are deleted. The fact and the tracking table are
    committed together, and nothing is written if there are no new rows. ``run_no`` identifies the run and
    defaults to the last recorded run number plus one. Pass materialized customer ``orders`` to avoid reading
    them again; they must cover every order returned by ``find_unprocessed_order_keys``.
    """
    changed_orders, [changed_count] = materialize_measuring(
        find_unprocessed_order_keys(source, store)
        .groupBy("order_id")
        .agg(F.expr("max(received_at) AS received_at")),
        "count(*)",
    )
    if not changed_count:
        return 0, None

    def read_for_changed_orders(table: Table) -> DataFrame:
        return store.read(
            table, lambda scan: prefilter_by_keys(changed_orders, scan, "order_id")
        )

    if orders is None:
        orders = materialize(source.customer_orders(among=changed_orders))
    current_df = filter_after_watermark(build_fulfillment_rows(orders))
    keyed_df = with_dimension_keys(
        store, FACT_FULFILLMENT, current_df, current_df
    ).select(*FACT_FULFILLMENT.columns)
    changes = (
        changed_orders.join(keyed_df, "order_id", "left")
        .join(
            read_for_changed_orders(FACT_FULFILLMENT).selectExpr(
                "order_id", "true AS was_stored"
            ),
            "order_id",
            "left",
        )
        .join(
            read_for_changed_orders(ORDER_UPDATES).select(
                "order_id", "inserted_run_no"
            ),
            "order_id",
            "left",
        )
    )
    is_new = "source_time IS NOT NULL AND was_stored IS NULL"
    changes, [inserted_count, max_source_time] = materialize_measuring(
        changes, f"count_if({is_new})", "max(source_time)"
    )

    run_no = (
        run_no
        or store.read(ORDER_UPDATES)
        .selectExpr("coalesce(max(seen_run_no), 0) + 1")
        .first()[0]
    )
    audit_columns = {
        "seen_run_no": F.lit(run_no),
        "inserted_run_no": F.expr(f"if({is_new}, {run_no}, inserted_run_no)"),
        "written_run_no": F.expr(f"nvl2(source_time, {run_no}, NULL)"),
    }
    with store.edition() as transaction:
        run_concurrently(
            store.spark,
            lambda: transaction.upsert(
                FACT_FULFILLMENT, changes, delete_if="source_time IS NULL"
            ),
            lambda: transaction.upsert(
                ORDER_UPDATES, changes.withColumns(audit_columns)
            ),
        )
    return inserted_count, max_source_time
