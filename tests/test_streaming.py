from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from martsmith.plans.marketplace.order_history import get_fulfillment_status
from martsmith.plans.marketplace.source import ORDER_ITEMS, ORDERS, Source
from martsmith.sources.store import Store
from martsmith.sources.table import Landing
from martsmith.streaming import marketplace, queries
from martsmith.streaming.inbox import Inbox
from tests.marketplace_rows import write_marketplace
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.fact_sales_stream, "fact_sales_load"),
        (queries.daily_revenue_stream, "daily_revenue_totals"),
        (queries.fulfillment_status_stream, "fulfillment_status_merge"),
        (queries.registry_change_stream, "registry_apply_changes"),
    ],
)
def test_completed_stream_matches_batch_result(spark, data_dir, query, name):
    assert_matches_sql(query(spark, data_dir), name, data_dir)


def test_sales_micro_batches_already_include_customer_keys(spark, tmp_path):
    folder = write_marketplace(tmp_path)
    with patch.object(
        marketplace.facts, "append_fact", wraps=marketplace.facts.append_fact
    ) as append_spy:
        assert_matches_sql(
            queries.fact_sales_stream(spark, folder, parts=2), "fact_sales_load", folder
        )
    assert [
        "customer_key" in call.args[2].columns for call in append_spy.call_args_list
    ] == [True, True]


def test_sales_micro_batches_already_include_seller_and_location_keys(spark, tmp_path):
    with patch.object(
        marketplace.facts, "append_fact", wraps=marketplace.facts.append_fact
    ) as append_spy:
        queries.fact_sales_stream(spark, write_marketplace(tmp_path), parts=1)
    assert {"seller_key", "origin_location_key", "destination_location_key"} < set(
        append_spy.call_args.args[2].columns
    )


def test_sales_stream_matches_batch_when_dimensions_are_too_large_to_broadcast(
    spark, data_root
):
    folder = str(data_root / "sf0.001")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert_matches_sql(
            queries.fact_sales_stream(spark, folder, parts=2), "fact_sales_load", folder
        )


@pytest.fixture
def source(spark, tmp_path):
    return Source(Landing(spark, write_marketplace(tmp_path / "source")))


@pytest.fixture
def inbox(tmp_path):
    return Inbox(str(tmp_path / "inbox"))


@dataclass(frozen=True)
class CrashingStore(Store):
    """Store that simulates a crash immediately before or after replacing a table."""

    after_writing: bool = False

    def replace(self, table, df):
        if self.after_writing:
            super().replace(table, df)
        raise OSError("power cut")


@pytest.mark.parametrize("after_writing", [False, True])
def test_revenue_is_counted_exactly_once_after_mid_batch_crash(
    spark, source, inbox, store, after_writing
):
    def write_input_and_run_stream(condition, target_store):
        source.raw(ORDER_ITEMS).filter(condition).write.parquet(
            inbox.folder, mode="append"
        )
        stream = marketplace.stream_daily_revenue(
            inbox, target_store, source.seller_zips(), source.customer_orders()
        )
        stream.awaitTermination()

    with pytest.raises(StreamingQueryException, match="power cut"):
        write_input_and_run_stream(
            "order_id IN ('o1', 'o2')",
            CrashingStore(spark, store.root, after_writing=after_writing),
        )
    write_input_and_run_stream("order_id IN ('o1', 'late')", store)
    assert collect_sorted_rows(
        store.read(marketplace.DAILY_REVENUE),
        "full_date",
        "daily_revenue",
        "items_sold",
    ) == [
        (date(2017, 5, 1), Decimal("19.01"), 3),
        (date(2018, 2, 1), Decimal("20.00"), 1),
    ]


def test_micro_batches_use_adaptive_execution_for_skew_handling(source, inbox, store):
    plans = []
    source.raw(ORDERS).write.parquet(inbox.folder)
    stream = inbox.apply_batches(
        ORDERS,
        store,
        "plans",
        lambda batch_df: plans.append(get_executed_plan(batch_df.distinct())),
    )
    stream.awaitTermination()
    stateful_df = inbox.rows(store.spark, ORDERS).distinct()
    stream = inbox.apply_updates(
        stateful_df,
        store,
        "state",
        lambda batch_df, _: plans.append(get_executed_plan(batch_df.distinct())),
    )
    stream.awaitTermination()
    assert [plan.startswith("AdaptiveSparkPlan") for plan in plans] == [True, True]


def test_polling_stream_ingests_new_files(source, inbox, store):
    orders_df = source.raw(ORDERS)
    orders_df.filter("order_id = 'o1'").write.parquet(inbox.folder)
    stream = marketplace.stream_order_status(
        Inbox(inbox.folder, poll_every="100 milliseconds"), store
    )
    try:
        stream.processAllAvailable()
        orders_df.filter("order_id = 'o2'").write.parquet(inbox.folder, mode="append")
        # Wait twice: the first call may return after a trigger that listed the inbox just before the file arrived.
        stream.processAllAvailable()
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_sorted_rows(
        get_fulfillment_status(store, marketplace.STREAMED_ORDER_STATUS), "order_id"
    ) == [("o1",), ("o2",)]


def test_late_arriving_older_state_only_fills_missing_values(source, inbox, store):
    for condition in ("received_at >= '2018-01-01'", "received_at < '2018-01-01'"):
        source.raw(ORDERS).filter(condition).write.parquet(inbox.folder, mode="append")
        marketplace.stream_order_status(inbox, store).awaitTermination()
    status_df = get_fulfillment_status(store, marketplace.STREAMED_ORDER_STATUS)
    assert_matches_sql(status_df, "fulfillment_status_merge", source.tables.folder)
    assert collect_sorted_rows(
        status_df.filter("order_id = 'o1'"), "order_status", "approved_date_key"
    ) == [("delivered", 20170502)]
