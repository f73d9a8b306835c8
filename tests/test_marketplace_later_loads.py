"""Tests for incremental loads: source reads, order updates and backfills. All rows are synthetic."""

import re
from datetime import date, datetime
from unittest.mock import patch

import pytest

from martsmith.operators.quarantine import QUARANTINE
from martsmith.plans.marketplace import backfill, fulfillment_updates, load, schema
from martsmith.plans.marketplace.backfill import BACKFILL_FINDINGS, backfill_warehouse
from martsmith.plans.marketplace.facts import (
    FACT_LOADS,
    with_customer_keys,
    with_dimension_keys,
)
from martsmith.plans.marketplace.fulfillment_updates import (
    ORDER_UPDATES,
    update_fulfillment,
)
from martsmith.plans.marketplace.load import LoadError, load_dimensions, load_warehouse
from martsmith.plans.marketplace.progress import read_resume_points
from martsmith.plans.marketplace.source import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    SELLERS,
    SOURCE_TABLES,
    Source,
)
from martsmith.sources.folders import materialize, materialize_measuring
from martsmith.sources.table import Landing, Table
from martsmith.sources.watermarks import CONTROL
from tests.marketplace_rows import write_marketplace
from tests.support import get_executed_plan, collect_sorted_rows, settings, write_table

JANUARY, FEBRUARY, MARCH = (datetime(2018, month, 20) for month in (1, 2, 3))
RUN_DAYS = (date(2018, 2, 1), date(2018, 3, 1), None)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ROWS = {
    CUSTOMERS: [
        ("c1", "ana", 9, "Rio", "RJ", JANUARY),
        ("slow", "ana", 1, "Rio", "RJ", MARCH),
    ],
    SELLERS: [("s1", 1, "Rio", "RJ")],
    ORDERS: [
        (
            order_id,
            customer_id,
            status,
            purchased_at,
            None,
            None,
            None,
            None,
            received_at,
        )
        for order_id, customer_id, status, purchased_at, received_at in [
            ("moves on", "c1", "shipped", "2018-01-10", JANUARY),
            ("moves on", "c1", "delivered", "2018-01-10", FEBRUARY),
            ("revived", "c1", "approved", "2018-01-09", JANUARY),
            ("revived", "c1", "canceled", "2018-01-09", FEBRUARY),
            ("revived", "c1", "shipped", "2018-01-09", MARCH),
            ("canceled", "c1", "approved", "2018-01-08", JANUARY),
            ("canceled", "c1", "canceled", "2018-01-08", MARCH),
            ("late", "c1", "shipped", "2018-01-05", FEBRUARY),
            ("waiting", "slow", "shipped", "2018-01-15", datetime(2018, 1, 16)),
        ]
    ],
    ORDER_ITEMS: [
        ("moves on", 1, "p", "s1", 1.0, 1.0, JANUARY),
        ("moves on", 2, "p", "s1", 1.0, 1.0, MARCH),
        ("moves on", 3, "p", "s1", 1e16, None, MARCH),
        ("waiting", 1, "p", "s1", 1.0, 1.0, datetime(2018, 1, 16)),
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("marketplace")
    for table in SOURCE_TABLES.values():
        write_table(
            landing_dir,
            table,
            [dict(zip(table.columns, row, strict=True)) for row in ROWS.get(table, [])],
        )
    return Landing(spark, str(landing_dir))


def test_updates_overwrite_delete_and_reinsert_orders_and_rerun_is_noop(tables, store):
    for run_date in RUN_DAYS:
        load_warehouse(
            Source(tables, run_date),
            store,
            [schema.FACT_FULFILLMENT],
            update_orders=True,
        )
    fact_df = store.read(schema.FACT_FULFILLMENT).join(
        store.read(ORDER_UPDATES), "order_id"
    )
    assert collect_sorted_rows(
        fact_df, "order_id", "order_status", "inserted_run_no", "written_run_no"
    ) == [
        ("late", "shipped", 2, 2),
        ("moves on", "delivered", 1, 2),
        ("revived", "shipped", 3, 3),
    ]
    target_tables = (schema.FACT_FULFILLMENT, ORDER_UPDATES, CONTROL)
    versions = list(map(store.version, target_tables))
    load_warehouse(Source(tables), store, [schema.FACT_FULFILLMENT], update_orders=True)
    assert list(map(store.version, target_tables)) == versions


def test_incremental_loads_skip_old_rows_and_backfill_recovers_late_rows(
    spark, tables, store
):
    facts = [schema.FACT_SALES, schema.FACT_FULFILLMENT]
    resume_points = []
    for run_date in RUN_DAYS:
        load_warehouse(Source(tables, run_date), store, facts)
        resume_points.append(read_resume_points(store, facts))
    assert [point[ORDERS.name] for point in resume_points] == [
        datetime(2018, 1, 16),
        datetime(2018, 1, 16),
        MARCH,
    ]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(received_at,2018-03-20" in get_executed_plan(
            Source(tables, None, resume_points[-1]).orders()
        )
    assert collect_sorted_rows(store.read(schema.FACT_SALES), *ORDER_ITEMS.key) == [
        ("moves on", 1),
        ("waiting", 1),
    ]

    rows_before = [
        collect_sorted_rows(store.read(table))
        for table in (CONTROL, schema.DIM_CUSTOMER)
    ]
    assert collect_sorted_rows(
        backfill_warehouse(Source(tables), store).filter("row_count > 0")
    ) == [
        ("fact_fulfillment", 4, 1, 5, datetime(2018, 1, 5), 1),
        ("fact_sales", 2, 1, 3, datetime(2018, 1, 10), 0),
    ]
    findings = collect_sorted_rows(
        store.read(BACKFILL_FINDINGS), "key_value", "finding"
    )
    assert findings == [
        ("canceled", "surplus"),
        ("late", "recovered"),
        ("moves on/2", "recovered"),
    ]
    assert collect_sorted_rows(store.read(QUARANTINE), "reason") == [
        ("missing freight_value; out of range price",)
    ]
    assert (
        collect_sorted_rows(backfill_warehouse(Source(tables), store), "rows_recovered")
        == [(0,)] * 5
    )
    assert [
        collect_sorted_rows(store.read(table))
        for table in (CONTROL, schema.DIM_CUSTOMER)
    ] == rows_before


def test_incremental_dimension_load_matches_full_load(spark, data_dir, store):
    tables = Landing(spark, data_dir)
    for run_date in (date(2018, 3, 1), None):
        load_warehouse(Source(tables, run_date), store)
    incremental = {
        dimension.name: collect_sorted_rows(store.read(dimension))
        for dimension in schema.DIMENSIONS
    }
    load_dimensions(Source(tables), store)
    assert [
        table.name
        for table in schema.DIMENSIONS
        if collect_sorted_rows(store.read(table)) != incremental[table.name]
    ] == []


@pytest.mark.parametrize(
    "fact", [schema.FACT_SALES, schema.FACT_PAYMENTS, schema.FACT_REVIEWS]
)
def test_order_join_and_deduplication_share_one_shuffle(spark, tmp_path, fact):
    source = Source(Landing(spark, write_marketplace(tmp_path)))
    orders_df = source.customer_orders().localCheckpoint()
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(FACT_LOADS[fact].rows(source, orders_df))
    assert len(re.findall(r"Exchange hashpartitioning.*order_id", plan)) == 2


def test_backfill_recovers_late_rows_with_broadcast_disabled(spark, tables, store):
    load_warehouse(Source(tables, RUN_DAYS[0]), store, [schema.FACT_SALES])
    with settings(spark, NO_BROADCAST_CONF):
        backfill_warehouse(Source(tables), store)
    sales_df = store.read(schema.FACT_SALES).filter("customer_key > 0")
    assert collect_sorted_rows(sales_df, *ORDER_ITEMS.key) == [
        ("moves on", 1),
        ("moves on", 2),
        ("waiting", 1),
    ]


def test_backfill_key_comparison_prunes_order_columns_and_avoids_extra_shuffle(
    spark, tables, store
):
    plans = []

    def materialize_spy(df):
        if "stored_time" in df.columns or not plans:
            plans.append(get_executed_plan(df))
        return materialize(df)

    with patch.object(load, "append_fact", wraps=load.append_fact) as append_spy:
        load_warehouse(Source(tables, RUN_DAYS[0]), store, [schema.FACT_SALES])
    assert {"seller_key", "origin_location_key", "destination_location_key"} < set(
        append_spy.call_args.args[2].columns
    )
    with settings(spark, NO_BROADCAST_CONF), patch.object(
        backfill, "materialize", materialize_spy
    ):
        backfill_warehouse(Source(tables), store)
    assert len(plans) == 1 + len(schema.FACTS)
    assert not re.search(
        r"order_approved_at|hashpartitioning.*order_item_id", "\n".join(plans)
    )


def test_large_updates_prune_unused_columns_before_materializing(spark, tables, store):
    load_dimensions(Source(tables), store, [schema.DIM_CUSTOMER])
    patcher = patch.object(
        fulfillment_updates, "materialize_measuring", wraps=materialize_measuring
    )
    with settings(spark, NO_BROADCAST_CONF), patcher as materialize_spy:
        for run_date in RUN_DAYS:
            update_fulfillment(Source(tables, run_date), store)
    assert not any(
        "purchase_time" in call.args[0].columns
        for call in materialize_spy.call_args_list
    )
    fact_df = store.read(schema.FACT_FULFILLMENT).join(
        store.read(ORDER_UPDATES), "order_id"
    )
    run_numbers = collect_sorted_rows(
        fact_df, "order_id", "inserted_run_no", "written_run_no"
    )
    assert run_numbers == [("late", 2, 2), ("moves on", 1, 2), ("revived", 3, 3)]


def test_large_batch_excludes_existing_keys_without_shuffle(spark, store):
    keys_table = Table("keys", {"id": "bigint"}, key=("id",))
    store.append(keys_table, spark.range(100_000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        new_df = store.absent(keys_table, spark.range(99_900, 120_000))
        assert "Exchange hashpartitioning" not in get_executed_plan(new_df)
    assert collect_sorted_rows(new_df) == collect_sorted_rows(
        spark.range(100_000, 120_000)
    )


def test_scan_filters_items_to_selected_orders(spark, tables):
    selected_df = Source(tables).orders().filter("order_id = 'waiting'")
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted_rows(
            Source(tables).for_orders(selected_df).items(), *ORDER_ITEMS.key
        ) == [("waiting", 1)]
        assert collect_sorted_rows(
            Source(tables).customer_orders(selected_df), "order_id", "customer_id"
        ) == [("waiting", "slow")]


def test_sales_inherit_customer_key_from_order(spark, tables, store):
    source, fact = Source(tables), schema.FACT_SALES
    load_dimensions(source, store, [schema.DIM_CUSTOMER])
    sales_df = FACT_LOADS[fact].rows(
        source, with_customer_keys(store, source.customer_orders())
    )
    with settings(spark, NO_BROADCAST_CONF):
        keyed_df = with_dimension_keys(store, fact, sales_df, sales_df)
        assert "customer_unique_id" not in get_executed_plan(keyed_df)
    expected_keys = collect_sorted_rows(
        store.read(schema.DIM_CUSTOMER).filter("customer_unique_id = 'ana'"),
        "customer_key",
    )
    assert collect_sorted_rows(keyed_df, "customer_key") == expected_keys * 3


def test_facts_share_one_order_lookup_per_load(tables, store):
    with patch.object(
        Source, "customer_orders", autospec=True, side_effect=Source.customer_orders
    ) as orders_spy:
        for run_date in RUN_DAYS[1:]:
            load_warehouse(
                Source(tables, run_date),
                store,
                [schema.FACT_PAYMENTS, schema.FACT_REVIEWS],
            )
    assert orders_spy.call_count == 2


def test_restart_fetches_no_items_for_completed_sales_fact(spark, tables, store):
    def fail_on_payments(fact):
        if fact is schema.FACT_PAYMENTS:
            raise InterruptedError

    facts = [schema.FACT_SALES, schema.FACT_PAYMENTS]
    load_warehouse(Source(tables, RUN_DAYS[0]), store, facts)
    with pytest.raises(LoadError):
        load_warehouse(Source(tables), store, facts, on_rows_stored=fail_on_payments)
    fetched_batches, original_items = [], Source.items

    def items_spy(source):
        fetched_batches.append(collect_sorted_rows(original_items(source)))
        return original_items(source)

    with settings(spark, NO_BROADCAST_CONF), patch.object(Source, "items", items_spy):
        assert load_warehouse(Source(tables), store, facts)[schema.FACT_SALES.name] == 0
    assert fetched_batches == [[]]


def test_updates_reuse_order_lookup_from_load(tables, store):
    facts = [schema.FACT_FULFILLMENT]
    with patch.object(
        Source, "customer_orders", autospec=True, side_effect=Source.customer_orders
    ) as orders_spy:
        for run_date in RUN_DAYS[:2]:
            load_warehouse(Source(tables, run_date), store, facts, update_orders=True)
    assert orders_spy.call_count == 2
    assert collect_sorted_rows(
        store.read(ORDER_UPDATES).filter("written_run_no = 2"), "order_id"
    ) == [("late",), ("moves on",)]
