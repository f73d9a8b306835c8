"""Reconcile an incrementally loaded warehouse with its sources and backfill rows skipped by the watermarks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import prefilter_by_keys, union_all
from martsmith.operators.profile import row_counts
from martsmith.plans.marketplace import schema
from martsmith.plans.marketplace.facts import (
    FACT_LOADS,
    append_fact,
    filter_after_watermark,
)
from martsmith.plans.marketplace.load import load_dimensions, set_aside_incomplete
from martsmith.plans.marketplace.source import Source
from martsmith.session import changed_setting, run_concurrently
from martsmith.sources.folders import materialize, scratch_scope
from martsmith.sources.store import Store
from martsmith.sources.table import SnapshotReader, Table

# The last backfill's keys: 'recovered' from the source, or 'surplus' (in the warehouse but no longer in the source).
BACKFILL_FINDINGS = Table(
    "backfill_findings",
    {
        "table_name": "string",
        "key_value": "string",
        "finding": "string",
        "source_time": "timestamp_ntz",
    },
)

# The columns that determine which fact rows an order produces, and their source time.
_FILTER_COLUMNS = ("order_id", "order_status", "purchase_time")
_REQUIRE_ALL_CLUSTER_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def _materialize_pruned_orders(source: Source) -> DataFrame:
    """Materialize customer orders with all but ``_FILTER_COLUMNS`` set to null, to avoid shuffling unused data."""
    orders = source.customer_orders()
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in orders.dtypes
        if name not in _FILTER_COLUMNS
    }
    return materialize(orders.withColumns(null_columns))


def _get_rows_by_key_prefix(
    source: Source, fact: Table, orders: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return all source rows for a fact that match ``keys`` on the first key column."""
    if "order_id" in fact.key:
        source = source.for_orders(keys)
        orders = prefilter_by_keys(keys, orders, "order_id")
    return materialize(
        filter_after_watermark(FACT_LOADS[fact].rows(source, orders)).join(
            keys, fact.key[0], "left_semi"
        )
    )


def _find_unmatched_keys(
    source: Source, store: Store, fact: Table, outlines: DataFrame
) -> DataFrame:
    """Return keys found only in the source (with ``source_time``) or only in the fact table (with ``stored_time``)."""
    target_keys = store.read(fact).selectExpr(*fact.key, "source_time AS stored_time")
    source_keys = filter_after_watermark(
        FACT_LOADS[fact].rows(source, outlines)
    ).select(*fact.key, "source_time")
    joined_keys = source_keys.join(target_keys, list(fact.key), "full")
    return materialize(joined_keys.filter("source_time IS NULL OR stored_time IS NULL"))


def _backfill_fact(
    source: Source, store: Store, orders: DataFrame, fact: Table, unmatched: DataFrame
) -> DataFrame:
    """Append a fact's missing rows and return its findings. Full rows are built only where a key is missing."""
    missing_keys = unmatched.filter("stored_time IS NULL").select(*fact.key)
    append_fact(
        store, fact, _get_rows_by_key_prefix(source, fact, orders, missing_keys)
    )
    return unmatched.selectExpr(
        f"'{fact.name}' AS table_name",
        f"concat_ws('/', {', '.join(fact.key)}) AS key_value",
        "nvl2(stored_time, 'surplus', 'recovered') AS finding",
        "coalesce(source_time, stored_time) AS source_time",
    )


def backfill_warehouse(source: Source, store: Store) -> DataFrame:
    """Scan the full source, append fact rows missing from the warehouse, and return a summary per fact table.

    Existing rows, dimension keys and watermarks are unchanged, so the backfill is idempotent. The recovered
    and surplus keys are written to ``BACKFILL_FINDINGS``.
    """
    source, counts_before = Source(
        SnapshotReader(source.tables), source.received_before
    ), row_counts(store, schema.FACTS)
    with scratch_scope(store.spark, schema.FACT_CODEC):
        pruned_orders, *_ = run_concurrently(
            store.spark,
            partial(_materialize_pruned_orders, source),
            partial(load_dimensions, source, store),
            partial(set_aside_incomplete, source, store),
        )
        # Source rows are already partitioned by order, so shuffle only the target keys to co-partition the join.
        with changed_setting(store.spark, _REQUIRE_ALL_CLUSTER_KEYS, "false"):
            comparisons = (
                partial(_find_unmatched_keys, source, store, fact, pruned_orders)
                for fact in schema.FACTS
            )
            unmatched = dict(
                zip(schema.FACTS, run_concurrently(store.spark, *comparisons))
            )
        missing_keys = (
            keys.filter("stored_time IS NULL")
            for fact, keys in unmatched.items()
            if "order_id" in fact.key
        )
        orders = materialize(
            source.customer_orders(
                union_all(keys.select("order_id") for keys in missing_keys)
            )
        )
        fact_findings = run_concurrently(
            store.spark,
            *(
                partial(_backfill_fact, source, store, orders, *item)
                for item in unmatched.items()
            ),
        )
        findings = store.replace(BACKFILL_FINDINGS, union_all(fact_findings))
    recovered_count_expr = "count_if(finding = 'recovered')"
    return (
        counts_before.withColumnRenamed("row_count", "stored")
        .unionByName(findings, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.expr("sum(stored) AS rows_before"),
            F.expr(f"{recovered_count_expr} AS rows_recovered"),
            F.expr(f"sum(stored) + {recovered_count_expr} AS row_count"),
            F.expr(
                "min(if(finding = 'recovered', source_time, NULL)) AS oldest_recovered"
            ),
            F.expr("count_if(finding = 'surplus') AS surplus_rows"),
        )
    )
