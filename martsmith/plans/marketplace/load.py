"""Warehouse load orchestration. Initial loads, incremental loads and restarts after a failure share one entry point."""

import logging
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from martsmith.operators.dimensions import Dimension
from martsmith.operators.joins import union_all
from martsmith.operators.quarantine import quarantine
from martsmith.plans.marketplace import schema
from martsmith.plans.marketplace.dimensions import LOADERS, incomplete_addresses
from martsmith.plans.marketplace.facts import (
    FACT_LOADS,
    append_fact,
    filter_after_watermark,
    with_customer_keys,
    with_seller_keys,
)
from martsmith.plans.marketplace.fulfillment_updates import (
    find_unprocessed_order_keys,
    update_fulfillment,
)
from martsmith.plans.marketplace.progress import (
    record_resume_points,
    read_resume_points,
)
from martsmith.plans.marketplace.source import REVIEWS, Source
from martsmith.session import run_concurrently
from martsmith.sources.folders import materialize, materialize_measuring, scratch_scope
from martsmith.sources.store import Store
from martsmith.sources.table import SnapshotReader, Table
from martsmith.sources.watermarks import Watermarks

log = logging.getLogger(__name__)

_LOCATION_DEPENDENT_DIMENSIONS = (schema.DIM_CUSTOMER, schema.DIM_SELLER)


class LoadError(RuntimeError):
    """Raised when a fact fails to load. Its watermark is unchanged, so the run can be retried."""


def load_warehouse(
    source: Source,
    store: Store,
    facts: Collection[Table] = schema.FACTS,
    on_rows_stored: Callable[[Table], None] | None = None,
    update_orders: bool = False,
    run_no: int | None = None,
) -> dict[str, int]:
    """Load the given facts and their dimensions, and return the number of rows inserted per fact.

    Dimensions are merged first. Each fact then appends source rows that are after its watermark and have a
    new key. The watermark advances only after the write, so a run is safe to retry from any point of failure.
    Late-arriving rows with a timestamp at or before the watermark are skipped;
    ``order_history.find_late_arriving_orders`` lists them and ``backfill`` recovers them. ``on_rows_stored`` is
    called for each fact after its rows are written and before its watermark advances. Incremental runs start
    from the rows received since the previous run and fetch older rows only by key.

    With ``update_orders``, every order state change is upserted into the fulfillment fact regardless of purchase
    time, and ``run_no`` is passed to ``update_fulfillment``. Otherwise facts are append-only.
    """
    source = Source(
        SnapshotReader(source.tables),
        source.received_before,
        read_resume_points(store, facts),
    )
    dimensions = {
        dimension for fact in facts for dimension in FACT_LOADS[fact].dimensions
    }
    watermarks = Watermarks(store)
    changed_orders = (
        find_unprocessed_order_keys(source.whole(), store)
        if update_orders and schema.FACT_FULFILLMENT in facts
        else None
    )

    def write_fact_rows(
        fact: Table, orders: DataFrame | None
    ) -> tuple[int, datetime | None]:
        if update_orders and fact is schema.FACT_FULFILLMENT:
            inserted_count, max_source_time = update_fulfillment(
                source.whole(), store, run_no, orders
            )
            return inserted_count, max_source_time and max(
                max_source_time, watermarks.get(fact)
            )
        return _append_candidates(
            store, fact, _build_candidates(source, fact, watermarks.get(fact), orders)
        )

    def load_fact(fact: Table, orders: DataFrame | None) -> int:
        try:
            inserted_count, watermark = write_fact_rows(fact, orders)
            if on_rows_stored:
                on_rows_stored(fact)
            watermarks.record_success(fact, watermark, inserted_count)
        except Exception as error:
            watermarks.record_failure(fact)
            raise LoadError(f"Loading {fact.name} failed: {error}") from error
        log.info(
            "%s: %d rows inserted, watermark %s",
            fact.name,
            inserted_count,
            watermarks.get(fact),
        )
        return inserted_count

    with scratch_scope(store.spark, schema.FACT_CODEC):
        run_concurrently(
            store.spark,
            partial(load_dimensions, source, store, dimensions),
            partial(set_aside_incomplete, source, store, facts),
        )
        orders, sellers = run_concurrently(
            store.spark,
            partial(
                _materialize_required_orders,
                source,
                store,
                watermarks,
                facts,
                changed_orders,
            ),
            lambda: (
                with_seller_keys(store, source.seller_zips())
                if schema.FACT_SALES in facts
                else None
            ),
        )
        source = replace(source, keyed_sellers=sellers)
        inserted_counts = run_concurrently(
            store.spark, *(partial(load_fact, fact, orders) for fact in facts)
        )
    record_resume_points(source, store, facts, watermarks)
    return {fact.name: count for fact, count in zip(facts, inserted_counts)}


def load_dimensions(
    source: Source, store: Store, dimensions: Collection[Dimension] = schema.DIMENSIONS
) -> None:
    """Merge the source into the given dimensions. Loading customers or sellers also loads locations first."""

    def build_jobs(candidates: Collection[Dimension]) -> list[Callable[[], None]]:
        return [
            partial(LOADERS[dimension], source, store)
            for dimension in candidates
            if dimension in dimensions
        ]

    def load_locations_and_dependents() -> None:
        LOADERS[schema.DIM_LOCATION](source, store)
        run_concurrently(store.spark, *build_jobs(_LOCATION_DEPENDENT_DIMENSIONS))

    location_dimensions = {schema.DIM_LOCATION, *_LOCATION_DEPENDENT_DIMENSIONS}
    independent_jobs = build_jobs(
        [
            dimension
            for dimension in schema.DIMENSIONS
            if dimension not in location_dimensions
        ]
    )
    run_concurrently(
        store.spark,
        *(
            [load_locations_and_dependents]
            if location_dimensions & set(dimensions)
            else []
        ),
        *independent_jobs,
    )


def set_aside_incomplete(
    source: Source, store: Store, facts: Collection[Table] = schema.FACTS
) -> None:
    """Quarantine addresses and source rows of the given facts that are missing a required value."""
    reject_finders = [
        incomplete_addresses,
        *(FACT_LOADS[fact].rejects for fact in facts),
    ]
    quarantine(
        store, [find_rejects(source) for find_rejects in reject_finders if find_rejects]
    )


def _materialize_required_orders(
    source: Source,
    store: Store,
    watermarks: Watermarks,
    facts: Collection[Table],
    moved: DataFrame | None,
) -> DataFrame | None:
    """Materialize customer orders that are after a watermark, have a new review or have changed (``moved``).

    All facts share the result. Items and payments are joined to it before deduplication and key lookups, so only
    rows of new orders go through those steps. Materializing also tells Spark when it is small enough to broadcast.
    """
    purchase_watermarks = [
        watermarks.get(fact) for fact in facts if FACT_LOADS[fact].follows_purchase_time
    ]
    recent_dfs = (
        [
            filter_after_watermark(
                source.order_states(), min(purchase_watermarks), "purchase_time"
            )
        ]
        if purchase_watermarks
        else []
    )
    lookback_dfs = [source.raw(REVIEWS)] if schema.FACT_REVIEWS in facts else []
    lookback_dfs += [] if moved is None else [moved]
    if not recent_dfs and not lookback_dfs:
        return None
    order_ids = (
        union_all(df.select("order_id") for df in recent_dfs + lookback_dfs)
        if source.received_since
        else None
    )
    source = source.whole() if lookback_dfs else source
    return materialize(
        source.customer_orders(order_ids, partial(with_customer_keys, store))
    )


def _build_candidates(
    source: Source, fact: Table, watermark: datetime, orders: DataFrame | None
) -> DataFrame:
    """Build the fact rows after the watermark.

    Items and payments for new orders are read from the full history, as they may have arrived at any earlier time.
    """
    if FACT_LOADS[fact].follows_purchase_time and source.received_since:
        source = source.whole().for_orders(
            filter_after_watermark(orders, watermark, "purchase_time")
        )
    return filter_after_watermark(FACT_LOADS[fact].rows(source, orders), watermark)


def _append_candidates(
    store: Store, fact: Table, candidates: DataFrame
) -> tuple[int, datetime | None]:
    if not store.exists(fact):
        # The initial load is the largest and inserts every candidate, so skip materializing and write it once.
        return append_fact(store, fact, candidates)
    # Candidates already written by an interrupted run also count towards the watermark.
    candidates, [watermark] = materialize_measuring(candidates, "max(source_time)")
    return append_fact(store, fact, candidates)[0] if watermark else 0, watermark
