"""Self-contained marketplace load and audit jobs.

Each job takes a Spark session and the source data directory, runs against a temporary warehouse,
and returns the stored results. To persist a warehouse, call ``load.load_warehouse`` with your own store.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.times import UNKNOWN_DATE_KEY, date_key, time_literal
from martsmith.operators.dimensions import Dimension
from martsmith.operators.joins import union_all
from martsmith.operators.profile import row_counts
from martsmith.operators.quality import UniqueCheck
from martsmith.operators.quarantine import QUARANTINE, quarantine
from martsmith.plans.marketplace import audit, dimensions, order_history, schema
from martsmith.plans.marketplace.backfill import backfill_warehouse
from martsmith.plans.marketplace.fulfillment_updates import ORDER_UPDATES
from martsmith.plans.marketplace.load import (
    LoadError,
    load_dimensions,
    load_warehouse,
    set_aside_incomplete,
)
from martsmith.plans.marketplace.marts import WarehouseMarts
from martsmith.plans.marketplace.reports.suite import (
    extract_headline_metrics,
    publish_reports,
)
from martsmith.plans.marketplace.source import Source
from martsmith.session import run_concurrently
from martsmith.sources.store import Store
from martsmith.sources.table import Landing, Table
from martsmith.sources.watermarks import CONTROL, INITIAL_WATERMARK

log = logging.getLogger(__name__)

# Cutoff dates for simulated earlier loads. Each load sees only rows received before its cutoff.
EARLIER_LOAD_CUTOFFS = (date(2018, 1, 1), date(2018, 7, 1))

_RUN_LOG = Table(
    "run_log", {"run_no": "int", "table_name": "string", "rows_inserted": "bigint"}
)


def _create_source(
    spark: SparkSession, data_dir: str, received_before: date | None = None
) -> Source:
    return Source(Landing(spark, data_dir), received_before)


def _build_store_with_dimension(
    spark: SparkSession,
    data_dir: str,
    dimension: Dimension,
    earlier: Sequence[date] = (),
) -> Store:
    store = Store.scratch(spark)
    for cutoff in (*earlier, None):
        load_dimensions(_create_source(spark, data_dir, cutoff), store, [dimension])
    return store


def _build_store_with_facts(
    spark: SparkSession, data_dir: str, facts: Sequence[Table] = schema.FACTS
) -> Store:
    store = Store.scratch(spark)
    load_warehouse(_create_source(spark, data_dir), store, facts)
    return store


def _with_watermarks(table_stats: DataFrame, store: Store) -> DataFrame:
    return table_stats.join(
        store.read(CONTROL).select("table_name", "watermark"), "table_name", "left"
    )


def _with_watermarks_or_initial(table_stats: DataFrame, store: Store) -> DataFrame:
    joined_df = _with_watermarks(table_stats, store)
    return joined_df.withColumn(
        "watermark", F.coalesce("watermark", time_literal(INITIAL_WATERMARK))
    )


def _with_current_location(store: Store, dimension: Dimension) -> DataFrame:
    return (
        WarehouseMarts(store)
        .with_place(store.read(dimension), "current")
        .withColumnsRenamed(
            {
                "current_zip": "zip_code_prefix",
                "current_city": "city",
                "current_state": "state",
            }
        )
        .drop("current_location_key")
    )


def _denormalize_fact(
    fact: Table, df: DataFrame, **replacements: Sequence[str]
) -> DataFrame:
    """Select the fact's columns in order, replacing each given surrogate key with its dimension attributes."""
    replacements = {"source_time": (), "source_year": (), **replacements}
    return df.select(
        *(column for name in fact.columns for column in replacements.get(name, [name]))
    )


def warehouse_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full star schema and return each table's row count and each fact's watermark."""
    store = _build_store_with_facts(spark, data_dir)
    return _with_watermarks(row_counts(store, schema.DIMENSIONS + schema.FACTS), store)


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, earlier: Sequence[date] = EARLIER_LOAD_CUTOFFS
) -> DataFrame:
    """Load up to each cutoff and then without one; return inserts, row counts and watermarks per run and fact."""
    store = Store.scratch(spark)
    run_log = []
    run_stats = []
    for run_no, cutoff in enumerate((*earlier, None), start=1):
        inserted_counts = load_warehouse(_create_source(spark, data_dir, cutoff), store)
        run_log += [
            {"run_no": run_no, "table_name": name, "rows_inserted": count}
            for name, count in inserted_counts.items()
        ]
        table_stats = _with_watermarks_or_initial(
            row_counts(store, schema.FACTS), store
        )
        run_stats.append(table_stats.withColumn("run_no", F.lit(run_no)))
    return _RUN_LOG.of(spark, run_log).join(
        union_all(run_stats), ["run_no", "table_name"]
    )


def warehouse_restart_after_stop(
    spark: SparkSession, data_dir: str, stop_at: Table = schema.FACT_PAYMENTS
) -> DataFrame:
    """Inject a failure between a fact's write and its watermark update, restart, and check for duplicate keys."""

    def inject_failure(fact: Table) -> None:
        if fact is stop_at:
            raise InterruptedError("stopped for the recovery drill")

    store = Store.scratch(spark)
    load_warehouse(_create_source(spark, data_dir, EARLIER_LOAD_CUTOFFS[0]), store)
    try:
        load_warehouse(
            _create_source(spark, data_dir), store, on_rows_stored=inject_failure
        )
    except LoadError as error:
        if not isinstance(error.__cause__, InterruptedError):
            raise
        log.warning("%s; restarting", error)
    load_warehouse(_create_source(spark, data_dir), store)

    results = audit.check_warehouse(
        store,
        [UniqueCheck(fact.name, "duplicate_key", fact.key) for fact in schema.FACTS],
    )
    counts = results.selectExpr(
        "table_name", "rows_checked AS row_count", "violations AS duplicate_keys"
    )
    return _with_watermarks_or_initial(counts, store)


def warehouse_fulfillment_update(
    spark: SparkSession, data_dir: str, earlier: Sequence[date] = EARLIER_LOAD_CUTOFFS
) -> DataFrame:
    """Load incrementally with order updates enabled; return the fulfillment fact and the runs that wrote each row."""
    store = Store.scratch(spark)
    for run_no, cutoff in enumerate((*earlier, None), start=1):
        load_warehouse(
            _create_source(spark, data_dir, cutoff),
            store,
            update_orders=True,
            run_no=run_no,
        )
    order_runs = store.read(ORDER_UPDATES).select(
        "order_id", "inserted_run_no", "written_run_no"
    )
    return read_denormalized_fulfillment(store).join(order_runs, "order_id")


def warehouse_late_row_backfill(
    spark: SparkSession, data_dir: str, earlier: Sequence[date] = EARLIER_LOAD_CUTOFFS
) -> DataFrame:
    """Load incrementally, then backfill late-arriving rows; return recovered and surplus row counts per fact."""
    store = Store.scratch(spark)
    for cutoff in (*earlier, None):
        load_warehouse(_create_source(spark, data_dir, cutoff), store)
    return backfill_warehouse(_create_source(spark, data_dir), store)


def warehouse_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, publish the eighteen standard reports, and return each report row's headline metric."""
    return extract_headline_metrics(
        publish_reports(_build_store_with_facts(spark, data_dir), Store.scratch(spark))
    )


def warehouse_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incomplete source rows and count them by source table and reason."""
    store = Store.scratch(spark)
    set_aside_incomplete(_create_source(spark, data_dir), store)
    return (
        store.read(QUARANTINE)
        .groupBy("source_table", "reason")
        .agg(F.expr("count(*) AS row_count"))
    )


def warehouse_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, run all data quality checks, and summarize the results per table."""
    return audit.summarize_check_results(
        audit.audit_warehouse(
            _build_store_with_facts(spark, data_dir), Store.scratch(spark)
        )
    )


def warehouse_audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and check for duplicate keys, invalid product history and missing control table entries."""
    results = audit.audit_warehouse(
        _build_store_with_facts(spark, data_dir), Store.scratch(spark), audit.KEY_CHECKS
    )
    return results.drop("column_name")


def warehouse_audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and count orphaned fact rows per foreign key column."""
    results = audit.check_warehouse(
        _build_store_with_facts(spark, data_dir), audit.REFERENCE_CHECKS
    )
    return results.select("table_name", "column_name", "rows_checked", "violations")


def warehouse_audit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and count the fact rows that violate each business rule."""
    results = audit.check_warehouse(
        _build_store_with_facts(spark, data_dir), audit.RULE_CHECKS
    )
    return results.select("table_name", "check_name", "rows_checked", "violations")


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension and add daily order counts. Null or out-of-range purchase dates count under Unknown."""
    in_date_range = F.expr(
        f"to_date(purchase_time) BETWEEN DATE '{schema.FIRST_DAY}' AND DATE '{schema.LAST_DAY}'"
    )
    purchase_date_key = F.when(in_date_range, date_key("purchase_time")).otherwise(
        UNKNOWN_DATE_KEY
    )
    order_counts = (
        _create_source(spark, data_dir)
        .orders()
        .groupBy(purchase_date_key.alias("date_key"))
        .agg(F.expr("count(*) AS order_count"))
    )
    dates = _build_store_with_dimension(spark, data_dir, schema.DIM_DATE).read(
        schema.DIM_DATE
    )
    return dates.join(order_counts, "date_key", "left").fillna({"order_count": 0})


def dim_payment_type_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the payment type dimension with display labels."""
    return _build_store_with_dimension(spark, data_dir, schema.DIM_PAYMENT_TYPE).read(
        schema.DIM_PAYMENT_TYPE
    )


def dim_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location dimension and flag the canonical location for each zip code."""
    source = _create_source(spark, data_dir)
    store = Store.scratch(spark)
    run_concurrently(
        spark,
        lambda: dimensions.load_locations(source, store),
        lambda: quarantine(store, [dimensions.incomplete_addresses(source)]),
    )
    locations = store.read(schema.DIM_LOCATION)
    canonical_locations = dimensions.get_canonical_zip_locations(locations).selectExpr(
        "location_key", "true AS represents_zip"
    )
    return locations.join(canonical_locations, "location_key", "left").fillna(
        {"represents_zip": False}
    )


def dim_review_comment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads and return one row per distinct review title and message."""
    store = _build_store_with_dimension(
        spark, data_dir, schema.DIM_REVIEW_COMMENT, EARLIER_LOAD_CUTOFFS[:1]
    )
    return store.read(schema.DIM_REVIEW_COMMENT)


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads and return one row per unique customer with their current location."""
    store = _build_store_with_dimension(
        spark, data_dir, schema.DIM_CUSTOMER, EARLIER_LOAD_CUTOFFS[:1]
    )
    return _with_current_location(store, schema.DIM_CUSTOMER)


def dim_seller_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads and return one row per seller with their latest deal and current location."""
    store = _build_store_with_dimension(
        spark, data_dir, schema.DIM_SELLER, EARLIER_LOAD_CUTOFFS[:1]
    )
    return _with_current_location(store, schema.DIM_SELLER)


def dim_lead_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads and return one row per qualified lead with its deal attributes and bands."""
    return _build_store_with_dimension(
        spark, data_dir, schema.DIM_LEAD, EARLIER_LOAD_CUTOFFS[:1]
    ).read(schema.DIM_LEAD)


def dim_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge product snapshots over two loads and return the full SCD Type 2 history."""
    store = _build_store_with_dimension(
        spark, data_dir, schema.DIM_PRODUCT, EARLIER_LOAD_CUTOFFS[:1]
    )
    return store.read(schema.DIM_PRODUCT).drop("snapshot_date")


def customer_key_assignment(
    spark: SparkSession, data_dir: str, earlier: Sequence[date] = EARLIER_LOAD_CUTOFFS
) -> DataFrame:
    """Assign gapless customer surrogate keys over successive loads, each continuing from the highest existing key."""
    store = Store.scratch(spark)
    for load_no, cutoff in enumerate((*earlier, None), start=1):
        dimensions.assign_customer_keys(
            _create_source(spark, data_dir, cutoff), store, load_no
        )
    return store.read(schema.CUSTOMER_KEYS)


def read_denormalized_sales(store: Store) -> DataFrame:
    """Read the sales fact with surrogate keys replaced by dimension attributes."""
    marts = WarehouseMarts(store)
    sales_df = marts.with_product(marts.with_seller(marts.with_customer(marts.sales())))
    return _denormalize_fact(
        schema.FACT_SALES,
        marts.with_place(marts.with_place(sales_df, "origin"), "destination"),
        customer_key=["customer_unique_id"],
        seller_key=["seller_id"],
        product_key=["product_id", "product_from_date"],
        origin_location_key=["origin_zip"],
        destination_location_key=["destination_zip"],
    )


def fact_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact: one row per item sold, joined to the product version effective on the purchase date."""
    return read_denormalized_sales(
        _build_store_with_facts(spark, data_dir, [schema.FACT_SALES])
    )


def read_denormalized_fulfillment(store: Store) -> DataFrame:
    """Read the fulfillment fact with surrogate keys replaced by dimension attributes."""
    marts = WarehouseMarts(store)
    return _denormalize_fact(
        schema.FACT_FULFILLMENT,
        marts.with_place(marts.with_customer(marts.fulfillment()), "destination"),
        customer_key=["customer_unique_id"],
        destination_location_key=["destination_zip"],
    )


def fact_fulfillment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fulfillment fact: one row per order in fulfillment, with five milestone dates and delivery measures."""
    return read_denormalized_fulfillment(
        _build_store_with_facts(spark, data_dir, [schema.FACT_FULFILLMENT])
    )


def fact_payments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payments fact: one row per payment, with installments normalized and zero-value payments flagged."""
    marts = WarehouseMarts(
        _build_store_with_facts(spark, data_dir, [schema.FACT_PAYMENTS])
    )
    return _denormalize_fact(
        schema.FACT_PAYMENTS,
        marts.with_payment_type(marts.with_customer(marts.payments())),
        customer_key=["customer_unique_id"],
        payment_type_key=["payment_type_code"],
    )


def fact_reviews_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews fact: one row per review and order, with text joined from the comment dimension."""
    marts = WarehouseMarts(
        _build_store_with_facts(spark, data_dir, [schema.FACT_REVIEWS])
    )
    return _denormalize_fact(
        schema.FACT_REVIEWS,
        marts.with_comment(marts.with_customer(marts.reviews())),
        customer_key=["customer_unique_id"],
        review_comment_key=[*schema.DIM_REVIEW_COMMENT.key, "has_comment"],
    )


def fact_leads_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the leads fact: one row per lead, including open leads. Unmatched sellers map to Unknown."""
    store = _build_store_with_facts(spark, data_dir, [schema.FACT_LEADS])
    leads_df = WarehouseMarts(store).with_seller(store.read(schema.FACT_LEADS))
    return _denormalize_fact(
        schema.FACT_LEADS, leads_df, lead_key=[], seller_key=["seller_id"]
    )


def fulfillment_status_merge(
    spark: SparkSession, data_dir: str, earlier: Sequence[date] = EARLIER_LOAD_CUTOFFS
) -> DataFrame:
    """Merge order states in incremental batches and return each order's current status and milestones."""
    store = Store.scratch(spark)
    for start, end in zip((None, *earlier), (*earlier, None)):
        order_states = _create_source(spark, data_dir, end).order_states()
        batch = (
            order_states.filter(F.col("received_at") >= time_literal(start))
            if start
            else order_states
        )
        order_history.merge_order_states(store, batch)
    return order_history.get_fulfillment_status(store)
