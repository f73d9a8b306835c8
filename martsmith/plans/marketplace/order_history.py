"""Order history: the accumulating snapshot of order status, and detection of late-arriving orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.times import date_key, time_literal
from martsmith.operators.dedupe import first_per_key
from martsmith.operators.joins import lookup
from martsmith.plans.marketplace.facts import build_fulfillment_rows
from martsmith.plans.marketplace.source import MILESTONES
from martsmith.sources.store import Store
from martsmith.sources.table import Table
from martsmith.sources.watermarks import INITIAL_WATERMARK

_TRACKED_COLUMNS = {
    "order_status": "string",
    **{f"{milestone}_time": "timestamp_ntz" for milestone in MILESTONES},
}

# Each value is stored with the arrival time of its source row. The merge keeps the most recent
# value, which makes it idempotent and independent of batch order.
ORDER_STATUS = Table(
    "order_status_snapshot",
    {
        "order_id": "string",
        **_TRACKED_COLUMNS,
        **{f"{name}_as_of": "timestamp_ntz" for name in _TRACKED_COLUMNS},
    },
    key=("order_id",),
)


def to_snapshot_rows(order_states: DataFrame) -> DataFrame:
    """Project typed order rows onto the snapshot schema."""
    return order_states.selectExpr(
        "order_id",
        *_TRACKED_COLUMNS,
        "received_at AS order_status_as_of",
        *(
            f"nvl2({milestone}_time, received_at, NULL) AS {milestone}_time_as_of"
            for milestone in MILESTONES
        ),
    )


def get_latest_values(snapshot_rows: DataFrame) -> DataFrame:
    """Return one snapshot row per order with the latest value of each tracked column.

    The status comes from the most recently received row. Each milestone timestamp takes its latest non-null
    value, so a missing or unparseable timestamp never overwrites an earlier one.
    """
    return snapshot_rows.groupBy("order_id").agg(
        *(
            F.expr(f"max_by({name}, {name}_as_of) AS {name}")
            for name in _TRACKED_COLUMNS
        ),
        *(F.expr(f"max({name}_as_of) AS {name}_as_of") for name in _TRACKED_COLUMNS),
    )


def merge_order_states(store: Store, order_states: DataFrame) -> None:
    """Upsert typed order rows into the stored snapshot, writing only the orders in the batch."""
    snapshot_rows = to_snapshot_rows(order_states)
    if store.exists(ORDER_STATUS):
        order_ids = order_states.select("order_id").distinct()
        snapshot_rows = snapshot_rows.unionByName(
            store.read(ORDER_STATUS).join(order_ids, "order_id", "left_semi")
        )
    store.upsert(ORDER_STATUS, get_latest_values(snapshot_rows))


def get_fulfillment_status(
    store: Store, snapshot_table: Table = ORDER_STATUS
) -> DataFrame:
    """Return the current status of each order that has entered fulfillment."""
    date_keys = (f"{milestone}_date_key" for milestone in MILESTONES)
    fulfillment = build_fulfillment_rows(store.read(snapshot_table))
    return fulfillment.select(
        "order_id",
        "order_status",
        *date_keys,
        "days_late",
        "is_delivered",
        "is_on_time",
    )


def find_late_arriving_orders(order_states: DataFrame) -> DataFrame:
    """Find orders a daily load skips because, on first arrival, their purchase time is at or before the watermark.

    The running watermark is computed over daily aggregates, so its window has one row per calendar day.
    """
    arrivals = order_states.selectExpr(
        "order_id",
        "purchase_time",
        "received_at",
        "to_date(received_at) AS received_date",
    )
    prior_days_window = (
        "OVER (ORDER BY received_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    watermarks = (
        arrivals.groupBy("received_date")
        .agg(F.expr("max(purchase_time) AS newest"))
        .withColumn(
            "watermark",
            F.greatest(
                F.expr(f"max(newest) {prior_days_window}"),
                time_literal(INITIAL_WATERMARK),
            ),
        )
    )
    first_arrivals = first_per_key(arrivals, ["order_id"], "received_at")
    return lookup(
        first_arrivals,
        watermarks,
        "received_date",
        "inner",
        "purchase_time <= watermark",
    ).selectExpr(
        "order_id",
        "purchase_time",
        "received_date",
        "watermark",
        "datediff(watermark, purchase_time) AS days_behind",
    )


def derive_purchase_dates(orders: DataFrame) -> DataFrame:
    """Derive each order's purchase date key, display date, month and promised delivery time in days."""
    return orders.withColumn("purchase_date_key", date_key("purchase_time")).selectExpr(
        "order_id",
        "purchase_time",
        "purchase_date_key",
        "date_format(to_date(purchase_time), 'dd/MM/yyyy') AS purchase_day_text",
        "trunc(purchase_time, 'month') AS purchase_month",
        "datediff(estimated_delivery_time, purchase_time) AS promised_days",
    )
