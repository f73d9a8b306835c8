"""Per-table resume points for incremental reads of the source.

Source rows land in arrival-time order. Filters on arrival time can be pushed down to the scan, unlike filters on
event times, which are strings. Resume points only reduce the data scanned: watermarks still determine what is loaded.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.times import parse_time, time_literal
from martsmith.operators.joins import union_all
from martsmith.plans.marketplace.facts import FACT_LOADS
from martsmith.plans.marketplace.schema import FACT_REVIEWS
from martsmith.plans.marketplace.source import (
    MILESTONES,
    ORDERS,
    REVIEWS,
    SOURCE_TABLES,
    Source,
    get_arrival_column,
)
from martsmith.sources.store import Store
from martsmith.sources.table import Table
from martsmith.sources.watermarks import Watermarks

# Runs that load different sets of fact tables read different source rows, so resume points are tracked per set.
RESUME_POINTS = Table(
    "resume_points",
    {"facts": "string", "source_table": "string", "received_since": "timestamp_ntz"},
    key=("facts", "source_table"),
)


def _format_fact_names(facts: Collection[Table]) -> str:
    return ",".join(sorted(fact.name for fact in facts))


def read_resume_points(store: Store, facts: Collection[Table]) -> dict[str, datetime]:
    """Return, per source table, the arrival time before which all rows have already been processed."""
    if not store.exists(RESUME_POINTS):
        return {}
    return dict(
        store.read(RESUME_POINTS)
        .filter(F.col("facts") == _format_fact_names(facts))
        .drop("facts")
        .collect()
    )


def record_resume_points(
    source: Source, store: Store, facts: Collection[Table], watermarks: Watermarks
) -> None:
    """Save each source table's latest arrival time as its resume point after a successful run.

    Orders and reviews newer than their watermark, such as those waiting on a late-arriving customer, may still
    be loaded. A table with such pending rows resumes from their earliest arrival time instead.
    """
    purchase_watermarks = [
        watermarks.get(fact) for fact in facts if FACT_LOADS[fact].follows_purchase_time
    ]
    pending_conditions = (
        {
            ORDERS: parse_time(MILESTONES["purchase"])
            > time_literal(min(purchase_watermarks))
        }
        if purchase_watermarks
        else {}
    )
    if FACT_REVIEWS in facts:
        pending_conditions[REVIEWS] = parse_time("review_creation_date") > time_literal(
            watermarks.get(FACT_REVIEWS)
        )

    def read_arrivals(table: Table) -> DataFrame:
        return source.raw(table).select(
            F.lit(table.name).alias("source_table"),
            F.col(get_arrival_column(table)).cast("timestamp_ntz").alias("arrival"),
            pending_conditions.get(table, F.lit(False)).alias("is_pending"),
        )

    arrivals = union_all(
        read_arrivals(table)
        for table in SOURCE_TABLES.values()
        if get_arrival_column(table)
    )
    resume_points = arrivals.groupBy(
        F.lit(_format_fact_names(facts)).alias("facts"), "source_table"
    ).agg(
        F.expr(
            "coalesce(min(if(is_pending, arrival, NULL)), max(arrival)) AS received_since"
        )
    )
    store.replace(
        RESUME_POINTS,
        resume_points.union(
            store.read(RESUME_POINTS).filter(
                F.col("facts") != _format_fact_names(facts)
            )
        ),
    )
