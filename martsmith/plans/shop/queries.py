"""Self-contained shop jobs and reports that run on a folder of source tables.

Loads run against a scratch warehouse and return the stored rows. For a persistent warehouse, call
``refresh.refresh_warehouse`` with your own store.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.times import date_key
from martsmith.operators.dimensions import Dimension, lookup_surrogate_key
from martsmith.operators.profile import row_counts
from martsmith.plans.shop import audit, dimensions, facts, refresh, reports, schema
from martsmith.sources.store import Store
from martsmith.sources.table import Landing, Table

LOAD_TIME = datetime(2026, 1, 1)
SNAPSHOT_DAY = LOAD_TIME.date()


def _with_source_ids(store: Store, fact: Table) -> DataFrame:
    """Read a fact table, replacing each surrogate key with its source ID, or -1 if unmatched."""
    fact_df = store.read(fact)
    output_columns = list(fact.columns)
    for dimension in schema.DIMENSIONS:
        if (
            dimension is not schema.DIM_DATE
            and dimension.surrogate_key in output_columns
        ):
            fact_df = lookup_surrogate_key(
                fact_df,
                store.read(dimension),
                dimension.surrogate_key,
                dimension.key[0],
            )
            output_columns[output_columns.index(dimension.surrogate_key)] = (
                dimension.key[0]
            )
    return fact_df.select(*output_columns)
