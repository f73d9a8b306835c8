"""Helpers for filtering and aggregating fact rows by calendar period."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.plans.marketplace.schema import FIRST_DAY, LAST_DAY


def filter_to_calendar(df: DataFrame) -> DataFrame:
    """Keep the fact rows whose ``source_time`` is within the range of the date dimension."""
    end_exclusive = LAST_DAY + timedelta(days=1)
    return df.filter(
        f"source_time >= TIMESTAMP_NTZ '{FIRST_DAY}' AND source_time < TIMESTAMP_NTZ '{end_exclusive}'"
    )


def aggregate_by_month(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate by ``year``, ``month`` and ``month_name`` within the date dimension's range, omitting empty months."""
    monthly = (
        filter_to_calendar(df)
        .groupBy(F.expr("trunc(source_time, 'month') AS first_day"))
        .agg(*measures)
    )
    return monthly.selectExpr(
        "year(first_day) AS year",
        "month(first_day) AS month",
        "date_format(first_day, 'MMMM') AS month_name",
        "* EXCEPT (first_day)",
    )
