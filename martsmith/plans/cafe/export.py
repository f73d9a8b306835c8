"""Cleaning job that reads a POS CSV export and writes a cleaned CSV and a data quality report."""

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martsmith.plans.cafe.cleaning import CLEAN_SALES, clean_transactions
from martsmith.sources.csv_files import export_csv, read_csv
from martsmith.sources.store import Store
from martsmith.sources.table import Table

CLEANING_REPORT = Table(
    "cafe_cleaning_report",
    {
        "column_name": "string",
        "data_type": "string",
        "rows_read": "bigint",
        "rows_kept": "bigint",
        "remaining_nulls": "bigint",
    },
    key=("column_name",),
)


def read_pos_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export as strings and normalise its headers, e.g. 'Price Per Unit' to ``price_per_unit``."""
    raw_df = read_csv(spark, path)
    column_names = (
        re.sub(r"\W+", "_", header.strip().lower()) for header in raw_df.columns
    )
    return raw_df.toDF(*column_names).withColumnRenamed("location", "sale_location")


def clean_pos_export(path: str, store: Store) -> str:
    """Clean the export at ``path``, write it to the store as ``cafe_sales``, and return the output directory.

    Report metrics are collected during the write, so the input is read only once.
    """
    input_observation = Observation()
    output_observation = Observation()
    cleaned_df = clean_transactions(
        read_pos_export(store.spark, path).observe(
            input_observation, F.expr("count(*) AS rows_read")
        )
    )
    null_counts = (
        F.count_if(F.isnull(name)).alias(name) for name in cleaned_df.columns
    )
    output_dir = export_csv(
        cleaned_df.observe(
            output_observation, F.expr("count(*) AS rows_kept"), *null_counts
        ),
        store,
        CLEAN_SALES.name,
    )

    metrics = input_observation.get | output_observation.get
    row_counts = {name: metrics[name] for name in ("rows_read", "rows_kept")}
    report_rows = [
        {
            "column_name": name,
            "data_type": dtype,
            **row_counts,
            "remaining_nulls": metrics[name],
        }
        for name, dtype in cleaned_df.dtypes
    ]
    store.replace(CLEANING_REPORT, CLEANING_REPORT.of(store.spark, report_rows))
    return output_dir
