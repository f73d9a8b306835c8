"""Standalone entry points that run the cafe jobs on a directory of source tables."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.sampling import sample_exactly
from martsmith.plans.cafe import inspection
from martsmith.plans.cafe.cleaning import CLEAN_SALES, TRANSACTIONS, clean_transactions
from martsmith.plans.cafe.export import CLEANING_REPORT, clean_pos_export
from martsmith.sources.store import Store
from martsmith.sources.table import Landing

SAMPLE_FRACTION = Fraction(1, 10)


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read(TRANSACTIONS)


def cafe_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned transactions per season across all years."""
    return (
        clean_transactions(_read_raw_transactions(spark, data_dir))
        .groupBy("season")
        .agg(F.expr("count(*) AS transaction_count"))
    )


def cafe_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and placeholder values in each column of the raw export."""
    return inspection.profile_placeholders(
        _read_raw_transactions(spark, data_dir)
    ).drop("data_type")


def cafe_learned_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the price list from the data, to validate or replace the menu used for cleaning."""
    return inspection.infer_prices(_read_raw_transactions(spark, data_dir))


def cafe_random_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: Fraction = SAMPLE_FRACTION,
    seed: int = 42,
) -> DataFrame:
    """Return a reproducible, randomly ordered sample of the raw transactions for manual inspection."""
    return sample_exactly(_read_raw_transactions(spark, data_dir), fraction, seed)
