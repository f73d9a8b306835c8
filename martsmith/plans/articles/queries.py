"""Standalone entry points that run the text jobs on a directory of source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.numbering import number_rows
from martsmith.operators.tasks import repartition_small_scan
from martsmith.plans.articles import approximate, terms
from martsmith.plans.marketplace.source import REVIEWS
from martsmith.sources.store import Store
from martsmith.sources.table import Landing


def text_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between each review's title and message."""
    text_cols = ("review_comment_title", "review_comment_message")
    reviews = Landing(spark, data_dir).read(REVIEWS).select(*REVIEWS.key, *text_cols)
    reviews_with_text = repartition_small_scan(
        reviews.filter(" AND ".join(f"{name} IS NOT NULL" for name in text_cols))
    )
    return (
        terms.with_pair_similarity(reviews_with_text, *text_cols)
        .drop(*text_cols)
        .dropDuplicates(list(REVIEWS.key))
    )
