"""Term counts, vocabulary and similarity of text pairs. Stop words are not removed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.text import squared_norm, count_items, tokenize
from martsmith.operators.numbering import number_rows
from martsmith.operators.paging import get_page
from martsmith.operators.tasks import repartition_small_scan


def term_counts(articles: DataFrame) -> DataFrame:
    """Return each article's sparse vector as one row per ``doc_id`` and ``term``, with its ``term_count``."""
    counts_df = repartition_small_scan(articles).select(
        "doc_id", F.inline(count_items(tokenize("text")))
    )
    return counts_df.toDF("doc_id", "term", "term_count")


def _count_occurrences(articles: DataFrame) -> DataFrame:
    """Count the occurrences of each term across all articles.

    Raw words are aggregated first, so the expensive Unicode cleaning runs once per distinct word.
    """
    word_counts = (
        repartition_small_scan(articles)
        .selectExpr("explode(split(text, ' ')) AS word")
        .groupBy("word")
        .count()
    )
    tokenized_df = word_counts.select(
        F.explode(tokenize("word")).alias("term"), "count"
    )
    return tokenized_df.groupBy("term").agg(F.expr("sum(count) AS occurrences"))


def build_vocabulary(articles: DataFrame) -> DataFrame:
    """Return each distinct ``term`` with a zero-based ``term_index`` in code point order."""
    return number_rows(
        _count_occurrences(articles).select("term"), ["term"], "term_index", start=0
    )


def most_common_terms(articles: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent terms, ranked from 1. Ties are broken by term in ascending order."""
    top_terms = get_page(
        _count_occurrences(articles),
        [F.desc("occurrences"), "term"],
        0,
        top_n,
        "rank_no",
    )
    return top_terms.selectExpr("int(rank_no) AS rank_no", "term", "occurrences")


def with_pair_similarity(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add the ``vocabulary_size`` and cosine ``similarity`` of two text columns to each row.

    The dot product is derived from three squared norms using 2ab = |a + b|^2 - |a|^2 - |b|^2. This only needs
    a sort, whereas matching the two vectors term by term would take quadratic time.
    """
    text_cols = {"_a": left_col, "_b": right_col}
    tokenized_df = df.withColumns(
        {
            alias: F.coalesce(tokenize(text_col), F.array())
            for alias, text_col in text_cols.items()
        }
    )
    counts_df = tokenized_df.withColumns(
        {
            "_a": count_items("_a"),
            "_b": count_items("_b"),
            "_both": count_items(F.concat("_a", "_b")),
        }
    )
    squared_norms = (
        squared_norm(vector_col).alias(vector_col)
        for vector_col in ("_a", "_b", "_both")
    )
    norms_df = counts_df.select(
        *df.columns, F.size("_both").alias("vocabulary_size"), *squared_norms
    )
    cosine_expr = "coalesce(try_divide((_both - _a - _b) / 2, sqrt(_a * _b)), 0D)"
    return norms_df.selectExpr(
        *df.columns, "vocabulary_size", f"{cosine_expr} AS similarity"
    )
