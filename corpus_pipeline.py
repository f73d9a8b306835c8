"""Turn raw documents into training tokens: quality filtering, line and near-duplicate removal, mixing and encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the columns of ``documents`` and drop any others. Handling of nulls, empty or very long texts, ties and duplicate rows
is defined by each stage's operator, and empty input produces empty output.

Usage: ``python corpus_pipeline.py <folder with documents.parquet> <store>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.jaccard_join import Jaccard, drop_near_duplicates
from martsmith.llm.line_dedup import delete_repeated_runs
from martsmith.llm.mixing import mix_sources, assign_cyclic_weights
from martsmith.llm.piece_encoding import encode_pieces
from martsmith.llm.quality import filter_by_quality
from martsmith.llm.queries import DOCUMENTS, MIX, SOURCE_WEIGHTS
from martsmith.llm.words import WORD_PATTERN
from martsmith.operators.steps import materialize_and_clean_up
from martsmith.session import build_session
from martsmith.sources.folders import SUCCESS_MARKER_OPTIONS, scratch_scope
from martsmith.sources.store import Store
from martsmith.sources.table import Landing


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including those with null or empty text."""
    return filter_by_quality(DOCUMENTS.conform(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines. Modified documents get a new ``n_chars``, or are dropped if no words remain."""
    is_unchanged = F.col("n_lines_deleted") == 0
    deduped_df = delete_repeated_runs(DOCUMENTS.conform(docs)).filter(
        is_unchanged | F.col("text").rlike(WORD_PATTERN)
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return DOCUMENTS.conform(deduped_df.withColumn("n_chars", n_chars))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(
        DOCUMENTS.conform(docs), Jaccard(shingle_words=5, threshold=0.8)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 150% of the word count with cyclic source weights of 3, 1, 2. Upsampling produces duplicate rows."""
    docs = DOCUMENTS.conform(docs)
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece ids, validated by parity and round-trip checks."""
    return encode_pieces(DOCUMENTS.conform(docs)).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage and deleted once the next output is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return Landing(spark, sf_dir).read(DOCUMENTS)
        _, stage = STAGES[num_stages - 1]
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def run_with_checkpoints(store: Store, sf_dir: str) -> dict[str, DataFrame]:
    """Run the stages like ``run``, but checkpoint each output as a store export and return the outputs by stage name.

    A rerun after a failure resumes after the last completed stage. A store holds a single corpus, so use a new
    store for different input documents.
    """
    spark, results = store.spark, {}
    docs = Landing(spark, sf_dir).read(DOCUMENTS)
    for name, stage in STAGES:
        if not store.has_export(name):
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.options(
                    **SUCCESS_MARKER_OPTIONS
                ).parquet(store.new_export_folder(name))
        docs = results[name] = spark.read.parquet(store.export_folder(name))
    return results


def main() -> None:
    """Turn documents into training tokens, or resume an interrupted run, and print each stage's row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("store", help="folder for the results of the stages")
    args = parser.parse_args()
    store = Store(build_session(), args.store)
    for name, df in run_with_checkpoints(store, args.source).items():
        print(f"{name}: {df.count()} rows in {store.export_folder(name)}")


if __name__ == "__main__":
    main()
