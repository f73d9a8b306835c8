"""Queries that run each operator with its production settings on a full table in a Parquet data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.embedding_dedup import CosineHashing, find_near_duplicate_vectors
from martsmith.llm.jaccard_join import Jaccard, find_similarity_groups
from martsmith.llm.line_dedup import delete_repeated_runs
from martsmith.llm.mixing import Mix, plan_mix, assign_cyclic_weights
from martsmith.llm.piece_encoding import encode_pieces
from martsmith.llm.quality import assess_quality
from martsmith.llm.secret_scan import BASE_RULES, find_secrets
from martsmith.llm.url_filter import ALLOW, BLOCK, classify_urls
from martsmith.llm.warc import archive_pages, build_page_index, read_archives
from martsmith.sources.folders import create_scratch_folder
from martsmith.sources.table import Landing, Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
SOURCE_WEIGHTS = (3, 1, 2)
MIX = Mix(budget=1.5, max_repeats=2)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read(DOCUMENTS).select("doc_id", "text")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids with the results of the parity and round-trip checks."""
    return encode_pieces(_read_texts(spark, data_dir)).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to language models trained on their labels."""
    return classify_urls(
        Landing(spark, data_dir).read(PAGES).select("page_id", "url"), URL_RULES
    ).drop("url")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95, its connected component and its keep flag."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"),
        CosineHashing(threshold=0.95),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking pairs whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_similarity_groups(
        _read_texts(spark, data_dir), Jaccard(shingle_words=3, threshold=0.9)
    )


def _format_spans(secrets: Column) -> Column:
    return F.array_join(
        F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        ),
        ",",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans from all rules.

    A base rule's span covers the full match, so the span of an assignment starts at the variable name.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return find_secrets(_read_texts(spark, data_dir), with_lead=base_kinds).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of at least three lines or fifty words, and count the lines deleted per document."""
    return delete_repeated_runs(_read_texts(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in a scratch folder, read them back, and return each record with its payload."""
    manifest = archive_pages(
        Landing(spark, data_dir).read(PAGES),
        create_scratch_folder(spark, "warc"),
        datetime.now(UTC),
    )
    return build_page_index(read_archives(manifest)).drop("url", "record_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    return assess_quality(_read_texts(spark, data_dir)).drop("text", "repeated_spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, with at most two copies of each."""
    docs = Landing(spark, data_dir).read(DOCUMENTS)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX)
