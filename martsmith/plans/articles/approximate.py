"""Approximate nearest neighbour search that widens until it meets an accuracy target.

Articles are sorted in three orderings that put related ones close together: frequent terms group by language and
topic, and MinHash groups near-duplicates. In each ordering, an article is compared with the others in its window.
Exact neighbours are computed for a sample, and the window size (``reach``) grows until recall on it is high enough.
One scan evaluates every window size on the sample, so a corpus with unique ids is shuffled for only one search.
That still shuffles each vector once per ordering, so common terms are dictionary-encoded to reduce shuffle size.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import union_all
from martsmith.operators.numbering import number_rows
from martsmith.operators.steps import materialize_and_clean_up
from martsmith.operators.tasks import limit_arrow_batches
from martsmith.plans.articles import kernel
from martsmith.plans.articles.neighbours import ranked, require_positive
from martsmith.plans.articles.tiles import (
    BLOCK_BYTES,
    BLOCK_TEXTS,
    VECTOR_CODEC,
    score_tiles,
    term_vectors,
)
from martsmith.sources.folders import materialize

log = logging.getLogger(__name__)

# Each ordering lists the signature indices to sort by: the four most frequent terms, the most frequent term
# followed by MinHash, and MinHash alone.
_LEADING_TERMS, _MIN_HASHES = 4, 7
_ORDERINGS = ((0, 1, 2, 3), (0, 4, 5, 6), (7, 8, 9, 10))
_WINDOW_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class AccuracyTarget:
    """The recall required on a sample of ``probes`` articles.

    At least ``share`` of their neighbours must have a similarity within ``tolerance`` of the exact result.
    With the defaults, a search with true recall below 90% is more than three standard errors from passing.
    """

    share: float = 0.95
    tolerance: float = 0.05
    probes: int = 500


@dataclass(frozen=True)
class _WindowLayout:
    """An ordering of ``size`` articles, split evenly into windows of at least ``reach`` articles."""

    size: int
    reach: int

    @property
    def windows(self) -> int:
        return max(1, self.size // self.reach)

    def window_of(self, position_expr: str) -> str:
        """Return a SQL expression for the index of the window containing a position."""
        return f"({position_expr})::decimal(19,0) * {self.windows} div {self.size}"

    def start_of(self, window_expr: str) -> str:
        """Return a SQL expression for the first position in a window."""
        return f"(({window_expr})::decimal(19,0) * {self.size} + {self.windows - 1}) div {self.windows}"


def _rank_by_orderings(texts: DataFrame, num_docs: int) -> DataFrame:
    """Return each article's zero-based position (``place``) in each ``ordering``."""

    @F.arrow_udf("array<bigint>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        return kernel.signatures(vectors, _LEADING_TERMS, _MIN_HASHES)

    signatures = materialize(
        texts.select("doc_id", compute_signatures("vector").alias("signature"))
    )
    sort_keys = ", ".join(
        f"array({', '.join(f'signature[{index}]' for index in ordering)})"
        for ordering in _ORDERINGS
    )
    keyed_df = signatures.selectExpr(
        "doc_id", f"posexplode(array({sort_keys})) AS (ordering, sort_key)"
    )
    numbered_df = number_rows(
        keyed_df, ["ordering", "sort_key", "doc_id"], "number", start=0
    )
    return numbered_df.selectExpr("doc_id", "ordering", f"number % {num_docs} AS place")


def _compact_vectors(
    texts: DataFrame, num_docs: int, block: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the vectors encoded by ``kernel.shortened`` and the common terms, taken from a sample of about one block."""
    sample = texts.select("vector").sample(min(1.0, block / num_docs), seed=0).toArrow()
    common_terms = kernel.common_terms(sample["vector"].combine_chunks())

    @F.arrow_udf("struct<coded: binary, rest: binary>")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        return kernel.shortened(vectors, common_terms)

    return (
        texts.select("doc_id", encode_vectors("vector").alias("vector")),
        common_terms,
    )


def _search_within_windows(
    positioned_df: DataFrame,
    common_terms: np.ndarray,
    cuts: Sequence[_WindowLayout],
    block: int,
    count: int,
) -> DataFrame:
    """Score all block pairs in each window of each layout, skipping windows contained in a wider layout's window."""
    tile_dfs, tile_offset, num_tasks = [], 0, 0
    for level, layout in enumerate(cuts):
        num_blocks = max(1, layout.size // layout.windows // block)
        members = positioned_df.selectExpr(
            "*",
            f"{layout.window_of('place')} AS window",
            f"place % {num_blocks} AS own",
        )
        start_expr = layout.start_of("window")
        end_expr = f"{layout.start_of('window + 1')} - 1"
        for wider_layout in cuts[level + 1 :]:
            members = members.filter(
                f"{wider_layout.window_of(start_expr)} != {wider_layout.window_of(end_expr)}"
            )
        paired_df = members.selectExpr(
            "*", f"explode(sequence(0, {num_blocks - 1})) AS other"
        )
        window_expr = f"(ordering * {layout.windows}L + window)"
        tile_expr = f"{tile_offset} + ({window_expr} * {num_blocks} + least(own, other)) * {num_blocks} + greatest(own, other) AS tile"
        tile_dfs.append(
            paired_df.selectExpr(
                tile_expr, "int(sign(own - other)) AS side", "doc_id", "vector"
            )
        )
        tile_offset += len(_ORDERINGS) * layout.windows * num_blocks**2
        num_tasks = max(
            positioned_df.sparkSession.sparkContext.defaultParallelism,
            len(_ORDERINGS) * layout.size * num_blocks // block,
        )
    return score_tiles(
        union_all(tile_dfs),
        num_tasks,
        lambda tile: kernel.best_partners(kernel.restored(tile, common_terms), count),
    )


def _estimate_recall(
    positioned_df: DataFrame,
    common_terms: np.ndarray,
    cuts: Sequence[_WindowLayout],
    block: int,
    count: int,
    accuracy: AccuracyTarget,
) -> dict[int, float]:
    """Map each layout index to the sample recall, within tolerance, of a search using the layouts up to it.

    The last layout has a single window, so it gives the exact neighbours. The sample is sent in the task closure.
    """
    window_exprs = ", ".join(
        layout.window_of(f"places[{ordering}]")
        for layout in cuts
        for ordering in range(len(_ORDERINGS))
    )
    texts = positioned_df.selectExpr(
        "doc_id", "vector", f"array({window_exprs}) AS windows"
    )
    sample = texts.orderBy(F.xxhash64("doc_id")).limit(accuracy.probes).toArrow()
    shape = (-1, len(cuts), len(_ORDERINGS))

    def score_against_sample(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block):
                combined = pa.concat_tables(
                    [sample.cast(batch.schema), pa.table(batch.slice(start, block))]
                )
                window_ids = (
                    combined["windows"]
                    .combine_chunks()
                    .flatten()
                    .to_numpy()
                    .reshape(shape)
                    .transpose(1, 2, 0)
                    .copy()
                )
                tile = kernel.restored(
                    kernel.tile_of(combined, len(sample)), common_terms
                )
                for columns in kernel.best_within_windows(tile, window_ids, count):
                    yield pa.record_batch(
                        columns, names=["doc_id", "cut", "similarity"]
                    )

    top_scores = (
        texts.mapInArrow(
            score_against_sample, "doc_id bigint, cut bigint, similarity double"
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY doc_id, cut ORDER BY similarity DESC) AS rank_no",
        )
        .filter(F.col("rank_no") <= count)
        .selectExpr("*", "max(similarity) OVER (PARTITION BY doc_id, rank_no) AS exact")
    )
    is_within_tolerance = F.col("similarity") >= F.col("exact") - accuracy.tolerance
    return dict(
        top_scores.groupBy("cut").agg(F.avg(is_within_tolerance.cast("int"))).collect()
    )


def _search_single_pass(
    texts: DataFrame,
    places: DataFrame,
    cuts: Sequence[_WindowLayout],
    block: int,
    count: int,
    accuracy: AccuracyTarget,
) -> DataFrame:
    """Choose the window size from a sample, then search the corpus once. Requires unique ``doc_id`` values."""
    position_exprs = ", ".join(
        f"min(if(ordering = {ordering}, place, NULL))"
        for ordering in range(len(_ORDERINGS))
    )
    positions_by_doc = places.groupBy("doc_id").agg(
        F.expr(f"array({position_exprs}) AS places")
    )
    encoded_df, common_terms = _compact_vectors(texts, cuts[0].size, block)
    # Use a shuffle hash join built on the narrow side to avoid sorting the vectors.
    positioned_df = materialize(
        encoded_df.join(positions_by_doc.hint("shuffle_hash"), "doc_id")
    )
    recall_by_level = _estimate_recall(
        positioned_df, common_terms, cuts, block, count, accuracy
    )
    for level, layout in enumerate(cuts):
        if _meets_accuracy_target(layout, recall_by_level.get(level, 1.0), accuracy):
            break
    exploded_df = positioned_df.selectExpr(
        "doc_id", "vector", "posexplode(places) AS (ordering, place)"
    )
    candidates = _search_within_windows(
        exploded_df, common_terms, cuts[: level + 1], block, count
    )
    return materialize(ranked(candidates.repartition("doc_id").distinct(), count))


def _find_exact_sample_neighbours(
    texts: DataFrame, num_blocks: int, sample_size: int, count: int
) -> DataFrame:
    """Find a sample's exact neighbours by comparing it with itself and with every block of the other articles."""
    sample = materialize(
        texts.select("doc_id", "vector")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )
    sample_ids = F.broadcast(sample.select("doc_id"))
    replicated_sample = sample.selectExpr(
        "*", f"explode(sequence(0, {num_blocks})) AS tile"
    )
    unsampled_df = texts.join(sample_ids, "doc_id", "left_anti").selectExpr(
        "doc_id", "vector", f"pmod(hash(doc_id), {num_blocks})", "1"
    )
    tiled_df = replicated_sample.selectExpr(
        "*", f"if(tile = {num_blocks}, 0, -1) AS side"
    ).union(unsampled_df)
    candidates = score_tiles(
        tiled_df, num_blocks + 1, partial(kernel.best_partners, count=count)
    )
    return materialize(
        ranked(candidates.join(sample_ids, "doc_id", "left_semi"), count)
    )


def _search_iteratively(
    texts: DataFrame,
    places: DataFrame,
    cuts: Sequence[_WindowLayout],
    block: int,
    count: int,
    accuracy: AccuracyTarget,
) -> DataFrame:
    """Search the corpus with increasing window sizes, measuring recall after each pass.

    Rows with duplicate ids displace others from a tile's top-k, so recall can't be estimated up front from the sample.
    """
    exact_neighbours = _find_exact_sample_neighbours(
        texts, max(1, cuts[0].size // block), accuracy.probes, count
    )
    thresholds = exact_neighbours.select(
        "doc_id", "rank_no", (F.col("similarity") - accuracy.tolerance).alias("goal")
    )
    encoded_df, common_terms = _compact_vectors(texts, cuts[0].size, block)
    neighbours = None
    for layout in cuts:
        candidates = _search_within_windows(
            encoded_df.join(places, "doc_id"), common_terms, [layout], block, count
        )
        if neighbours is not None:
            candidates = candidates.union(neighbours.drop("rank_no"))
        neighbours = materialize(
            ranked(candidates.repartition("doc_id").distinct(), count)
        )
        sample_neighbours = neighbours.join(thresholds, ["doc_id", "rank_no"])
        if _meets_accuracy_target(
            layout,
            sample_neighbours.selectExpr(
                "coalesce(avg(int(similarity >= goal)), 1)"
            ).first()[0],
            accuracy,
        ):
            break
    return neighbours


def _meets_accuracy_target(
    layout: _WindowLayout, recall: float, accuracy: AccuracyTarget
) -> bool:
    log.info(
        "With a reach of %d, %.1f%% of the sampled neighbours are near-best",
        layout.reach,
        100 * recall,
    )
    return recall >= accuracy.share


def top_similar_approx(
    articles: DataFrame,
    count: int = 3,
    accuracy: AccuracyTarget = AccuracyTarget(),
    reach: int = 128,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each article's ``count`` approximate nearest neighbours with their exact similarity.

    ``reach`` is the initial window size.
    """
    require_positive(count)
    limit_arrow_batches(articles.sparkSession)
    return materialize_and_clean_up(
        articles.sparkSession,
        partial(_search, articles, count, accuracy, reach, block_texts),
        VECTOR_CODEC,
    )


def _search(
    articles: DataFrame,
    count: int,
    accuracy: AccuracyTarget,
    reach: int,
    block_texts: int,
) -> DataFrame:
    texts = term_vectors(articles)
    stat_exprs = (
        "greatest(count(*), 1)",
        "greatest(sum(bytes), 1)",
        "count(DISTINCT doc_id) = count(*)",
    )
    num_docs, total_bytes, has_unique_ids = texts.selectExpr(*stat_exprs).first()
    block_size = max(1, min(block_texts, BLOCK_BYTES * num_docs // total_bytes))
    layouts = [_WindowLayout(num_docs, max(reach, count + 1))]
    while layouts[-1].windows > 1:
        layouts.append(
            _WindowLayout(num_docs, layouts[-1].reach * _WINDOW_GROWTH_FACTOR)
        )
    search_fn = _search_single_pass if has_unique_ids else _search_iteratively
    return search_fn(
        texts, _rank_by_orderings(texts, num_docs), layouts, block_size, count, accuracy
    )
