"""Mix sources according to target weights, with word-level precision.

Each source's target is met by full passes over its documents plus one partial pass. The partial pass is a sample
stratified by exact length: a knapsack solver sets the quota for each length, and a seeded hash selects the
documents. Only a source's length histogram is gathered in a single task, never its documents. Duplicate rows (same
id, source and text) share a sampling hash. They are pre-aggregated into a count, ``twins``, and sampled as a group,
so they do not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.knapsack import fit_to_budget
from martsmith.llm.words import word_count
from martsmith.operators.joins import lookup
from martsmith.operators.numbering import number_rows
from martsmith.operators.steps import broadcast_if_small, materialize_and_clean_up
from martsmith.sources.folders import materialize

_STRATUM_KEY = ["origin", "size"]


@dataclass(frozen=True)
class Mix:
    """Settings for a mix of ``budget`` times the corpus size, with at most ``max_repeats`` copies of each document.

    The string fields name input columns. Sizes are in words unless ``size`` names a column of token counts.
    """

    budget: float = 1.0
    max_repeats: int = 1
    seed: int = 0
    doc_id: str = "doc_id"
    source: str = "source"
    text: str = "text"
    size: str | None = None

    def __post_init__(self):
        if self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "The budget can't be negative, and a document must be allowed at least once"
            )


def _source_join_key(source_col: str) -> Column:
    """Build a null-safe join key from the source column."""
    return F.array(F.col(source_col).cast("string")).alias("origin")


def _sampling_hash(config: Mix) -> Column:
    key_cols = [config.doc_id, config.source, config.size or config.text]
    # xxhash64 skips nulls, so include a null indicator for each column.
    return F.xxhash64(F.lit(config.seed), *key_cols, *map(F.isnull, key_cols)).alias(
        "draw"
    )


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    numbered_sources = number_rows(
        sources, [F.asc_nulls_last("source")], "place", start=0
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return numbered_sources.select(
        "source",
        F.get(weights, (F.col("place") % len(weight_cycle)).cast("int")).alias(
            "weight"
        ),
    )


def _allocate_budget(sources: DataFrame, config: Mix) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = (size * config.max_repeats).cast("double")
    is_capped, prev_n_capped = F.lit(False), -1
    while True:
        total_size, n_capped, capped_size, uncapped_weight = sources.select(
            F.sum(size),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            target = F.when(is_capped, cap).otherwise(0.0)
            break
        allocation = (
            weight.cast("double")
            * (config.budget * total_size - config.max_repeats * (capped_size or 0))
            / float(uncapped_weight)
        )
        target = F.least(allocation, cap)
        if n_capped <= prev_n_capped:
            break
        is_capped = allocation > cap
        prev_n_capped = n_capped
    return sources.select(
        "origin",
        "source_size",
        target.alias("target"),
        F.round(target).cast("long").alias("wanted"),
    )


def _compute_source_quotas(seed: int, strata: pa.Table) -> pa.Table:
    strata = strata.sort_by("size")
    rng = np.random.default_rng(
        [seed % 2**64, strata["source_hash"][0].as_py() % 2**64]
    )
    quotas = fit_to_budget(
        strata["size"].to_numpy(),
        strata["count"].to_numpy(),
        strata["rest"][0].as_py(),
        rng,
    )
    return (
        strata.select([*_STRATUM_KEY, "count"])
        .append_column("quota", pa.array(quotas))
        .filter(quotas > 0)
    )


def _compute_quotas(histogram: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute how many documents to sample per source and size in the final, partial pass."""
    strata = lookup(
        histogram.filter("size > 0"), targets, "origin", "inner"
    ).selectExpr(
        *_STRATUM_KEY,
        "count",
        "wanted % source_size AS rest",
        "xxhash64(origin) AS source_hash",
    )
    schema = "origin array<string>, size long, count long, quota long"
    return strata.groupBy("origin").applyInArrow(
        lambda group: _compute_source_quotas(seed, group), schema
    )


def _sample_strata(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the row count (``twins``) and sampled count (``drawn``) per stratum and sampling hash.

    The sampled counts sum to exactly the stratum's quota. A stratum of n documents is hashed into sqrt(n) buckets,
    which are ranked independently and combined using cumulative offsets. This limits each window partition to
    about sqrt(n) rows, even if one stratum holds much of the corpus.
    """
    bucket_key = [*_STRATUM_KEY, "lane"]
    bucket_expr = "if(quota IS NULL, draw, pmod(draw, ceil(sqrt(count)))) AS lane"
    hash_counts = doc_sizes.groupBy(*_STRATUM_KEY, "draw").agg(
        F.expr("count(*) AS twins")
    )
    bucketed = lookup(hash_counts, quotas, _STRATUM_KEY).selectExpr(
        "* EXCEPT (count)", bucket_expr
    )
    bucket_counts = (
        bucketed.filter("quota IS NOT NULL")
        .groupBy(*bucket_key)
        .agg(F.expr("sum(twins) AS count"))
    )
    bucket_offsets = bucket_counts.selectExpr(
        *bucket_key,
        "sum(count) OVER (PARTITION BY origin, size ORDER BY lane) - count AS start",
    )
    preceding_count = "start + sum(twins) OVER (PARTITION BY origin, size, lane ORDER BY draw) - twins"
    sampled_count = f"least(twins, greatest(quota - ({preceding_count}), 0)) AS drawn"
    return bucketed.join(bucket_offsets, bucket_key, "left").selectExpr(
        *hash_counts.columns, sampled_count
    )


def _prepare_doc_sizes(docs: DataFrame, config: Mix) -> DataFrame:
    size = (
        F.greatest(F.col(config.size).cast("long"), F.lit(0))
        if config.size
        else word_count(F.col(config.text))
    )
    return materialize(
        docs.select(
            F.col(config.doc_id).alias("id"),
            _source_join_key(config.source),
            size.alias("size"),
            _sampling_hash(config),
        )
    )


def _allocate_copies(
    doc_sizes: DataFrame, weights: DataFrame, config: Mix
) -> DataFrame:
    """Return the source size, target, row count (``twins``) and total copies (``share``) per stratum and hash."""
    histogram = materialize(doc_sizes.groupBy(*_STRATUM_KEY).count())
    # Decimal sums are order-independent, so reruns give bit-identical results.
    source_weights = weights.groupBy(_source_join_key("source")).agg(
        F.expr("max(CAST(weight AS decimal(28, 12))) AS stated")
    )
    sources = (
        histogram.groupBy("origin")
        .agg(F.expr("sum(size * count) AS source_size"))
        .join(source_weights, "origin", "left")
    )
    targets = _allocate_budget(
        materialize(sources.withColumn("weight", F.expr("greatest(stated, 0)"))), config
    )
    sampled = _sample_strata(
        doc_sizes, materialize(_compute_quotas(histogram, targets, config.seed))
    )
    total_copies = "if(size = 0, 0, twins * (wanted div source_size) + drawn) AS share"
    return lookup(sampled, targets, "origin", "inner").selectExpr(
        *_STRATUM_KEY, "draw", "source_size", "target", "twins", total_copies
    )


def _with_copy_counts(
    df: DataFrame, allocations: DataFrame, join_keys: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Inner join rows to their group's allocation and add the per-row count ``copies``.

    Copies divide unevenly only when a quota boundary falls within a group of duplicates. Those few groups are
    numbered by a distributed sort on the SQL expression ``tie_breaker``. Consecutive row numbers cover each
    remainder modulo the group size exactly once, so the counts sum to the allocation.
    """
    even_groups = allocations.filter("share % twins = 0")
    uneven_groups = allocations.filter("share % twins > 0")
    allocated_rows = lookup(df, even_groups, join_keys, "inner").withColumn(
        "place", F.lit(0)
    )
    if not uneven_groups.isEmpty():
        uneven_rows = materialize(
            lookup(df, uneven_groups, join_keys, "inner").withColumn(
                "serial", F.monotonically_increasing_id()
            )
        )
        order_by = [F.expr(sql) for sql in (*join_keys, tie_breaker, "serial")]
        allocated_rows = allocated_rows.unionByName(
            number_rows(uneven_rows, order_by, "place").drop("serial")
        )
    return allocated_rows.withColumn(
        "copies", F.expr("(share + place % twins) div twins")
    )


def plan_mix(docs: DataFrame, weights: DataFrame, config: Mix = Mix()) -> DataFrame:
    """Return each row's id, ``size``, ``source_size``, ``target``, words ``taken``, ``copies`` and ``source``.

    ``weights`` has the columns ``source`` and ``weight``. Null is a valid source. Sources with a missing, null or
    negative weight are not sampled, and a source with several weights uses the maximum. Documents are never
    truncated, so a source with few documents gets the closest achievable total. Null and empty texts have size 0
    and are never sampled. Each row counts as a document, even if its id is null or duplicated. The plan is
    deterministic for the same rows and seed, regardless of order or partitioning. Other columns are ignored.
    """

    def build_plan() -> DataFrame:
        doc_sizes = _prepare_doc_sizes(docs, config)
        return _with_copy_counts(
            doc_sizes,
            materialize(_allocate_copies(doc_sizes, weights, config)),
            [*_STRATUM_KEY, "draw"],
            "id",
        )

    return materialize_and_clean_up(docs.sparkSession, build_plan).select(
        F.col("id").alias(config.doc_id),
        *map(
            F.expr,
            [
                "size",
                "source_size",
                "target",
                "size * copies AS taken",
                "copies",
                "origin[0] AS source",
            ],
        ),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, config: Mix = Mix()) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and repeated as many times as ``plan_mix`` specifies.

    If only some duplicate rows get an extra copy, a hash of their other columns breaks the tie.
    """

    def compute_allocations() -> DataFrame:
        grouped_by_hash = _allocate_copies(
            _prepare_doc_sizes(docs, config), weights, config
        ).groupBy("draw")
        return grouped_by_hash.agg(
            F.expr("sum(share) AS share"), F.expr("sum(twins) AS twins")
        ).filter("share > 0")

    hashed_docs = docs.select(F.struct("*").alias("row"), _sampling_hash(config))
    sampled_docs = _with_copy_counts(
        hashed_docs,
        broadcast_if_small(
            materialize_and_clean_up(docs.sparkSession, compute_allocations)
        ),
        ["draw"],
        "xxhash64(to_json(row))",
    )
    return sampled_docs.selectExpr(
        "row", "explode(array_repeat(true, int(copies)))"
    ).select("row.*")
