"""Many-to-one joins that are resilient to skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.tasks import estimated_bytes

# Bloom filter for ``prefilter_by_keys``: each key sets a few bits of one 64-bit word. 0.5% false positives at this load.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_MOST_WORDS = 1 << 20


def lookup(
    df: DataFrame,
    target: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join ``df`` to ``target`` on same-named columns and an optional SQL condition.

    No broadcast hint is used: Spark broadcasts the target only if it is small enough. Otherwise adaptive
    query execution (AQE) splits skewed partitions across tasks. AQE can only do so for a join that owns
    both its shuffles, not for one that shares its partitioning with an adjacent aggregation on the
    same key. Also joining on the key's hash gives the join its own partitioning, so skew join
    optimization is always available.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    for name in join_keys:
        source_type, target_type = (
            side.schema[name].dataType.simpleString() for side in (df, target)
        )
        if source_type != target_type:
            raise TypeError(
                f"Cannot look up {name} of type {source_type} among values of type {target_type}"
            )
    renames = {name: f"_target_{name}" for name in join_keys}
    conditions = [f"{name} = {renamed}" for name, renamed in renames.items()]
    conditions += [
        f"hash({', '.join(renames)}) = hash({', '.join(renames.values())})",
        f"({where})",
    ]
    joined = df.join(
        target.withColumnsRenamed(renames), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*renames.values())


def lookup_as_of(
    df: DataFrame, versions: DataFrame, on: str, date_col: str
) -> DataFrame:
    """Join each row to the version of its key effective on ``date_col``, with nulls if there is none.

    ``versions`` has non-overlapping, inclusive ``effective_from_date`` and ``effective_to_date`` (null
    while open). The range condition is evaluated only against versions with the same key.
    """
    is_effective = f"{date_col} BETWEEN effective_from_date AND coalesce(effective_to_date, DATE '9999-12-31')"
    return lookup(df, versions, on, where=is_effective)


def narrowed_to(batch: DataFrame, target: DataFrame, on: str) -> DataFrame:
    """Filter ``target`` to the join keys in ``batch``, if it is cheap to do so.

    An outer join shuffles a large target however small the batch is. When the batch's keys can be
    broadcast and the target can't, a semi join drops unmatched rows during the target's scan instead.
    """
    keys = batch.select(on)
    should_filter = not fits_broadcast(target) and fits_broadcast(keys)
    return target.join(keys, on, "left_semi") if should_filter else target


def prefilter_by_keys(batch: DataFrame, target: DataFrame, *on: str) -> DataFrame:
    """Prefilter ``target`` by the keys of a batch of any size, keeping all matches and possibly some other rows.

    Keys too numerous to broadcast go into a Bloom filter of bounded size, so the target is still filtered
    during its scan. The false positive rate rises beyond a few million keys. The batch is read twice.
    """
    if fits_broadcast(target):
        return target
    keys = batch.select(*on)
    if fits_broadcast(keys):
        return target.join(keys, list(on), "left_semi")
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(target.schema[name].dataType) for name in on)
    )
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.col("_bits")) == key_mask
    )
    return target.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fetch_by_key(
    requests: DataFrame, records: DataFrame, on: str, found_col: str = "found"
) -> DataFrame:
    """Run a batch of point lookups: left join ``requests`` to ``records`` and flag matches in ``found_col``."""
    joined = lookup(requests, records.withColumn(found_col, F.lit(True)), on)
    return joined.withColumn(found_col, F.isnotnull(found_col))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
