"""Maintain dimension tables: surrogate keys, Unknown members and slowly changing dimensions (SCD).

``insert_members`` ignores changes (type 0), ``upsert_members`` overwrites them (type 1), and
``merge_snapshots`` keeps their history (type 2). All three preserve existing surrogate keys and
write only new or changed members.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.times import date_key, month_name
from martsmith.operators.joins import lookup, narrowed_to
from martsmith.operators.numbering import max_assigned_id, generate_unique_id
from martsmith.sources.folders import materialize
from martsmith.sources.store import Store
from martsmith.sources.table import Table

UNKNOWN_KEY = -1


@dataclass(frozen=True, eq=False)
class Dimension(Table):
    """A table whose first column is its surrogate key and whose ``key`` is its natural key.

    ``unknown`` holds the values of the Unknown member, which facts reference when a lookup finds no match.
    """

    unknown: Mapping[str, Any] | None = None

    @property
    def surrogate_key(self) -> str:
        return next(iter(self.columns))

    def unknown_member(self, spark: SparkSession) -> DataFrame:
        return self.of(spark, [{self.surrogate_key: UNKNOWN_KEY, **self.unknown}])


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day, with the columns common to all date dimensions."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.selectExpr(
        f"date_add(DATE '{start_date}', int(id)) AS full_date"
    ).withColumns(
        {
            "date_key": date_key("full_date"),
            "month_name": month_name("full_date"),
            "quarter": F.quarter("full_date"),
            "year": F.year("full_date"),
        }
    )


def replace_members(store: Store, dimension: Dimension, members: DataFrame) -> None:
    """Rebuild the dimension with new surrogate keys. ``members`` must be unique by natural key."""
    members = _exclude_unknown_member(dimension, members)
    df = dimension.conform(
        members.withColumn(dimension.surrogate_key, generate_unique_id(dimension.key))
    )
    store.replace(
        dimension,
        df.union(dimension.unknown_member(store.spark)) if dimension.unknown else df,
    )


def insert_members(store: Store, dimension: Dimension, members: DataFrame) -> None:
    """Insert members whose natural key doesn't exist yet (SCD type 0). Key comparison is null-safe."""
    if not store.exists(dimension):
        replace_members(store, dimension, members)
        return
    target = store.read(dimension)
    natural_key = F.struct(*dimension.key).alias("_natural_key")
    members = materialize(members).select("*", natural_key)
    existing_keys = narrowed_to(members, target.select(natural_key), "_natural_key")
    inserts = members.join(existing_keys, "_natural_key", "left_anti")
    store.append(
        dimension,
        _assign_surrogate_keys(
            dimension, inserts.withColumn(dimension.surrogate_key, F.lit(None)), target
        ),
    )


def upsert_members(store: Store, dimension: Dimension, members: DataFrame) -> None:
    """Insert new members and overwrite the attributes of existing ones (SCD type 1)."""
    if not store.exists(dimension):
        replace_members(store, dimension, members)
        return
    target = store.read(dimension)
    attributes = f"struct({', '.join(name for name in members.columns if name not in dimension.key)})"
    existing = target.selectExpr(
        *dimension.key, dimension.surrogate_key, f"{attributes} AS _stored"
    )
    members = materialize(_exclude_unknown_member(dimension, members))
    joined = members.join(
        narrowed_to(members, existing, dimension.key[0]), list(dimension.key), "left"
    )
    store.upsert(
        dimension,
        _assign_surrogate_keys(
            dimension, joined.filter(f"NOT (_stored <=> {attributes})"), target
        ),
    )


def snapshots_to_scd2(snapshots: DataFrame, id_col: str, start_date: date) -> DataFrame:
    """Convert snapshots to SCD type 2 versions with ``effective_from_date``, ``effective_to_date`` and ``is_current``.

    ``snapshots`` has ``id_col``, ``snapshot_date`` and the tracked attributes; rows with the same ID and date must
    be exact duplicates. Columns that start with an underscore pass through untracked. A member's first version
    starts on ``start_date``. A snapshot that differs from the previous one opens a new version on its date and
    closes the old one the day before. Each window partition holds one member's snapshots, at most one per day.
    """
    attributes = [
        name
        for name in snapshots.columns
        if name != "snapshot_date" and not name.startswith("_")
    ]
    tracked_struct = f"struct({', '.join(attributes)})"
    window = f"OVER (PARTITION BY {id_col} ORDER BY snapshot_date)"
    return (
        snapshots.selectExpr("*", f"lag({tracked_struct}) {window} AS _before")
        .filter(f"NOT (_before <=> {tracked_struct})")
        .selectExpr(
            "* EXCEPT (_before)",
            f"nvl2(_before, snapshot_date, DATE '{start_date}') AS effective_from_date",
            f"date_sub(lead(snapshot_date) {window}, 1) AS effective_to_date",
        )
        .selectExpr("*", "effective_to_date IS NULL AS is_current")
    )


def merge_snapshots(
    store: Store, dimension: Dimension, snapshots: DataFrame, start_date: date
) -> None:
    """Merge any number of snapshots into an SCD type 2 dimension in one pass (see ``snapshots_to_scd2``).

    The dimension is keyed by the member ID and ``effective_from_date``. Members missing from a snapshot
    are left unchanged. Snapshots that aren't newer than a member's current version are ignored, so the
    merge is idempotent.
    """
    id_col = dimension.key[0]
    surrogate_key = dimension.surrogate_key
    if dimension.unknown:
        snapshots = snapshots.filter(F.col(id_col) != dimension.unknown[id_col])
    if not store.exists(dimension):
        replace_members(
            store, dimension, snapshots_to_scd2(snapshots, id_col, start_date)
        )
        return

    target = store.read(dimension)
    current = target.filter("is_current").selectExpr(
        *snapshots.columns, f"{surrogate_key} AS _key", "effective_from_date AS _from"
    )
    current_and_newer = (
        current.unionByName(snapshots, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"max(nvl2(_key, snapshot_date, NULL)) OVER (PARTITION BY {id_col}) AS _since",
        )
        .filter("_key IS NOT NULL OR _since IS NULL OR snapshot_date > _since")
    )
    changed_versions = (
        snapshots_to_scd2(current_and_newer, id_col, start_date)
        .filter("_key IS NULL OR NOT is_current")
        .withColumns(
            {
                surrogate_key: F.col("_key"),
                "effective_from_date": F.coalesce("_from", "effective_from_date"),
            }
        )
    )
    store.upsert(dimension, _assign_surrogate_keys(dimension, changed_versions, target))


def lookup_surrogate_key(
    df: DataFrame, members: DataFrame, on: str, surrogate_key: str
) -> DataFrame:
    """Add the ``surrogate_key`` of the member that matches ``on``, or the Unknown key. Preserves the row count."""
    joined = lookup(df, members.select(on, surrogate_key), on)
    return joined.withColumn(
        surrogate_key, F.expr(f"coalesce({surrogate_key}, {UNKNOWN_KEY})")
    )


def _exclude_unknown_member(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Drop source members that have the same natural key as the Unknown member."""
    if not dimension.unknown:
        return members
    unknown_key = F.struct(
        *(
            F.lit(dimension.unknown[name]).cast(dimension.columns[name])
            for name in dimension.key
        )
    )
    return members.filter(F.struct(*dimension.key) != unknown_key)


def _assign_surrogate_keys(
    dimension: Dimension, members: DataFrame, target: DataFrame
) -> DataFrame:
    """Fill null surrogate keys with new values greater than every key in ``target``."""
    new_key = max_assigned_id(target, dimension.surrogate_key) + generate_unique_id(
        dimension.key
    )
    return members.withColumn(
        dimension.surrogate_key, F.coalesce(dimension.surrogate_key, new_key)
    )
