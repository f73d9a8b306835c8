"""Keep the student, course and enrollment tables in sync with the change feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.text import normalize_email
from martsmith.operators.change_feed import OPS, compute_final_records, with_outcomes
from martsmith.operators.claims import Constraint, enforce_constraints
from martsmith.operators.joins import fetch_by_key, lookup, union_all
from martsmith.operators.scans import History, find_hot_key_split_points
from martsmith.plans.school.schema import (
    COURSE,
    ENROLLMENT,
    ENTITIES,
    FIELDS,
    REQUEST_COLUMNS,
    STUDENT,
    Entity,
)
from martsmith.session import run_concurrently
from martsmith.sources.folders import materialize
from martsmith.sources.store import Store
from martsmith.sources.table import Table

RECORD_KEY = ("entity", "record_id")

CHANGE_LOG = Table(
    "change_log",
    {**REQUEST_COLUMNS, "set_fields": "array<string>", **FIELDS, "flaw": "string"},
    key=("seq",),
)
REJECTED_CHANGES = Table(
    "rejected_changes", {**REQUEST_COLUMNS, "outcome": "string"}, key=("seq",)
)

_SETS_EMAIL = "entity = 'student' AND (op = 'insert' OR op = 'patch' AND array_contains(set_fields, 'email'))"
_ITSELF = "entity || ':' || record_id"
_ADDRESS = "'email:' || email"
_REFERENCES = ("'student:' || student_id", "'course:' || course_id")

# Students and courses claim their own record key, and students also claim a unique email. An enrollment claims
# a 'pin:' key on its student and its course, which blocks their deletion (like ON DELETE RESTRICT).
CONSTRAINTS = (
    Constraint("entity = 'enrollment' AND op = 'delete'"),
    Constraint(
        "op = 'delete'", needs_free=[f"'pin:' || {_ITSELF}"], refusal="still_referenced"
    ),
    Constraint(
        _SETS_EMAIL,
        claims=[_ITSELF, _ADDRESS],
        needs_free=[_ADDRESS],
        refusal="duplicate_email",
    ),
    Constraint("entity = 'course' AND op = 'insert'", claims=[_ITSELF]),
    Constraint(
        "entity = 'enrollment' AND op = 'insert'",
        claims=[f"'pin:' || {reference}" for reference in _REFERENCES],
        needs_held=_REFERENCES,
        refusal="unknown_reference",
    ),
)


def with_entity_rules(changes: DataFrame) -> DataFrame:
    """Fill in initial and default values on inserts. Set ``flaw`` to 'missing_field' if a required field is nulled."""
    initial_values, null_checks = {}, []
    for entity in ENTITIES:
        is_entity = f"entity = '{entity.name}'"
        for name, value in entity.initial.items():
            initial_values[name] = F.when(
                F.expr(f"{is_entity} AND op = 'insert'"), value
            ).otherwise(F.col(name))
        for name, value in entity.defaults.items():
            needs_default = F.expr(
                f"{is_entity} AND op = 'insert' AND array_contains(set_fields, '{name}') IS NOT TRUE"
            )
            initial_values[name] = F.when(needs_default, value).otherwise(F.col(name))
        for name in entity.required:
            is_patched = (
                "false"
                if name in entity.fixed
                else f"op = 'patch' AND array_contains(set_fields, '{name}')"
            )
            null_checks.append(
                f"({is_entity} AND {name} IS NULL AND (op = 'insert' OR {is_patched}))"
            )
    immutable_fields = F.lit([name for entity in ENTITIES for name in entity.fixed])
    reject_reason = F.expr(
        f"CASE WHEN {' OR '.join(null_checks)} THEN 'missing_field' END"
    )
    return changes.withColumns(
        {
            **initial_values,
            "set_fields": F.array_except("set_fields", immutable_fields),
            "flaw": reject_reason,
        }
    )


def filter_record_changes(changes: DataFrame) -> DataFrame:
    """Return the registry's inserts, patches and deletes that have a ``record_id``, without deduplicating."""
    is_supported = F.col("entity").isin([entity.name for entity in ENTITIES]) & F.col(
        "op"
    ).isin(*OPS)
    return CHANGE_LOG.conform(
        with_entity_rules(changes.filter(is_supported & F.isnotnull("record_id")))
    )


def compute_change_outcomes(
    history: DataFrame, max_rows_per_key: int | None = None
) -> DataFrame:
    """Return the outcome of each change. ``history`` must hold each record's full, deduplicated history."""
    record_history = History(
        RECORD_KEY,
        "seq",
        find_hot_key_split_points(history, RECORD_KEY, "seq", max_rows_per_key),
    )
    return with_outcomes(history.select(*REQUEST_COLUMNS, "flaw"), record_history).drop(
        "flaw"
    )


def apply_changes(store: Store, changes: DataFrame) -> None:
    """Apply a batch of changes to the three entity tables, and store rejected changes with their reason.

    Changes are ordered by ``seq``, so batches may arrive out of order or more than once. Each batch is added
    to the change log, and the affected records are recomputed from their logged history. Every writer of
    the three tables maintains that log, and a record with no logged insert is never modified.
    """
    batch = filter_record_changes(changes)
    has_earlier_changes = store.exists(CHANGE_LOG)
    history = store.insert_absent(CHANGE_LOG, batch.dropDuplicates(["seq"]))
    if has_earlier_changes:
        affected_keys = batch.select(*RECORD_KEY).distinct()
        history = materialize(
            lookup(store.read(CHANGE_LOG), affected_keys, RECORD_KEY, "left_semi")
        )

    def update_tables() -> None:
        records = compute_final_records(history, RECORD_KEY, FIELDS)
        if any(store.exists(entity.table) for entity in ENTITIES):
            records = records.join(
                history.filter("op = 'insert' AND flaw IS NULL"),
                list(RECORD_KEY),
                "left_semi",
            )
        records = materialize(records)
        upserts = (
            partial(
                store.upsert,
                entity.table,
                _filter_by_entity(records, entity),
                "NOT is_present",
            )
            for entity in ENTITIES
        )
        run_concurrently(store.spark, *upserts)

    def update_rejections() -> None:
        store.upsert(
            REJECTED_CHANGES,
            compute_change_outcomes(history),
            delete_if="outcome = 'applied'",
        )

    run_concurrently(store.spark, update_tables, update_rejections)


def replay_with_constraints(
    store: Store, changes: DataFrame, max_rows_per_key: int | None = None
) -> DataFrame:
    """Rebuild the tables from the change log and ``changes``, enforcing unique and foreign key constraints.

    Emails must be well-formed and unique among current students. An enrollment must reference an existing
    student and course, and neither can be deleted while it is referenced. Rejections are logged, so later
    batches build on this state. Returns the outcome of every change.
    """
    logged = store.read(CHANGE_LOG).withColumn(
        "flaw", F.expr("if(flaw = 'missing_field', flaw, NULL)")
    )
    feed = logged.union(
        CHANGE_LOG.conform(
            store.absent(
                CHANGE_LOG, filter_record_changes(changes).dropDuplicates(["seq"])
            )
        )
    )
    normalized_email = normalize_email("email")
    reject_reason = F.coalesce(
        "flaw", F.when(F.expr(_SETS_EMAIL) & normalized_email.isNull(), "bad_email")
    )
    normalized_feed = feed.withColumns(
        {"flaw": reject_reason, "email": F.coalesce(normalized_email, "email")}
    )
    with store.edition() as staging:
        validated = staging.replace(
            CHANGE_LOG,
            enforce_constraints(
                normalized_feed, RECORD_KEY, CONSTRAINTS, max_rows_per_key
            ),
        )
        records, outcomes = run_concurrently(
            store.spark,
            lambda: materialize(get_current_records(validated)),
            lambda: materialize(compute_change_outcomes(validated, max_rows_per_key)),
        )
        tables = {
            entity.table: _filter_by_entity(records, entity) for entity in ENTITIES
        }
        tables[REJECTED_CHANGES] = outcomes.filter("outcome != 'applied'")
        run_concurrently(
            store.spark,
            *(partial(staging.replace, table, df) for table, df in tables.items()),
        )
    return outcomes


def get_current_records(history: DataFrame) -> DataFrame:
    """Return the records of all entities that exist after applying the given changes."""
    return compute_final_records(history, RECORD_KEY, FIELDS).filter("is_present")


def read_stored_records(store: Store) -> DataFrame:
    """Union the three entity tables, with null for fields that belong to other entities."""
    return union_all(
        store.read(entity.table).selectExpr(
            f"'{entity.name}' AS entity",
            "record_id",
            *(
                name if name in entity.fields else f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in FIELDS.items()
            ),
            "last_seq",
        )
        for entity in ENTITIES
    )


def find_records(store: Store, keys: DataFrame) -> DataFrame:
    """Look up each distinct ``entity`` and ``record_id``, returning a ``found`` flag and the stored fields."""
    valid_keys = (
        keys.select(*RECORD_KEY)
        .filter(F.col("entity").isin([entity.name for entity in ENTITIES]))
        .dropna()
    )
    joined = valid_keys.distinct().join(
        read_stored_records(store).withColumn("found", F.lit(True)),
        list(RECORD_KEY),
        "left",
    )
    return joined.select(*RECORD_KEY, F.isnotnull("found").alias("found"), *FIELDS)


def get_referenced_record_keys(changes: DataFrame) -> DataFrame:
    """Return the ``entity`` and ``record_id`` of each changed record and each record an enrollment references."""
    foreign_keys = "stack(2, 'student', student_id, 'course', course_id)"
    return changes.select(*RECORD_KEY).union(
        _filter_by_entity(changes, ENROLLMENT).selectExpr(foreign_keys)
    )


def build_enrollment_details(records: DataFrame) -> DataFrame:
    """Join each enrollment to its student and course, flagging whether each was found."""
    details = _filter_by_entity(records, ENROLLMENT).selectExpr(
        "record_id AS enrollment_id", *ENROLLMENT.fields
    )
    output_cols = ["enrollment_id", "status"]
    for entity in (STUDENT, COURSE):
        join_key = f"{entity.name}_id"
        found_col = f"{entity.name}_found"
        parent_df = _filter_by_entity(records, entity).selectExpr(
            f"record_id AS {join_key}", *entity.fields
        )
        details = fetch_by_key(details, parent_df, join_key, found_col)
        output_cols += [join_key, found_col, *entity.fields]
    return details.select(*output_cols)


def _filter_by_entity(records: DataFrame, entity: Entity) -> DataFrame:
    return records.filter(f"entity = '{entity.name}'")
