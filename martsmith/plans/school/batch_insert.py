"""Batch inserts: validate new records, assign ids to accepted ones, and store rejected ones.

Each function takes change requests and processes the inserts for its entity, ignoring any incoming ``record_id``.
It returns one row per request with its ``outcome`` and, if inserted, the assigned ``record_id``.
Accepted requests are appended to the registry's change log so that later patches and deletes find their records.
Inserts are idempotent: a retried request returns its original outcome and adds nothing. Ids are never reused.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions.text import normalize_email
from martsmith.operators.dedupe import first_per_key
from martsmith.operators.joins import fetch_by_key, lookup
from martsmith.operators.numbering import max_assigned_id, number_rows
from martsmith.plans.school.registry import CHANGE_LOG, apply_changes, with_entity_rules
from martsmith.plans.school.schema import COURSE, ENROLLMENT, FIELDS, STUDENT, Entity
from martsmith.session import run_concurrently
from martsmith.sources.folders import materialize
from martsmith.sources.store import Store
from martsmith.sources.table import Table

REJECTED_INSERTS = Table(
    "refused_inserts",
    {"seq": "bigint", "entity": "string", "outcome": "string", "record": "string"},
    key=("seq",),
)


def insert_students(store: Store, requests: DataFrame) -> DataFrame:
    """Insert students, rejecting emails that are malformed or already used in the table or earlier in the batch."""
    batch = _prepare_inserts(requests, STUDENT).withColumn(
        "address", normalize_email("email")
    )
    new_emails = batch.filter("flaw IS NULL AND address IS NOT NULL").selectExpr(
        "address", "seq", "false AS stored"
    )
    stored_emails = store.read(STUDENT.table).select(
        normalize_email("email"), F.lit(None), F.lit(True)
    )
    accepted_seqs = (
        new_emails.union(stored_emails)
        .groupBy("address")
        .agg(F.expr("if(any(stored), NULL, min(seq)) AS winner"))
    )
    reject_reason = F.expr(
        "CASE WHEN address IS NULL THEN 'bad_email' WHEN NOT (seq <=> winner) THEN 'duplicate_email' END"
    )
    candidates = lookup(batch, accepted_seqs, "address").withColumn(
        "email", F.coalesce("address", "email")
    )
    return _insert(store, STUDENT, candidates, reject_reason)


def insert_courses(store: Store, requests: DataFrame) -> DataFrame:
    """Insert courses, rejecting only those with a missing title or instructor."""
    return _insert(store, COURSE, _prepare_inserts(requests, COURSE), F.lit(None))


def insert_enrollments(
    store: Store, requests: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Insert enrollments, rejecting those that reference a ``record_id`` missing from ``students`` or ``courses``."""
    batch = _prepare_inserts(requests, ENROLLMENT)
    for parent, parent_df in (("student", students), ("course", courses)):
        batch = fetch_by_key(
            batch,
            parent_df.selectExpr(f"record_id AS {parent}_id").distinct(),
            f"{parent}_id",
            f"has_{parent}",
        )
    reject_reason = F.expr(
        "CASE WHEN NOT has_student THEN 'unknown_student' WHEN NOT has_course THEN 'unknown_course' END"
    )
    return _insert(store, ENROLLMENT, batch, reject_reason)


def _prepare_inserts(requests: DataFrame, entity: Entity) -> DataFrame:
    validated = with_entity_rules(
        requests.filter(f"entity = '{entity.name}' AND op = 'insert'")
    )
    return validated.select("seq", *entity.fields, "flaw").distinct()


def _insert(
    store: Store, entity: Entity, batch: DataFrame, reject_reason: Column
) -> DataFrame:
    logged_inserts = store.read(CHANGE_LOG).filter(
        f"entity = '{entity.name}' AND op = 'insert' AND flaw IS NULL"
    )
    prior_outcomes = logged_inserts.selectExpr(
        "seq", "'inserted' AS answer", "record_id"
    ).union(store.read(REJECTED_INSERTS).selectExpr("seq", "outcome", "NULL"))
    retries = first_per_key(
        prior_outcomes.join(batch, "seq", "left_semi"), ["seq"], "record_id DESC"
    )
    outcome = F.coalesce("answer", "flaw", reject_reason, F.lit("inserted")).alias(
        "outcome"
    )
    batch_outcomes = materialize(
        batch.join(retries, "seq", "left").select(
            "seq", outcome, "record_id", *entity.fields
        )
    )

    needs_id = F.expr("outcome = 'inserted' AND record_id IS NULL")
    used_ids = logged_inserts.select("record_id").union(
        store.read(entity.table).select("record_id")
    )
    new_records = batch_outcomes.filter(needs_id).drop("record_id")
    with_ids = number_rows(
        new_records, ["seq"], "record_id", max_assigned_id(used_ids, "record_id") + 1
    )
    results = materialize(batch_outcomes.filter(~needs_id).unionByName(with_ids))

    request_cols = {
        "entity": F.lit(entity.name),
        "op": F.lit("insert"),
        "set_fields": F.lit(list(entity.fields)),
    }
    requests = results.withColumns(
        request_cols
        | {name: F.lit(None) for name in FIELDS if name not in entity.fields}
    )
    rejected = requests.filter("outcome != 'inserted'").withColumn(
        "record", F.to_json(F.struct(*entity.fields))
    )
    run_concurrently(
        store.spark,
        partial(apply_changes, store, requests.filter("outcome = 'inserted'")),
        partial(store.insert_absent, REJECTED_INSERTS, rejected),
    )
    return results
