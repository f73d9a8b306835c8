"""Apply an ordered change feed of inserts, patches and deletes without replaying it row by row.

A feed has the record's key columns, a unique ``seq``, an ``op`` and a ``flaw``: null for a valid change, or
the reason it is rejected even if its record is in the right state. The key invariant is that a record exists
after a valid insert and does not exist after a valid delete, whether or not that change was itself applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import lookup
from martsmith.operators.scans import History

OPS = ("insert", "patch", "delete")


def compute_final_records(
    changes: DataFrame, key: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return ``is_present`` per key and, if true, the record's fields and ``last_seq``, its last applied change.

    ``changes`` also has the field columns and ``set_fields``, the names of the fields a patch updates. A record
    is the first insert after its last delete, overlaid with the latest subsequent patch of each field. This
    needs only aggregations, so it is unaffected by duplicates, arrival order and hot keys.
    """
    valid_changes = changes.filter("flaw IS NULL")
    last_deletes = (
        valid_changes.filter("op = 'delete'")
        .groupBy(*key)
        .agg(F.expr("max(seq) AS deleted_at"))
    )
    since_last_delete = lookup(valid_changes, last_deletes, key).filter(
        "deleted_at IS NULL OR seq >= deleted_at"
    )

    insert_seq = "if(op = 'insert', seq, NULL)"

    def build_final_value_expr(field: str) -> str:
        patch_seq = (
            f"if(op = 'patch' AND array_contains(set_fields, '{field}'), seq, NULL)"
        )
        patched_value = f"max_by({field}, {patch_seq})"
        inserted_value = f"min_by({field}, {insert_seq})"
        return f"if(max({patch_seq}) > min({insert_seq}), {patched_value}, {inserted_value}) AS {field}"

    return since_last_delete.groupBy(*key).agg(
        F.expr(f"min({insert_seq}) IS NOT NULL AS is_present"),
        *(F.expr(build_final_value_expr(field)) for field in fields),
        F.expr(
            f"greatest(min({insert_seq}), max(if(op = 'patch', seq, NULL))) AS last_seq"
        ),
    )


def with_outcomes(changes: DataFrame, record_history: History) -> DataFrame:
    """Add ``outcome`` to a deduplicated feed: 'duplicate_id', 'not_found', the change's ``flaw``, or 'applied'."""
    is_present_after = "CASE WHEN flaw IS NULL AND op != 'patch' THEN op = 'insert' END"
    outcome = """
        CASE WHEN op = 'insert' AND was_present THEN 'duplicate_id'
             WHEN op != 'insert' AND was_present IS NOT TRUE THEN 'not_found'
             ELSE coalesce(flaw, 'applied') END
    """
    with_prior_state = record_history.last_before(
        changes, is_present_after, "was_present"
    )
    return with_prior_state.withColumn("outcome", F.expr(outcome)).drop("was_present")
