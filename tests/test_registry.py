import pyarrow.parquet as pq
import pytest

from martsmith.operators import claims
from martsmith.plans.school import batch_insert, queries, registry
from martsmith.plans.school.schema import CHANGES, COURSE, STUDENT
from tests.plain_registry import generate_change_feed, replay_changes
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    write_table,
)

BATCH_INSERTS = [
    queries.student_batch_insert,
    queries.course_batch_insert,
    queries.enrollment_batch_insert,
]


@pytest.mark.parametrize(
    "query",
    [
        *BATCH_INSERTS,
        queries.registry_record_lookup,
        queries.registry_apply_changes,
        queries.registry_change_outcomes,
        queries.enrollment_details,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), query.__name__, data_dir)


@pytest.mark.parametrize("query", [*BATCH_INSERTS, queries.enrollment_details])
def test_query_matches_reference_sql_on_conflicting_changes(spark, tmp_path, query):
    write_table(tmp_path, CHANGES, generate_change_feed(300, ids=40, seed=1))
    assert_matches_sql(query(spark, str(tmp_path)), query.__name__, tmp_path)


def test_constraints_on_full_feed_match_reference_replay(spark, data_dir):
    outcomes, _ = replay_changes(
        pq.read_table(f"{data_dir}/school_changes.parquet").to_pylist(),
        constraints=True,
    )
    assert (
        collect_sorted_rows(queries.registry_replay_with_constraints(spark, data_dir))
        == outcomes
    )


@pytest.mark.parametrize(("size", "max_rows_per_key"), [(400, 1000), (90, 5)])
def test_constraints_on_conflicting_changes_match_reference_replay(
    spark, store, size, max_rows_per_key
):
    feed = generate_change_feed(size, ids=6, seed=2)
    outcomes, records = replay_changes(feed, constraints=True)
    assert (
        collect_sorted_rows(
            registry.replay_with_constraints(
                store, CHANGES.of(spark, feed), max_rows_per_key
            )
        )
        == outcomes
    )
    assert_same_rows(registry.read_stored_records(store).collect(), records)


def test_outcomes_for_hot_keys_match_reference_replay(spark):
    feed = generate_change_feed(3000, ids=2, seed=3)
    history_df = registry.filter_record_changes(CHANGES.of(spark, feed)).distinct()
    assert (
        collect_sorted_rows(
            registry.compute_change_outcomes(history_df, max_rows_per_key=50)
        )
        == replay_changes(feed)[0]
    )


def test_apply_changes_handles_out_of_order_and_duplicate_batches(spark, store):
    feed = sorted(
        generate_change_feed(600, ids=12, seed=4),
        key=lambda change: change["received_at"],
    )
    for start, end in ((0, 200), (200, 450), (450, None), (0, None)):
        registry.apply_changes(store, CHANGES.of(spark, feed[start:end]))
        outcomes, records = replay_changes(feed[:end])
        assert_same_rows(registry.read_stored_records(store).collect(), records)
        assert collect_sorted_rows(store.read(registry.REJECTED_CHANGES)) == [
            row for row in outcomes if row[-1] != "applied"
        ]


def test_second_batch_continues_id_sequence_and_rejects_existing_emails(spark, store):
    def insert(*requests):
        common_fields = {
            "entity": "student",
            "op": "insert",
            "set_fields": [],
            "is_active": False,
        }
        batch = [
            common_fields | {"seq": seq, "student_name": name, "email": email}
            for seq, name, email in requests
        ]
        return collect_sorted_rows(
            batch_insert.insert_students(store, CHANGES.of(spark, batch)),
            "seq",
            "outcome",
            "record_id",
        )

    # Names and email addresses are synthetic test data.
    first = insert(
        (1, None, "a@x.example"),
        (2, "Ana", "a@X.example"),
        (3, "Bo", "a@x.example"),
        (4, "Cy", "c@x"),
    )
    second = insert((5, "Di", "a@x.EXAMPLE"), (6, "Ed", "A@x.example"))
    assert first == [
        (1, "missing_field", None),
        (2, "inserted", 1),
        (3, "duplicate_email", None),
        (4, "bad_email", None),
    ]
    assert second == [(5, "duplicate_email", None), (6, "inserted", 2)]
    assert collect_sorted_rows(store.read(STUDENT.table)) == [
        (1, "Ana", "a@x.example", True, 2),
        (2, "Ed", "A@x.example", True, 6),
    ]
    assert collect_sorted_rows(store.read(batch_insert.REJECTED_INSERTS), "seq") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def make_student_change(seq, op, record_id=None, **fields):
    """Build a student change record. Names and email addresses are synthetic test data."""
    return {
        "seq": seq,
        "entity": "student",
        "op": op,
        "record_id": record_id,
        "set_fields": list(fields),
        **fields,
    }


def test_entry_points_share_change_history_and_are_idempotent(spark, store):
    def apply_and_read(entry_point, *requests):
        entry_point(store, CHANGES.of(spark, requests))
        return collect_sorted_rows(
            store.read(STUDENT.table), "record_id", "student_name"
        )

    ana, bo, cy = (
        {"student_name": name, "email": f"{name}@x.example"}
        for name in ("Ana", "Bo", "Cy")
    )
    batch = make_student_change(1, "insert", **ana), make_student_change(
        2, "insert", **bo
    )
    assert apply_and_read(batch_insert.insert_students, *batch) == [
        (1, "Ana"),
        (2, "Bo"),
    ]
    assert apply_and_read(
        registry.apply_changes,
        make_student_change(3, "patch", 1, student_name="Ann"),
        make_student_change(4, "delete", 2),
    ) == [(1, "Ann")]
    assert apply_and_read(
        registry.replay_with_constraints, make_student_change(5, "insert", 9, **ana)
    ) == [(1, "Ann")]
    renames = (
        make_student_change(seq, "patch", record_id, student_name="Anna")
        for seq, record_id in ((6, 1), (7, 9))
    )
    assert apply_and_read(registry.apply_changes, *renames) == [(1, "Anna")]
    assert apply_and_read(
        batch_insert.insert_students, *batch, make_student_change(8, "insert", **cy)
    ) == [(1, "Anna"), (3, "Cy")]
    assert collect_sorted_rows(
        store.read(registry.REJECTED_CHANGES), "seq", "outcome"
    ) == [(5, "duplicate_email"), (7, "not_found")]
    assert collect_sorted_rows(store.read(batch_insert.REJECTED_INSERTS)) == []


def test_rejected_change_preserves_records_and_lookups_are_scoped_by_entity(
    spark, store
):
    store.append(
        STUDENT.table,
        STUDENT.table.of(spark, [{"record_id": 1, "student_name": "Ana"}]),
    )
    store.append(COURSE.table, COURSE.table.of(spark, [{"record_id": 2}]))
    registry.apply_changes(
        store,
        CHANGES.of(spark, [make_student_change(1, "patch", 1, student_name="Ann")]),
    )
    lookup_keys = [
        ("student", 1),
        ("student", 1),
        ("student", 2),
        ("course", 2),
        ("course", None),
        ("teacher", 1),
    ]
    result_df = registry.find_records(
        store, create_df(spark, "entity string, record_id bigint", lookup_keys)
    )
    assert [row[:4] for row in collect_sorted_rows(result_df)] == [
        ("course", 2, True, None),
        ("student", 1, True, "Ana"),
        ("student", 2, False, None),
    ]


def test_later_passes_reevaluate_only_dependent_changes(spark, store, monkeypatch):
    feed = [
        make_student_change(n, "insert", n, student_name="S", email=f"{n}@x.example")
        for n in range(2000)
    ]
    feed += [
        make_student_change(2000 + n, "patch", n, email=f"{n - 1}@x.example")
        for n in range(1, 6)
    ]
    row_counts = []
    original_verdicts = claims._verdicts
    monkeypatch.setattr(
        claims,
        "_verdicts",
        lambda df, *args: row_counts.append(df.count()) or original_verdicts(df, *args),
    )
    changes_df = CHANGES.of(spark, feed)
    expected, _ = replay_changes(
        [row.asDict() for row in changes_df.collect()], constraints=True
    )
    assert (
        collect_sorted_rows(registry.replay_with_constraints(store, changes_df))
        == expected
    )
    assert (
        row_counts[0] == len(feed)
        and len(row_counts) == 6
        and max(row_counts[1:]) <= 10
    )
