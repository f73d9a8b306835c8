import json
from pathlib import Path

import pytest

from martsmith.plans.school import analytics, ledger, queries, roster
from martsmith.plans.school.schema import CHANGES
from tests.support import assert_matches_sql, create_df, collect_sorted_rows

LINES_SCHEMA = (
    "line_no bigint, student_id bigint, student_name string, cells array<string>"
)


def test_json_round_trip_preserves_all_students(spark, data_dir):
    assert_matches_sql(
        queries.student_json_round_trip(spark, data_dir).drop("json_text"),
        "student_json_records",
        data_dir,
    )


def test_json_round_trip_distinguishes_null_from_empty(spark):
    lines = [
        (1, 1, None, None),
        (2, 2, "", []),
        (3, 3, ' "Zé" \\\n', [None, "", "8,5"]),
    ]
    decoded = collect_sorted_rows(
        roster.from_json_records(
            roster.to_json_records(create_df(spark, LINES_SCHEMA, lines))
        )
    )
    assert [(student_id, name, cells) for student_id, _, name, cells in decoded] == [
        line[1:] for line in lines
    ]
    assert [json.loads(row[1]) for row in decoded] == [
        dict(zip(("student_id", "name", "grades"), line[1:])) for line in lines
    ]


def test_class_report_handles_malformed_csv_rows(store, tmp_path):
    # These students are synthetic test data.
    roster_dir = tmp_path / "roster"
    roster_dir.mkdir()
    header = "student_id,name,grade1,grade2,grade3\n"
    (roster_dir / "a.csv").write_text(
        header
        + '7,"Lee, ""Jo""",89.9,absent,90.1\nx,No id,50,,\n3,Ann,NaN,101,-1\n7,Twice,1,,\n'
    )
    (roster_dir / "b.csv").write_text(header + "2,Bo, 90 \n9,Cy,82,82.5,\n1,Di,0,,\n")

    [summary] = analytics.publish_class_report(str(roster_dir), store).collect()
    assert tuple(summary) == (5, pytest.approx(52.45), 7, 90.0, 3, 0.0, 2, 1, 0, 0, 2)
    ranking = collect_sorted_rows(
        store.read(analytics.RANKING), "rank_no", "student_id", "average_text"
    )
    assert ranking == [
        (1, 7, "90.0"),
        (2, 2, "90.0"),
        (3, 9, "82.2"),
        (4, 3, "0.0"),
        (5, 1, "0.0"),
    ]
    assert collect_sorted_rows(
        store.read(roster.SKIPPED_LINES), "line_no", "reason"
    ) == [(2, "missing_id"), (4, "repeated_id")]

    exported_files = [
        path.read_text().splitlines()
        for path in Path(store.export_folder(roster.ROSTER_EXPORT)).glob("*.csv")
    ]
    assert {lines[0] for lines in exported_files} == {"student_id,name,grade1,grade2"}
    assert {'7,"Lee, ""Jo""",89.9,90.1', "3,Ann,,"} <= {
        line for lines in exported_files for line in lines
    }


def test_class_report_without_students(store, tmp_path):
    (tmp_path / "roster.csv").write_text("student_id,name\n")
    summary_df = analytics.publish_class_report(str(tmp_path / "roster.csv"), store)
    assert collect_sorted_rows(summary_df) == [
        (0, 0.0, None, None, None, None, 0, 0, 0, 0, 0)
    ]


def test_append_grades_orders_and_deduplicates_reports(spark, store):
    students_df = roster.build_students(
        create_df(spark, LINES_SCHEMA, [(10, 1, "Ana", ["50"]), (11, 2, "Bo", None)])
    )
    reports = [
        (5, 1, ["1"]),
        (30, 1, ["70", None, "70"]),
        (20, 1, ["101", "60"]),
        (20, 1, ["101", "60"]),
        (40, 2, None),
    ]
    changes = [
        {
            "seq": seq,
            "entity": "student",
            "op": "add_grades",
            "record_id": student_id,
            "grades": cells,
        }
        for seq, student_id, cells in reports
    ]
    appended_df = analytics.append_grades(
        students_df, CHANGES.of(spark, changes), store
    )
    assert collect_sorted_rows(appended_df) == [
        (1, [50.0, 60.0, 70.0, 70.0], 3, 2, 62.5),
        (2, [], 0, 0, 0.0),
    ]
    assert collect_sorted_rows(store.read(analytics.REJECTED_GRADES)) == [
        (20, 1, 1, "101"),
        (30, 2, 1, None),
    ]


def make_grade_feed(spark, requests):
    columns = ("seq", "op", "record_id", "grades")
    return CHANGES.of(
        spark,
        [{"entity": "student", **dict(zip(columns, request))} for request in requests],
    )


def test_ledger_records_every_cell_and_handles_late_arriving_reports(spark, store):
    first_batch = [
        (10, "insert", 1, ["50", "x"]),
        (11, "insert", 1, ["1"]),
        *[(30, "add_grades", 1, [None, " 70"])] * 2,
    ]
    first_batch += [
        (31, "add_grades", 2, ["80"]),
        (32, "add_grades", None, ["x"]),
        (33, "add_grades", 1, []),
    ]
    assert collect_sorted_rows(
        ledger.record_grades(store, make_grade_feed(spark, first_batch))
    ) == [
        (10, 1, 1, "50", "appended", 50.0, 1),
        (10, 2, 1, "x", "invalid_grade", None, None),
        (30, 1, 1, None, "invalid_grade", None, None),
        (30, 2, 1, " 70", "appended", 70.0, 2),
        (31, 1, 2, "80", "unknown_student", None, None),
        (32, 1, None, "x", "unknown_student", None, None),
    ]
    ledger.record_grades(
        store,
        make_grade_feed(
            spark,
            [*first_batch, (20, "add_grades", 1, ["60"]), (21, "insert", 2, None)],
        ),
    )
    assert collect_sorted_rows(
        store.read(ledger.STUDENT_GRADES), "seq", "grade_no"
    ) == [(10, 1), (20, 2), (30, 3), (31, 1)]
    assert collect_sorted_rows(store.read(ledger.GRADE_REJECTIONS), "seq") == [
        (10,),
        (30,),
        (32,),
    ]


def test_hot_key_grades_are_numbered_consecutively_across_slices(spark):
    feed_df = make_grade_feed(
        spark,
        [
            (0, "insert", 1, None),
            *((seq, "add_grades", 1, ["1", "x", "2"]) for seq in range(1, 500)),
        ],
    )
    numbered_df = ledger.build_ledger_entries(feed_df, max_rows_per_key=40).filter(
        "outcome = 'appended'"
    )
    assert [
        row[2] for row in collect_sorted_rows(numbered_df, "seq", "cell_no", "grade_no")
    ] == list(range(1, 999))


def test_roster_supports_any_number_of_grade_columns(spark, store, tmp_path):
    header = ",".join(f"grade{i}" for i in range(1, 20_501))
    (tmp_path / "roster.csv").write_text(
        f"student_id,name,{header}\n1,Ana{',50' * 20_500}\n2,Bo,60\n"
    )
    export_path = roster.export_roster(
        roster.load_roster(str(tmp_path / "roster.csv"), store), store
    )
    students_df = roster.build_students(roster.read_lines(spark, export_path))
    assert collect_sorted_rows(
        students_df.selectExpr("student_id", "size(grades)", "average")
    ) == [(1, 20_500, 50.0), (2, 1, 60.0)]
