"""Grade ledger with one row per reported grade, which avoids collecting a student's grades in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import lookup
from martsmith.operators.scans import History, find_hot_key_split_points
from martsmith.plans.school import grades
from martsmith.session import run_concurrently
from martsmith.sources.folders import materialize
from martsmith.sources.store import Store
from martsmith.sources.table import Table

_CELL_COLUMNS = {
    "seq": "bigint",
    "cell_no": "int",
    "student_id": "bigint",
    "grade_text": "string",
    "outcome": "string",
}
STUDENT_GRADES = Table(
    "student_grades",
    {**_CELL_COLUMNS, "grade": "double", "grade_no": "bigint"},
    key=("seq", "cell_no"),
)
GRADE_REJECTIONS = Table("grade_refusals", _CELL_COLUMNS, key=("seq", "cell_no"))


def _parse_grade_reports(changes: DataFrame) -> DataFrame:
    """Deduplicate roster lines and grade reports, parse their ``cells``, and flag whether the student ``is_known``."""
    requests = changes.filter(
        "entity = 'student' AND op IN ('insert', 'add_grades')"
    ).selectExpr("seq", "op", "record_id AS student_id", "grades")
    roster = (
        requests.filter("op = 'insert'")
        .groupBy("student_id")
        .agg(F.expr("min(seq) AS line_no"))
    )
    deduped = (
        lookup(requests, roster, "student_id")
        .filter("op = 'add_grades' OR seq = line_no")
        .dropDuplicates(["seq"])
    )
    cells = F.transform(
        "grades",
        lambda cell, index: F.struct(
            index + 1, cell, grades.parse_grade(cell).alias("grade")
        ),
    )
    return deduped.select(
        "seq",
        "student_id",
        F.expr("(seq >= line_no) IS TRUE AS is_known"),
        cells.alias("cells"),
    )


def build_ledger_entries(
    changes: DataFrame, max_rows_per_key: int | None = None
) -> DataFrame:
    """Return one row per grade cell with its ``outcome``, plus ``grade`` and a 1-based ``grade_no`` if appended."""
    reports = materialize(_parse_grade_reports(changes))
    valid_cells, invalid_cells = (
        f"filter(cells, cell -> cell.grade IS {null_check})"
        for null_check in ("NOT NULL", "NULL")
    )
    valid_counts = reports.filter("is_known").selectExpr(
        "seq", "student_id", f"array_size({valid_cells}) AS valid"
    )
    history = History(
        ["student_id"],
        "seq",
        find_hot_key_split_points(
            valid_counts, ["student_id"], "seq", max_rows_per_key
        ),
    )
    offsets = history.total_before(valid_counts, "valid", "earlier").select(
        "seq", "earlier"
    )
    outcome = (
        "if(is_known, nvl2(grade, 'appended', 'invalid_grade'), 'unknown_student')"
    )
    return STUDENT_GRADES.conform(
        reports.join(offsets, "seq", "left")
        .selectExpr(
            "* EXCEPT (cells)",
            f"posexplode(concat({valid_cells}, {invalid_cells})) AS (valid_before, cell)",
        )
        .selectExpr("*", "inline(array(cell)) AS (cell_no, grade_text, number)")
        .selectExpr("*", "if(is_known, number, NULL) AS grade")
        .selectExpr(
            "*",
            f"{outcome} AS outcome",
            "nvl2(grade, coalesce(earlier, 0) + valid_before + 1, NULL) AS grade_no",
        )
    )


def record_grades(store: Store, changes: DataFrame) -> DataFrame:
    """Sync the grade and rejection tables with the full change feed, and return their union.

    Only new rows and rows changed by an out-of-order report are written.
    """
    entries = materialize(build_ledger_entries(changes))

    def sync_table(table: Table, predicate: str) -> None:
        stored = store.read(table)
        updates = table.conform(entries.filter(predicate))
        excluded = table.conform(entries.filter(f"NOT ({predicate})"))
        if store.exists(table):
            updates = updates.subtract(stored).union(
                excluded.join(stored, list(table.key), "left_semi")
            )
        store.upsert(table, updates, delete_if=f"NOT ({predicate})")

    run_concurrently(
        store.spark,
        lambda: sync_table(STUDENT_GRADES, "outcome = 'appended'"),
        lambda: sync_table(GRADE_REJECTIONS, "outcome != 'appended'"),
    )
    return store.read(STUDENT_GRADES).unionByName(
        store.read(GRADE_REJECTIONS), allowMissingColumns=True
    )
