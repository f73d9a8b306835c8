"""Self-contained school jobs that read a directory of source tables and write to a scratch store."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from martsmith.plans.school import analytics, batch_insert, ledger, registry, roster
from martsmith.plans.school.schema import CHANGES, REQUEST_COLUMNS
from martsmith.sources.folders import materialize
from martsmith.sources.store import Store
from martsmith.sources.table import Landing
from martsmith.sources.wide_csv import read_wide_csv, write_wide_csv


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read(CHANGES)


def _read_roster_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster.lines_from_feed(_read_changes(spark, data_dir))


def _build_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster.build_students(_read_roster_lines(spark, data_dir))


def roster_skipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster lines skipped for a missing or duplicate id, so that the school office can fix them."""
    return roster.find_skipped_lines(_read_roster_lines(spark, data_dir))


def roster_export_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the roster as CSV with one column per grade, and read the files back."""
    header, df = read_wide_csv(
        spark,
        roster.export_roster(_build_students(spark, data_dir), Store.scratch(spark)),
    )
    num_grade_cols = len(header) - 2
    padded_cells = f"concat(cells, array_repeat(string(NULL), {len(header)}))"
    return df.selectExpr(
        "bigint(cells[0]) AS student_id",
        "coalesce(get(cells, 1), '') AS student_name",
        f"{num_grade_cols} AS grade_columns",
        f"CAST(slice({padded_cells}, 3, {num_grade_cols}) AS array<double>) AS grade_cells",
    )


def student_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all students by their average grade."""
    return analytics.rank_students(_build_students(spark, data_dir))


def student_search(
    spark: SparkSession,
    data_dir: str,
    search_terms: Iterable[str] = (" RA ", "ÇÃO", "12"),
) -> DataFrame:
    """Return the students matching each search term, by name substring or exact id."""
    return analytics.search_students(_build_students(spark, data_dir), search_terms)


def student_grades_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly reported grades to each student's grade array, rejecting invalid ones."""
    return analytics.append_grades(
        _build_students(spark, data_dir),
        _read_changes(spark, data_dir),
        Store.scratch(spark),
    )


def student_grade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reported grade, with its position in the student's grades or its rejection reason."""
    return ledger.record_grades(Store.scratch(spark), _read_changes(spark, data_dir))


def student_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each student's roster line to JSON and parse it back."""
    return roster.from_json_records(
        roster.to_json_records(
            roster.deduplicate_lines(_read_roster_lines(spark, data_dir))
        )
    )


def student_batch_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all new students as one batch, and return each request's outcome, assigned id and stored email."""
    return batch_insert.insert_students(
        Store.scratch(spark), _read_changes(spark, data_dir)
    ).selectExpr(
        "seq",
        "outcome",
        "record_id AS new_student_id",
        "nvl2(record_id, email, NULL) AS stored_email",
        "nvl2(record_id, is_active, NULL) AS is_active",
    )


def course_batch_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all new courses as one batch, and return each request's outcome and assigned id."""
    results = batch_insert.insert_courses(
        Store.scratch(spark), _read_changes(spark, data_dir)
    )
    return results.selectExpr(
        "seq", "outcome", "record_id AS new_course_id", "title", "instructor"
    )


def enrollment_batch_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all enrollments as one batch, rejecting those whose student or course has no insert in the feed."""
    inserts = _read_changes(spark, data_dir).filter("op = 'insert'")
    students = inserts.filter("entity = 'student'")
    courses = inserts.filter("entity = 'course'")
    results = batch_insert.insert_enrollments(
        Store.scratch(spark), inserts, students, courses
    )
    return results.selectExpr(
        "seq",
        "student_id",
        "course_id",
        "outcome",
        "nvl2(record_id, status, NULL) AS status",
    )


def registry_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change feed in order, and return the stored students, courses and enrollments."""
    store = Store.scratch(spark)
    registry.apply_changes(store, _read_changes(spark, data_dir))
    return registry.read_stored_records(store)


def registry_record_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed, then look up every record it references and flag whether each was found."""
    store = Store.scratch(spark)
    changes = _read_changes(spark, data_dir)
    registry.apply_changes(store, changes)
    return registry.find_records(store, registry.get_referenced_record_keys(changes))


def registry_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each change: applied, record not found, or rejected."""
    history = (
        registry.filter_record_changes(_read_changes(spark, data_dir))
        .select(*REQUEST_COLUMNS, "flaw")
        .distinct()
    )
    return registry.compute_change_outcomes(materialize(history))


def registry_replay_with_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each change with unique email and enrollment foreign key constraints enforced."""
    return registry.replay_with_constraints(
        Store.scratch(spark), _read_changes(spark, data_dir)
    )


def enrollment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current enrollment to its student and course, flagging references that no longer exist."""
    history = registry.filter_record_changes(_read_changes(spark, data_dir))
    return registry.build_enrollment_details(
        registry.get_current_records(history)
    ).drop("description")
