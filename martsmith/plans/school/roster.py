"""Parse the class roster, tolerating invalid values, and export it with one column per grade.

A roster line has ``line_no``, ``student_id``, ``student_name`` and ``cells`` (the raw grade values).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.dedupe import first_per_key
from martsmith.operators.joins import lookup
from martsmith.operators.numbering import number_rows
from martsmith.plans.school import grades
from martsmith.session import run_concurrently
from martsmith.sources.csv_files import export_csv
from martsmith.sources.folders import materialize
from martsmith.sources.store import Store
from martsmith.sources.table import Table
from martsmith.sources.wide_csv import read_wide_csv, write_wide_csv

ROSTER = Table(
    "roster",
    {
        "student_id": "bigint",
        "student_name": "string",
        "grades": "array<double>",
        "average": "double",
        "letter": "string",
        "line_no": "bigint",
    },
    key=("student_id",),
)
SKIPPED_LINES = Table(
    "roster_skipped_lines",
    {
        "line_no": "bigint",
        "student_id": "bigint",
        "student_name": "string",
        "reason": "string",
    },
    key=("line_no",),
)
ROSTER_EXPORT = "roster_csv"

_RECORD_SCHEMA = "student_id bigint, name string, grades array<string>"


def lines_from_feed(changes: DataFrame) -> DataFrame:
    """Convert each student insert in the change feed to a roster line."""
    inserts = changes.filter("entity = 'student' AND op = 'insert'")
    return inserts.selectExpr(
        "seq AS line_no", "record_id AS student_id", "student_name", "grades AS cells"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read roster files with ``student_id``, ``name`` and any number of ``grade...`` columns.

    Non-integer IDs are read as null. If there is no ``line_no`` column, lines are numbered by file
    name and then by position in the file.
    """
    headers, raw_df = read_wide_csv(spark, path)
    columns = {
        name: F.get("cells", index)
        for index, name in enumerate(headers)
        if not name.startswith("grade")
    }
    non_grade_indices = [
        index for index, name in enumerate(headers) if not name.startswith("grade")
    ]
    numbered_df = (
        raw_df if "line_no" in columns else number_rows(raw_df, ["place"], "line_no")
    )
    return numbered_df.select(
        columns.get("line_no", F.col("line_no")).cast("bigint").alias("line_no"),
        columns["student_id"].try_cast("bigint").alias("student_id"),
        columns["name"].alias("student_name"),
        F.filter("cells", lambda _, index: ~index.isin(non_grade_indices)).alias(
            "cells"
        ),
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the first line per ``student_id``, dropping lines with a null ID."""
    return first_per_key(
        lines.filter("student_id IS NOT NULL"), ["student_id"], "line_no"
    )


def build_students(lines: DataFrame) -> DataFrame:
    """Return one row per student with grades, average and letter. Invalid grades are dropped; the student is kept."""
    grades_df = deduplicate_lines(lines).withColumn(
        "grades", grades.parse_valid_grades("cells")
    )
    students = grades_df.withColumn(
        "average", grades.average_grades("grades")
    ).withColumn("letter", grades.to_letter_grade("average"))
    return ROSTER.conform(students.fillna({"student_name": ""}))


def find_skipped_lines(lines: DataFrame) -> DataFrame:
    """Return the lines excluded from the roster, with the reason: 'missing_id' or 'repeated_id'."""
    first_lines = deduplicate_lines(lines).selectExpr(
        "student_id", "line_no AS first_line_no"
    )
    skipped_lines = lookup(lines, first_lines, "student_id").filter(
        "NOT (line_no <=> first_line_no)"
    )
    reason = F.expr("nvl2(student_id, 'repeated_id', 'missing_id')")
    return SKIPPED_LINES.conform(
        skipped_lines.withColumn("reason", reason).fillna({"student_name": ""})
    ).distinct()


def load_roster(path: str, store: Store) -> DataFrame:
    """Load the roster from ``path`` into the store, record the skipped lines, and return the stored roster."""
    lines = materialize(read_lines(store.spark, path))
    roster, _ = run_concurrently(
        store.spark,
        lambda: store.replace(ROSTER, build_students(lines)),
        lambda: store.replace(SKIPPED_LINES, find_skipped_lines(lines)),
    )
    return roster


def export_roster(roster: DataFrame, store: Store) -> str:
    """Export the roster as CSV, superseding the previous export, and return the output folder."""
    export_df = roster.selectExpr(
        "student_id", "student_name AS name", "grades AS grade"
    )
    return export_csv(export_df, store, ROSTER_EXPORT, write_wide_csv)


def to_json_records(lines: DataFrame) -> DataFrame:
    """Serialize each line to JSON, including null fields, and return ``student_id`` and ``json_text``."""
    record = F.expr("struct(student_id, student_name AS name, cells AS grades)")
    return lines.select(
        "student_id",
        F.to_json(record, {"ignoreNullFields": "false"}).alias("json_text"),
    )


def from_json_records(records: DataFrame) -> DataFrame:
    """Add ``student_name`` and ``grades`` columns parsed from ``json_text``."""
    parsed_df = records.withColumn("record", F.from_json("json_text", _RECORD_SCHEMA))
    return parsed_df.selectExpr(
        "* EXCEPT (record)", "record.name AS student_name", "record.grades AS grades"
    )
