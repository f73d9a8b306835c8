"""Roster analytics and the class report job."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.joins import lookup
from martsmith.operators.numbering import number_rows
from martsmith.plans.school import grades
from martsmith.plans.school.roster import export_roster, load_roster
from martsmith.session import run_concurrently
from martsmith.sources.store import Store
from martsmith.sources.table import Table

RANKING = Table(
    "ranking",
    {
        "student_id": "bigint",
        "rank_no": "bigint",
        "student_name": "string",
        "average": "double",
        "average_text": "string",
        "letter": "string",
    },
    key=("student_id",),
)
REJECTED_GRADES = Table(
    "refused_grades",
    {"seq": "bigint", "cell_no": "int", "student_id": "bigint", "cell": "string"},
    key=("seq", "cell_no"),
)

# Averages are compared at nine decimal places. Ties are broken by the earlier roster line.
_ROUNDED_AVERAGE = "round(average, 9)"


def summarize_class(roster: DataFrame) -> DataFrame:
    """Return one row with the class average, the top and lowest students, and the count per letter grade."""
    sort_keys = {
        "top": f"struct(-{_ROUNDED_AVERAGE}, line_no)",
        "lowest": f"struct({_ROUNDED_AVERAGE}, line_no)",
    }
    return roster.selectExpr(
        "count(*) AS student_count",
        "coalesce(avg(average), 0D) AS class_average",
        *(
            f"min_by({column}, {sort_key}) AS {prefix}_{column}"
            for prefix, sort_key in sort_keys.items()
            for column in ("student_id", "average")
        ),
        *(
            f"count_if(letter = '{letter}') AS count_{letter.lower()}"
            for letter in grades.LETTER_THRESHOLDS
        ),
    )


def rank_students(roster: DataFrame) -> DataFrame:
    """Rank students by descending average. ``average_text`` uses half-even rounding."""
    ranked = number_rows(
        roster.drop("grades"), [F.expr(_ROUNDED_AVERAGE).desc(), "line_no"], "rank_no"
    )
    return RANKING.conform(
        ranked.withColumn("average_text", F.expr("bround(average::decimal(20,15), 1)"))
    )


def publish_class_report(path: str, store: Store) -> DataFrame:
    """Load the roster at ``path``, store its ranking, export the roster as CSV, and return the class summary."""
    roster = load_roster(path, store)
    run_concurrently(
        store.spark,
        lambda: store.replace(RANKING, rank_students(roster)),
        lambda: export_roster(roster, store),
    )
    return summarize_class(roster)


def search_students(roster: DataFrame, search_terms: Iterable[str]) -> DataFrame:
    """Match all search terms in one scan, by case-insensitive name substring or exact student id."""
    normalized_terms = F.lit(
        sorted({term.strip().lower() for term in search_terms})
    ).cast("array<string>")
    name = F.lower("student_name")
    student_id = F.col("student_id").cast("string")
    matches = F.filter(
        normalized_terms, lambda term: name.contains(term) | (student_id == term)
    )
    return roster.select(
        F.explode(matches).alias("search_text"), "student_id", "student_name"
    )


def extract_reported_grades(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per ``cell`` reported for a student after their roster line. ``grade`` is null if invalid."""
    reports = changes.filter("entity = 'student' AND op = 'add_grades'").selectExpr(
        "seq", "record_id AS student_id", "posexplode(grades) AS (place, cell)"
    )
    matched = lookup(
        reports,
        roster.select("student_id", "line_no"),
        "student_id",
        "left_semi",
        "seq > line_no",
    )
    cells = matched.selectExpr(
        "seq", "place + 1 AS cell_no", "student_id", "cell"
    ).distinct()
    return cells.withColumn("grade", grades.parse_grade("cell"))


def append_grades(roster: DataFrame, changes: DataFrame, store: Store) -> DataFrame:
    """Append valid reported grades to each student's grade array, and write invalid ones to ``REJECTED_GRADES``.

    Each student's array is collected in a single task, so only the numeric values are collected.
    ``ledger`` stores one row per grade instead, which avoids this size limit.
    """
    reported = extract_reported_grades(roster, changes)
    store.replace(REJECTED_GRADES, reported.filter("grade IS NULL"))
    new_grades = reported.groupBy("student_id").agg(
        F.expr(
            "sort_array(collect_list(nvl2(grade, struct(seq, cell_no, grade), NULL))).grade AS added"
        ),
        F.expr("count_if(grade IS NULL) AS rejected"),
    )
    updated_roster = roster.join(new_grades, "student_id", "left").selectExpr(
        "student_id",
        "coalesce(concat(grades, added), grades) AS grades",
        "coalesce(array_size(added), 0L) AS added_count",
        "coalesce(rejected, 0) AS rejected_count",
    )
    return updated_roster.withColumn("average", grades.average_grades("grades"))
