"""Column expressions for parsing and averaging grades and assigning letter grades."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martsmith.functions.columns import as_column
from martsmith.functions.numbers import parse_number

LOWEST_GRADE, HIGHEST_GRADE = 0, 100

# Minimum average for each letter grade.
LETTER_THRESHOLDS = {"A": 90, "B": 80, "C": 70, "D": 60, "F": 0}


def parse_grade(cell: Column | str) -> Column:
    """Parse a cell as a grade, returning null unless it is a decimal number in the valid range."""
    number = parse_number(cell)
    return F.when(number.between(LOWEST_GRADE, HIGHEST_GRADE), number)


def parse_valid_grades(cells: Column | str) -> Column:
    """Return the valid grades in an array of cells, preserving order. The result is never null."""
    return F.coalesce(
        F.array_compact(F.transform(cells, lambda cell: parse_grade(cell))), F.array()
    )


def average_grades(grades_col: str) -> Column:
    """Return the mean of a grade array, or 0 if empty. Sums as decimals, so 89.9 and 90.1 average exactly 90 (an A)."""
    decimal_type = "decimal(30,15)"
    sum_expr = f"aggregate({grades_col}, 0::{decimal_type}, (total, grade) -> (total + grade::{decimal_type})::{decimal_type})"
    return F.expr(
        f"coalesce(double(try_divide({sum_expr}::decimal(27,15), size({grades_col}))), 0D)"
    )


def to_letter_grade(mean: Column | str) -> Column:
    """Convert an average to a letter grade."""
    mean = as_column(mean)
    return F.coalesce(
        *(
            F.when(mean >= threshold, letter)
            for letter, threshold in LETTER_THRESHOLDS.items()
        )
    )
