"""Numeric parsing for dirty text, and exact money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martsmith.functions.columns import as_column

MONEY = "decimal(18,2)"

_DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_NONZERO_INTEGER = r"\A *[+-]?0*[1-9][0-9]* *\z"


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def parse_number(text: Column | str) -> Column:
    """Parse decimal text as a finite double. Return null for invalid input such as 'NaN', '1,5' or '$2'."""
    text = as_column(text)
    return finite_or_null(F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double")))


def parse_flag(text: Column | str) -> Column:
    """Return true if the text is a nonzero integer, otherwise false."""
    return F.coalesce(F.regexp_like(text, F.lit(_NONZERO_INTEGER)), F.lit(False))


def valid_amount_or_null(number: Column | str) -> Column:
    """Return the number if it fits in ``MONEY``, otherwise null. Much cheaper to filter on than ``to_money``."""
    number = as_column(number)
    return F.when(F.abs(number) < 1e16, number)


def to_money(value: Column | str) -> Column:
    """Cast to ``MONEY``, rounding half away from zero. Return null for non-finite values or on overflow."""
    return as_column(value).try_cast(MONEY)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int = 2
) -> Column:
    """Return the exact quotient of two integers or decimals, rounded half away from zero.

    Decimal division followed by rounding would round twice, so this uses scaled integer division.
    Division by zero returns null.
    """
    numerator = as_column(numerator)
    denominator = F.nullif(as_column(denominator), F.lit(0))
    scaled_quotient = F.call_function(
        "div", numerator.cast("decimal(30,4)") * 10 ** (decimals + 1), denominator
    )
    return (scaled_quotient * F.expr(f"1E-{decimals + 1}BD")).cast(
        f"decimal(18,{decimals})"
    )


def rounded_mean(value: Column | str, decimals: int = 2) -> Column:
    """Aggregate function: return the exact mean of an integer or decimal column, rounded half away from zero."""
    value = as_column(value)
    return rounded_ratio(F.sum(value), F.count(value), decimals)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimals, or null if ``total`` is 0."""
    return rounded_ratio(as_column(part) * 100, total).cast("double")


def label_range(
    number: Column, low: float, high: float, labels: tuple[str, str, str]
) -> Column:
    """Label a number as below, within or above the inclusive range ``[low, high]``. Null maps to 'Unknown'."""
    below, within, above = labels
    return (
        F.when(number < low, below)
        .when(number <= high, within)
        .when(number > high, above)
        .otherwise("Unknown")
    )


def money_sum(value: Column | str) -> Column:
    """Aggregate function: return the exact sum of an amount column, cast to ``MONEY``."""
    return F.sum(as_column(value)).cast(MONEY)
