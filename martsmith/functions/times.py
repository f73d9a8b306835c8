"""Helpers for timezone-naive timestamps and integer warehouse date keys."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from martsmith.functions.columns import as_column

UNKNOWN_DATE_KEY = -1

_DASHED_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_COMPACT_DATE = r"(?!0000)[0-9]{8}"
_TIME_OF_DAY = r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _is_full_match(text: Column | str, pattern: str) -> Column:
    return F.regexp_like(text, F.lit(rf"\A{pattern}\z"))


def parse_time(text: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS', 'YYYYMMDD HH:MM:SS' or 'YYYY-MM-DD' as a timestamp. Return null if invalid."""
    normalized = F.when(
        _is_full_match(text, f"{_DASHED_DATE}(?:{_TIME_OF_DAY})?"), as_column(text)
    ).when(
        _is_full_match(text, _COMPACT_DATE + _TIME_OF_DAY),
        F.regexp_replace(text, r"\A(....)(..)", "$1-$2-"),
    )
    return normalized.try_cast("timestamp_ntz")


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict 'YYYY-MM-DD' format. Return null if invalid."""
    return F.when(_is_full_match(text, _DASHED_DATE), as_column(text).try_cast("date"))


def date_key(timestamp: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer key, or ``UNKNOWN_DATE_KEY`` for null."""
    key = F.year(timestamp) * 10000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    return F.coalesce(key, F.lit(UNKNOWN_DATE_KEY))


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name."""
    return F.date_format(date_col, "MMMM")


def time_literal(value: datetime | date) -> Column:
    """Return a TIMESTAMP_NTZ literal that is independent of the system and session time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
