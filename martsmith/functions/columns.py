"""Conversion of column names and SQL expressions to Column objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Parse a string as a column name or SQL expression; return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value
