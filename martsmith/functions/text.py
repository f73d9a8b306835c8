"""Text cleaning and tokenization."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character class body: Unicode whitespace and the four ASCII separator control characters.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
# Characters allowed in a term: letters, the underscore, and numerals other than decimal digits.
_TERM_CHARS = r"\p{L}_\p{Nl}\p{No}"

_EMAIL = rf"\A[^@{_WHITESPACE_CHARS}]+@[^@.{_WHITESPACE_CHARS}]+(?:\.[^@.{_WHITESPACE_CHARS}]+)++\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(
        text,
        rf"\A[{_WHITESPACE_CHARS}]+|(?<![{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]++\z",
        "",
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace to a single space. Null becomes ''."""
    return F.coalesce(
        F.trim(F.regexp_replace(text, f"[{_WHITESPACE_CHARS}]+", " ")), F.lit("")
    )


def code_to_label(code: Column | str) -> Column:
    """Convert a code to a display label, e.g. 'credit_card' to 'Credit Card'."""
    segments = F.regexp_extract_all(
        F.translate(code, "_", " "), F.lit(r"\p{L}+|\P{L}+"), 0
    )
    return F.array_join(F.transform(segments, lambda segment: F.initcap(segment)), "")


def map_value(value: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up the value in a small literal mapping, returning null if it is not found."""
    if not mapping:
        return F.lit(None)
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_col, value)


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and remove everything except term characters and whitespace, without inserting spaces."""
    # The lookahead is only an optimization: it skips the slower Unicode checks for the most common characters.
    return F.regexp_replace(
        F.lower(text), f"(?![a-z ])[^{_TERM_CHARS}{_WHITESPACE_CHARS}]+", ""
    )


def tokenize(text: Column | str) -> Column:
    """Split the text into normalized terms, preserving order and duplicates. Return null for null input."""
    return F.array_remove(F.split(normalize_text(text), f"[{_WHITESPACE_CHARS}]+"), "")


def count_items(items: Column | str) -> Column:
    """Count each distinct item in an array, returning structs of ``item`` and ``count`` in ascending item order.

    The array is sorted and run-length encoded within the row, which avoids a shuffle.
    """

    def run_length_encode(sorted_items: Column) -> Column:
        run_ends = F.transform(
            sorted_items,
            lambda item, i: F.when(~item.eqNullSafe(F.get(sorted_items, i + 1)), i),
        )
        return _evaluate_once(
            F.array_compact(run_ends),
            lambda ends: F.transform(ends, partial(encode_run, sorted_items, ends)),
        )

    def encode_run(
        sorted_items: Column, ends: Column, end: Column, run_index: Column
    ) -> Column:
        length = end - F.coalesce(F.get(ends, run_index - 1), F.lit(-1))
        return F.struct(
            F.get(sorted_items, end).alias("item"), length.cast("bigint").alias("count")
        )

    return _evaluate_once(F.sort_array(items), run_length_encode)


def squared_norm(counts: Column | str) -> Column:
    """Return the sum of squared counts in a ``count_items`` result."""
    return F.aggregate(
        counts, F.lit(0.0), lambda acc, entry: acc + entry["count"] * entry["count"]
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), func)[0]


def normalize_email(email: Column | str) -> Column:
    """Lowercase the domain of an email address, or return null if the address is malformed.

    A valid address has no whitespace and exactly one @, with a non-empty local part and at least two domain labels.
    """
    local_part = F.substring_index(email, "@", 1)
    domain = F.substring_index(email, "@", -1)
    return F.when(
        F.regexp_like(email, F.lit(_EMAIL)),
        F.concat_ws("@", local_part, F.lower(domain)),
    )
