"""Remove duplicate runs of lines across a corpus using winnowing (Schleimer et al., 2003).

A *window* is a run of lines that just meets the minimum run length. Its fingerprint is its minimum line hash, so
identical windows select the same line. Overlapping windows usually share a fingerprint, so many lines are skipped.

1. Join the selected positions to the fingerprints that occur more than once.
2. Extend each match backwards and forwards to every window that contains it.
3. Group identical windows and compare each occurrence with the earliest only, avoiding an all-pairs join.
4. Remove the later windows from their texts. Overlapping windows together cover the full duplicate run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.words import WHITE_SPACE, word_count
from martsmith.operators.joins import lookup
from martsmith.operators.steps import broadcast_if_small, materialize_and_clean_up
from martsmith.sources.folders import materialize

_DOCUMENT_KEY = ["rank", "text_hash"]
_MAX_RANK = 2**63 - 1
# Match a newline only before a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\n])"


@dataclass(frozen=True)
class RunLength:
    """Minimum length of a run to deduplicate: ``lines`` lines, or ``words`` words in fewer lines."""

    lines: int = 3
    words: int = 50

    def __post_init__(self):
        if self.lines < 1 or self.words < 1:
            raise ValueError("A run needs at least one line and one word")

    def windows(self, lines_col: str) -> str:
        """Build SQL for the windows of a non-empty line array, each with a 1-based ``first`` index and a ``run``."""
        spans = f"sequence(1, least({self.lines}, size({lines_col}) - first + 1))"
        runs = f"transform({spans}, span -> named_struct('first', first, 'run', slice({lines_col}, first, span)))"
        meets_min_length = f"size(w.run) = {self.lines} OR aggregate(w.run, 0L, (sum, line) -> sum + line.words) >= {self.words}"
        return f"flatten(transform(sequence(1, size({lines_col})), first -> filter({runs}, w -> {meets_min_length})))"


def _hash_lines(text: Column) -> Column:
    """Return the 0-based ``number``, ``hash`` and word count (``words``) of each non-blank line."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        line_hash = F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))
        return F.struct(
            line_number.alias("number"),
            line_hash.alias("hash"),
            word_count(line).alias("words"),
        )

    return F.filter(
        F.transform(F.split(text, _LINE_BREAK), build_line_struct),
        lambda line: line["words"] > 0,
    )


def _winnow(hashed_docs: DataFrame, min_length: RunLength) -> DataFrame:
    """Return one row per selected line with its ``fingerprint``, ``number`` and context lines (``around``)."""
    min_hash_index = (
        "w.first - 1 + int(array_position(w.run.hash, array_min(w.run.hash)))"
    )
    selected_indices = f"array_distinct(transform({min_length.windows('lines')}, w -> {min_hash_index}))"
    context_start = f"greatest(1, place - {min_length.lines - 1})"
    context_lines = (
        f"slice(lines, {context_start}, place + {min_length.lines} - {context_start})"
    )
    position = (
        f"struct(lines[place - 1].hash, lines[place - 1].number, {context_lines})"
    )
    positions = (
        f"if(size(lines) > 0, transform({selected_indices}, place -> {position}), NULL)"
    )
    return hashed_docs.selectExpr(
        *_DOCUMENT_KEY, f"inline({positions}) AS (fingerprint, number, around)"
    )


def _extend_matches(positions: DataFrame, min_length: RunLength) -> DataFrame:
    """Return the ``content`` hash and line range of every window that contains a duplicate fingerprint."""
    duplicate_fingerprints = (
        positions.groupBy("fingerprint").count().filter("count > 1")
    )
    window_struct = (
        "struct(xxhash64(w.run.hash), array_min(w.run.number), array_max(w.run.number))"
    )
    windows = f"inline(transform({min_length.windows('around')}, w -> {window_struct})) AS (content, first, last)"
    candidates = lookup(
        positions, duplicate_fingerprints, "fingerprint", "left_semi"
    ).selectExpr(*_DOCUMENT_KEY, "number", windows)
    return candidates.filter("number BETWEEN first AND last").drop("number")


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Collect each document's windows that duplicate an earlier window into ``repeats``."""
    sort_key = f"struct({', '.join(_DOCUMENT_KEY)}, first)"
    first_occurrences = windows.groupBy("content").agg(
        F.expr(f"min({sort_key}) AS earliest")
    )
    duplicates = lookup(
        windows,
        first_occurrences,
        "content",
        "left_semi",
        where=f"{sort_key} > earliest",
    )
    return duplicates.groupBy(*_DOCUMENT_KEY).agg(
        F.expr("collect_set(struct(first, last)) AS repeats")
    )


def delete_repeated_runs(
    docs: DataFrame,
    min_length: RunLength = RunLength(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove runs of at least ``min_length`` that also occur earlier, and add or replace ``n_lines_deleted``.

    Occurrences are ordered by integer id, then by position in the text. Lines are split on line feeds, trimmed and
    compared by 64-bit hash. Blank lines neither count towards a run nor break it, and are kept or removed with the
    preceding line. No rows are dropped, even if their text ends up empty. Long texts are never truncated.

    Null and empty texts are unchanged. Null ids sort last, and different texts with the same id are ordered by
    hash. Rows with the same id and text are treated as one document and get the same result.
    """
    rank = F.coalesce(F.col(id_col).cast("long"), F.lit(_MAX_RANK))
    key_cols = [rank.alias("rank"), F.xxhash64(text_col).alias("text_hash")]

    def find_duplicates() -> DataFrame:
        positions = materialize(
            _winnow(
                docs.select(*key_cols, _hash_lines(F.col(text_col)).alias("lines")),
                min_length,
            )
        )
        return _find_duplicate_windows(
            materialize(_extend_matches(positions, min_length))
        )

    duplicates = broadcast_if_small(
        materialize_and_clean_up(docs.sparkSession, find_duplicates),
        "sum(size(repeats) + 1)",
    )
    joined_docs = lookup(
        docs.select(F.struct("*").alias("row"), *key_cols), duplicates, _DOCUMENT_KEY
    )
    deleted_lines = F.expr(
        "array_distinct(flatten(transform(repeats, w -> sequence(w.first, w.last)))) AS deleted"
    )
    original_text = F.col("row")[text_col]
    split_docs = joined_docs.select(
        "row",
        deleted_lines,
        F.when(F.isnotnull("repeats"), F.split(original_text, _LINE_BREAK)).alias(
            "lines"
        ),
    )
    deduplicated_text = F.expr(
        r"array_join(transform(array_except(sequence(0, size(lines) - 1), deleted), n -> lines[n]), '\n')"
    )
    row = F.col("row").withField(
        text_col,
        F.when(F.isnull("deleted"), original_text).otherwise(deduplicated_text),
    )
    row = row.withField(
        "n_lines_deleted", F.expr("bigint(coalesce(array_size(deleted), 0))")
    )
    # Block predicate pushdown: a downstream filter pushed below a plain projection would rebuild each text repeatedly.
    return split_docs.select(row.alias("row")).select(F.inline(F.array("row")))
