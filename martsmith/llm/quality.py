"""Filter out documents that are too short or too repetitive.

A suffix array over a document's words finds every maximal repeated passage, of any length and at any
distance, whereas counting n-grams would need one pass per length. Documents are evaluated within their input
partition, so no shuffle is required.
"""

from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    apply_text_kernel,
    with_struct_fields,
)
from martsmith.llm.suffix_array import longest_repeat_lengths, repeated_spans
from martsmith.llm.words import WORD_PATTERN, split_words

_SYMBOL = r"[#*$%&|<>]"
_METRICS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "covered_fraction": pa.float64(),
        "longest_repeat": pa.int64(),
        "repeated_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Inclusive quality thresholds. Every occurrence of a repeat is counted, including the first.

    The base rules require at least ``min_words`` words, with at most ``max_phrase_percent`` percent of them in
    repeated phrases of ``phrase_words`` words. The passage rules allow repeats of ``passage_words`` words or more to
    cover up to ``max_covered_fraction`` of word characters, and limit the longest repeat to ``max_repeat_words``.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    line_ids = encoded.indices.to_numpy()
    n_distinct = len(encoded.dictionary)
    has_word = pc.match_substring_regex(encoded.dictionary, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )[line_ids]
    keys = np.sort(
        (pc.list_parent_indices(lines).to_numpy() * n_distinct + line_ids)[has_word]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // n_distinct, minlength=len(texts)
    )


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> dict[str, Any]:
    doc_indices, word_ids, vocabulary = split_words(texts)
    sum_by_doc = partial(np.bincount, minlength=len(texts))
    n_words = sum_by_doc(doc_indices)

    # Concatenate the texts, giving each its own symbol range and end sentinel so repeats can't span documents.
    position_to_doc = np.repeat(np.arange(len(texts)), n_words + 1)
    doc_offsets = lengths_to_offsets(n_words + 1)[:-1]
    word_positions = np.arange(len(word_ids)) + doc_indices
    symbols = position_to_doc * (len(vocabulary) + 1)
    char_counts = np.zeros(len(position_to_doc), np.int64)
    symbols[word_positions] += word_ids + 1
    char_counts[word_positions] = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    repeat_lengths = longest_repeat_lengths(symbols)
    char_offsets = lengths_to_offsets(char_counts)

    starts, ends = repeated_spans(repeat_lengths, rules.phrase_words)
    n_repeat_words = sum_by_doc(position_to_doc[starts], ends - starts)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_phrase_percent * n_words
    )

    starts, ends = repeated_spans(repeat_lengths, rules.passage_words)
    word_chars = np.add.reduceat(char_counts, doc_offsets)
    covered_fraction = sum_by_doc(
        position_to_doc[starts], char_offsets[ends] - char_offsets[starts]
    ) / np.maximum(word_chars, 1)
    longest_repeat = np.maximum.reduceat(repeat_lengths, doc_offsets)
    span_doc_offsets = doc_offsets[position_to_doc[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - span_doc_offsets, ends - span_doc_offsets], ["start", "end"]
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sum_by_doc(
            doc_indices,
            pc.count_substring_regex(vocabulary, _SYMBOL).to_numpy()[word_ids],
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (covered_fraction <= rules.max_covered_fraction)
        & (longest_repeat <= rules.max_repeat_words),
        "covered_fraction": covered_fraction,
        "longest_repeat": longest_repeat,
        "repeated_spans": build_list_array(spans, sum_by_doc(position_to_doc[starts])),
    }


def _metrics_column(text_col: str, rules: QualityRules) -> Column:
    return apply_text_kernel(
        partial(_compute_metrics, rules), _METRICS_TYPE, F.col(text_col)
    )


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics and a pass/fail flag to each row, replacing columns with the same names.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in repeated phrases, and ``base_failed``
    - ``repeated_spans``: merged repeated passages, as 0-based word offsets with exclusive ends
    - ``covered_fraction``, ``longest_repeat`` (in words) and the pass/fail flag ``kept``

    Rows are evaluated independently and never truncated, so duplicate rows get identical results. A null or empty
    text has no words and fails the base rules. Occurrences of a repeat may overlap.
    """
    return with_struct_fields(docs, _metrics_column(text_col, rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, without adding the metric columns."""
    return docs.filter(_metrics_column(text_col, rules)["kept"])
