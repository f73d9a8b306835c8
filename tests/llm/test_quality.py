import re
from bisect import bisect_left
from collections import Counter
from itertools import count

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from martsmith.llm.quality import QualityRules, assess_quality, filter_by_quality
from martsmith.llm.queries import document_quality
from martsmith.llm.suffix_array import (
    longest_repeat_lengths,
    repeated_spans,
    suffix_array,
)
from tests.llm.plain import make_unique_text, read_records, words
from tests.support import get_executed_plan, create_df, collect_sorted_rows


def repeated_ngram_positions(items, width):
    windows = [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]
    counts = Counter(windows)
    return {
        start + step
        for start, window in enumerate(windows)
        if counts[window] > 1
        for step in range(width)
    }


def longest_repeat(items):
    bound = next(
        1 << power
        for power in count()
        if not repeated_ngram_positions(items, 1 << power)
    )
    return bisect_left(
        range(bound),
        True,
        key=lambda width: not repeated_ngram_positions(items, width + 1),
    )


def reference_quality_metrics(text):
    found = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    chars = sum(map(len, found))
    repeats = len(repeated_ngram_positions(found, 3))
    longest = longest_repeat(found)
    fraction = sum(
        len(found[place]) for place in repeated_ngram_positions(found, 10)
    ) / max(chars, 1)
    failed = len(found) < 50 or 100 * repeats > 50 * len(found)
    counts = (
        len(found),
        chars,
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        repeats,
    )
    return (
        *counts,
        failed,
        not failed and fraction <= 0.3 and longest <= 200,
        fraction,
        longest,
    )


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 5))
def test_suffixes_prefixes_and_spans_match_sorting_and_counting(symbols, least):
    symbols = [*symbols, 0]
    order, common = suffix_array(np.array(symbols))
    assert list(order) == sorted(range(len(symbols)), key=lambda start: symbols[start:])
    for before, start, length in zip(order, order[1:], common[1:]):
        assert symbols[before : before + length] == symbols[start : start + length]
        assert symbols[before + length] != symbols[start + length]
    spans = zip(*repeated_spans(longest_repeat_lengths(np.array(symbols)), least))
    assert [place for span in spans for place in range(*span)] == sorted(
        repeated_ngram_positions(symbols, least)
    )


def test_the_corpus_matches_counting_windows_and_is_not_shuffled(spark, data_dir):
    expected = [
        (doc["doc_id"], *reference_quality_metrics(doc["text"]))
        for doc in read_records(data_dir, "documents")
    ]
    result = document_quality(spark, data_dir)
    assert collect_sorted_rows(result) == sorted(expected)
    assert "Exchange" not in get_executed_plan(result)


def test_odd_texts_are_each_judged_alone(spark):
    texts = [
        None,
        "",
        " \n\t\v\f\r",
        "a a a a",
        "é\u00a0😀 <b>\x1c",
        "x y\n\n \n \nx y\nx y\r",
        *[make_unique_text("same", 60)] * 2,
    ]
    result = assess_quality(
        create_df(spark, "text string", [(text,) for text in texts])
    ).drop("repeated_spans")
    assert [tuple(row) for row in result.collect()] == [
        (text, *reference_quality_metrics(text)) for text in texts
    ]


def test_limits_may_be_reached_but_not_passed(spark):
    def repeating(length, filler):
        return f"{make_unique_text('again', length)} {make_unique_text('once', filler)} {make_unique_text('again', length)}"

    texts = [
        make_unique_text("w", 49),
        make_unique_text("w", 50),
        repeating(200, 3000),
        repeating(201, 3000),
        repeating(20, 60),
    ]
    result = assess_quality(
        create_df(spark, "text string", [(text,) for text in texts])
    ).collect()
    assert [row.kept for row in result] == [False, True, True, False, False]
    assert [row.base_failed for row in result] == [True, False, False, False, False]
    assert [tuple(span) for span in result[4].repeated_spans] == [(0, 20), (80, 100)]


def test_a_very_long_text_is_read_to_its_end(spark):
    docs = create_df(
        spark,
        "text string",
        [
            ("loop " * 500_000,),
            (f"{make_unique_text('w', 300_000)} {make_unique_text('w', 300)}",),
        ],
    )
    assert collect_sorted_rows(assess_quality(docs), "longest_repeat", "kept") == [
        (300, False),
        (499_999, False),
    ]


def test_filtering_leaves_clashing_columns_alone_and_assessing_replaces_them(spark):
    docs = create_df(
        spark,
        "doc_id long, body string, kept string",
        [(None, "a b", "mine"), (2, "a", "mine")],
    )
    rules = QualityRules(min_words=2)
    assert collect_sorted_rows(filter_by_quality(docs, rules, "body")) == [
        (None, "a b", "mine")
    ]
    assert collect_sorted_rows(
        assess_quality(docs, rules, "body"), "doc_id", "kept"
    ) == [(None, True), (2, False)]
    assert assess_quality(docs.limit(0), rules, "body").collect() == []
