import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.llm.automaton import compile_patterns, find_match_ends, run_automaton
from martsmith.llm.queries import DOCUMENTS, document_secrets
from martsmith.llm.secret_scan import (
    BASE_RULES,
    SecretScanner,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from tests.llm.plain import read_records
from tests.support import create_df, collect_sorted_rows, write_table

# All credentials in this file are synthetic test data.
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "apiKey",
    "ſecret",
    "AKIA",
    "ABCDEFGH",
    "0123456789ab",
    *"=: \"'\né😀x",
]
SCANNER = SecretScanner(BASE_RULES)


def reference_find_secrets(text, whole_matches=False):
    findings = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_scanner_matches_regex_reference(texts):
    assert SCANNER.find(pa.array(texts)) == [
        reference_find_secrets(text) for text in texts
    ]


@pytest.mark.parametrize(
    "pattern", ["(a|b)*abb", "a{2,3}b?", "(ab*)*c|(?i:B)+", "(a*|b)c", "a?(bc)*"]
)
@given(text=st.text("abcB", max_size=10))
def test_compiled_patterns_accept_same_prefixes_as_regex(pattern, text):
    expected = [
        end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])
    ]
    assert (
        list(find_match_ends(compile_patterns([pattern]), memoryview(text.encode()), 0))
        == expected
    )


@pytest.fixture(
    scope="module",
    params=[
        ('"', '[^"]+', '"'),
        ("=", r"\S+", ""),
        ("", r"\w\W.", ""),
        ("a", r"(?si:[^b\d].)+", r"\s|\D\d"),
    ],
)
def wide_rule(request):
    prefix, secret, lookahead = request.param
    return SecretScanner(
        [SecretRule("wide", secret, 3, prefix, lookahead)]
    ), re.compile(f"{prefix}({secret})(?={lookahead})", re.ASCII)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text('aB1"= \né€😀', max_size=30), min_size=1, max_size=30))
def test_negated_classes_and_lookaheads_match_regex_reference(wide_rule, texts):
    scanner, pattern = wide_rule
    expected = [
        [
            ("wide", *match.span(1))
            for match in pattern.finditer(text)
            if len(match[1]) >= 3
        ]
        for text in texts
    ]
    assert scanner.find(pa.array(texts)) == expected


def test_automaton_is_minimal():
    assert len(compile_patterns(["(a|b)*abb"]).moves) == 5
    assert (
        len(compile_patterns(["(aa)*|a(aa)*"]).moves)
        == len(compile_patterns(["a*"]).moves)
        == 2
    )


def test_automaton_state_propagates_across_chunks():
    automaton = compile_patterns(["x(ab)*y"], anywhere=True)
    text = b"x" + b"ab" * 2000 + b"y" + b"ab" * 2000 + b"y"
    assert list(
        np.flatnonzero(
            automaton.accepts[
                run_automaton(automaton, np.frombuffer(text, np.uint8)), 0
            ]
        )
    ) == [4001]


@pytest.mark.parametrize(
    "pattern", [r"a(?=b)", r"(a)\1", "a*?", r"\ba", "é", "[^é]", "a*"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", pattern)])


def test_finds_secret_after_arbitrarily_long_prefix():
    gap = " " * 1_000_000
    assert SCANNER.find(pa.array([f"token:{gap}madeup"])) == [
        [("assign", len(gap) + 6, len(gap) + 12)]
    ]


def test_match_below_min_length_still_consumes_input():
    assert SCANNER.find(pa.array(["token=token: abcdefgh", "token", "=abcdefgh"])) == [
        [],
        [],
        [],
    ]


def test_corpus_findings_match_regex_reference(spark, data_dir):
    expected = []
    for doc in read_records(data_dir, "documents"):
        findings = reference_find_secrets(doc["text"], whole_matches=True)
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        counts = [
            sum(finding[0] == rule[0] for finding in findings)
            for rule in REFERENCE_RULES
        ]
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert collect_sorted_rows(document_secrets(spark, data_dir)) == sorted(expected)


def test_assignment_span_includes_key_and_value(spark, tmp_path):
    spans_by_text = {
        f"é😀 Token = '{'0a' * 12}'": "assign:3:36,hex:12:36",
        f"{'f' * 23}api_key:madeup": "hex:0:24,assign:23:37",
        "password = short": "",
    }
    write_table(
        tmp_path,
        DOCUMENTS,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(spans_by_text)],
    )
    assert collect_sorted_rows(
        document_secrets(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(spans_by_text.values())
    ]


def test_known_formats_and_overlapping_secrets_are_masked(spark):
    masked_by_text = {
        f"é token = '{'0a' * 16}' end": "é token = '#' end",
        f"use ghp_{'Zz' * 18}, or AKIA{'Z' * 16}.": "use #, or #.",
        "-----BEGIN RSA PRIVATE KEY-----\nZZZZ\n-----END RSA PRIVATE KEY----- ok": "# ok",
        "postgres://admin:madeup@db.example/x": "postgres://admin:#@db.example/x",
        "redis://:mädé@up&😀@cache.example é": "redis://:#@cache.example é",
        "http://a.example:8080/to/me@b.example": "http://a.example:8080/to/me@b.example",
        f"Authorization: Bearer {'z' * 20}": "Authorization: Bearer #",
        "": "",
        None: None,
    }
    docs = create_df(spark, "text string", [(text,) for text in masked_by_text])
    assert [row.text for row in mask_secrets(docs, mask="#").collect()] == list(
        masked_by_text.values()
    )


def test_handles_edge_case_rows_and_secret_at_end_of_long_text(spark):
    long_text = "é" * 3_000_000 + " secret:madeup"
    rows = [(None, None, 1), (1, "", 1), (2, long_text, 1), (2, long_text, 1)]
    docs = create_df(spark, "doc_id long, text string, secrets int", rows)
    expected_findings = [("assign", len(long_text) - 6, len(long_text))]
    assert collect_sorted_rows(find_secrets(docs, BASE_RULES), "doc_id", "secrets") == [
        (None, []),
        (1, []),
        (2, expected_findings),
        (2, expected_findings),
    ]
    assert find_secrets(docs.limit(0), BASE_RULES).collect() == []
