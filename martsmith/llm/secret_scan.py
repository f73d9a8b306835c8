"""Detect and mask credentials in text.

All rules are compiled into one automaton, so a scan costs one table lookup per byte regardless of the number
of rules. The automaton runs backwards, so it accepts exactly where a match starts. Only those few offsets are
then scanned forwards to find the secret's span. Scanning is partition-local and needs no shuffle.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.automaton import compile_patterns, find_match_ends, run_automaton
from martsmith.llm.batches import (
    apply_text_kernel,
    get_text_buffers,
    with_struct_fields,
)

_SECRETS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_INVALID_UTF8_BYTE = 0xFF


@dataclass(frozen=True)
class SecretRule:
    """A pattern for a secret of at least ``min_length`` characters, with prefix ``lead`` and suffix ``trail``.

    A rule's matches are leftmost-longest and non-overlapping. The length filter is applied after matching.
    ``trail`` acts as a lookahead, so the next match may start inside it.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""
    trail: str = ""


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*KEY-----)?",
    ),
    SecretRule(
        "web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*", 30
    ),
    SecretRule(
        "bearer",
        r"[A-Za-z0-9+/_.=-]+",
        16,
        lead=r"(?i:authorization: *(bearer|basic) +)",
    ),
    SecretRule(
        "url_password", r"""[^\s/?#"'<>]+""", 3, lead=r"://[\w%.+-]*:", trail="@"
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9_-]+", 20),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class _SpanMatcher:
    """Finds a secret's span by scanning forwards from the known start of a rule's match."""

    def __init__(self, rule: SecretRule):
        self.rule = rule
        self._lead, self._secret, self._trail = (
            compile_patterns([p]) for p in (rule.lead, rule.secret, rule.trail)
        )
        if self._secret.accepts[0, 0]:
            raise ValueError("A secret's pattern must not match the empty text")

    def secret(self, data: memoryview, match_start: int) -> tuple[int, int]:
        """Return the start and end byte offsets of the secret that ends last."""
        end, start = max(
            (end, start)
            for start in find_match_ends(self._lead, data, match_start)
            for end in find_match_ends(self._secret, data, start)
            if not self.rule.trail or any(find_match_ends(self._trail, data, end))
        )
        return start, end


class SecretScanner:
    """Scans for secrets using rules compiled once into transition arrays and serialized with the tasks.

    For the kinds in ``with_lead``, the span includes the ``lead`` prefix.
    """

    def __init__(self, rules: Sequence[SecretRule], with_lead: Collection[str] = ()):
        self._with_lead = frozenset(with_lead)
        self._delimiters = [_SpanMatcher(rule) for rule in rules]
        patterns = [
            f"(?:{rule.lead})(?:{rule.secret})(?:{rule.trail})" for rule in rules
        ]
        self._combined = compile_patterns(patterns, anywhere=True, backwards=True)

    def find(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return each non-null text's secrets as (kind, start, end) in code points, sorted by start, then rule."""
        data, offsets = get_text_buffers(texts)
        data = np.insert(data, offsets[1:], _INVALID_UTF8_BYTE)
        row_offsets = offsets + np.arange(len(offsets))
        starts, rule_ids, ends = (
            np.array(sorted(self._byte_spans(data)), np.int64).reshape(-1, 3).T
        )
        rows = np.searchsorted(row_offsets, starts, "right") - 1
        continuations = np.flatnonzero((data & 0xC0) == 0x80)
        bases, starts, ends = (
            pos - np.searchsorted(continuations, pos)
            for pos in (row_offsets[rows], starts, ends)
        )
        matches: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        for row, rule_id, start, end in np.column_stack(
            [rows, rule_ids, starts - bases, ends - bases]
        ).tolist():
            matches[row].append((self._delimiters[rule_id].rule.kind, start, end))
        return matches

    def _byte_spans(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        states = run_automaton(self._combined, data[::-1])[::-1]
        match_starts = np.flatnonzero(self._combined.accepts.any(1)[states])
        for rule_id, matcher in enumerate(self._delimiters):
            end = 0
            for match_start in match_starts[
                self._combined.accepts[states[match_starts], rule_id]
            ].tolist():
                if match_start >= end:
                    start, end = matcher.secret(data.data, match_start)
                    if (
                        len(str(data.data[start:end], "utf-8", "replace"))
                        >= matcher.rule.min_length
                    ):
                        yield (
                            match_start
                            if matcher.rule.kind in self._with_lead
                            else start
                        ), rule_id, end


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text: str = "text",
    with_lead: Collection[str] = (),
) -> DataFrame:
    """Add or replace ``secrets``, an array of ``kind``, ``start`` and exclusive ``end`` in zero-based code points.

    Secrets are sorted by start, then by rule order; matches of different rules may overlap. Each row is scanned
    independently and without truncation. Null or empty text gives an empty array. For the kinds in
    ``with_lead``, the span is the whole match, such as ``token = "value``, and not just the value.
    """
    scanner = SecretScanner(rules, with_lead)

    def scan_batch(texts: pa.Array) -> dict[str, Any]:
        return {"secrets": pa.array(scanner.find(texts), _SECRETS_TYPE)}

    return with_struct_fields(
        docs,
        apply_text_kernel(
            scan_batch, pa.struct({"secrets": _SECRETS_TYPE}), F.col(text)
        ),
    )


def _mask_text(text: str, secrets: list[tuple[str, int, int]], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in secrets:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``mask``. Null text stays null."""
    scanner = SecretScanner(rules)

    def mask_batch(texts: pa.Array) -> dict[str, Any]:
        return {
            "text": [
                _mask_text(*scanned, mask)
                for scanned in zip(texts.to_pylist(), scanner.find(texts))
            ]
        }

    masked = apply_text_kernel(
        mask_batch, pa.struct({"text": pa.string()}), F.col(text)
    )["text"]
    return docs.withColumn(text, F.when(F.isnotnull(text), masked))
