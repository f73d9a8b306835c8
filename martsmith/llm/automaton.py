r"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns may use ASCII literals, character classes, groups, alternation, greedy quantifiers and the ``i`` and ``s``
flags. ``\d``, ``\s`` and ``\w`` match ASCII only. The dot and negated classes also match any complete non-ASCII
UTF-8 character.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from re import _constants as syntax
from re import _parser
from typing import Any, NamedTuple

import numpy as np

_CHUNK_BYTES = 256
# Below this number of chunks, a plain Python step is faster than a vectorized one.
_SEQUENTIAL_CHUNK_THRESHOLD = 16

# Sentinel code that represents all non-ASCII characters in a character set.
_NON_ASCII = 128
_ALL_CHARACTERS = frozenset(range(_NON_ASCII + 1))
_DIGIT = frozenset(string.digits.encode())
_SPACE = frozenset(string.whitespace.encode())
_WORD = _DIGIT.union(f"{string.ascii_letters}_".encode())
_CATEGORIES = {
    "CATEGORY_DIGIT": _DIGIT,
    "CATEGORY_SPACE": _SPACE,
    "CATEGORY_WORD": _WORD,
    "CATEGORY_NOT_DIGIT": _ALL_CHARACTERS - _DIGIT,
    "CATEGORY_NOT_SPACE": _ALL_CHARACTERS - _SPACE,
    "CATEGORY_NOT_WORD": _ALL_CHARACTERS - _WORD,
}
# Byte ranges of two-, three- and four-byte UTF-8 sequences.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_MULTIBYTE_SEQUENCES = (
    (range(0xC0, 0xE0), _CONTINUATION_BYTES),
    (range(0xE0, 0xF0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xF0, 0xF8), _CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
)


class Automaton(NamedTuple):
    """A DFA with start state 0, where ``moves[state, classes[byte]]`` is the next state.

    ``accepts[state, n]`` is true if the state accepts pattern n. No match is possible once state ``dead`` is reached.
    """

    classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray
    dead: int | None


class _NFA:
    """NFA builder. ``reading`` holds the transitions that consume a byte, and ``free`` the epsilon transitions."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.size = 1
        self.reading: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self.free: dict[int, list[int]] = defaultdict(list)

    def after(self, *states: int) -> int:
        """Add and return a new state with an epsilon transition from each of ``states``."""
        for state in states:
            self.free[state].append(self.size)
        self.size += 1
        return self.size - 1

    def add(self, state: int, items: Sequence, flags: int) -> int:
        """Attach a parsed pattern to ``state`` and return its accepting state."""
        for opcode, value in reversed(items) if self.backwards else items:
            if opcode is syntax.SUBPATTERN:
                _, flags_on, flags_off, body = value
                state = self.add(state, body, (flags | flags_on) & ~flags_off)
            elif opcode is syntax.BRANCH:
                state = self.after(
                    *[self.add(self.after(state), branch, flags) for branch in value[1]]
                )
            elif opcode is syntax.MAX_REPEAT:
                state = self._repeat(state, *value, flags)
            else:
                state = self._character(state, _get_character_set(opcode, value, flags))
        return state

    def _character(self, start: int, codes: frozenset[int]) -> int:
        end_states = []
        for byte_sequence in [
            [codes - {_NON_ASCII}],
            *(_MULTIBYTE_SEQUENCES if _NON_ASCII in codes else ()),
        ]:
            state = start
            for byte_set in (
                reversed(byte_sequence) if self.backwards else byte_sequence
            ):
                self.reading[state].append(
                    (frozenset(byte_set), target := self.after())
                )
                state = target
            end_states.append(state)
        return self.after(*end_states)

    def _repeat(
        self, state: int, min_repeats: int, max_repeats: int, body: Sequence, flags: int
    ) -> int:
        for _ in range(min_repeats):
            state = self.add(state, body, flags)
        if max_repeats == syntax.MAXREPEAT:
            loop_state = self.after(state)
            self.free[self.add(loop_state, body, flags)].append(loop_state)
            return self.after(loop_state)
        exit_states = [state]
        for _ in range(max_repeats - min_repeats):
            exit_states.append(self.add(exit_states[-1], body, flags))
        return self.after(*exit_states)

    def closure(self, states: list[int]) -> frozenset[int]:
        """Return the epsilon closure of ``states``."""
        visited = set(states)
        while states:
            new_states = set(self.free[states.pop()]) - visited
            visited |= new_states
            states.extend(new_states)
        return frozenset(visited)


def _get_character_set(opcode: int, value: Any, flags: int) -> frozenset[int]:
    """Return the character codes matched by one item of a parsed pattern."""
    match opcode:
        case syntax.ANY:
            return (
                _ALL_CHARACTERS if flags & re.DOTALL else _ALL_CHARACTERS - {ord("\n")}
            )
        case syntax.CATEGORY:
            return _CATEGORIES[value.name]
        case syntax.LITERAL:
            return _get_character_set(syntax.RANGE, (value, value), flags)
        case syntax.NOT_LITERAL:
            return _ALL_CHARACTERS - _get_character_set(syntax.LITERAL, value, flags)
        case syntax.IN if value[0][0] is syntax.NEGATE:
            return _ALL_CHARACTERS - _get_character_set(opcode, value[1:], flags)
        case syntax.IN:
            return frozenset().union(
                *(_get_character_set(*member, flags) for member in value)
            )
        case syntax.RANGE if value[1] < _NON_ASCII:
            chars = bytes(range(value[0], value[1] + 1))
            return frozenset(
                chars + chars.swapcase() if flags & re.IGNORECASE else chars
            )
        case syntax.RANGE:
            raise ValueError("A pattern can't name characters outside ASCII")
    raise ValueError(f"An automaton can't be built from {opcode}")


def _factorize_rows(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign ids to distinct rows in order of appearance. Return each id's first row index, and each row's id."""
    _, first_indices, inverse = np.unique(
        table, axis=0, return_index=True, return_inverse=True
    )
    return (
        np.sort(first_indices),
        np.argsort(np.argsort(first_indices))[inverse.ravel()],
    )


def _minimize_dfa(
    classes: np.ndarray, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Merge equivalent DFA states using partition refinement."""
    num_blocks = 0
    representatives, block_ids = _factorize_rows(accepts)
    while len(representatives) > num_blocks:
        num_blocks = len(representatives)
        representatives, block_ids = _factorize_rows(
            np.column_stack([block_ids, block_ids[transitions]])
        )
    transitions = block_ids[transitions[representatives]].astype(np.int32)
    accepts = accepts[representatives]
    dead_states = np.flatnonzero(
        (transitions == np.arange(num_blocks)[:, None]).all(1) & ~accepts.any(1)
    )
    return Automaton(
        classes.astype(np.uint8),
        transitions,
        accepts,
        int(dead_states[0]) if len(dead_states) else None,
    )


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile the patterns into a single DFA using subset construction and minimization.

    With ``anywhere``, a match may start at any byte. With ``backwards``, the DFA matches reversed input.
    """
    nfa = _NFA(backwards)
    if anywhere:
        nfa.reading[0].append((frozenset(range(256)), 0))
    final_states = [
        nfa.add(nfa.after(0), tree, tree.state.flags)
        for tree in map(_parser.parse, patterns)
    ]
    byte_sets = {
        byte_set for edges in nfa.reading.values() for byte_set, _ in edges
    } or {frozenset()}
    class_bytes, classes = _factorize_rows(
        np.array([[byte in byte_set for byte_set in byte_sets] for byte in range(256)])
    )

    subsets = [nfa.closure([0])]
    state_ids, transitions = {subsets[0]: 0}, []
    while len(transitions) < len(subsets):
        edges = [
            edge for state in subsets[len(transitions)] for edge in nfa.reading[state]
        ]
        targets = [
            nfa.closure([end for byte_set, end in edges if byte in byte_set])
            for byte in class_bytes.tolist()
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    return _minimize_dfa(
        classes,
        np.array(transitions),
        np.array([[final in subset for final in final_states] for subset in subsets]),
    )


def run_automaton(automaton: Automaton, data: np.ndarray) -> np.ndarray:
    """Return the automaton's state after each byte.

    The input is split into chunks that are processed in lockstep, each speculatively beginning in the start state.
    Each chunk is then replayed from its actual entry state until it converges with the speculative result, which
    usually takes a few bytes.
    """
    transitions = automaton.moves.ravel()
    num_classes = automaton.moves.shape[1]
    classes = automaton.classes[data]
    chunks = (
        np.pad(classes, (0, -len(data) % _CHUNK_BYTES))
        .reshape(-1, _CHUNK_BYTES)
        .T.copy()
    )
    speculative_states = np.zeros((_CHUNK_BYTES + 1, chunks.shape[1]), np.int32)
    for step in range(_CHUNK_BYTES):
        speculative_states[step + 1] = transitions[
            speculative_states[step] * num_classes + chunks[step]
        ]
    states = speculative_states[1:].T.ravel()[: len(data)]

    pending = np.arange(_CHUNK_BYTES, len(data), _CHUNK_BYTES)
    while len(pending) > _SEQUENTIAL_CHUNK_THRESHOLD:
        corrected = transitions[states[pending - 1] * num_classes + classes[pending]]
        mismatches = pending[corrected != states[pending]]
        states[pending] = corrected
        pending = mismatches[mismatches + 1 < len(data)] + 1
    for pos in pending.tolist():
        while (
            pos < len(data)
            and (corrected := transitions[states[pos - 1] * num_classes + classes[pos]])
            != states[pos]
        ):
            states[pos], pos = corrected, pos + 1
    return states


def find_match_ends(
    automaton: Automaton, data: memoryview, start: int
) -> Iterator[int]:
    """Yield the end offsets of the first pattern's matches that begin at ``start``, shortest first."""
    state, pos = 0, start
    while state != automaton.dead:
        if automaton.accepts[state, 0]:
            yield pos
        if pos == len(data):
            return
        state = automaton.moves[state, automaton.classes[data[pos]]]
        pos = pos + 1
