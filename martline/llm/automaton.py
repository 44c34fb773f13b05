"""A deterministic finite automaton (DFA) that searches for multiple regular expressions at once.

Patterns are matched on bytes. They may contain literals, character classes, groups, ``|`` and
greedy quantifiers, but no anchors, lookarounds or backreferences.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# A byte that never occurs in valid UTF-8 and that no pattern matches.
SEPARATOR = 0xFF
LANE_BYTES = 250
MAX_PATTERNS = 62
IDLE = 0

_SYMBOLS = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\(\?:?|\{\d*,?\d*\}|.", re.DOTALL
)
_UNSUPPORTED = re.compile(r"[$^?*+]|\(\?|\\[AbBZ0-9]|\{.*\}")
_QUANTIFIERS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


@dataclass(frozen=True)
class Automaton:
    """A DFA where ``transitions[state, byte]`` is the next state. Bit ``i`` of ``accepts[state]``
    is set if a match of pattern ``i`` ends there. ``IDLE`` means no match is in progress.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[re.Pattern[bytes]]) -> "Automaton":
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"One automaton holds at most {MAX_PATTERNS} patterns.")
        nfa = _Nfa(len(patterns))
        starts = nfa.closure(
            nfa.add(pattern, index) for index, pattern in enumerate(patterns)
        )
        if any(state < len(patterns) for state in starts):
            raise ValueError("A pattern must not match the empty text.")
        return cls(*_minimise_dfa(*_nfa_to_dfa(nfa, starts, len(patterns))))

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte of ``data``.

        The input is split into lanes for a vectorized scan, each speculatively starting in
        ``IDLE``. A second pass corrects the leading states of lanes that start mid-match.
        """
        padded = np.full(-(-len(data) // LANE_BYTES) * LANE_BYTES, SEPARATOR, np.uint8)
        padded[: len(data)] = data
        steps = padded.reshape(-1, LANE_BYTES).T.copy()
        table = self.transitions.ravel()
        states = np.empty(steps.shape, table.dtype)
        state = np.zeros(steps.shape[1], table.dtype)
        for step, row in zip(steps, states):
            state = table.take((state << 8) | step, out=row)
        states = states.T.ravel()

        state_view = memoryview(states)
        table_view = memoryview(table)
        data_view = memoryview(padded)
        for pos in range(LANE_BYTES, len(data), LANE_BYTES):
            while pos < len(data):
                state = table_view[state_view[pos - 1] << 8 | data_view[pos]]
                if state == state_view[pos]:
                    break
                state_view[pos] = state
                pos += 1
        return states[: len(data)]

    def stretches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, pattern bitmask) for each span of non-idle states with a match.

        Every match of every pattern is fully contained in one of these spans.
        """
        states = self.states(data)
        match_ends = np.flatnonzero((self.accepts > 0)[states])
        is_idle = (states == IDLE).tobytes() + b"\x01"
        match_index = 0
        while match_index < len(match_ends):
            start = is_idle.rfind(1, 0, match_ends[match_index]) + 1
            end = is_idle.find(1, match_ends[match_index])
            yield start, end, int(np.bitwise_or.reduce(self.accepts[states[start:end]]))
            match_index = np.searchsorted(match_ends, end)


class _Nfa:
    """An NFA where state ``i`` consumes a byte in ``reads[i]`` and moves to ``targets[i]``.

    ``None`` marks an epsilon transition. The accepting states come first, one per pattern.
    """

    def __init__(self, num_patterns: int):
        self.reads: list[frozenset[int] | None] = [frozenset()] * num_patterns
        self.targets: list[list[int]] = [[] for _ in range(num_patterns)]

    def add(self, pattern: re.Pattern[bytes], accept_state: int) -> int:
        tokens = deque(_SYMBOLS.findall(pattern.pattern.decode("latin-1")))
        return self._choice(_parse_pattern(tokens, pattern.flags), accept_state)

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        seen, stack = set(), list(states)
        while stack:
            state = stack.pop()
            if state not in seen:
                seen.add(state)
                stack += self.targets[state] if self.reads[state] is None else []
        return frozenset(state for state in seen if self.reads[state] is not None)

    def _state(self, byte_set: frozenset[int] | None, targets: list[int]) -> int:
        self.reads.append(byte_set)
        self.targets.append(targets)
        return len(self.reads) - 1

    def _choice(self, atom: list | frozenset[int], next_state: int) -> int:
        if isinstance(atom, frozenset):
            return self._state(atom, [next_state])
        return self._state(
            None, [self._sequence(branch, next_state) for branch in atom]
        )

    def _sequence(self, items: list, next_state: int) -> int:
        for atom, min_count, max_count in reversed(items):
            if max_count is None:
                next_state = self._state(None, [next_state])
                self.targets[next_state].append(self._choice(atom, next_state))
            else:
                exit_state = next_state
                for _ in range(max_count - min_count):
                    next_state = self._state(
                        None, [exit_state, self._choice(atom, next_state)]
                    )
            for _ in range(min_count):
                next_state = self._choice(atom, next_state)
        return next_state


def _parse_pattern(tokens: deque[str], flags: int) -> list:
    """Parse tokens into branches, each a list of (atom, min, max). Atoms are groups or byte sets."""
    branches = [[]]
    while tokens and (token := tokens.popleft()) != ")":
        if token == "|":
            branches.append([])
            continue
        if _UNSUPPORTED.fullmatch(token):
            raise ValueError(f"A finite automaton cannot follow {token!r} here.")
        if token in ("(", "(?:"):
            atom = _parse_pattern(tokens, flags)
        else:
            matched = re.findall(
                token.encode("latin-1"), bytes(range(SEPARATOR)), flags
            )
            atom = frozenset(b"".join(matched))
        next_token = _QUANTIFIERS.get(tokens[0], tokens[0]) if tokens else ""
        min_count = max_count = 1
        if bounds := re.fullmatch(r"\{(\d+)(,?)(\d*)\}", next_token):
            tokens.popleft()
            min_count = int(bounds[1])
            max_count = (
                int(bounds[3]) if bounds[3] else None if bounds[2] else min_count
            )
        branches[-1].append((atom, min_count, max_count))
    return branches


def _nfa_to_dfa(
    nfa: _Nfa, starts: frozenset[int], num_patterns: int
) -> tuple[np.ndarray, ...]:
    """Build an unanchored DFA by subset construction. Each subset tracks the matches in progress."""
    byte_sets = list({byte_set for byte_set in nfa.reads if byte_set is not None})
    membership = [[byte in byte_set for byte_set in byte_sets] for byte in range(256)]
    _, representatives, byte_classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    successors = [nfa.closure(targets) for targets in nfa.targets]
    classes_by_state = [
        np.flatnonzero(np.isin(representatives, list(byte_set or ()))).tolist()
        for byte_set in nfa.reads
    ]

    def compute_transitions(
        states: frozenset[int], base: list[frozenset[int]]
    ) -> list[frozenset[int]]:
        next_subsets = base.copy()
        for state in states:
            for byte_class in classes_by_state[state]:
                next_subsets[byte_class] |= successors[state]
        return next_subsets

    start_transitions = compute_transitions(
        starts, [frozenset()] * len(representatives)
    )
    subsets = [frozenset()]
    state_ids = {frozenset(): IDLE}
    rows = []
    for subset in subsets:
        row = compute_transitions(subset, start_transitions)
        for next_subset in row:
            if state_ids.setdefault(next_subset, len(subsets)) == len(subsets):
                subsets.append(next_subset)
        rows.append([state_ids[next_subset] for next_subset in row])
    accepts = [
        sum(1 << state for state in subset if state < num_patterns)
        for subset in subsets
    ]
    return np.array(rows), np.array(accepts), byte_classes.ravel()


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the DFA with Moore's algorithm, refining groups until their states are equivalent."""
    groups = np.where(np.arange(len(accepts)) == IDLE, -1, accepts)
    num_groups = 0
    while True:
        signatures = np.column_stack([groups, groups[transitions]])
        _, representatives, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        groups = groups.ravel()
        if len(representatives) == num_groups:
            table = groups[transitions[representatives]][:, byte_classes]
            return np.ascontiguousarray(table, np.int32), accepts[representatives]
        num_groups = len(representatives)
