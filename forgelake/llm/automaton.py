"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from re import _compiler, _parser

import numpy as np

# This byte never occurs in UTF-8 and matches no pattern, so it can separate texts that are scanned together.
SEPARATOR = b"\xff"
MAX_PATTERNS = 63
MAX_STATES = 50_000
_LANE_BYTES = 128


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. Bit `i` of `accepts[state]` is set if the state accepts pattern `i`."""

    byte_classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    def states_over(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively from the start state in one vectorized pass. Each lane is
        then rescanned from the previous lane's final state until it converges with its earlier run, usually within a word.
        """
        num_lanes = len(data) // _LANE_BYTES + 1
        padded = data.ljust(num_lanes * _LANE_BYTES, SEPARATOR).translate(
            self.byte_classes
        )
        classes = (
            np.frombuffer(padded, np.uint8).reshape(num_lanes, _LANE_BYTES).T.copy()
        )
        states = np.empty(classes.shape, np.int32)
        state = np.zeros(num_lanes, np.int32)
        num_classes = self.transitions.shape[1]
        for step in range(_LANE_BYTES):
            state = states[step] = self.transitions.take(
                state * num_classes + classes[step]
            )

        pending_lanes = np.arange(1, num_lanes)
        while pending_lanes.size:
            state = states[-1, pending_lanes - 1]
            for step in range(_LANE_BYTES):
                state = self.transitions[state, classes[step, pending_lanes]]
                changed = state != states[step, pending_lanes]
                pending_lanes = pending_lanes[changed]
                state = state[changed]
                if not pending_lanes.size:
                    break
                states[step, pending_lanes] = state
            pending_lanes = pending_lanes[pending_lanes < num_lanes - 1] + 1
        return states.T.ravel()[: len(data)]

    def hopeful_states(self, pattern_index: int) -> np.ndarray:
        """Return a boolean mask of live states, from which an accepting state for the given pattern is reachable."""
        is_live = (self.accepts >> pattern_index & 1).astype(bool)
        while (newly_live := is_live[self.transitions].any(axis=1) & ~is_live).any():
            is_live |= newly_live
        return is_live


def build_match_automaton(patterns: Sequence[str]) -> Automaton:
    """Build an anchored DFA that scans forwards from the start of a match and accepts at every possible end."""
    return _minimise(_determinise(_NFA(patterns, backwards=False), anchored=True))


def build_start_automaton(patterns: Sequence[str]) -> Automaton:
    """Build an unanchored DFA that scans a whole text backwards and accepts at every byte where a match starts."""
    return _minimise(_determinise(_NFA(patterns, backwards=True), anchored=False))


class _NFA:
    """An NFA built from `re` syntax trees using Thompson's construction. All patterns share start state 0."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if not 0 < len(patterns) <= MAX_PATTERNS:
            raise ValueError(f"an automaton takes 1 to {MAX_PATTERNS} patterns")
        if invalid_patterns := [
            pattern
            for pattern in patterns
            if not pattern.isascii() or re.fullmatch(pattern, "")
        ]:
            raise ValueError(
                f"patterns must be ASCII and match at least one byte: {invalid_patterns}"
            )
        self.backwards = backwards
        self.numbers = count(1)
        self.skips: dict[int, list[int]] = defaultdict(list)
        self.moves: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        trees = [_parser.parse(pattern.encode()) for pattern in patterns]
        self.finals = [self._chain(tree, 0, tree.state.flags) for tree in trees]

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.skips[state]
        return frozenset(visited)

    def _chain(self, tree, state: int, flags: int) -> int:
        """Concatenate the nodes of `tree` starting at `state` and return the end state."""
        for opcode, operand in reversed(tree.data) if self.backwards else tree.data:
            if opcode is _parser.SUBPATTERN:
                _, added_flags, removed_flags, subpattern = operand
                state = self._chain(
                    subpattern, state, (flags | added_flags) & ~removed_flags
                )
            elif opcode is _parser.BRANCH:
                state = self._join(
                    [self._chain(branch, state, flags) for branch in operand[1]]
                )
            elif opcode is _parser.MAX_REPEAT:
                state = self._repeat(*operand, state, flags)
            elif opcode in (
                _parser.LITERAL,
                _parser.NOT_LITERAL,
                _parser.IN,
                _parser.ANY,
            ):
                byte_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [(opcode, operand)]), flags
                )
                byte_set = frozenset(
                    b"".join(byte_regex.findall(bytes(range(SEPARATOR[0]))))
                )
                source_state, state = state, next(self.numbers)
                self.moves[source_state].append((byte_set, state))
            else:
                raise ValueError(f"{opcode} cannot be part of a finite automaton")
        return state

    def _repeat(
        self, min_repeats: int, max_repeats: int, tree, state: int, flags: int
    ) -> int:
        for _ in range(min_repeats):
            state = self._chain(tree, state, flags)
        if max_repeats is _parser.MAXREPEAT:
            loop_state = self._join([state])
            self.skips[self._chain(tree, loop_state, flags)].append(loop_state)
            return self._join([loop_state])
        end_states = [state]
        for _ in range(max_repeats - min_repeats):
            end_states.append(self._chain(tree, end_states[-1], flags))
        return self._join(end_states)

    def _join(self, states: Iterable[int]) -> int:
        join_state = next(self.numbers)
        for state in states:
            self.skips[state].append(join_state)
        return join_state


def _determinise(nfa: _NFA, anchored: bool) -> Automaton:
    """Convert an NFA to a DFA using the subset construction over byte equivalence classes."""
    byte_sets = list(
        {byte_set for moves in nfa.moves.values() for byte_set, _ in moves}
    )
    membership = [[byte in byte_set for byte_set in byte_sets] for byte in range(256)]
    _, representatives, byte_classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    restart_states = [] if anchored else [0]
    subsets = [nfa.closure([0])]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        moves = [move for state in subset for move in nfa.moves[state]]
        for byte in representatives.tolist():
            target = nfa.closure(
                restart_states
                + [state for byte_set, state in moves if byte in byte_set]
            )
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions.append(state_ids[target])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; use fewer counted repeats"
            )
    accepts = [
        sum(1 << i for i, final_state in enumerate(nfa.finals) if final_state in subset)
        for subset in subsets
    ]
    transition_table = np.reshape(transitions, (len(subsets), -1))
    return Automaton(
        bytes(byte_classes.ravel().tolist()), transition_table, np.array(accepts)
    )


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise a DFA with Moore's partition refinement, splitting blocks until each holds only equivalent states."""
    blocks = automaton.accepts
    previous_block_count = 0
    while True:
        signatures = np.column_stack([blocks, blocks[automaton.transitions]])
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        # Renumber blocks by their first state so that the start state remains 0.
        blocks = representatives.argsort().argsort()[blocks.ravel()]
        representatives = np.sort(representatives)
        if len(representatives) == previous_block_count:
            transitions = blocks[automaton.transitions[representatives]].astype(
                np.int32
            )
            return Automaton(
                automaton.byte_classes, transitions, automaton.accepts[representatives]
            )
        previous_block_count = len(representatives)
