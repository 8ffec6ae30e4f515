"""An Aho-Corasick automaton over integer symbols, stored in flat arrays.

Using words as symbols takes one state per pattern word instead of one per character, at about 20 bytes per state.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.ragged import RaggedArray, lengths_to_offsets, row_indices

ROOT_STATE = 0
# Reserved symbol that appears in no pattern. Used for out-of-vocabulary words and as a separator between texts.
OTHER_SYMBOL = 0

_LANE_SYMBOLS = 96


class AhoCorasickAutomaton:
    """Finds all occurrences of non-empty ``patterns``, whose symbols range from 1 to ``alphabet_size - 1``.

    States are numbered in breadth-first order. ``accepting`` holds each pattern's accepting state, and ``depths`` holds
    each state's depth in the trie.
    """

    def __init__(self, patterns: RaggedArray, alphabet_size: int):
        self._alphabet = alphabet_size
        lengths = patterns.lengths
        self._longest = int(lengths.max(initial=1))

        # A state's incoming edge has key parent * alphabet_size + symbol. Keys ascend by level, allowing binary search.
        levels = [np.array([-1])]
        self.accepting = np.zeros(len(patterns), np.int64)
        for depth in range(self._longest):
            active = np.flatnonzero(lengths > depth)
            edge_keys = (
                self.accepting[active] * alphabet_size
                + patterns.values[patterns.offsets[active] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            self.accepting[active] = sum(map(len, levels)) + edge_indices
            levels.append(edges)
        self._edges = np.concatenate(levels)
        level_offsets = lengths_to_offsets([len(edges) for edges in levels])
        self.depths = row_indices(level_offsets).astype(np.int32)
        self._from_root = np.zeros(alphabet_size, np.int64)
        self._from_root[levels[1]] = np.arange(level_offsets[1], level_offsets[2])

        # Failure links point to the longest proper suffix in the trie; outputs to the longest suffix that is a pattern.
        self._fallbacks, self._outputs = np.zeros((2, len(self._edges)), np.int32)
        self._outputs[self.accepting] = self.accepting
        for level in map(slice, level_offsets[2:-1], level_offsets[3:]):
            parents, symbols = np.divmod(self._edges[level], alphabet_size)
            self._fallbacks[level] = self._step(self._fallbacks[parents], symbols)
            outputs = self._outputs[level]
            self._outputs[level] = np.where(
                outputs != ROOT_STATE, outputs, self._outputs[self._fallbacks[level]]
            )

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all match end positions and the accepting state of the longest match at each."""
        outputs = self._outputs[self._run(symbols)]
        ends = np.flatnonzero(outputs)
        return ends, outputs[ends]

    def with_suffixes(
        self, positions: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each match to include all patterns that are suffixes of it, reported at the same position."""
        matches = [(positions, states)]
        while len(positions):
            suffix_states = self._outputs[self._fallbacks[states]]
            positions, states = (
                positions[suffix_states != ROOT_STATE],
                suffix_states[suffix_states != ROOT_STATE],
            )
            matches.append((positions, states))
        return np.concatenate([pos for pos, _ in matches]), np.concatenate(
            [states for _, states in matches]
        )

    def _run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol.

        A state depends only on the last n symbols, where n is the longest pattern's length. The input is therefore
        split into windows that overlap enough to supply that context, and all windows advance in one vectorized step.
        """
        overlap = self._longest - 1
        padded = np.pad(
            symbols,
            (overlap, _LANE_SYMBOLS - len(symbols) % _LANE_SYMBOLS),
            constant_values=OTHER_SYMBOL,
        )
        steps = sliding_window_view(padded, overlap + _LANE_SYMBOLS)[
            ::_LANE_SYMBOLS
        ].T.copy()
        states = np.zeros((len(steps) + 1, steps.shape[1]), np.int64)
        for step, column in enumerate(steps):
            states[step + 1] = self._step(states[step], column)
        return states[overlap + 1 :].T.ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links until a transition matches."""
        next_states = self._from_root[symbols]
        pending = np.flatnonzero((states != ROOT_STATE) & (symbols != OTHER_SYMBOL))
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) * self._alphabet + symbols[pending]
            candidates = np.searchsorted(self._edges, edge_keys, "right") - 1
            has_edge = self._edges[candidates] == edge_keys
            next_states[pending[has_edge]] = candidates[has_edge]
            states = self._fallbacks[states]
            unresolved = ~has_edge & (states != ROOT_STATE)
            pending = pending[unresolved]
            states = states[unresolved]
        return next_states
