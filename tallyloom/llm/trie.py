"""Batch byte-pair encoding (BPE) of words using a depth-first trie traversal.

Removing the last token from an encoding yields the encoding of the remaining prefix. Each trie node therefore only
needs to store its *last token*, which is computed from the node's symbol and the last tokens of its ancestors.
Propagating this state down the trie encodes each prefix once, regardless of how many words share it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tallyloom.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    positions_in_row,
    row_sums,
)


@dataclass(frozen=True)
class Trie:
    """Array-backed trie storing nodes in depth-first order (from 1; the root is 0) and each word's terminal node."""

    symbols: np.ndarray
    depths: np.ndarray
    word_ends: np.ndarray

    @classmethod
    def of(cls, words: RaggedArray) -> Trie:
        """Build a trie from sorted, distinct words. Each adds nodes after its common prefix with the previous word."""
        lengths = words.lengths
        depth = positions_in_row(words.offsets)
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        is_mismatch = (depth >= prev_lengths) | (
            words.values != words.values[np.arange(len(depth)) - prev_lengths]
        )
        cumulative_mismatches = lengths_to_offsets(is_mismatch)
        is_new = cumulative_mismatches[1:] > np.repeat(
            cumulative_mismatches[words.offsets[:-1]], lengths
        )
        return cls(
            words.values[is_new],
            depth[is_new] + 1,
            np.cumsum(row_sums(is_new, words.offsets)),
        )


class MergeTable:
    """BPE merge rules ``(left, right, merged)`` in rank order, defined over the model's base symbol ids."""

    def __init__(self, symbols: Iterable[int], merges: Iterable[tuple[int, int, int]]):
        sizes = dict.fromkeys(symbols, 1)
        # Maps right token -> left token -> (merge rank, merged token, number of symbols in the left token).
        self._partners: dict[int, dict[int, tuple[int, int, int]]] = {}
        # Maps each token to its successive rightmost subtokens, each with the rank of the merge that consumed it.
        self._right_ends: dict[int, tuple[tuple[int, float], ...]] = {
            symbol: ((symbol, math.inf),) for symbol in sizes
        }
        for rank, (left, right, merged) in enumerate(merges):
            if left not in sizes or right not in sizes or merged in sizes:
                raise ValueError(
                    f"merge {rank} must join symbols or tokens of earlier merges into a new token"
                )
            sizes[merged] = sizes[left] + sizes[right]
            self._partners.setdefault(right, {})[left] = rank, merged, sizes[left]
            self._right_ends[merged] = (
                *self._right_ends[right][:-1],
                (right, rank),
                (merged, math.inf),
            )

    def encode(self, trie: Trie) -> RaggedArray:
        """Return the token ids for each word in the trie by backtracking through the node states."""
        last_tokens, backpointers, counts = self._states(trie)
        offsets = lengths_to_offsets(counts[trie.word_ends])
        ids = np.empty(offsets[-1], np.int32)
        nodes = trie.word_ends
        ends = offsets[1:]
        while len(unfinished := np.flatnonzero(nodes)):
            nodes = nodes[unfinished]
            ends = ends[unfinished] - 1
            ids[ends], nodes = last_tokens[nodes], backpointers[nodes]
        return RaggedArray(ids, offsets)

    def _states(self, trie: Trie) -> np.ndarray:
        """Compute each node's last token, backpointer (the ancestor where that token starts) and token count.

        Starting from the node's symbol, repeatedly merge to the left. The prefix keeps its own encoding unless one of
        its rightmost subtokens merges with the current token before another merge would consume it. Ties in rank go to
        the leftmost merge.
        """
        merges_by_right = self._partners
        right_ends = self._right_ends
        states = [0, 0, 0]
        # One entry per depth of the current path: (rightmost subtokens of the last token, node, token count).
        path = [((), 0, 0)] * (int(trie.depths.max(initial=0)) + 1)
        for node, (token, depth) in enumerate(
            zip(trie.symbols.tolist(), trie.depths.tolist()), 1
        ):
            start = depth - 1
            while merges_by_left := merges_by_right.get(token):
                for left, consumed_at_rank in path[start][0]:
                    if (
                        left in merges_by_left
                        and merges_by_left[left][0] < consumed_at_rank
                    ):
                        _, token, left_size = merges_by_left[left]
                        start -= left_size
                        break
                else:
                    break
            _, backpointer, count = path[start]
            path[depth] = right_ends[token], node, count + 1
            states += token, backpointer, count + 1
        return np.array(states, np.int32).reshape(-1, 3).T
