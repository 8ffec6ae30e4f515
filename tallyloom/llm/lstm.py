"""A bidirectional LSTM that labels each item of a sequence, in NumPy.

Sequences are packed by time step, longest first, so that all of a batch advance together and nothing is padded. The
two directions share each step as the first axis of its arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyloom.llm.optimisers import Adam, sigmoid
from tallyloom.llm.ragged import lengths_to_offsets, row_indices, positions_in_row

# The label of an item that the loss leaves out.
UNLABELLED = -1

Weights = dict[str, np.ndarray]
# The inputs of all items of some sequences, the offsets of each sequence's items, and the items' labels.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _ForwardCache:
    """What a forward pass leaves for the backward one. Recurrent arrays are ``[direction, packed item, unit]``."""

    order: np.ndarray
    steps: list[tuple[int, int]]
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray
    summary: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """A dense layer embeds each item. Its logit is read from that embedding and from both directions' states."""

    weights: Weights

    @classmethod
    def untrained(
        cls, inputs: int, embedding: int, units: int, random: np.random.Generator
    ) -> BiLstm:
        weights = {
            "embed": random.normal(0, 0.05, (inputs, embedding)),
            "embed_bias": np.full(embedding, 0.1),
            "input": random.normal(0, embedding**-0.5, (2, embedding, 4 * units)),
            "recurrent": random.normal(0, 0.5 * units**-0.5, (2, units, 4 * units)),
            # The gates are input, forget, output and candidate. The forget gate starts open.
            "gate_bias": np.tile(np.repeat([0, 1, 0, 0], units), (2, 1, 1)),
            "read": random.normal(0, 0.1, embedding + 2 * units),
            "read_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def logits(self, inputs: np.ndarray, sequences: np.ndarray) -> np.ndarray:
        """The log odds of label 1 for each row of ``inputs``; ``sequences`` holds the offsets of each one's rows."""
        return self.read(self.embed(inputs), sequences)

    def embed(self, inputs: np.ndarray) -> np.ndarray:
        """The dense layer. It sees each row alone, so long sequences can pass it in parts."""
        return np.maximum(
            inputs @ self.weights["embed"] + self.weights["embed_bias"], 0
        )

    def read(self, embedded: np.ndarray, sequences: np.ndarray) -> np.ndarray:
        """The :meth:`logits` of embedded items. Unlike training, this holds the states of only one step at a time."""
        weights = self.weights
        units = self.weights["recurrent"].shape[1]
        order, steps = _pack_sequences(sequences)
        of_item = weights["read"][: -2 * units]
        of_states = weights["read"][-2 * units :].reshape(2, units, 1)
        votes = np.empty((*order.shape, 1), embedded.dtype)
        cells, hidden = np.zeros((2, 2, len(sequences) - 1, units), embedded.dtype)
        for start, stop in steps:
            gates = (
                embedded[order[:, start:stop]] @ weights["input"] + weights["gate_bias"]
            )
            cells, hidden = self._advance(
                gates, cells[:, : stop - start], hidden[:, : stop - start]
            )
            votes[:, start:stop] = hidden @ of_states
        return (
            embedded @ of_item
            + np.bincount(order.ravel(), votes.ravel())
            + weights["read_bias"]
        )

    def train(self, batches: Sequence[Callable[[], Batch]], rate: float) -> None:
        """Take one step for each batch, which is made when it is due. The rate falls linearly towards 0."""
        optimiser = Adam(self.weights)
        for done, batch in enumerate(batches):
            gradients = self.gradients(*batch())
            scale = 1 / max(
                1.0,
                sum(float(np.sum(gradient**2)) for gradient in gradients.values())
                ** 0.5,
            )
            clipped = {name: scale * gradient for name, gradient in gradients.items()}
            optimiser.step(clipped, rate * (1 - done / len(batches)))

    def gradients(
        self, inputs: np.ndarray, sequences: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """The gradient of the mean cross-entropy of the labelled items, by backpropagation through time."""
        weights = self.weights
        run = self._forward(inputs, sequences)
        labelled = labels != UNLABELLED
        d_logits = (
            (sigmoid(run.logits) - labels) * labelled / max(1, labelled.sum())
        ).astype(run.logits.dtype)
        d_embedded, d_states = np.split(
            np.outer(d_logits, weights["read"]), [run.embedded.shape[1]], axis=1
        )
        d_hidden = np.stack(
            [
                part[order]
                for part, order in zip(np.split(d_states, 2, axis=1), run.order)
            ]
        )
        d_gates, earlier_hidden = self._backward(run, d_hidden)
        for order, part in zip(run.order, d_gates @ weights["input"].mT):
            d_embedded[order] += part
        d_embedded *= run.embedded > 0
        return {
            "embed": inputs.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "input": run.embedded[run.order].mT @ d_gates,
            "recurrent": earlier_hidden.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "read": d_logits @ run.summary,
            "read_bias": d_logits.sum(keepdims=True),
        }

    def _forward(self, inputs: np.ndarray, sequences: np.ndarray) -> _ForwardCache:
        weights = self.weights
        units = self.weights["recurrent"].shape[1]
        order, steps = _pack_sequences(sequences)
        embedded = self.embed(inputs)
        gates = embedded[order] @ weights["input"] + weights["gate_bias"]
        cells, hidden = np.zeros((2, *order.shape, units), gates.dtype)
        for now, before in _step_slice_pairs(steps):
            cells[:, now], hidden[:, now] = self._advance(
                gates[:, now], cells[:, before], hidden[:, before]
            )
        summary = np.hstack(
            [
                embedded,
                *(states[np.argsort(items)] for states, items in zip(hidden, order)),
            ]
        )
        logits = summary @ weights["read"] + weights["read_bias"]
        return _ForwardCache(
            order, steps, embedded, gates, cells, hidden, summary, logits
        )

    def _advance(
        self, gates: np.ndarray, cells: np.ndarray, hidden: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The cells and states one step later. ``gates`` comes with the inputs' share and is activated in place."""
        units = cells.shape[2]
        admit, keep, show, candidate = (
            gates[..., start : start + units] for start in range(0, 4 * units, units)
        )
        gates += hidden @ self.weights["recurrent"]
        gates[..., : 3 * units] = sigmoid(gates[..., : 3 * units])
        np.tanh(candidate, out=candidate)
        cells = keep * cells + admit * candidate
        return cells, show * np.tanh(cells)

    def _backward(
        self, run: _ForwardCache, d_hidden: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of each gate before its activation, and the state that each step started from."""
        admit, keep, show, candidate = np.split(run.gates, 4, axis=2)
        earlier_cells, earlier_hidden, d_cells = np.zeros(
            (3, *run.cells.shape), run.cells.dtype
        )
        steps = _step_slice_pairs(run.steps)
        for now, before in steps[1:]:
            earlier_cells[:, now], earlier_hidden[:, now] = (
                run.cells[:, before],
                run.hidden[:, before],
            )
        squashed = np.tanh(run.cells)
        through_output = show * (1 - squashed**2)
        d_gates = np.concatenate(
            [
                candidate * admit * (1 - admit),
                earlier_cells * keep * (1 - keep),
                squashed * show * (1 - show),
                admit * (1 - candidate**2),
            ],
            axis=2,
        )
        for now, before in reversed(steps):
            d_cell = d_cells[:, now] + d_hidden[:, now] * through_output[:, now]
            d_gates[:, now] *= np.concatenate(
                [d_cell, d_cell, d_hidden[:, now], d_cell], axis=2
            )
            d_cells[:, before] += d_cell * keep[:, now]
            d_hidden[:, before] += d_gates[:, now] @ self.weights["recurrent"].mT
        return d_gates, earlier_hidden


def _pack_sequences(sequences: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """For each direction the items in packed order, and the bounds of each time step in that order."""
    position = positions_in_row(sequences)
    owner = row_indices(sequences)
    forward = np.lexsort((owner, -np.diff(sequences)[owner], position))
    mirrored = sequences[owner + 1] - 1 - position
    return np.stack([forward, mirrored[forward]]), list(
        pairwise(lengths_to_offsets(np.bincount(position)).tolist())
    )


def _step_slice_pairs(steps: list[tuple[int, int]]) -> list[tuple[slice, slice]]:
    """Each step's items, and those of the same sequences one step earlier. The first step starts from its own zeros."""
    earlier_starts = [0, *(start for start, _ in steps)]
    return [
        (slice(a, b), slice(earlier, earlier + b - a))
        for (a, b), earlier in zip(steps, earlier_starts)
    ]
