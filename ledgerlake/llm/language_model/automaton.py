"""A weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003), and its left-to-right traversal."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from ledgerlake.llm.common.arrays import scramble

ROOT = 0
LANE_SYMBOLS = 128


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton whose states are histories of up to ``memory`` symbols; ``ROOT`` is the empty history.

    Arc ``i`` consumes ``labels[i]`` in state ``sources[i]``, adds ``weights[i]`` and moves to ``targets[i]``. A state
    with no arc for the next symbol adds its failure weight and backs off by dropping the oldest symbol of its history.
    The root instead consumes the symbol as unknown and adds its own failure weight. The ``boundary`` symbol has zero
    weight and resets the state to ``start``.
    """

    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray
    boundary: int
    start: int
    memory: int

    def traverse(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of each symbol in a sequence that begins with the boundary symbol.

        The sequence is split into lanes that are traversed left to right in vectorized steps. Each lane first reads
        the preceding ``memory`` symbols, so it starts in the same state that a sequential traversal would reach.
        """
        arc_index = pd.Index(_arc_keys(self.sources, self.labels))
        lane_starts = np.arange(0, len(symbols), LANE_SYMBOLS)
        padded = np.pad(
            symbols, (self.memory, LANE_SYMBOLS), constant_values=self.boundary
        )
        states = np.full(len(lane_starts), ROOT)
        weights = [
            self._advance(states, padded[lane_starts + i], arc_index)
            for i in range(self.memory + LANE_SYMBOLS)
        ]
        return np.column_stack(weights[self.memory :]).ravel()[: len(symbols)]

    def _advance(
        self, states: np.ndarray, symbols: np.ndarray, arc_index: pd.Index
    ) -> np.ndarray:
        """Advance every lane by one symbol, updating ``states`` in place, and return the accumulated weights."""
        weights = np.zeros(len(states))
        states[symbols == self.boundary] = self.start
        pending_lanes = np.flatnonzero(symbols != self.boundary)
        while len(pending_lanes):
            current_states = states[pending_lanes]
            arc_ids = arc_index.get_indexer(
                _arc_keys(current_states, symbols[pending_lanes])
            )
            matched_lanes = pending_lanes[arc_ids >= 0]
            matched_arcs = arc_ids[arc_ids >= 0]
            weights[matched_lanes] += self.weights[matched_arcs]
            states[matched_lanes] = self.targets[matched_arcs]

            unmatched_lanes = pending_lanes[arc_ids < 0]
            unmatched_states = current_states[arc_ids < 0]
            weights[unmatched_lanes] += self.failure_weights[unmatched_states]
            states[unmatched_lanes] = self.failure_targets[unmatched_states]
            pending_lanes = unmatched_lanes[unmatched_states != ROOT]
        return weights


def _arc_keys(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return scramble((states << 32 | symbols).view(np.uint64))
