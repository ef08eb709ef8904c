"""Vectorised greedy parsing of texts into the longest phrases that occur in a sample text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pads a matrix column after its text ends. It never occurs in a sample or counts as a phrase.
PADDING = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton that accepts every substring of a sample. The initial state is 0."""

    sample_length: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        """Build the automaton incrementally in linear time (Blumer et al., 1985)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, lengths, last = [-1], [0], 0

        def add_state(length: int, suffix_link: int, outgoing: dict[int, int]) -> int:
            transitions.append(outgoing)
            suffix_links.append(suffix_link)
            lengths.append(length)
            return len(transitions) - 1

        for symbol in sample:
            state, last = last, add_state(lengths[last] + 1, 0, {})
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][symbol]
            if lengths[target] > lengths[state] + 1:
                clone = add_state(
                    lengths[state] + 1, suffix_links[target], dict(transitions[target])
                )
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]

        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(len(sample), *np.array(edges, np.int32).reshape(-1, 3).T.copy())

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Greedily parse each column of a byte matrix and return its phrase count.

        A phrase is extended while it still occurs in the sample, and the first mismatching byte
        starts the next one. A byte absent from the sample is its own phrase. All columns are
        processed in lockstep.
        """
        columns, table = self._dense_table()
        states, phrase_counts = np.zeros((2, byte_matrix.shape[1]), np.int32)
        for symbols in byte_matrix:
            entries = table.take(states + columns.take(symbols))
            phrase_counts += entries & 1
            states = entries >> 1
        return phrase_counts

    def _dense_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte-to-column mapping and a flat transition table with one row per state.

        Each entry is twice the next state's row offset, plus one if a new phrase starts.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        columns = np.ones(256, np.int32)
        columns[PADDING], columns[alphabet] = 0, np.arange(len(alphabet)) + 2
        width = len(alphabet) + 2

        from_start = self.sources == 0
        fallback_row = np.ones(width, np.int32)
        fallback_row[columns[PADDING]] = 0
        fallback_row[columns[self.symbols[from_start]]] += (
            2 * width * self.targets[from_start]
        )

        table = np.tile(fallback_row, self.targets.max(initial=0) + 1)
        table[self.sources * width + columns[self.symbols]] = (
            2 * width * self.targets + from_start
        )
        return columns, table
