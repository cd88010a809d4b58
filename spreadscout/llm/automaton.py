"""A word-level Aho-Corasick automaton stored in flat arrays.

Overlapping passages share few prefixes, so their trie needs a state for nearly every symbol of
every passage. Using whole words as symbols, at 16 bytes per state, lets megabytes of such passages
fit in the memory of each Python worker.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spreadscout.llm import arrays

# Input is split into lanes of this many words, which all advance in one vectorized operation.
_LANE_WORDS = 48


class Matches(NamedTuple):
    """The word range and final state of the longest pattern ending at each matched position."""

    firsts: np.ndarray
    ends: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class Automaton:
    """Aho-Corasick automaton with states numbered breadth-first from the root (state 0).

    Attributes:
        vocabulary: Distinct pattern words. Symbol ids start at 1; unknown words map to 0.
        edges: Each state's parent and incoming symbol, packed into one integer. Sorted ascending.
        levels: The first state at each depth, followed by the total number of states.
        entries: The transition from the root for each symbol.
        fallbacks: Each state's failure link, i.e. the state of its longest proper suffix.
        outputs: Each state's output link: the longest pattern ending there, or the root if none.
        finals: The final state of each pattern, sorted ascending.
        labels: The label of each pattern, aligned with `finals`.
    """

    vocabulary: pa.Array
    edges: np.ndarray
    levels: np.ndarray
    entries: np.ndarray
    fallbacks: np.ndarray
    outputs: np.ndarray
    finals: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(
        cls,
        words: pa.Array,
        starts: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
    ) -> Self:
        """Build an automaton from the non-empty patterns `words[start : start + length]`."""
        encoded = words.dictionary_encode()
        symbols = encoded.indices.to_numpy() + 1
        n_symbols = len(encoded.dictionary) + 1
        edges, levels, final_states = _build_trie(symbols, n_symbols, starts, lengths)
        order = np.argsort(final_states)
        automaton = cls(
            vocabulary=encoded.dictionary,
            edges=edges,
            levels=levels,
            entries=np.zeros(n_symbols, np.int32),
            fallbacks=np.zeros(len(edges), np.int32),
            outputs=np.zeros(len(edges), np.int32),
            finals=final_states[order].astype(np.int32),
            labels=labels[order].astype(np.int32),
        )
        automaton._link_states()
        return automaton

    def find(self, words: pa.Array, text_indices: np.ndarray) -> Matches:
        """Return the matches in `words`, ordered by end position.

        `text_indices` maps each word to its text and must be sorted. A state depends on at most as
        many words as the longest pattern, so each lane starts that many words early to be in the
        correct state when it reaches its own range.
        """
        overlap = len(self.levels) - 2
        # Leave a gap after each text. It acts as an unknown word, so matches cannot span texts.
        positions = overlap + np.arange(len(words)) + text_indices
        n_lanes = positions.max(initial=0) // _LANE_WORDS + 1
        symbols = np.zeros(overlap + n_lanes * _LANE_WORDS, np.int32)
        symbols[positions] = (
            pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        states = np.zeros(n_lanes, np.int32)
        state_at = np.zeros_like(symbols)
        for step in range(overlap + _LANE_WORDS):
            step_slice = slice(step, step + n_lanes * _LANE_WORDS, _LANE_WORDS)
            state_at[step_slice] = states = self._advance(states, symbols[step_slice])
        match_states = self.outputs[state_at[positions]]
        last_indices = np.flatnonzero(match_states)
        depths = np.searchsorted(self.levels, match_states[last_indices], "right") - 1
        return Matches(
            last_indices + 1 - depths, last_indices + 1, match_states[last_indices]
        )

    def labels_of(self, states: np.ndarray) -> set[int]:
        """Return the labels of the matched patterns and of any patterns that are their suffixes."""
        labels = set()
        while len(states := np.unique(states[states > 0])):
            starts, ends = (
                self.finals.searchsorted(states, side) for side in ("left", "right")
            )
            labels.update(
                self.labels[arrays.concat_ranges(starts, ends - starts)].tolist()
            )
            states = self.outputs[self.fallbacks[states]]
        return labels

    def _link_states(self) -> None:
        """Populate root transitions, failure links and output links from the top level down."""
        self.outputs[self.finals] = self.finals
        for start, end in pairwise(self.levels[1:]):
            parents, symbols = np.divmod(self.edges[start:end], len(self.entries))
            if start == 1:
                self.entries[symbols] = np.arange(start, end)
            else:
                self.fallbacks[start:end] = self._advance(
                    self.fallbacks[parents], symbols
                )
            direct = self.outputs[start:end]
            inherited = self.outputs[self.fallbacks[start:end]]
            self.outputs[start:end] = np.where(direct > 0, direct, inherited)

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each symbol, following failure links if no edge matches."""
        next_states = self.entries[symbols]
        lanes = np.flatnonzero((states > 0) & (symbols > 0))
        states = states[lanes]
        while len(lanes):
            edge_keys = states.astype(np.int64) * len(self.entries) + symbols[lanes]
            candidates = np.searchsorted(self.edges, edge_keys, "right") - 1
            has_edge = self.edges[candidates] == edge_keys
            next_states[lanes[has_edge]] = candidates[has_edge]
            states = self.fallbacks[states]
            pending = ~has_edge & (states > 0)
            lanes, states = lanes[pending], states[pending]
        return next_states


def _build_trie(
    symbols: np.ndarray, n_symbols: int, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the pattern trie and return its edges, level offsets and each pattern's final state."""
    levels = [np.array([-1])]
    states = np.zeros(len(starts), np.int64)
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > depth)
        edge_keys = states[active] * n_symbols + symbols[starts[active] + depth]
        edges, edge_indices = np.unique(edge_keys, return_inverse=True)
        states[active] = sum(map(len, levels)) + edge_indices
        levels.append(edges)
    return (
        np.concatenate(levels),
        arrays.lengths_to_offsets(np.array([*map(len, levels)])),
        states,
    )
