"""An Aho-Corasick automaton (1975) over integer word IDs, stored in flat arrays.

Each state represents a pattern prefix. Since symbols are words, a ten-word pattern adds at most ten 16-byte states,
so a million patterns fit in a worker's memory. The arrays are broadcast directly instead of being rebuilt per task.
"""

from collections.abc import Iterator

import numpy as np

UNKNOWN_SYMBOL = -1

_ROOT_STATE = 0
_SYMBOLS_PER_LANE = 128


class AhoCorasickAutomaton:
    """A pattern trie with failure links. States are numbered by depth; `finals` holds each pattern's final state.

    Pattern n is `symbols[offsets[n]:offsets[n + 1]]` and must not be empty. Symbols must be in `range(alphabet)`.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, alphabet: int):
        starts, lengths = offsets[:-1], np.diff(offsets)
        # A state's ID is the index of its incoming edge key, parent * alphabet + symbol, in the sorted edge array.
        # The root has an edge for every symbol, so transitions from it need no binary search.
        levels = [np.array([-1]), np.arange(alphabet)]
        states = symbols[starts].astype(np.int64) + 1
        for depth in range(1, lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            edges, inverse = np.unique(
                states[active] * alphabet + symbols[starts[active] + depth],
                return_inverse=True,
            )
            states[active] = sum(map(len, levels)) + inverse
            levels.append(edges)
        self.finals, self._alphabet = states, alphabet
        self._edges = np.concatenate(levels)
        self._level_ends = np.cumsum(list(map(len, levels)))

        # Failure links point to the longest proper suffix that is a state, output links to the longest pattern suffix.
        self._failure, self._output = np.full(
            (2, len(self._edges)), _ROOT_STATE, np.int32
        )
        self._output[states] = states
        for level in map(slice, self._level_ends[1:], self._level_ends[2:]):
            parents, last_symbols = np.divmod(self._edges[level], alphabet)
            self._failure[level] = self._step(self._failure[parents], last_symbols)
            np.maximum(
                self._output[level],
                self._output[self._failure[level]],
                out=self._output[level],
            )

    def depths(self, states: np.ndarray) -> np.ndarray:
        """Return the trie depth of each state, which is its prefix length in symbols."""
        return np.searchsorted(self._level_ends, states, side="right")

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset and final state of every match, sorted by end. `UNKNOWN_SYMBOL` never matches."""
        ends, states = map(np.concatenate, zip(*self._outputs(self._scan(symbols))))
        order = np.argsort(ends, kind="stable")
        return ends[order], states[order]

    def _scan(self, symbols: np.ndarray) -> np.ndarray:
        """Return the automaton's state after each symbol.

        The input is split into lanes that are scanned together in vectorized steps. A state depends on at most as many
        symbols as the longest pattern, so overlapping the lanes by that length gives each the correct starting state.
        """
        overlap = len(self._level_ends) - 2
        padded = np.pad(
            symbols,
            (overlap, -len(symbols) % _SYMBOLS_PER_LANE),
            constant_values=UNKNOWN_SYMBOL,
        )
        num_lanes = (len(padded) - overlap) // _SYMBOLS_PER_LANE
        states = np.full(num_lanes, _ROOT_STATE, np.int32)
        state_history = []
        for offset in range(overlap + _SYMBOLS_PER_LANE):
            states = self._step(
                states, padded[offset::_SYMBOLS_PER_LANE][:num_lanes].copy()
            )
            state_history.append(states)
        return np.transpose(state_history[overlap:]).ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one symbol, following failure links until a matching edge is found."""
        next_states = symbols + 1
        pending = np.flatnonzero((states != _ROOT_STATE) & (symbols != UNKNOWN_SYMBOL))
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) * self._alphabet + symbols[pending]
            edge_indices = np.searchsorted(self._edges, edge_keys, side="right") - 1
            has_edge = self._edges[edge_indices] == edge_keys
            states = self._failure[states]
            next_states[pending[has_edge]] = edge_indices[has_edge]
            unresolved = ~has_edge & (states != _ROOT_STATE)
            pending = pending[unresolved]
            states = states[unresolved]
        return next_states

    def _outputs(self, states: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield end offsets and final states for the longest match at each position, then for each shorter match."""
        ends = np.flatnonzero(self._output[states]) + 1
        finals = self._output[states[ends - 1]]
        yield ends, finals
        while len(ends):
            suffix_finals = self._output[self._failure[finals]]
            ends = ends[suffix_finals != _ROOT_STATE]
            finals = suffix_finals[suffix_finals != _ROOT_STATE]
            yield ends, finals
