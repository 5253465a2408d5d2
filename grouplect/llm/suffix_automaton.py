"""A generalised suffix automaton (Blumer et al. 1985) over the words of many test items."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from grouplect.llm.arrays import Words, owners, find_true_runs

_ROOT = 0


class SuffixAutomaton:
    """Recognizes every contiguous word sequence of any item.

    A *window* is an n-gram of ``window_size`` words from an item, or the whole item if it is
    shorter. Each distinct window is identified by the state reached after reading it.
    """

    def __init__(self, item_ids: list[str], items: Words, window_size: int):
        encoded = items.to_arrow().dictionary_encode()
        symbols = encoded.indices.to_numpy().astype(np.int64)
        self._alphabet = encoded.dictionary
        self._window = window_size
        self._build(
            symbols[start:end].tolist() for start, end in pairwise(items.bounds)
        )
        self._find_windows(item_ids, symbols, items.bounds)

    def match(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word.

        An out-of-vocabulary word resets the match. Segments between such words that are shorter
        than every window are skipped and reported as length 0.
        """
        symbols = pc.index_in(words.to_arrow(), self._alphabet).fill_null(-1).to_numpy()
        starts, ends = find_true_runs(symbols >= 0, words.bounds)
        may_match = ends - starts >= self._shortest_window
        return self._walk(symbols, starts[may_match], ends[may_match])

    def windows(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest window that is a suffix of each match, and its size; 0 if none."""
        window_states = self._nearest_window[states]
        is_too_long = self._window_size[window_states] > lengths
        window_states[is_too_long] = self._nearest_window[
            self._link[window_states[is_too_long]]
        ]
        return window_states, self._window_size[window_states]

    def items_with(self, windows: Iterable[int]) -> set[str]:
        """Return the ids of items containing any of these windows, or a suffix window of one."""
        item_ids = set()
        for state in windows:
            while state != _ROOT:
                start, end = np.searchsorted(self._held_windows, [state, state + 1])
                item_ids.update(self._holders[start:end])
                state = self._nearest_window[self._link[state]]
        return item_ids

    def _build(self, items: Iterable[list[int]]) -> None:
        edges: list[dict[int, int]] = [{}]
        link, max_length = [-1], [0]

        def add_state(
            length: int, state_edges: dict[int, int], suffix_link: int
        ) -> int:
            edges.append(state_edges)
            link.append(suffix_link)
            max_length.append(length)
            return len(edges) - 1

        def get_or_clone_target(source: int, symbol: int) -> int:
            """Return the edge's target, cloning it first if it also represents longer strings."""
            target = edges[source][symbol]
            if max_length[target] == max_length[source] + 1:
                return target
            clone = link[target] = add_state(
                max_length[source] + 1, dict(edges[target]), link[target]
            )
            while source >= 0 and edges[source].get(symbol) == target:
                edges[source][symbol] = clone
                source = link[source]
            return clone

        for item in items:
            last = _ROOT
            for symbol in item:
                if symbol in edges[last]:
                    last = get_or_clone_target(last, symbol)
                    continue
                source, last = last, add_state(max_length[last] + 1, {}, _ROOT)
                while source >= 0 and symbol not in edges[source]:
                    edges[source][symbol] = last
                    source = link[source]
                if source >= 0:
                    link[last] = get_or_clone_target(source, symbol)

        alphabet_size = len(self._alphabet)
        keys = (
            state * alphabet_size + symbol
            for state, out in enumerate(edges)
            for symbol in sorted(out)
        )
        self._edge_keys = np.fromiter(keys, np.int64)
        self._edge_targets = np.fromiter(
            (out[s] for out in edges for s in sorted(out)), np.int32
        )
        self._link = np.array([_ROOT, *link[1:]], np.int32)
        self._longest = np.array(max_length, np.int32)

    def _find_windows(
        self, item_ids: list[str], symbols: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Find the window states and build an inverted index from each window to its items."""
        sizes = np.diff(bounds)
        item_indices = owners(bounds)
        states, lengths = self._walk(
            symbols, bounds[:-1][sizes > 0], bounds[1:][sizes > 0]
        )
        window_sizes = np.minimum(sizes, self._window)[item_indices]
        is_window_end = lengths >= window_sizes
        windows = self._climb(self._longest[self._link] < self._window)[
            states[is_window_end]
        ]

        self._window_size = np.zeros(len(self._link), np.int32)
        self._window_size[windows] = window_sizes[is_window_end]
        self._shortest_window = window_sizes.min(initial=self._window)
        self._nearest_window = self._climb(self._window_size > 0)
        order = np.argsort(windows)
        self._held_windows = windows[order].astype(np.int64)
        self._holders = np.array(item_ids, object)[item_indices[is_window_end][order]]

    def _climb(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each state's nearest marked suffix-link ancestor (or itself), else the root."""
        ancestors = np.where(
            is_marked, np.arange(len(is_marked), dtype=np.int32), self._link
        )
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def _walk(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match many segments in lockstep. Each step follows an edge, or else a suffix link."""
        states, lengths = np.zeros((2, len(symbols)), np.int32)
        positions, (state, length) = starts, np.zeros((2, len(starts)), np.int32)
        while len(positions):
            keys = state * np.int64(len(self._alphabet)) + symbols[positions]
            edge_indices = np.searchsorted(self._edge_keys[:-1], keys)
            has_edge = self._edge_keys[edge_indices] == keys
            state = np.where(
                has_edge, self._edge_targets[edge_indices], self._link[state]
            )
            length = np.where(has_edge, length + 1, self._longest[state])
            states[positions], lengths[positions] = state, length
            positions = positions + has_edge
            if not (is_active := positions < ends).all():
                positions, ends, state, length = (
                    arr[is_active] for arr in (positions, ends, state, length)
                )
        return states, lengths
