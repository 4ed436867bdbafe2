"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987)."""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np

from whenabouts.llm.arrays import (
    RaggedArray,
    split_ranges,
    segment_ids,
    concat_ranges,
    true_runs,
)

NEVER = np.iinfo(np.int32).max
# Texts are split into lanes of this many words, which are scanned in lockstep with vectorised operations.
LANE_LENGTH = 64


class SuffixAutomaton:
    """Recognises every word n-gram of the given items and marks those that are *windows*.

    An item's windows are its n-grams of length ``window_lengths[item]``. Words are integer ids below
    ``n_words``, and each must occur in some item. A state represents the n-grams with the same end
    positions; its suffix link points to the state of their longest suffix with more end positions.
    State 0 is the root and represents the empty sequence.
    """

    def __init__(
        self, items: RaggedArray, window_lengths: np.ndarray, n_words: int
    ) -> None:
        edges, links, depths, prefix_states = _build_automaton(items)
        self.n_words = n_words
        self.longest_window = int(window_lengths.max(initial=1))
        self.links = np.maximum(np.array(links, np.int32), 0)
        self.depths = np.array(depths, np.int32)

        keys = segment_ids(np.fromiter(map(len, edges), int)) * n_words + np.fromiter(
            chain.from_iterable(edges), int
        )
        targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int32)
        order = np.argsort(keys)
        self.edge_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.edge_targets = np.append(targets[order], np.int32(0))
        self._mark_windows(items, window_lengths, np.array(prefix_states, np.int32))

    def _mark_windows(
        self, items: RaggedArray, window_lengths: np.ndarray, prefix_states: np.ndarray
    ) -> None:
        n_windows = np.maximum(items.lengths - window_lengths + 1, 0)
        item_ids = segment_ids(n_windows)
        lengths = window_lengths[item_ids]
        states = prefix_states[
            concat_ranges(items.offsets[:-1] + window_lengths - 1, n_windows)
        ]
        # Binary lifting: the window that ends a prefix belongs to its highest ancestor with depth >= window length.
        jump_tables = [self.links]
        while jump_tables[-1].any():
            jump_tables.append(jump_tables[-1][jump_tables[-1]])
        for ancestors in reversed(jump_tables):
            states = np.where(
                self.depths[ancestors[states]] >= lengths, ancestors[states], states
            )

        marks = np.unique(states.astype(np.int64) << 32 | item_ids)
        self.mark_items = marks.astype(np.int32)
        self.mark_lengths = window_lengths[self.mark_items].astype(np.int32)
        self.mark_offsets = np.searchsorted(
            marks >> 32, np.arange(len(self.links) + 1)
        ).astype(np.int32)
        # Minimum match length that contains a window, taken over each state and all its ancestors.
        self.triggers = np.full(len(self.links), NEVER, np.int32)
        np.minimum.at(self.triggers, marks >> 32, self.mark_lengths)
        for ancestors in jump_tables:
            self.triggers = np.minimum(self.triggers, self.triggers[ancestors])
        self.shortest_window = int(self.triggers.min())

    def longest_matches(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word. Word id -1 is out of vocabulary.

        Results are only as exact as window matching requires: lengths beyond the longest window may be
        underestimated, and runs of in-vocabulary words that are too short for any window are left at 0.
        """
        states, lengths = np.zeros((2, len(texts.values)), np.int64)
        # Insert a separator after each text so that runs cannot cross text boundaries.
        separators = texts.offsets[1:] + np.arange(len(texts))
        starts, ends = true_runs(np.insert(texts.values >= 0, texts.offsets[1:], False))
        long_enough = ends - starts >= self.shortest_window
        shift = np.searchsorted(separators, starts[long_enough])
        starts = starts[long_enough] - shift
        ends = ends[long_enough] - shift
        run_ids, lane_starts, lane_ends = split_ranges(starts, ends, LANE_LENGTH)

        pos = np.maximum(lane_starts - self.longest_window + 1, starts[run_ids])
        state, length = np.zeros((2, len(pos)), np.int64)
        while len(pos):
            lookup_keys = state * self.n_words + texts.values[pos]
            edge_ids = np.searchsorted(self.edge_keys, lookup_keys)
            found = self.edge_keys[edge_ids] == lookup_keys
            state = np.where(
                found, self.edge_targets[edge_ids], self.links[state]
            ).astype(np.int64)
            length = np.where(found, length + 1, self.depths[state])
            found_in_lane = found & (pos >= lane_starts)
            states[pos[found_in_lane]], lengths[pos[found_in_lane]] = (
                state[found_in_lane],
                length[found_in_lane],
            )
            pos = pos + found
            active = pos < lane_ends
            pos = pos[active]
            lane_starts = lane_starts[active]
            lane_ends = lane_ends[active]
            state = state[active]
            length = length[active]
        return states, lengths

    def windows_within(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the match index and mark index of every window that is a suffix of a given match."""
        matches = [np.empty(0, np.int64)]
        marks = [np.empty(0, np.int64)]
        pending = np.arange(len(states))
        while len(pending):
            n_marks = self.mark_offsets[states + 1] - self.mark_offsets[states]
            match_ids = np.repeat(pending, n_marks)
            mark_ids = concat_ranges(self.mark_offsets[states], n_marks)
            within_match = self.mark_lengths[mark_ids] <= lengths[match_ids]
            matches.append(match_ids[within_match])
            marks.append(mark_ids[within_match])
            states = self.links[states]
            has_windows = self.triggers[states] < NEVER
            pending = pending[has_windows]
            states = states[has_windows]
        return np.concatenate(matches), np.concatenate(marks)


def _build_automaton(
    items: RaggedArray,
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Build the automaton online and return its edges, suffix links, depths and the state of each item prefix."""
    edges: list[dict[int, int]] = [{}]
    links, depths, prefix_states = [-1], [0], []

    def add_state(out_edges: dict[int, int], link: int, depth: int) -> int:
        edges.append(out_edges)
        links.append(link)
        depths.append(depth)
        return len(links) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = edges[state][word]
        if depths[target] == depths[state] + 1:
            return target
        links[target] = clone = add_state(
            dict(edges[target]), links[target], depths[state] + 1
        )
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = links[state]
        return clone

    for start, end in pairwise(items.offsets.tolist()):
        current = 0
        for word in items.values[start:end].tolist():
            if word in edges[current]:
                current = get_or_clone_target(current, word)
            else:
                state, current = current, add_state({}, 0, depths[current] + 1)
                while state >= 0 and word not in edges[state]:
                    edges[state][word] = current
                    state = links[state]
                if state >= 0:
                    links[current] = get_or_clone_target(state, word)
            prefix_states.append(current)
    return edges, links, depths, prefix_states
