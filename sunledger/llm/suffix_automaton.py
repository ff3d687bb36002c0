"""A generalised suffix automaton over the words of benchmark items.

Every word n-gram that occurs in an item is a path from the root (Blumer et al., "Complete Inverted
Files for Efficient Text Retrieval and Analysis"). Running a text through the automaton, following
suffix links on a mismatch, gives the longest match ending at each word.

An item's *windows* are its n-grams of a given width. Each is indexed by the state it reaches, so
the match length determines which windows are suffixes of the match.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

from sunledger.llm.batches import lengths_to_offsets
from sunledger.llm.terms import UNKNOWN_TERM_ID

_ROOT = 0
_NONE = -1


class _AutomatonBuilder:
    """Incremental builder that stores each state's edges, suffix link and maximum match length."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.links = [_NONE]
        self.lengths = [0]

    def add_item(self, words: Sequence[int]) -> None:
        last = _ROOT
        for word in words:
            if word in self.edges[last]:
                last = self._exactly_after(last, word)
                continue
            state = last
            last = self._new({}, _ROOT, self.lengths[last] + 1)
            while state != _NONE and word not in self.edges[state]:
                self.edges[state][word] = last
                state = self.links[state]
            if state != _NONE:
                self.links[last] = self._exactly_after(state, word)

    def _new(self, edges: dict[int, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.edges) - 1

    def _exactly_after(self, state: int, word: int) -> int:
        """Return the state whose longest match is that of ``state`` plus ``word``.

        Clones the transition's target if no such state exists yet.
        """
        target = self.edges[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new(dict(self.edges[target]), self.links[target], length)
        self.links[target] = clone
        while state != _NONE and self.edges[state][word] == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def window_states(self, words: Sequence[int], width: int) -> Iterator[int]:
        """Yield the state of each ``width``-word window of a previously added item."""
        state = _ROOT
        for n_consumed, word in enumerate(words, 1):
            state = self.edges[state][word]
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if n_consumed >= width:
                yield state


class SuffixAutomaton:
    """Suffix automaton stored in flat arrays. Word and item ids are zero-based."""

    def __init__(
        self, items: Sequence[np.ndarray], widths: Sequence[int], n_words: int
    ) -> None:
        builder = _AutomatonBuilder()
        for words in items:
            builder.add_item(words.tolist())
        self._n_words = n_words
        self._links = np.array(builder.links, np.int32)
        self._lengths = np.array(builder.lengths, np.int32)
        self._pack_edges(builder.edges)
        self._file_windows(builder, items, widths)

    def _pack_edges(self, edges: list[dict[int, int]]) -> None:
        """Flatten and sort edges by state and word. The root's edges, one per word, come first."""
        counts = np.fromiter(map(len, edges), np.int64)
        keys = np.repeat(np.arange(len(edges)) * self._n_words, counts)
        keys += np.fromiter(chain.from_iterable(edges), np.int64)
        targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int32)
        order = np.argsort(keys)
        self._keys, self._targets = (
            np.append(keys[order], np.iinfo(np.int64).max),
            targets[order],
        )
        self._first_edges = lengths_to_offsets(counts).astype(np.int32)

    def _file_windows(
        self,
        builder: _AutomatonBuilder,
        items: Sequence[np.ndarray],
        widths: Sequence[int],
    ) -> None:
        """Index the distinct windows and link each to the longest window that is a proper suffix."""
        items_by_window = defaultdict(list)
        # The last entry is a sentinel for unknown words.
        self._narrowest = np.full(self._n_words + 1, np.iinfo(np.int32).max, np.int32)
        for item, (words, width) in enumerate(zip(items, widths, strict=True)):
            self._narrowest[words] = np.minimum(self._narrowest[words], width)
            for state in set(builder.window_states(words.tolist(), width)):
                items_by_window[width, state].append(item)
        windows = sorted(items_by_window)
        windows_by_state = defaultdict(list)
        for window, (_, state) in enumerate(windows):
            windows_by_state[state].append(window)

        longest_window = [_NONE] * len(builder.links)
        suffix_window = [_NONE] * len(windows)
        for state in np.argsort(self._lengths)[1:].tolist():
            longest_window[state] = longest_window[builder.links[state]]
            for window in windows_by_state.get(state, ()):
                suffix_window[window], longest_window[state] = (
                    longest_window[state],
                    window,
                )
        self._widest, self._narrower = np.array(longest_window, np.int32), np.array(
            suffix_window, np.int32
        )
        self._widths = np.array([width for width, _ in windows], np.int32)
        self._owners = np.fromiter(
            chain.from_iterable(map(items_by_window.get, windows)), np.int32
        )
        self._first_owners = lengths_to_offsets(
            [len(items_by_window[key]) for key in windows]
        ).astype(np.int32)

    def _worth_following(
        self, words: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions that may lie in a window and whether each continues a segment.

        This prefilter vectorises the first two transitions from the root. No match can span a
        bigram that fails them, so a segment between such breaks must be at least one window long.
        """
        is_known = words != UNKNOWN_TERM_ID
        is_continuation = np.zeros(len(words) + 1, bool)
        is_continuation[1:-1] = is_known[:-1] & is_known[1:]
        is_continuation[text_starts] = False
        bigram_ends = np.flatnonzero(is_continuation)
        keys = (
            self._targets[words[bigram_ends - 1]].astype(np.int64) * self._n_words
            + words[bigram_ends]
        )
        is_continuation[bigram_ends] = (
            self._keys[np.searchsorted(self._keys, keys)] == keys
        )

        lengths = np.diff(np.flatnonzero(~is_continuation))
        positions = np.flatnonzero(
            self._narrowest[words] <= np.repeat(lengths, lengths)
        )
        return positions, is_continuation[positions] & (
            np.diff(positions, prepend=-2) == 1
        )

    def matches(
        self, words: np.ndarray, text_starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(first, last, window)`` for the longest window ending at each word.

        ``first`` and ``last`` are inclusive positions in ``words``, the concatenated texts.
        """
        keys, targets, edge_offsets = map(
            memoryview, (self._keys, self._targets, self._first_edges)
        )
        links = memoryview(self._links)
        lengths = memoryview(self._lengths)
        longest_window, suffix_window, widths = map(
            memoryview, (self._widest, self._narrower, self._widths)
        )
        positions, continuation_mask = self._worth_following(words, text_starts)
        state, match_length = _ROOT, 0
        for position, word, is_continuation in zip(
            *map(memoryview, (positions, words[positions], continuation_mask))
        ):
            if not is_continuation:
                state, match_length = _ROOT, 0
            while True:
                key = state * self._n_words + word
                edge = bisect_left(
                    keys, key, edge_offsets[state], edge_offsets[state + 1]
                )
                if keys[edge] == key:
                    break
                state = links[state]
                match_length = lengths[state]
            state = targets[edge]
            match_length = match_length + 1

            window = longest_window[state]
            while window != _NONE and widths[window] > match_length:
                window = suffix_window[window]
            if window != _NONE:
                yield position + 1 - widths[window], position, window

    def items_with(self, windows: set[int]) -> set[int]:
        """Return the items that have one of these windows, or a window that is a suffix of one."""
        seen, items = set(), set()
        for window in windows:
            while window != _NONE and window not in seen:
                seen.add(window)
                start, end = self._first_owners[window : window + 2]
                items.update(self._owners[start:end].tolist())
                window = int(self._narrower[window])
        return items
