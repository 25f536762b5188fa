"""A generalised suffix automaton over sequences of word ids (Blumer et al., 1985 and 1987)."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence


class WindowAutomaton:
    """Suffix automaton that recognises all substrings of a set of items and locates their windows in a text.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter than that.
    """

    def __init__(
        self, items: Sequence[tuple[Hashable, Sequence[int]]], window: int
    ) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for _, symbols in items:
            state = 0
            for symbol in symbols:
                state = self._extend(state, symbol)
        self._mark_windows(items, window)
        self.shortest_window = min(self._window_lengths.values(), default=window)

    def longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest item substring that ends at each input position."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state = length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(symbol, 0)
            length = length + 1 if state else 0
            yield state, length

    def occurrences(self, symbols: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, stop, state)`` for each window occurrence, where ``state`` is its key in ``items_of``."""
        nearest_window = self._nearest_window
        links = self._links
        window_lengths = self._window_lengths
        for stop, (state, length) in enumerate(self.longest_matches(symbols), 1):
            while state := nearest_window[state]:
                if window_lengths[state] <= length:
                    yield stop - window_lengths[state], stop, state
                state = links[state]

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self._moves[last_state]:
            return self._exact_successor(last_state, symbol)
        new_state = self._add_state({}, 0, self._lengths[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning one if needed."""
        target = self._moves[state][symbol]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._links[target] = self._add_state(
            dict(self._moves[target]), self._links[target], length
        )
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _mark_windows(
        self, items: Sequence[tuple[Hashable, Sequence[int]]], window: int
    ) -> None:
        """Find the states that represent a window, and the nearest such state along each state's suffix links.

        A complete item is always the longest substring of its state, so each state represents at most one window.
        """
        links, lengths = self._links, self._lengths
        states = sorted(range(1, len(lengths)), key=lengths.__getitem__)
        self._window_lengths = {
            state: window
            for state in states
            if lengths[links[state]] < window <= lengths[state]
        }
        for _, symbols in items:
            if 0 < len(symbols) < window:
                *_, (state, length) = self.longest_matches(symbols)
                self._window_lengths[state] = length
        self._nearest_window = [0] * len(lengths)
        for state in states:
            self._nearest_window[state] = (
                state
                if state in self._window_lengths
                else self._nearest_window[links[state]]
            )
        self.items_of: dict[int, set] = defaultdict(set)
        for item_id, symbols in items:
            for start, stop, state in self.occurrences(symbols):
                if stop - start == min(window, len(symbols)):
                    self.items_of[state].add(item_id)
