"""A generalised suffix automaton over sequences of words."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from functools import cache


class SuffixAutomaton:
    """Recognises every run of words that some item contains, and says which items contain it.

    A *window* is ``length`` consecutive words of an item; an item of fewer words
    is one window as a whole.  State 0 is the empty run.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[Hashable]]], length: int):
        self.length = length
        self.next: list[dict] = [{}]
        self.link, self.longest = [0], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # per state, the windows that end there: (length of the window, item)
        self.windows: list[set] = [set() for _ in self.next]
        for item, words in items:
            state, matched, size = 0, 0, min(length, len(words))
            for word in words:
                state, matched = self.next[state][word], matched + 1
                if matched >= size:
                    self.windows[self._holder(state, size)].add((size, item))
        # the shortest window among a state and its suffixes; 0 where there is none
        self.shortest = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__):
            known = [size for size, _ in self.windows[state]] + [self.shortest[self.link[state]]]
            self.shortest[state] = min(filter(None, known), default=0)
        self.ending = cache(self._ending)

    def _state(self, longest: int, link: int, edges: dict) -> int:
        self.next.append(edges)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, parent: int, word: Hashable) -> int:
        """The state reached by ``word``, cut so that its longest run is one word beyond ``parent``'s."""
        child = self.next[parent][word]
        if self.longest[child] == self.longest[parent] + 1:
            return child
        short = self._state(self.longest[parent] + 1, self.link[child], dict(self.next[child]))
        self.link[child] = short
        while self.next[parent].get(word) == child:
            self.next[parent][word] = short
            if parent == 0:
                break
            parent = self.link[parent]
        return short

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, parent = self._state(self.longest[last] + 1, 0, {}), last
        while word not in self.next[parent]:
            self.next[parent][word] = new
            if parent == 0:
                return new
            parent = self.link[parent]
        self.link[new] = self._split(parent, word)
        return new

    def _holder(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of a run ending in ``state``."""
        while self.longest[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _ending(self, state: int) -> tuple[tuple[int, frozenset], ...]:
        """Windows that end in ``state``, by length: ``(length, items)``."""
        by_size: dict[int, set] = {}
        while state:
            for size, item in self.windows[state]:
                by_size.setdefault(size, set()).add(item)
            state = self.link[state]
        return tuple((size, frozenset(items)) for size, items in by_size.items())

    def occurrences(self, words: Sequence[Hashable]) -> tuple[list[tuple[int, int]], set]:
        """Merged spans ``(start, stop)`` of ``words`` inside occurrences of windows, and the items they come from."""
        following, link, longest, shortest = self.next, self.link, self.longest, self.shortest
        spans: list[tuple[int, int]] = []
        items: set = set()
        state = matched = 0
        for stop, word in enumerate(words, 1):
            if word is None:
                state = matched = 0
                continue
            while state and word not in following[state]:
                state = link[state]
                matched = longest[state]
            state = following[state].get(word, 0)
            matched = matched + 1 if state else 0
            if shortest[state] and matched >= shortest[state]:
                found = [(size, ids) for size, ids in self.ending(state) if size <= matched]
                items.update(*(ids for _, ids in found))
                start = stop - max(size for size, _ in found)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, stop))
        return spans, items
