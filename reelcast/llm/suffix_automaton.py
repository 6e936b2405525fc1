"""A suffix automaton over word sequences: which stretches of a text were seen before."""

from __future__ import annotations

from collections.abc import Sequence


class SuffixAutomaton:
    """Accepts every run of words of the texts added so far."""

    def __init__(self) -> None:
        self._next: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]

    def known_spans(self, words: Sequence[bytes], least: int) -> list[tuple[int, int]]:
        """Maximal spans (start, end) made of known runs of at least ``least`` words, in order.

        The words stream through the automaton once.  Its state always stands for the
        longest run that ends at the current word and occurs in an added text.
        """
        spans: list[tuple[int, int]] = []
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self._next[state]:
                state = self._link[state]
                matched = self._length[state]
            if word in self._next[state]:
                state = self._next[state][word]
                matched += 1
            if matched >= least:
                start = end - matched
                if spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans

    def add(self, words: Sequence[bytes]) -> None:
        """Add one text; no run of words reaches from one text into another."""
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _extend(self, last: int, word: bytes) -> int:
        known = self._next[last].get(word)
        if known is not None:
            return self._cut(last, word, known)
        state = self._new({}, self._length[last] + 1, 0)
        while last >= 0 and word not in self._next[last]:
            self._next[last][word] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._cut(last, word, self._next[last][word])
        return state

    def _cut(self, last: int, word: bytes, known: int) -> int:
        """The state for exactly the runs that end with ``last`` and ``word``, split off if needed."""
        if self._length[known] == self._length[last] + 1:
            return known
        short = self._new(dict(self._next[known]), self._length[last] + 1, self._link[known])
        self._link[known] = short
        while last >= 0 and self._next[last].get(word) == known:
            self._next[last][word] = short
            last = self._link[last]
        return short

    def _new(self, following: dict[bytes, int], length: int, link: int) -> int:
        self._next.append(following)
        self._length.append(length)
        self._link.append(link)
        return len(self._length) - 1
