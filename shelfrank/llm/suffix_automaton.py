"""A generalised suffix automaton: the minimal automaton that recognizes every substring of several sequences."""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """A substring index that uses at most two states per symbol and scans a stream in linear time.

    Each state represents the substrings that share the same end positions. ``longest`` holds their maximum
    length, and ``link`` holds the suffix link, which points to the state of the next shorter suffix.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def matches(self, stream: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each symbol, yield the state and length of the stream's longest suffix found in any sequence."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = length = 0
        for symbol in stream:
            while state != ROOT and symbol not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            yield state, length

    def states_by_length(self) -> list[int]:
        """Return the non-root states sorted by length, so each comes after its suffix link target."""
        return sorted(range(1, len(self.moves)), key=self.longest.__getitem__)

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._exact_successor(last, symbol)
        state = self._new_state({}, ROOT, self.longest[last] + 1)
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._exact_successor(last, symbol)
        return state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor on ``symbol``, cloning it first if it also represents longer substrings."""
        successor = self.moves[state][symbol]
        if self.longest[successor] == self.longest[state] + 1:
            return successor
        clone = self._new_state(
            dict(self.moves[successor]), self.link[successor], self.longest[state] + 1
        )
        self.link[successor] = clone
        while state >= 0 and self.moves[state].get(symbol) == successor:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone
