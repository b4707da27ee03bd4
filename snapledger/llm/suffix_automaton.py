"""A generalized suffix automaton that matches any substring of a set of token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """An automaton built in linear time, with at most two states per token (Blumer et al., 1985).

    Each state represents substrings with the same end positions, the longest of which has
    `lengths[state]` tokens. `links[state]` is the suffix link, which points to the state of their
    next shorter suffix.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def walk(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = length = 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        state = self._add_state({}, ROOT, self.lengths[last] + 1)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = state
            last = self.links[last]
        if last >= 0:
            self.links[state] = self._exact_successor(last, token)
        return state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor on `token` with length `lengths[state] + 1`, cloning if needed."""
        target = self.moves[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
