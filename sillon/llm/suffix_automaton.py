"""A generalised suffix automaton over integer tokens (Blumer et al., 1985 and 1987)."""

from collections.abc import Iterable, Iterator, Sequence

ROOT_STATE = 0


class SuffixAutomaton:
    """Recognises every substring of the given token sequences, using at most two states per token.

    A state represents the substrings with the same set of end positions. They are suffixes of its longest substring,
    with lengths from ``length[link[state]] + 1`` to ``length[state]``, where ``link[state]`` is the suffix link.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = ROOT_STATE
            for token in sequence:
                state = self._extend(state, token)

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield, for each token, the state and length of the longest match ending at that token."""
        transitions = self.moves
        link = self.link
        length = self.length
        state = match_length = 0
        for token in tokens:
            while state != ROOT_STATE and token not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_length += 1
            yield state, match_length

    def windows(self, sequence: Sequence[int], size: int) -> Iterator[int]:
        """Yield the state of each ``size``-token window of a sequence the automaton was built from."""
        state = ROOT_STATE
        for end, token in enumerate(sequence, 1):
            state = self.moves[state][token]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if end >= size:
                yield state

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._split(last, token)
        state = self._add_state(self.length[last] + 1, {}, ROOT_STATE)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, token)
        return state

    def _split(self, source: int, token: int) -> int:
        """Return the state whose longest substring is that of ``source`` plus ``token``, cloning one if needed."""
        target = self.moves[source][token]
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._add_state(
            self.length[source] + 1, dict(self.moves[target]), self.link[target]
        )
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(token) == target:
            self.moves[source][token] = clone
            source = self.link[source]
        return clone

    def _add_state(self, length: int, transitions: dict[int, int], link: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1
