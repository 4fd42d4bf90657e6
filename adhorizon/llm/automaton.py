"""A generalised suffix automaton over words (Blumer et al., "Complete Inverted Files", JACM 1987)."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Index of every word n-gram in a set of texts, with occurrence counts.

    State 0 is the empty sequence. Each state represents the suffixes of one n-gram that are longer than
    its suffix link's depth and at most its own depth, so a state and a length uniquely identify an n-gram.
    """

    def __init__(self, texts: Iterable[tuple[Sequence[bytes], int]]):
        """Build the automaton from ``(words, frequency)`` pairs, one per text."""
        self.edges: list[dict[bytes, int]] = [{}]
        self.links = [-1]
        self.depths = [0]
        self.counts = [0]
        for words, frequency in texts:
            self._add(words, frequency)
        links, counts = self.links, self.counts
        for state in sorted(
            range(1, len(links)), key=self.depths.__getitem__, reverse=True
        ):
            counts[links[state]] += counts[state]
        counts[0] = 0

    def _add(self, words: Sequence[bytes], frequency: int) -> None:
        edges = self.edges
        links = self.links
        depths = self.depths
        counts = self.counts
        last = 0
        for depth, word in enumerate(words, 1):
            if word in edges[last]:
                last = self._exact_successor(last, word)
                counts[last] += frequency
                continue
            state, last = last, len(edges)
            edges.append({})
            links.append(0)
            depths.append(depth)
            counts.append(frequency)
            while state >= 0 and edges[state].setdefault(word, last) == last:
                state = links[state]
            if state >= 0:
                links[last] = self._exact_successor(state, word)

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning a deeper one if needed."""
        edges, links = self.edges, self.links
        target = edges[state][word]
        depth = self.depths[state] + 1
        if self.depths[target] == depth:
            return target
        clone = len(edges)
        edges.append(edges[target].copy())
        links.append(links[target])
        self.depths.append(depth)
        self.counts.append(0)
        links[target] = clone
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = links[state]
        return clone

    def matches(
        self, words: Iterable[bytes], min_length: int, min_count: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Compute matching statistics: the longest n-gram ending at each word with at least ``min_count`` occurrences.

        Yields ``(end, length, state)`` for each match of at least ``min_length`` words.
        """
        edges = self.edges
        links = self.links
        depths = self.depths
        counts = self.counts
        state = length = 0
        for end, word in enumerate(words, 1):
            target = edges[state].get(word, 0)
            while state and counts[target] < min_count:
                state = links[state]
                length = depths[state]
                target = edges[state].get(word, 0)
            if counts[target] >= min_count:
                state = target
                length += 1
                if length >= min_length:
                    yield end, length, state

    def shortened(self, state: int, length: int) -> int:
        """Follow suffix links from ``state`` and return the state for its suffix of ``length`` words."""
        while self.depths[self.links[state]] >= length:
            state = self.links[state]
        return state
