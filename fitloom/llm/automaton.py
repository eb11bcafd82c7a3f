"""Word-level suffix automata (Blumer et al., 1985) that track the first document containing each phrase."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Words are never empty, so this sentinel prevents matches from crossing passage boundaries.
BOUNDARY = b""


class SuffixAutomaton(NamedTuple):
    """Suffix automaton storing each state's transitions, suffix link, maximum phrase length and first document."""

    moves: list[dict[bytes, int]]
    link: list[int]
    depth: list[int]
    first_seen: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence[bytes]]]) -> "SuffixAutomaton":
        """Build the automaton in linear time from ``(doc_index, words)`` pairs, which must be sorted by index."""
        transitions = [{}]
        link = [-1]
        depth = [0]
        first_seen = [0]
        last = 0
        for doc_index, words in passages:
            for word in (*words, BOUNDARY):
                state, last = last, len(transitions)
                transitions.append({})
                link.append(0)
                depth.append(depth[state] + 1)
                first_seen.append(doc_index)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = link[state]
                if state < 0:
                    continue
                target = transitions[state][word]
                if depth[target] == depth[state] + 1:
                    link[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                link.append(link[target])
                depth.append(depth[state] + 1)
                first_seen.append(first_seen[target])
                link[target] = link[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = link[state]
        return cls(transitions, link, depth, first_seen)

    def matching_statistics(
        self, words: Iterable[bytes], doc_index: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, against documents before ``doc_index``."""
        transitions, link, depth, first_seen = self
        state = length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_seen[target] < doc_index:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = link[state]
                length = depth[state]
            yield length

    def long_matches(
        self, words: Iterable[bytes], doc_index: int, min_length: int
    ) -> list[tuple[int, int]]:
        """Return the maximal spans of at least ``min_length`` words found in documents before ``doc_index``."""
        lengths = enumerate(self.matching_statistics(words, doc_index), 1)
        return list(
            {
                end - length: end for end, length in lengths if length >= min_length
            }.items()
        )
