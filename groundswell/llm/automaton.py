"""A suffix automaton over words (Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text", 1985)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognizes every word-level substring of a set of passages and tracks the earliest source of each.

    Each state represents the substrings that share the same end positions. For each state, ``moves`` holds its
    transitions, ``links`` its suffix link, ``depths`` the length of its longest substring, and ``sources`` the
    earliest source containing its substrings.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]) -> None:
        """Build the automaton from ``(source, words)`` pairs, which must be in ascending order of source."""
        moves = [{}]
        links = [-1]
        depths = [0]
        sources = [0]
        last = 0
        for passage_index, (source, words) in enumerate(passages):
            # Append a unique sentinel so that matches cannot cross passage boundaries.
            for word in (*words, (passage_index,)):
                state, last = last, len(moves)
                moves.append({})
                links.append(0)
                depths.append(depths[state] + 1)
                sources.append(source)
                while (
                    state >= 0
                    and (target := moves[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if depths[target] == depths[state] + 1:
                    links[last] = target
                    continue
                clone = len(moves)
                moves.append(moves[target].copy())
                links.append(links[target])
                depths.append(depths[state] + 1)
                sources.append(sources[target])
                links[target] = links[last] = clone
                while state >= 0 and moves[state][word] == target:
                    moves[state][word] = clone
                    state = links[state]
        self.moves = moves
        self.links = links
        self.depths = depths
        self.sources = sources

    def matching_statistics(
        self, words: Iterable[Hashable], source_limit: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, using only sources below ``source_limit``."""
        moves = self.moves
        links = self.links
        depths = self.depths
        sources = self.sources
        state = length = 0
        for word in words:
            while True:
                target = moves[state].get(word)
                if target and sources[target] < source_limit:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = depths[state]
            yield length
