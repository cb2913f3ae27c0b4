"""Fuzzy-match words against a lexicon by intersecting a Levenshtein automaton with a trie."""

from collections.abc import Mapping
from typing import NamedTuple

# Automaton states are built lazily, and the state cache is cleared when it exceeds this size.
_MAX_STATES = 100_000


class Match(NamedTuple):
    edits: int
    term: str


class _TrieNode:
    """A prefix of one or more terms. `allowance` is the maximum edit distance allowed by any of them."""

    __slots__ = ("children", "allowance", "term")

    def __init__(self):
        self.children = {}
        self.allowance = 0
        self.term = None


class _AutomatonState:
    """The edit distance from the input consumed so far to each prefix that is still within its edit limit."""

    __slots__ = ("edits", "match", "following")

    def __init__(self, edits: dict[_TrieNode, int], match: Match | None):
        self.edits = edits
        self.match = match
        self.following = {}


class FuzzyLexicon:
    """A lexicon that matches words against all terms at once, with a maximum Levenshtein distance per term.

    Automaton states are computed once and cached. Matching then costs one lookup per character, and most words are
    rejected within the first few characters.
    """

    def __init__(self, max_edits_by_term: Mapping[str, int]):
        self.allowances = max_edits_by_term
        self.root = _TrieNode()
        for term, max_edits in max_edits_by_term.items():
            path = [self.root]
            for character in term:
                path.append(path[-1].children.setdefault(character, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.allowance = max(node.allowance, max_edits)
        self._restart()

    def _restart(self) -> None:
        self.states: dict[frozenset, _AutomatonState] = {}
        self.start = self._state([(self.root, 0)])

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState | None:
        """Return the state for the epsilon closure of `frontier` (skipped term characters), or None if it is empty."""
        edits: dict[_TrieNode, int] = {}
        while frontier:
            node, distance = frontier.pop()
            if distance < edits.get(node, node.allowance + 1):
                edits[node] = distance
                if distance < node.allowance:
                    frontier.extend(
                        (child, distance + 1) for child in node.children.values()
                    )
        key = frozenset(edits.items())
        if edits and key not in self.states:
            matches = (
                Match(distance, node.term)
                for node, distance in key
                if distance <= self.allowances.get(node.term, -1)
            )
            self.states[key] = _AutomatonState(edits, min(matches, default=None))
        return self.states.get(key)

    def _read(self, state: _AutomatonState, character: str) -> _AutomatonState | None:
        frontier = []
        for node, distance in state.edits.items():
            if distance < node.allowance:
                frontier.extend(
                    (target, distance + 1) for target in (node, *node.children.values())
                )
            if character in node.children:
                frontier.append((node.children[character], distance))
        return self._state(frontier)

    def nearest(self, word: str) -> Match | None:
        """Return the closest match to `word` within the edit limits, or None. Ties are broken by code point order."""
        if len(self.states) > _MAX_STATES:
            self._restart()
        state = self.start
        for character in word:
            if character not in state.following:
                state.following[character] = self._read(state, character)
            state = state.following[character]
            if state is None:
                return None
        return state.match
