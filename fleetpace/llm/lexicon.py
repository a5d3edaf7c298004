"""Fuzzy matching of words against an entire lexicon in one pass.

Terms are stored in a trie and intersected with a Levenshtein automaton. Each state is a set of trie nodes with their
minimum edit distances. States and transitions are built lazily and cached, so after warm-up a lookup costs one
dictionary access per character, regardless of lexicon size.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

SUFFIX_WILDCARD = "*"
_DECAY_PER_EDIT = 0.7
_MAX_CACHED_STATES = 50_000

# Map leetspeak digits to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Short terms and stems must match exactly to avoid false positives."""
    return 0 if term.endswith(SUFFIX_WILDCARD) else (len(term) >= 5) + (len(term) >= 9)


class Match(NamedTuple):
    """A matched term. ``strength`` is the term's weight, decayed for each edit."""

    strength: float
    term: str
    edits: int


@dataclass(eq=False, slots=True)
class _Node:
    """A trie node. ``allowance`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    allowance: int = 0
    term: str = ""


# A trie node and, during a transposition, the pending character required to reach it.
_Position = tuple[_Node, str]


@dataclass(eq=False, slots=True)
class _State:
    edits: frozenset[tuple[_Position, int]]
    match: Match | None
    moves: dict[str, "_State"] = field(default_factory=dict)


class LexiconMatcher:
    """Finds a word's highest-scoring term, allowing insertions, deletions, substitutions and adjacent transpositions.

    ``weights`` maps lowercase terms to their weights. A trailing ``*`` in a term matches any suffix.
    """

    def __init__(self, weights: Mapping[str, float]):
        self._weights = weights
        self._root = _Node()
        self._states = {}
        for term in sorted(weights):
            node = self._root
            for char in term.translate(_LEETSPEAK_TABLE):
                node.allowance = max(node.allowance, allowed_edits(term))
                node = node.children.setdefault(char, _Node())
            node.allowance, node.term = max(node.allowance, allowed_edits(term)), term
        self._restart()

    def _restart(self) -> None:
        self._states.clear()
        self._start = self._state([(self._root, "", 0)])

    def _state(self, positions: list[tuple[_Node, str, int]]) -> _State:
        """Get or create the state for the epsilon closure of ``positions``, covering characters the word omits."""
        min_edits = {}
        while positions:
            node, pending_char, edits = positions.pop()
            if edits < min_edits.get((node, pending_char), node.allowance + 1):
                min_edits[node, pending_char] = edits
                if not pending_char:
                    positions += [
                        (child, "", edits + (char != SUFFIX_WILDCARD))
                        for char, child in node.children.items()
                    ]
        key = frozenset(min_edits.items())
        if key not in self._states:
            matches = (
                Match(
                    self._weights[node.term] * _DECAY_PER_EDIT**edits, node.term, edits
                )
                for (node, pending_char), edits in key
                if node.term and not pending_char and edits <= allowed_edits(node.term)
            )
            self._states[key] = _State(key, max(matches, default=None))
        return self._states[key]

    def _step(self, state: _State, char: str) -> _State:
        positions = []
        for (node, pending_char), edits in state.edits:
            if pending_char:
                if pending_char == char:
                    positions.append((node, "", edits))
            elif node.term.endswith(SUFFIX_WILDCARD):
                positions.append((node, "", edits))
            elif edits < node.allowance:
                positions.append((node, "", edits + 1))
                for expected, child in node.children.items():
                    positions.append((child, "", edits + (expected != char)))
                    if char in child.children:
                        positions.append((child.children[char], expected, edits + 1))
            elif char in node.children:
                positions.append((node.children[char], "", edits))
        return self._state(positions)

    def match(self, word: str) -> Match | None:
        """Return the highest-scoring term within its allowed edit distance of a lowercase word, or ``None``."""
        if len(self._states) > _MAX_CACHED_STATES:
            self._restart()
        state = self._start
        for char in word:
            if char not in state.moves:
                state.moves[char] = self._step(state, char.translate(_LEETSPEAK_TABLE))
            state = state.moves[char]
            if not state.edits:
                break
        return state.match
