"""Fuzzy lexicon lookup using Levenshtein automata intersected with the lexicon's trie.

Each state of the intersection is the set of trie nodes reachable from the input so far, with their minimum edit counts.
States are built lazily and cached in a transition table, so all words in a batch advance through the table together,
with one lookup per letter.

A mask character matches any letter without costing an edit. Benign words are not written that way, so masking is
detected even in short terms and stems, and a masked word never matches an allowlisted term. The cost of a path is twice
its edit count, plus one if it is masked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Characters used to mask a letter inside a word, as in "st*pid".
MASK_CHARS = "*@$"

_ANY_LETTER, _OTHER_LETTER, _MASK = -1, 0, 1
_MASKED, _EDIT = 1, 2
_DEAD, _START = 0, 1


@dataclass(frozen=True)
class Term:
    """A lowercase lexicon word and the weight that each occurrence contributes.

    Each edit multiplies the weight by ``per_edit``. A stem matches any word that has it as an exact prefix.
    A weight of 0 allowlists a word, so it never matches as a misspelling or as an extension of a stem.
    ``edits`` overrides the default edit limit, including for stems. ``garbled`` is the multiplier for one edit in a
    word whose spelling resembles no ordinary word (see ``spelling``).
    """

    text: str
    weight: float = 1.0
    is_stem: bool = False
    per_edit: float = 0.8
    edits: int | None = None
    garbled: float = 0.8

    @property
    def max_edits(self) -> int:
        """The edit limit: by default 1 for 5+ letters and 2 for 9+. Shorter terms are too similar to benign words."""
        if self.weight and self.edits is not None:
            return self.edits
        return (
            0 if self.is_stem or not self.weight else min((len(self.text) - 1) // 4, 2)
        )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def compute_word_spans(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words, with each word's start and end offsets."""
    ends = np.cumsum([len(word) for word in words], dtype=np.int64)
    return to_code_points("".join(words)), np.concatenate([[0], ends])[:-1], ends


class LexiconAutomaton:
    """Finds the highest-weighted matching term for each word."""

    def __init__(self, terms: Sequence[Term]):
        self.terms = tuple(terms)
        alphabet = "".join(
            sorted({letter for term in terms for letter in term.text} - set(MASK_CHARS))
        )
        self._symbols = np.full(
            ord(max(alphabet + MASK_CHARS)) + 2, _OTHER_LETTER, np.int32
        )
        self._symbols[to_code_points(MASK_CHARS)] = _MASK
        self._symbols[to_code_points(alphabet)] = range(
            _MASK + 1, _MASK + 1 + len(alphabet)
        )
        # Beyond this depth only stems can match, and their state no longer changes.
        self._depth = max(
            (len(term.text) + term.max_edits + 1 for term in terms), default=0
        )

        self._children: list[dict[int, int]] = [{}]
        self._edit_limits, self._ends = [0], [[]]
        for term_index, term in enumerate(terms):
            self._insert(term_index, term)

        self._states: dict[frozenset, int] = {}
        self._active: list[frozenset] = []
        self._table = np.full((2, _MASK + 1 + len(alphabet)), -1, np.int32)
        self._accepted = np.zeros(
            2, [("term", np.int32), ("edits", np.int32), ("weight", np.float64)]
        )
        self._state_of([])
        self._state_of([(0, 0)])

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return ``term``, ``edits`` and ``weight`` for each non-empty span. Unmatched spans have weight 0."""
        symbols = self._symbols.take(code_points, mode="clip")
        states = np.full(len(starts), _START)
        active_spans = np.arange(len(starts))
        for depth in range(self._depth):
            positions = starts[active_spans] + depth
            states[active_spans] = next_states = self._advance(
                states[active_spans], symbols[positions]
            )
            active_spans = active_spans[
                (next_states != _DEAD) & (positions + 1 < ends[active_spans])
            ]
            if not len(active_spans):
                break
        return self._accepted[states]

    def match_words(self, words: Sequence[str]) -> np.ndarray:
        return self.match(*compute_word_spans(words))

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._table[states, symbols]
        cache_misses = np.flatnonzero(next_states < 0)
        for state, symbol in set(
            zip(states[cache_misses].tolist(), symbols[cache_misses].tolist())
        ):
            target = self._state_of(self._moves(state, symbol))
            self._table[state, symbol] = target
        next_states[cache_misses] = self._table[
            states[cache_misses], symbols[cache_misses]
        ]
        return next_states

    def _moves(self, state: int, symbol: int) -> list[tuple[int, int]]:
        """Return the (node, cost) transitions for a symbol: an insertion, or a match or substitution per trie edge."""
        transitions = []
        for node, cost in self._active[state]:
            transitions.append((node, cost + _EDIT))
            substitution_cost = cost | _MASKED if symbol == _MASK else cost + _EDIT
            for edge, child in self._children[node].items():
                transitions.append(
                    (
                        child,
                        cost if edge in (symbol, _ANY_LETTER) else substitution_cost,
                    )
                )
        return transitions

    def _state_of(self, transitions: list[tuple[int, int]]) -> int:
        """Get or create the state for these nodes and those reachable by deletions, within each branch's edit limit."""
        min_costs: dict[int, int] = {}
        while transitions:
            node, cost = transitions.pop()
            if cost < min_costs.get(node, (self._edit_limits[node] + 1) * _EDIT):
                min_costs[node] = cost
                transitions += [
                    (child, cost + _EDIT) for child in self._children[node].values()
                ]
        active_nodes = frozenset(min_costs.items())
        if active_nodes not in self._states:
            if len(self._active) == len(self._table):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, -1)]
                )
                self._accepted = np.concatenate(
                    [self._accepted, np.zeros_like(self._accepted)]
                )
            self._accepted[len(self._active)] = self._best_term(active_nodes)
            self._states[active_nodes] = len(self._active)
            self._active.append(active_nodes)
        return self._states[active_nodes]

    def _best_term(self, active_nodes: frozenset) -> tuple[int, int, float]:
        candidates = [
            (term_index, self.terms[term_index], cost)
            for node, cost in active_nodes
            for term_index in self._ends[node]
        ]
        matches = [
            (
                term_index,
                sum(divmod(cost, _EDIT)),
                term.weight * term.per_edit ** (cost // _EDIT),
            )
            for term_index, term, cost in candidates
            if term.weight and cost // _EDIT <= term.max_edits
        ]
        if not matches or any(
            not term.weight and not cost for _, term, cost in candidates
        ):
            return -1, 0, 0.0
        return max(sorted(matches), key=lambda match: match[2])

    def _insert(self, term_index: int, term: Term) -> None:
        path = [0]
        for edge in [
            *self._symbols[to_code_points(term.text)].tolist(),
            *[_ANY_LETTER] * term.is_stem,
        ]:
            if edge not in self._children[path[-1]]:
                self._children[path[-1]][edge] = len(self._children)
                self._children.append({})
                self._edit_limits.append(0)
                self._ends.append([])
            path.append(self._children[path[-1]][edge])
        for node in path:
            self._edit_limits[node] = max(self._edit_limits[node], term.max_edits)
        for node in path[len(term.text) :]:
            self._ends[node].append(term_index)
        if term.is_stem:
            self._children[path[-1]][_ANY_LETTER] = path[-1]
