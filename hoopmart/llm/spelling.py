"""Distinguish misspelled insults from similar benign words using character trigrams.

In languages with few distinct syllables, a single edit often turns an insult into an ordinary word, so the lexicon
down-weights fuzzy matches and allows no edits in stems. A *garbled* word contains a trigram that is rare in clean text,
so it is unlikely to be an ordinary word. Garbled words are therefore also matched by a second, more tolerant automaton.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

import numpy as np

from hoopmart.llm.lexicon import (
    LexiconAutomaton,
    Term,
    to_code_points,
    compute_word_spans,
)

# Common trigrams are stored in a lookup table indexed by hash. A collision only limits a word to the strict automaton.
_HASH_BITS = 20
_MULTIPLIER = np.uint32(0x9E3779B1)
_MIN_GARBLED_TERM_LENGTH = 4


class Matcher:
    """Lexicon matcher that detects garbled words using the ``trigrams`` common in clean text.

    If ``trigrams`` is empty, no word is treated as garbled.
    """

    def __init__(self, terms: Sequence[Term], trigrams: Collection[str] = ()):
        self._strict = LexiconAutomaton(terms)
        self._tolerant = LexiconAutomaton([*map(_to_garbled_term, terms)])
        self._is_strange = np.full(1 << _HASH_BITS, bool(trigrams))
        self._is_strange[_trigram_hashes(to_code_points("".join(trigrams)))[::3]] = (
            False
        )

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Match words like ``LexiconAutomaton.match``, keeping the higher-weight match of the two for garbled words."""
        matches = self._strict.match(code_points, starts, ends)
        rare_prefix_sums = np.concatenate(
            [
                [0],
                np.cumsum(
                    self._is_strange[_trigram_hashes(code_points)], dtype=np.int32
                ),
            ]
        )
        eligible_indices = np.flatnonzero(ends - starts >= 3)
        garbled_indices = eligible_indices[
            rare_prefix_sums[ends[eligible_indices] - 2]
            > rare_prefix_sums[starts[eligible_indices]]
        ]
        tolerant_matches = self._tolerant.match(
            code_points, starts[garbled_indices], ends[garbled_indices]
        )
        is_better = tolerant_matches["weight"] > matches["weight"][garbled_indices]
        matches[garbled_indices[is_better]] = tolerant_matches[is_better]
        return matches

    def match_words(self, words: Sequence[str]) -> np.ndarray:
        return self.match(*compute_word_spans(words))


def _to_garbled_term(term: Term) -> Term:
    """Adapt a term for matching garbled words, allowing at most one edit because two may not both be typos."""
    return replace(
        term,
        per_edit=term.garbled,
        edits=int(len(term.text) >= _MIN_GARBLED_TERM_LENGTH),
    )


def _trigram_hashes(code_points: np.ndarray) -> np.ndarray:
    hashes = (
        (code_points[:-2] * _MULTIPLIER + code_points[1:-1]) * _MULTIPLIER
        + code_points[2:]
    ) * _MULTIPLIER
    return hashes >> (32 - _HASH_BITS)
