"""Score toxicity using fuzzy lexicon matching and the context of each hit.

Each word is matched against the lexicon's Levenshtein automaton. A hit's weight is then scaled by its context: down for
a quoted or reported insult, and up for one addressed to the reader. A logistic model computes the score from the total
weight, the maximum weight in a sliding window of words, and the text length. See ``toxicity_training`` for how the
lexicon and the model are trained.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.llm import arrays
from hoopmart.llm.lexicon import MASK_CHARS, Term, to_code_points
from hoopmart.llm.spelling import Matcher

DEFAULT_THRESHOLD = 0.3
# The intercept and three feature coefficients. With these defaults, one plain hit of weight 1 marks a text as toxic.
DEFAULT_COEFFICIENTS = (-4.0, 4.0, 4.0, 0.0)

_EVIDENCE_SCHEMA = "score double, n_hits bigint, n_misspelled bigint, n_quoted bigint, features array<double>"
_MASKS = to_code_points(MASK_CHARS)
_WORD = re.compile(rf"\w+(?:[{MASK_CHARS}]\w+)*")
_CONTEXT_CHARS = 120
_QUOTE_OPENS = re.compile(
    r"""(?:(?<![^\s(\[:,])["'](?!\s)|[“„«‘])(?:[^"'”“»’]|(?<=\w)['’](?=\w))*\Z"""
)
_QUOTE_CLOSES = re.compile(r"""[^"“„«]*?["'”“»’](?!\w)""")
# Words that signal reported speech or direct address just before a hit, in English, German, Spanish and French.
_REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote writes quoted quotes called calls word words term terms slur insult
    sagte sagt schrieb schreibt nannte wort begriff schimpfwort
    dijo dice escribió escribe llamó palabra término insulto
    dit disait écrit appelé mot terme insulte""".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself u ur du dich dein deine tú eres usted tu toi vous".split()
)


@dataclass(frozen=True)
class ToxicityModel:
    """Scoring parameters: the lexicon, logistic coefficients, context multipliers and trigrams common in clean text."""

    terms: tuple[Term, ...]
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS
    window_words: int = 50
    quoted: float = 0.1
    reported: float = 0.4
    addressed: float = 1.5
    trigrams: frozenset[str] = frozenset()


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the counts ``n_hits``, ``n_misspelled`` and ``n_quoted``.

    The score depends only on ``text``, which is never truncated. A null or empty text scores the same as any text
    without hits, and duplicate rows get identical scores. Existing columns with the new names are overwritten. Empty
    input returns an empty DataFrame.
    """
    evidence = build_evidence_column(documents.sparkSession, model)
    return documents.withColumns(
        {
            name: evidence[name]
            for name in ("score", "n_hits", "n_misspelled", "n_quoted")
        }
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(
        build_evidence_column(documents.sparkSession, model)["score"] < threshold
    )


def build_evidence_column(spark: SparkSession, model: ToxicityModel) -> Column:
    """Build a struct column with the score, hit counts and model ``features`` for the ``text`` column."""
    # Python workers reuse broadcast values across tasks, which also preserves the lazily built automaton states.
    lexicon_broadcast = spark.sparkContext.broadcast(_serialize_lexicon(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        matcher = _get_matcher(lexicon_broadcast.value)
        scored_slices = [
            _read(texts.slice(*bounds), matcher, model)
            for bounds in arrays.iter_slice_bounds(texts)
        ]
        return pa.concat_arrays(scored_slices or [_read(texts, matcher, model)])

    return F.arrow_udf(score_batch, _EVIDENCE_SCHEMA)(F.make_valid_utf8("text"))


def _serialize_lexicon(model: ToxicityModel) -> dict:
    return {
        "terms": [astuple(term) for term in model.terms],
        "trigrams": model.trigrams,
    }


def _get_matcher(payload: dict) -> Matcher:
    if "automaton" not in payload:
        payload["automaton"] = Matcher(
            [Term(*fields) for fields in payload["terms"]], payload["trigrams"]
        )
    return payload["automaton"]


def _read(texts: pa.Array, matcher: Matcher, model: ToxicityModel) -> pa.StructArray:
    lowercase_texts = pc.utf8_lower(texts).fill_null("").to_pylist()
    joined_text = "\n".join(["", *lowercase_texts, ""])
    code_points = to_code_points(joined_text)
    starts, ends = _word_spans(code_points)
    cumulative_word_counts = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in lowercase_texts], dtype=np.int64)
    )

    matches = matcher.match(code_points, starts, ends)
    hit_indices = np.flatnonzero(matches["weight"])
    row_indices = np.searchsorted(cumulative_word_counts, hit_indices, side="right")
    contexts = [
        _classify_context(joined_text, start, end)
        for start, end in zip(starts[hit_indices].tolist(), ends[hit_indices].tolist())
    ]
    context_factors = {
        "quoted": model.quoted,
        "reported": model.reported,
        "addressed": model.addressed,
        "plain": 1.0,
    }
    weights = matches["weight"][hit_indices] * np.array(
        [context_factors[context] for context in contexts]
    )

    # Fixed-point sums (integer millionths) are exact, so a text's score does not depend on earlier texts in the batch.
    prefix_sums = np.concatenate(
        [[0], np.cumsum(np.rint(weights * 1e6).astype(np.int64))]
    )
    window_ends = np.searchsorted(
        hit_indices,
        np.minimum(
            hit_indices + model.window_words, cumulative_word_counts[row_indices]
        ),
    )
    max_window_weight = np.zeros(len(texts))
    total_weight = np.bincount(row_indices, weights, len(texts))
    np.maximum.at(
        max_window_weight,
        row_indices,
        (prefix_sums[window_ends] - prefix_sums[:-1]) / 1e6,
    )
    length_feature = np.minimum(total_weight, 1) * np.log1p(
        np.diff(cumulative_word_counts, prepend=0) / model.window_words
    )
    features = np.column_stack(
        [
            np.ones(len(texts)),
            np.log1p(total_weight),
            np.log1p(max_window_weight),
            length_feature,
        ]
    )

    is_quoted = np.array([context == "quoted" for context in contexts], bool)
    fields = {
        "score": 1 / (1 + np.exp(-(features * model.coefficients).sum(axis=1))),
        "n_hits": np.bincount(row_indices, minlength=len(texts)),
        "n_misspelled": np.bincount(
            row_indices[matches["edits"][hit_indices] > 0], minlength=len(texts)
        ),
        "n_quoted": np.bincount(row_indices[is_quoted], minlength=len(texts)),
        "features": arrays.to_list_array(
            features.ravel(), np.full(len(texts), features.shape[1])
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _word_spans(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words: alphanumeric runs that may contain single mask characters.

    The text must begin and end with a newline.
    """
    in_word = np.strings.isalnum(code_points.view("<U1"))
    in_word[1:-1] |= np.isin(code_points[1:-1], _MASKS) & in_word[:-2] & in_word[2:]
    boundaries = np.flatnonzero(np.diff(in_word)) + 1
    return boundaries[::2], boundaries[1::2]


def _classify_context(text: str, start: int, end: int) -> str:
    """Classify a word as quoted, addressed, reported or plain, based on the surrounding text on the same line."""
    _, line_start, before = text[max(start - _CONTEXT_CHARS, 0) : start].rpartition(
        "\n"
    )
    after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
    if (line_start and before.startswith(">")) or (
        _QUOTE_CLOSES.match(after) and _QUOTE_OPENS.search(before)
    ):
        return "quoted"
    preceding_words = _WORD.findall(before)[-4:]
    if not _SECOND_PERSON_WORDS.isdisjoint(preceding_words):
        return "addressed"
    return "plain" if _REPORTED_SPEECH_WORDS.isdisjoint(preceding_words) else "reported"
