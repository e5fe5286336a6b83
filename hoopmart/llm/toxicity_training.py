"""Train a toxicity lexicon and its logistic model on labelled documents in any language."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.text import literal
from hoopmart.llm.corpus import Workspace
from hoopmart.llm.lexicon import LexiconAutomaton, Term
from hoopmart.llm.spelling import Matcher
from hoopmart.llm.toxicity import (
    DEFAULT_COEFFICIENTS,
    ToxicityModel,
    build_evidence_column,
)
from hoopmart.operators.frames import aggregate, with_global_aggregate

_WORDS = f"regexp_extract_all(lower(text), {literal(r'[\p{L}\p{N}]+')}, 0)"
# Candidate terms for a word: the word itself and its stems of four to seven letters, marked with a trailing asterisk.
_STEMS = ", ".join(f"left(word, {stem_length}) || '*'" for stem_length in range(4, 8))
_FORMS = f"slice(array(word, {_STEMS}), 1, greatest(length(word) - 3, 1))"
# The z-score of the Wilson interval for a term's fraction of toxic documents. The lower bound is the term's weight.
_NUM_STD_DEVS = 2.5
# Minimum relative frequency in clean words for a trigram to count as common. This caps their number at 100,000.
_MIN_TRIGRAM_FREQUENCY = 1e-5
# Insults are misspelled deliberately, so assume they are misspelled this many times as often as other words.
_EVASION_WEIGHT = 20


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    given_terms: Sequence[Term] = (),
    max_examples: int = 20_000,
    min_uses: int | None = None,
) -> ToxicityModel:
    """Train a model on the ``documents`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Uses at most ``max_examples`` labelled documents, sampled by a hash of their id. The number of terms and false
    positives learned in addition to ``given_terms`` is bounded only by the sample's vocabulary. Texts are never
    truncated.

    A term must occur in at least ``min_uses`` toxic examples. Spurious correlations increase with sample size, so the
    default is three, plus one for each doubling of the toxic examples beyond 256.

    Rows with a null id, label or text are ignored. Duplicate ids are resolved by taking the maximum label and the
    maximum text. With no examples, the model has the given terms and the default coefficients.
    """
    with Workspace(documents.sparkSession) as workspace:
        sample_df = _sample_examples(documents, labels, max_examples)
        examples_df, toxic_metrics = workspace.stage_measured(
            sample_df, number="count_if(toxic = 1)", share="coalesce(avg(toxic), 0)"
        )
        words_df = workspace.stage(
            examples_df.selectExpr("doc_id", "toxic", f"{_WORDS} AS words")
        )
        learned_terms = _learn_terms(
            words_df,
            min_uses or max(3, toxic_metrics["number"].bit_length() - 6),
            toxic_metrics["share"],
        )
        occurrences_df = words_df.selectExpr(
            "toxic", "explode(array_distinct(words)) AS word"
        )
        vocabulary_df = workspace.stage(
            aggregate(
                occurrences_df,
                ["word"],
                "count(*) AS uses",
                "avg(toxic) < 0.5 AS is_innocent",
            )
        )
        terms = _add_false_positive_terms([*given_terms, *learned_terms], vocabulary_df)
        trigrams = _collect_common_trigrams(vocabulary_df)
        model = ToxicityModel(
            _with_garbled_factors(terms, trigrams, vocabulary_df), trigrams=trigrams
        )
        features = build_evidence_column(documents.sparkSession, model)["features"]
        training_table = (
            examples_df.select("doc_id", "toxic", features.alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
    feature_matrix = np.array(training_table["features"].to_pylist()).reshape(
        -1, len(DEFAULT_COEFFICIENTS)
    )
    return replace(
        model,
        coefficients=_fit_logistic(feature_matrix, training_table["toxic"].to_numpy()),
    )


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels_df = aggregate(
        labels.filter("toxic IN (0, 1)"), ["doc_id"], "int(max(toxic)) AS toxic"
    )
    matched_labels_df = valid_labels_df.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df = F.broadcast(
        matched_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts_df = (
        documents.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(sample_df, "doc_id")
    )
    return aggregate(texts_df, ["doc_id", "toxic"], "max(text) AS text")


def _learn_terms(
    words_df: DataFrame, min_uses: int, toxic_fraction: float
) -> list[Term]:
    """Return weighted terms for the words and stems that occur mostly in toxic examples.

    Every rare word in a heavily duplicated toxic text would look toxic, so a term's toxic document count is capped at
    its number of distinct preceding words. Infrequent terms may be spurious and get a low weight.
    A stem must be a prefix of several distinct words, since "pathetic" alone says nothing about "path".
    """
    distinct_terms_expr = (
        f"array_distinct(flatten(transform(array_distinct(words), word -> {_FORMS})))"
    )
    clean_counts_df = (
        words_df.filter("toxic = 0")
        .selectExpr(f"explode({distinct_terms_expr}) AS term")
        .groupBy("term")
        .count()
    )
    occurrences_df = words_df.filter("toxic = 1").selectExpr(
        "doc_id", "words", "posexplode(words) AS (place, word)"
    )
    occurrences_df = occurrences_df.selectExpr(
        "doc_id", "word", "coalesce(get(words, place - 1), '') AS previous"
    )
    toxic_counts_df = aggregate(
        occurrences_df.selectExpr("*", f"explode({_FORMS}) AS term"),
        ["term"],
        "double(least(count(DISTINCT doc_id), count(DISTINCT previous))) AS toxic",
        "count(DISTINCT word) AS forms",
    ).filter("forms > 1 OR NOT endswith(term, '*')")
    toxic_counts_df = toxic_counts_df.filter(f"toxic >= {min_uses}")
    counts_df = toxic_counts_df.join(clean_counts_df, "term", "left").selectExpr(
        "term", "toxic", "toxic + coalesce(count, 0) AS total"
    )

    z = literal(_NUM_STD_DEVS)
    z_squared = literal(_NUM_STD_DEVS**2)
    margin_expr = f"{z} * sqrt(toxic * (total - toxic) / total + {z_squared} / 4)"
    predictive_df = counts_df.filter(
        f"toxic / total >= {literal((1 + toxic_fraction) / 2)}"
    )
    weighted_df = predictive_df.selectExpr(
        "term",
        f"(toxic + {z_squared} / 2 - {margin_expr}) / (total + {z_squared}) AS weight",
    )
    rows = weighted_df.orderBy(F.desc("weight"), "term").collect()
    return [
        Term(row.term.removesuffix("*"), row.weight, is_stem=row.term.endswith("*"))
        for row in rows
    ]


def _add_false_positive_terms(
    terms: list[Term], vocabulary_df: DataFrame
) -> tuple[Term, ...]:
    """Add zero-weight terms for words that match the lexicon but occur mostly in clean documents.

    The more false positives a term has, the more likely an unseen variant is also benign, so its fuzzy matches are
    down-weighted.
    """

    def find_nearest_term(words: pa.Array) -> pa.Array:
        return pa.array(
            np.ascontiguousarray(
                LexiconAutomaton(terms).match_words(words.to_pylist())["term"]
            )
        )

    benign_df = vocabulary_df.filter("is_innocent").select("word")
    matched_df = benign_df.withColumn(
        "term", F.arrow_udf(find_nearest_term, "int").asNondeterministic()("word")
    )
    false_positives = matched_df.filter("term >= 0").collect()
    false_positives = [
        row for row in sorted(false_positives) if row.word != terms[row.term].text
    ]
    false_positive_counts = np.bincount(
        np.array([row.term for row in false_positives], int), minlength=len(terms)
    ).tolist()
    adjusted_terms = (
        replace(term, per_edit=term.per_edit / (1 + count))
        for term, count in zip(terms, false_positive_counts)
    )
    return (*adjusted_terms, *(Term(row.word, 0.0) for row in false_positives))


def _collect_common_trigrams(vocabulary_df: DataFrame) -> frozenset[str]:
    trigrams_expr = "explode(transform(sequence(1, length(word) - 2), at -> substring(word, at, 3))) AS trigram"
    # Skip words that occur in only one document or are very long, as they are often noise.
    words_df = vocabulary_df.filter(
        "is_innocent AND uses > 1 AND length(word) BETWEEN 3 AND 100"
    )
    counts_df = aggregate(
        words_df.selectExpr("uses", trigrams_expr), ["trigram"], "sum(uses) AS uses"
    )
    common_df = with_global_aggregate(counts_df, "total", "sum(uses)").filter(
        f"uses >= total * {literal(_MIN_TRIGRAM_FREQUENCY)}"
    )
    return frozenset(row.trigram for row in common_df.collect())


def _with_garbled_factors(
    terms: Sequence[Term], trigrams: frozenset[str], vocabulary_df: DataFrame
) -> tuple[Term, ...]:
    """Estimate each term's ``garbled`` factor by injecting one typo into every vocabulary word.

    The factor is the weighted fraction of the term's hits on the misspelled words that were originally insults.
    """

    def match_word_pairs(
        original_words: pa.Array, misspelled_words: pa.Array
    ) -> pa.Array:
        matcher = Matcher(terms, trigrams)
        term_indices = [
            np.ascontiguousarray(matcher.match_words(words.to_pylist())["term"])
            for words in (original_words, misspelled_words)
        ]
        return pa.StructArray.from_arrays(term_indices, ["before", "term"])

    typo_char = "char(97 + pmod(hash(word, 1), 26))"
    typo_position = "1 + pmod(hash(word), length(word))"
    match_udf = F.arrow_udf(
        match_word_pairs, "before int, term int"
    ).asNondeterministic()
    hits_df = vocabulary_df.select(
        "uses",
        match_udf("word", F.expr(f"overlay(word, {typo_char}, {typo_position})")).alias(
            "hit"
        ),
    )
    insult_count, benign_count = (
        f"sum(IF(hit.before {operator} 0, uses, 0))" for operator in (">=", "<")
    )
    factor_expr = f"{_EVASION_WEIGHT} * ({insult_count} + 1) / ({_EVASION_WEIGHT} * ({insult_count} + 1) + {benign_count} + 1) AS factor"
    factors = dict(
        aggregate(hits_df.filter("hit.term >= 0"), ["hit.term"], factor_expr).collect()
    )
    return tuple(
        replace(term, garbled=factors.get(index, term.garbled))
        for index, term in enumerate(terms)
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
) -> tuple[float, ...]:
    """Fit a logistic regression using damped Newton steps.

    L2 regularisation shrinks the coefficients towards the defaults, so a small training set is enough.
    """
    prior = np.array(DEFAULT_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(100):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (labels - probabilities) - l2_penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1, np.linalg.norm(step))
    return tuple(coefficients.round(6).tolist())
