"""All insults and misspellings in these tests are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopmart.llm import queries
from hoopmart.llm.corpus import read_table
from hoopmart.llm.lexicon import LexiconAutomaton, Term
from hoopmart.llm.spelling import Matcher
from hoopmart.llm.toxicity import (
    DEFAULT_COEFFICIENTS,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from hoopmart.llm.toxicity_training import train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows,
    documents,
    generate_words,
    table,
    with_broken_utf8,
)

MODEL = ToxicityModel(
    (
        Term("nitwit"),
        Term("blockheaded"),
        Term("dolt", is_stem=True),
        Term("outwit", 0.0),
    )
)


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (target_char not in (source_char, "*")),
                )
            )
    return row[-1]


def compute_term_weight(term: Term, word: str) -> float:
    candidates = (
        [word[:end] for end in range(len(word) + 1)] if term.is_stem else [word]
    )
    edits = min(edit_distance(term.text, candidate) for candidate in candidates)
    return term.weight * term.per_edit**edits * (edits <= term.max_edits)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            Term,
            st.text("aé", min_size=1, max_size=11),
            st.floats(0.1, 1),
            st.booleans(),
        ),
        max_size=6,
    ),
    st.lists(st.text("aaéé😀*", min_size=1, max_size=16), max_size=30),
)
def test_automaton_matches_brute_force_edit_distance(terms, words):
    words += [term.text[1:] + "a" for term in terms]
    expected = [
        max((compute_term_weight(term, word) for term in terms), default=0)
        for word in words
    ]
    assert LexiconAutomaton(terms).match_words(words)[
        "weight"
    ].tolist() == pytest.approx(expected)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            Term,
            st.text("aé", min_size=1, max_size=9),
            st.floats(0.1, 1),
            st.booleans(),
            st.just(0.1),
        )
    ),
    st.lists(st.text("aaééb*", min_size=1, max_size=12), max_size=30),
    st.sets(st.text("aéb", min_size=3, max_size=3)),
)
def test_stems_and_short_terms_fuzzy_match_only_words_with_unknown_trigrams(
    terms, words, trigrams
):
    def compute_expected_weight(word: str) -> float:
        has_unknown_trigram = trigrams and any(
            word[i : i + 3] not in trigrams for i in range(len(word) - 2)
        )
        return max(
            (
                compute_term_weight(term, word)
                for term in (terms + fuzzy_terms if has_unknown_trigram else terms)
            ),
            default=0,
        )

    fuzzy_terms = [
        Term(
            term.text, term.weight, term.is_stem, term.garbled, int(len(term.text) > 3)
        )
        for term in terms
    ]
    words += [f"{term.text[:2]}b{term.text[3:]}" for term in terms]
    assert Matcher(terms, trigrams).match_words(words)[
        "weight"
    ].tolist() == pytest.approx([*map(compute_expected_weight, words)])


def test_flags_misspelled_insults_but_not_quoted_ones(spark):
    toxic_texts = [
        "What a NITWIT!",
        "you n1twit",
        "such a n*twit",
        "blokheadded plan",
        "doltish",
        'a "b" nitwit "c" d',
    ]
    clean_texts = [
        'The post had "what a nitwit" in it.',
        "She wrote “you nitwit” and left.",
        "> you nitwit\nPlease stay polite.",
        "The word nitwit is old.",
        "a colt may outwit a wit",
    ]
    long_text = " ".join([*generate_words(1, 300_000), "you nitwit"])
    docs_df = documents(
        spark,
        [
            *((1, text) for text in (*toxic_texts, long_text)),
            *((0, text) for text in clean_texts),
            *EDGE_CASE_TEXTS,
        ],
    )
    scored_rows = score_toxicity(docs_df, MODEL).collect()
    assert {row.text for row in scored_rows if row.score >= 0.3} == {
        *toxic_texts,
        long_text,
    }
    assert all(0 < row.score < 1 for row in scored_rows)
    assert (
        sum(row.n_quoted for row in scored_rows),
        sum(row.n_misspelled for row in scored_rows if row.text != long_text),
    ) == (3, 3)
    filtered_df = drop_toxic(docs_df, MODEL)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        len(clean_texts + EDGE_CASE_TEXTS),
    )


def test_scores_match_brute_force_sliding_window(spark):
    rng = random.Random(3)
    model = ToxicityModel(MODEL.terms, (-4.0, 1.0, 2.0, -0.5), window_words=7)
    vocabulary = [
        *["plain"] * 12,
        "you",
        "sagte",
        "nitwit",
        "nitwt",
        "n*twit",
        "doltish",
        "blokheadded",
        "outwit",
    ]
    texts = [rng.choices(vocabulary, k=size) for size in range(60)]
    expected = []
    for words in texts:
        weights = [
            max(compute_term_weight(term, word) for term in model.terms)
            for word in words
        ]
        for i in range(len(words)):
            left_context = words[max(i - 4, 0) : i]
            weights[i] *= (
                model.addressed
                if "you" in left_context
                else model.reported if "sagte" in left_context else 1
            )
        total = sum(weights)
        peak = max((sum(weights[i : i + 7]) for i in range(len(words))), default=0)
        logit = (
            -4
            + math.log1p(total)
            + 2 * math.log1p(peak)
            - min(total, 1) * math.log1p(len(words) / 7) / 2
        )
        expected.append(1 / (1 + math.exp(-logit)))
    scored_rows = (
        score_toxicity(documents(spark, enumerate(map(" ".join, texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(expected)


def test_detects_insults_in_text_with_invalid_utf8(spark):
    assert (
        drop_toxic(
            with_broken_utf8(documents(spark, [(1, "nitwit"), (2, "fine")])), MODEL
        ).count()
        == 1
    )


def test_training_learns_insults_despite_duplicate_documents(spark):
    rng = random.Random(1)
    vocabulary = [*generate_words(1, 300), "nitpit"]
    insults = ["nitwit", "dunderhead", "lummox"]

    def make_text(is_toxic: bool) -> str:
        return " ".join(
            rng.choices(vocabulary, k=60) + rng.choices(insults, k=2 * is_toxic)
        )

    duplicate_text = " ".join([*generate_words(2, 200), *insults])
    rows = [
        *((doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(300)),
        *((doc_id, duplicate_text) for doc_id in range(1000, 1100, 5)),
    ]
    labels_df = make_labels(
        spark,
        [
            *((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows),
            (1, 0),
            (2, None),
            (None, 1),
            (9001, 1),
        ],
    )
    model = train_toxicity(documents(spark, rows + EDGE_CASE_TEXTS), labels_df)
    assert {
        term.text for term in model.terms if term.weight and not term.is_stem
    } == set(insults)
    unseen_rows = [
        (1, make_text(True)),
        (1, f"{make_text(False)} dunderhaed lumox"),
        (0, make_text(False)),
        (0, "nitpit nitpit"),
    ]
    scored_df = score_toxicity(documents(spark, [*unseen_rows, (0, None)]), model)
    assert count_rows(scored_df, "doc_id", "score >= 0.3") == {
        (1, True): 2,
        (0, False): 3,
    }


def test_learning_a_stem_requires_multiple_word_forms(spark):
    rng = random.Random(2)
    vocabulary = generate_words(1, 300)
    insults = ["pathetic", "nitwit", "nitwitted"]
    words_per_doc = [
        rng.choices(vocabulary, k=40) + rng.choices(insults, k=doc_id % 2)
        for doc_id in range(200)
    ]
    labels_df = make_labels(spark, ((doc_id, doc_id % 2) for doc_id in range(200)))
    model = train_toxicity(
        documents(spark, enumerate(map(" ".join, words_per_doc))), labels_df
    )
    scored_df = score_toxicity(
        documents(
            spark, [(1, "pathetic"), (1, "nitwittery"), (0, "a path, a pathway")]
        ),
        model,
    )
    assert count_rows(scored_df, "doc_id", "score >= 0.3") == {
        (1, True): 2,
        (0, False): 1,
    }


def test_empty_tables(spark):
    model = train_toxicity(
        documents(spark, EDGE_CASE_TEXTS),
        make_labels(spark, []),
        given_terms=[Term("nitwit")],
    )
    assert model == ToxicityModel((Term("nitwit"),), DEFAULT_COEFFICIENTS)
    assert score_toxicity(table(spark, [], text=pa.string()), model).count() == 0


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = (
        queries.toxicity(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = count_rows(scored_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


@pytest.fixture(scope="module")
def trained(spark, data_root):
    """Return a trained model and the toxic documents held out from training."""
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_toxicity(docs_df, labels_df.filter(f"NOT {queries.IS_HELD_OUT}"))
    return (
        model,
        docs_df.join(
            labels_df.filter(f"toxic = 1 AND {queries.IS_HELD_OUT}"), "doc_id"
        ).collect(),
    )


@pytest.mark.parametrize(
    "third_letter",
    ["*", "x", "x{}", ""],
    ids=["masked", "replaced", "inserted", "left out"],
)
def test_detects_misspelled_insults_in_every_language(spark, trained, third_letter):
    model, held_out_rows = trained
    automaton = LexiconAutomaton(model.terms)
    misspelled_rows = []
    for row in held_out_rows:
        words = re.findall(r"\w+", row.text.lower())
        word_weights = zip(words, automaton.match_words(words)["weight"], strict=True)
        text = " ".join(
            word[:2] + third_letter.format(word[2:3]) + word[3:] if weight else word
            for word, weight in word_weights
        )
        misspelled_rows.append((0, text, row.lang))
    flagged_counts = count_rows(
        score_toxicity(documents(spark, misspelled_rows), model).filter("score >= 0.3"),
        "source",
    )
    assert all(
        flagged_counts[lang,] >= 0.8 * n_toxic
        for lang, n_toxic in Counter(row[2] for row in misspelled_rows).items()
    ), flagged_counts


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label_expr = f"IF({queries.IS_HELD_OUT}, 1 - toxic, toxic) AS toxic"
    read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert count_rows(queries.toxicity(spark, str(tmp_path))) == count_rows(
        queries.toxicity(spark, data_dir)
    )


def test_min_uses_overrides_term_frequency_threshold(spark):
    # The insults are synthetic test data.
    texts = [
        f"w{doc_id} {'nitwit' if doc_id < 4 else 'dolt' if doc_id < 6 else 'fine'}"
        for doc_id in range(30)
    ]
    docs_df = documents(spark, enumerate(texts))
    labels_df = spark.range(30).selectExpr("id AS doc_id", "int(id < 6) AS toxic")
    models = (
        train_toxicity(docs_df, labels_df, min_uses=min_uses) for min_uses in (None, 2)
    )
    assert [{term.text for term in model.terms} for model in models] == [
        {"nitwit"},
        {"nitwit", "dolt"},
    ]
