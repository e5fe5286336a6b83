import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hoopmart.llm import queries
from hoopmart.llm.corpus import read_table
from hoopmart.llm.crf import ChainBatch, LinearChainCRF
from hoopmart.llm.line_features import FEATURES, FEATURE_LEVELS, LineFeatures
from hoopmart.llm.quality import (
    drop_low_quality_lines,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows,
    documents,
    generate_words,
    table,
    with_broken_utf8,
)


def sentence(seed: int) -> str:
    return " ".join(generate_words(seed, 6 + seed % 20)).capitalize() + "."


def junk(seed: int) -> str:
    """Generate a line of synthetic low-quality text."""
    words = generate_words(seed, 6 + seed % 20)
    return (" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 15))[
        seed % 3
    ]


def make_labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


EXAMPLES = [
    (i, "\n".join((junk, sentence)[i % 2](10 * i + line) for line in range(8)))
    for i in range(300)
]
LABELS = [(i, i % 2) for i in range(300)]


@pytest.fixture(scope="module")
def field(spark):
    return train_quality_model(documents(spark, EXAMPLES), make_labels(spark, LABELS))


def brute_force_label_probabilities(
    crf: LinearChainCRF, values: np.ndarray, levels: int
) -> dict[tuple, float]:
    """Return the probability of every possible label sequence for a single chain."""
    padding = np.full((len(values), 1), levels)
    padded = np.hstack([padding, values, padding]).T
    windows = [
        np.concatenate([padded[i], padded[i - 1], padded[i + 1]])
        for i in range(1, len(padded) - 1)
    ]
    emissions = [
        sum(crf.weights[feature, value] for feature, value in enumerate(window))
        for window in windows
    ]
    scores = {
        chain: np.dot(chain, emissions)
        + sum(crf.transitions[pair] for pair in pairwise(chain))
        for chain in product((0, 1), repeat=len(emissions))
    }
    return {
        chain: np.exp(score - np.logaddexp.reduce(list(scores.values())))
        for chain, score in scores.items()
    }


def test_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 6, 2, 7, 1, 3])
    chains = ChainBatch(
        rng.integers(0, 3, (2, lengths.sum())).astype(np.uint8), lengths, levels=3
    )
    labels = rng.integers(0, 2, lengths.sum())
    params = rng.normal(size=6 * 4 + 4)

    def make_crf(params):
        return LinearChainCRF(params[:-4].reshape(6, 4), params[-4:].reshape(2, 2))

    offsets = np.cumsum(lengths)[:-1]
    exact = [
        brute_force_label_probabilities(make_crf(params), values, 3)
        for values in np.split(chains.values, offsets, axis=1)
    ]
    marginals = np.concatenate(
        [
            sum(np.array(chain) * prob for chain, prob in probs.items())
            for probs in exact
        ]
    )
    assert make_crf(params).marginals(chains) == pytest.approx(marginals)

    loss, gradient = make_crf(params).loss(chains, labels)
    assert loss == pytest.approx(
        -sum(
            np.log(probs[tuple(chain)])
            for probs, chain in zip(exact, np.split(labels, offsets))
        )
    )
    numerical_gradient = [
        (make_crf(params + 1e-6 * step).loss(chains, labels)[0] - loss) / 1e-6
        for step in np.eye(len(params))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_line_features_are_independent_of_other_documents():
    texts = ["Grüße, du 1!\n\nla la la la\nla la la la", None, "la la la la", "\n"]
    lines = LineFeatures.of(pa.array(texts))
    assert (lines.counts.tolist(), lines.characters.tolist()) == (
        [4, 1, 1, 2],
        [12, 0, 11, 11, 0, 11, 0, 0],
    )
    per_doc_values = [
        LineFeatures.of(pa.array([text], pa.string())).values for text in texts
    ]
    assert lines.values.tolist() == np.hstack(per_doc_values).tolist()
    features = dict(zip(FEATURES, lines.values.tolist(), strict=True))
    assert features["is_repeated"] == [0, 0, 0, 1, 0, 0, 0, 0]
    assert features["doubled_words"][:4] == [0, 0, 10, FEATURE_LEVELS - 1]
    assert features["repeated_triples"][:4] == [0, 0, 6, FEATURE_LEVELS - 1]
    assert [
        features[name][0] for name in ("upper", "digit", "beyond_ascii", "symbol")
    ] == [4, 4, 5, 0]


def test_score_is_length_weighted_mean_of_marginals(spark, field):
    rng = random.Random(2)
    lines = [make_line(seed) for make_line in (junk, sentence) for seed in range(50)]
    texts = ["\n".join(rng.choices(lines, k=size)) for size in range(1, 9)]
    for row in score_quality(documents(spark, list(enumerate(texts))), field).collect():
        exact = brute_force_label_probabilities(
            field, LineFeatures.of(pa.array([row.text])).values, FEATURE_LEVELS
        )
        marginals = sum(np.array(chain) * prob for chain, prob in exact.items())
        assert row.line_scores == pytest.approx(marginals)
        assert row.score == pytest.approx(
            np.average(marginals, weights=list(map(len, row.text.split("\n"))))
        )


def test_drops_low_quality_lines_from_high_quality_document(spark, field):
    good_lines = [sentence(9_000 + line) for line in range(12)]
    mixed_lines = [
        *good_lines[:6],
        *(junk(9_000 + line) for line in range(3)),
        *good_lines[6:],
    ]
    docs_df = documents(
        spark, [(1, "\n".join(mixed_lines)), (2, None), (3, junk(9_100))]
    ).selectExpr("*", "1 AS line_scores")
    cleaned_df = drop_low_quality_lines(docs_df, field)
    assert cleaned_df.columns == docs_df.columns
    assert dict(count_rows(cleaned_df, "doc_id", "text").keys()) == {
        1: "\n".join(good_lines),
        2: None,
        3: "",
    }
    assert count_rows(drop_low_quality(docs_df, field)) == count_rows(
        docs_df.filter("doc_id = 1")
    )


def test_blank_line_score_depends_on_neighbouring_lines(spark, field):
    texts = [
        "\n".join(
            [make_line(9_000), make_line(9_003), "", make_line(9_006), make_line(9_009)]
        )
        for make_line in (junk, sentence)
    ]
    scored_df = score_quality(documents(spark, list(enumerate(texts))), field)
    scores = dict(count_rows(scored_df, "doc_id", "line_scores[2]").keys())
    assert scores[0] < 0.5 < scores[1]


def test_scores_edge_case_and_very_long_texts(spark, field):
    long_texts = [
        (1, "\n".join(map(sentence, range(20_000)))),
        (2, "x" * 2_000_000),
        (3, "\n\n"),
    ]
    scored_df = score_quality(documents(spark, EDGE_CASE_TEXTS + long_texts), field)
    scores = count_rows(scored_df, "doc_id", "score")
    assert (
        scores.total() == 9
        and len(scores) == 8
        and all(0 <= score <= 1 for _, score in scores)
    )
    score_by_id = dict(scores.keys())
    assert [score_by_id[doc_id] for doc_id in (9001, 9002, 3)] == [
        0,
        0,
        0,
    ] and score_by_id[1] > 0.9
    assert (
        score_quality(with_broken_utf8(documents(spark, EXAMPLES[1:2])), field)
        .first()
        .score
        > 0.5
    )
    assert not count_rows(score_quality(documents(spark, []), field), "score")


def test_training_ignores_invalid_and_duplicate_rows_and_accepts_empty_input(
    spark, field
):
    dirty_labels = [
        *LABELS,
        *LABELS[:9],
        (0, 1),
        (None, 0),
        (9001, 0),
        (9002, 1),
        (9004, None),
        (9004, 7),
        (555, 0),
    ]
    retrained_model = train_quality_model(
        documents(spark, EXAMPLES + EXAMPLES[:9] + EDGE_CASE_TEXTS),
        make_labels(spark, dirty_labels),
    )
    assert retrained_model.weights.tolist() == field.weights.tolist()
    untrained_model = train_quality_model(documents(spark, []), make_labels(spark, []))
    assert count_rows(
        score_quality(documents(spark, EXAMPLES[:2]), untrained_model), "score"
    ) == {(0.5,): 2}


@pytest.mark.parametrize(
    ("bound", "lines"), [({"max_examples": 10}, 80), ({"max_lines": 100}, 96)]
)
def test_training_sample_respects_limits_without_truncating_documents(
    spark, monkeypatch, bound, lines
):
    monkeypatch.setattr(
        LinearChainCRF, "fit", lambda chains, *args: chains.lengths.sum()
    )
    assert (
        train_quality_model(
            documents(spark, EXAMPLES), make_labels(spark, LABELS), **bound
        )
        == lines
    )


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.line_quality(spark, data_dir)
    confusion_matrix = count_rows(
        scored_df.filter("held_out").join(
            read_table(spark, data_dir, "labels"), "doc_id"
        ),
        "quality",
        "predicted",
    )
    assert (
        confusion_matrix[0, 0]
        >= 0.95 * (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.99 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    source_dir = data_root / "sf0.001"
    rows = pq.read_table(source_dir / "labels.parquet").to_pylist()
    for row in rows:
        row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(source_dir / "documents.parquet"), tmp_path / "documents.parquet"
    )
    assert count_rows(queries.line_quality(spark, str(tmp_path))) == count_rows(
        queries.line_quality(spark, str(source_dir))
    )
