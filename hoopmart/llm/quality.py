"""Score document quality with a conditional random field (CRF) that labels each line as good or bad.

Each line is classified from its own features and the features and labels of its two neighbours. The forward-backward
algorithm gives each line's probability of being good. A document's score is the length-weighted mean of those
probabilities, i.e. the expected fraction of its characters in good lines. Scoring requires no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.text import literal
from hoopmart.llm import arrays
from hoopmart.llm.corpus import Workspace, get_unique_column_name, with_text
from hoopmart.llm.crf import ChainBatch, LinearChainCRF
from hoopmart.llm.line_features import FEATURES, FEATURE_LEVELS, LineFeatures
from hoopmart.operators.frames import aggregate

DEFAULT_THRESHOLD = 0.3

# Regularization strengths for the feature weights of the current, previous and next line.
_REGULARIZATION_PENALTIES = (3.0, 30.0, 30.0)
# Mean number of lines per run, and number of runs per spliced example.
_RUN_LINES, _SPLICED_RUNS = 6, 4


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_lines: int = 500_000,
) -> LinearChainCRF:
    """Train the CRF on the ``documents`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Whole documents are sampled by a hash of their id, up to ``max_examples`` documents and ``max_lines`` lines in
    total. Features are extracted on the executors, so only 16 bytes per line are collected to the driver.

    Lines inherit their document's label. To keep the model from learning that labels never change within a document,
    half of the examples are split into runs of lines and randomly spliced together.

    Rows with a null id, label or text, or with empty text, are ignored. If an id has several labels, the lowest is
    used; if it has several texts, only one is used. With no training examples, every line has probability 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        lines = LineFeatures.of(texts)
        features_by_doc = np.split(lines.values.T, np.cumsum(lines.counts))[:-1]
        return pa.array(
            (doc_features.tobytes() for doc_features in features_by_doc), pa.binary()
        )

    valid_labels = aggregate(
        labels.filter("quality IN (0, 1)"), ["doc_id"], "int(min(quality)) AS quality"
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = (
        documents.select("doc_id", "text").filter("text <> ''").join(sample, "doc_id")
    )
    examples = texts.select(
        "doc_id",
        "quality",
        F.arrow_udf(extract_features, "binary")(_text_bytes()).alias("lines"),
    )
    with Workspace(documents.sparkSession) as workspace:
        examples = workspace.stage(
            aggregate(examples, ["doc_id", "quality"], "max(lines) AS lines")
        )
        sizes = examples.selectExpr(
            "doc_id", f"length(lines) DIV {len(FEATURES)} AS size"
        )
        sizes = (
            sizes.filter(f"size <= {max_lines}")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )
        running_totals = sizes.selectExpr(
            "doc_id", "sum(size) OVER (ORDER BY xxhash64(doc_id), doc_id) AS so_far"
        )
        train_table = (
            examples.join(running_totals.filter(f"so_far <= {max_lines}"), "doc_id")
            .toArrow()
            .sort_by("so_far")
        )

    features = np.frombuffer(
        b"".join(train_table["lines"].to_pylist()), np.uint8
    ).reshape(-1, len(FEATURES))
    line_counts = pc.binary_length(train_table["lines"]).to_numpy() // len(FEATURES)
    order, lengths = _splice_half_of_chains(line_counts)
    chains = ChainBatch(
        np.ascontiguousarray(features[order].T), lengths, FEATURE_LEVELS
    )
    line_labels = np.repeat(train_table["quality"].to_numpy(), line_counts)[order]
    return LinearChainCRF.fit(
        chains, line_labels, np.repeat(_REGULARIZATION_PENALTIES, len(FEATURES))
    )


def score_quality(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each row's ``text``, and per-line probabilities in ``line_scores``.

    Lines are split on line feeds. The score depends only on the text, which is never truncated: a very long text is
    processed as one chain in a single task, and invalid UTF-8 is treated as ordinary bytes. Text that is null or has
    only empty lines scores 0. Duplicate rows get the same score, existing columns with the output names are
    overwritten, and empty input produces empty output.
    """
    score_struct = _build_score_column(model)
    return documents.withColumns(
        {name: score_struct[name] for name in ("score", "line_scores")}
    )


def drop_low_quality(
    documents: DataFrame, model: LinearChainCRF, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return documents.filter(_build_score_column(model)["score"] >= threshold)


def drop_low_quality_lines(
    documents: DataFrame, model: LinearChainCRF, threshold: float = 0.5
) -> DataFrame:
    """Remove lines that score below ``threshold`` from each text. All rows are kept, and null text stays null."""
    scores_col = get_unique_column_name(documents, "line_scores")
    filtered_lines = rf"filter(split(text, '\n'), (line, at) -> get({scores_col}, at) >= {literal(float(threshold))})"
    scored = documents.withColumn(scores_col, _build_score_column(model)["line_scores"])
    return with_text(scored, rf"array_join({filtered_lines}, '\n')").drop(scores_col)


def _build_score_column(model: LinearChainCRF) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        lines = LineFeatures.of(texts)
        line_scores = model.marginals(
            ChainBatch(lines.values, lines.counts, FEATURE_LEVELS)
        )
        doc_idx = np.repeat(np.arange(len(texts)), lines.counts)
        good_chars, total_chars = (
            np.bincount(doc_idx, lines.characters * weight, len(texts))
            for weight in (line_scores, 1)
        )
        scores = np.minimum(good_chars / np.maximum(total_chars, 1), 1)
        return pa.StructArray.from_arrays(
            [scores, arrays.to_list_array(line_scores, lines.counts)],
            ["score", "line_scores"],
        )

    return F.arrow_udf(score_batch, "score double, line_scores array<double>")(
        _text_bytes()
    )


def _text_bytes() -> Column:
    return F.col("text").cast("binary")


def _splice_half_of_chains(line_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Randomly splice runs of lines from the second half of the documents; return the line order and chain lengths."""
    rng = np.random.default_rng(0)
    intact_counts = line_counts[: len(line_counts) // 2]
    positions = arrays.expand_group_indices(line_counts[len(intact_counts) :])[1]
    run_ids = (
        np.cumsum((positions == 0) | (rng.random(len(positions)) < 1 / _RUN_LINES)) - 1
    )
    shuffled_run_ids = rng.permutation(run_ids.max(initial=-1) + 1)[run_ids]
    order = np.concatenate(
        [
            np.arange(intact_counts.sum()),
            intact_counts.sum() + np.argsort(shuffled_run_ids, kind="stable"),
        ]
    )
    return order, np.concatenate(
        [intact_counts, np.bincount(shuffled_run_ids // _SPLICED_RUNS)]
    )
