"""Frequent phrase mining by dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997), and collocation ranking.

The corpus is split into shards that are scanned round-robin, with one Spark job per step. Counting of a phrase starts
on the step after both of its subphrases reach the threshold, even if they are still being counted, and ends one full
pass later. This lets phrases of all lengths share the same scans.

Counters are stored in a staged table keyed by the raw phrase bytes, so counts are exact. Candidates are never
enumerated: tasks find them in the text and look up their start step in a fixed-size ``FrequentPhraseSketch``, which is
the only data that passes through the driver. Tasks pre-aggregate counts before the shuffle, so very common phrases do
not become hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hoopmart.llm.corpus import Workspace, persist_result
from hoopmart.llm.phrase_scan import (
    COUNTER_SCHEMA,
    NEVER_FREQUENT,
    FrequentPhraseSketch,
    ShardScan,
    milestone_cells,
)
from hoopmart.operators.frames import aggregate, join_skewed
from hoopmart.operators.ranking import top_k

UNDETERMINED_LANG = "und"

_COUNTER_KEY = ["lang", "phrase", "words", "opened"]
_LANG_HASH = "xxhash64(lang) AS lang_hash"


def find_frequent_phrases(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    shards: int = 3,
    max_sketch_bytes: int = 1 << 26,
) -> DataFrame:
    """Find each ``phrase`` of 1 to ``max_words`` ``words`` with at least ``min_count`` ``occurrences`` in its ``lang``.

    Texts are lower-cased (A-Z only), split into segments at ``.,;:!?`` and line breaks, and tokenised on spaces and
    tabs. Occurrences may overlap but never cross segments. ``lang_words`` is the language's total word count, and
    ``opened`` is the step at which counting of the phrase started.

    The sketch uses about one byte per ``min_count`` words, capped at ``max_sketch_bytes``. A capped sketch prunes fewer
    candidates; neither its size nor the number of ``shards`` affects the phrases found or their counts.

    Null texts are treated as empty and null languages as ``und``. Each text, however long, is read in full as bytes by
    a single task. Duplicate rows are all counted, other columns are ignored, and empty input gives an empty result.
    """
    if (
        min(min_count, max_words, shards, max_sketch_bytes) < 1
        or max_words > 127
        or max_words * shards >= NEVER_FREQUENT
    ):
        raise ValueError(
            f"sizes must be positive, with at most 127 words and words times shards below {NEVER_FREQUENT}"
        )
    spark = documents.sparkSession
    is_frequent = f"occurrences >= {min_count}"
    is_newly_frequent = f"{is_frequent} AND before < {min_count} AND words BETWEEN 1 AND {max_words - 1}"
    with Workspace(spark, compression="zstd") as workspace:
        corpus, word_count = _shard_documents(documents, shards, workspace)
        sketch = FrequentPhraseSketch.blank(
            min(
                (word_count // min_count).bit_length(),
                max_sketch_bytes.bit_length() - 1,
            )
        )
        counters, last_step = None, shards - 1
        # All frequent k-word phrases are found within k passes; counters still active after that are false positives.
        for step in range(max_words * shards):
            if step > last_step:
                break
            previous, sketch_broadcast = counters, spark.sparkContext.broadcast(
                sketch.stops
            )
            counts = _scan(corpus, ShardScan(step, shards, max_words), sketch_broadcast)
            if previous is not None:
                counts = counts.unionByName(
                    previous.selectExpr(
                        *_COUNTER_KEY, "occurrences", "occurrences AS before"
                    )
                )
            counters = aggregate(
                counts,
                _COUNTER_KEY,
                "sum(occurrences) AS occurrences",
                "sum(before) AS before",
            )
            counters = counters.filter(
                f"{is_frequent} OR opened + {shards - 1} > {step}"
            )
            counters, metrics = workspace.stage_measured(
                counters, milestones=f"count_if({is_newly_frequent})"
            )
            sketch_broadcast.unpersist()
            if previous is not None:
                workspace.discard(previous)
            if metrics["milestones"]:
                sketch.mark(
                    _collect_cell_bitmap(
                        counters.filter(is_newly_frequent), sketch, max_words
                    ),
                    step + 1,
                )
                last_step = step + shards

        totals = workspace.stage(
            counters.filter("words = 0").selectExpr("lang", "occurrences AS lang_words")
        )
        frequent = counters.filter(f"{is_frequent} AND words > 0").join(totals, "lang")
        output_exprs = (
            "string(lang)",
            "string(phrase)",
            "int(words)",
            "occurrences",
            "lang_words",
            "int(opened)",
        )
        return persist_result(frequent.selectExpr(*output_exprs).hint("rebalance"))


def rank_collocations(
    phrases: DataFrame, top_n: int = 2_000, subsumption_percent: int = 100
) -> DataFrame:
    """Return each language's ``top_n`` multi-word phrases from ``find_frequent_phrases``, with a 1-based ``rank``.

    Each two-way split of a phrase has the ``score`` floor(1000 * occurrences * lang_words / (left_count * right_count)),
    which is its lift scaled by 1000, computed in exact arithmetic. The lowest-scoring split is used, or the first on a
    tie. A phrase is dropped if a longer phrase contains it and has at least ``subsumption_percent`` of its occurrences.
    Phrases are ranked by descending score, descending occurrences, then phrase bytes. Empty input gives an empty result.
    """
    if top_n < 1:
        raise ValueError("top must be positive")
    candidates = phrases.filter("words > 1")

    def select_counts(side: str) -> DataFrame:
        return phrases.selectExpr(
            f"struct(lang, phrase) AS {side}_key", f"occurrences AS {side}_count"
        )

    def subphrase_key(word_count: str) -> str:
        return f"struct(lang, substring_index(phrase, ' ', {word_count}) AS phrase)"

    # A phrase occurs at least as often as any phrase containing it, so only one-word extensions need to be checked.
    subphrases = candidates.selectExpr(
        f"inline(array({subphrase_key('words - 1')}, {subphrase_key('1 - words')}))",
        "occurrences",
    )
    extension_counts = aggregate(
        subphrases, ["lang", "phrase"], "max(occurrences) AS in_longer"
    )
    unsubsumed = candidates.join(extension_counts, ["lang", "phrase"], "left")
    unsubsumed = unsubsumed.filter(
        f"in_longer IS NULL OR 100 * in_longer < {subsumption_percent} * occurrences"
    )

    splits = unsubsumed.selectExpr("*", "explode(sequence(1, words - 1)) AS cut")
    splits = splits.selectExpr(
        "*",
        f"{subphrase_key('cut')} AS left_key",
        f"{subphrase_key('cut - words')} AS right_key",
    )
    splits = join_skewed(
        join_skewed(splits, select_counts("left"), "left_key"),
        select_counts("right"),
        "right_key",
    )
    decimal_product = "CAST({} AS decimal(19, 0)) * {}".format
    score = f"({decimal_product('occurrences', 'lang_words')} * 1000) DIV ({decimal_product('left_count', 'right_count')})"
    min_scores = aggregate(
        splits,
        ["lang", "phrase", "occurrences", "lang_words"],
        f"min(struct({score} AS score, cut, left_count, right_count)) AS weakest",
    )
    scored = min_scores.selectExpr(
        "lang", "phrase", "occurrences", "lang_words", "weakest.*"
    )

    # Two-stage top-k: rank within evenly sized hash buckets first, so a large language is not ranked in a single task.
    num_buckets = math.isqrt(candidates.count() // top_n) + 1
    order_by = ["score DESC", "occurrences DESC", "phrase"]
    top_per_bucket = top_k(
        scored,
        ["lang", f"pmod(xxhash64(phrase), {num_buckets})"],
        order_by,
        top_n,
        "rank",
    ).drop("rank")
    return top_k(top_per_bucket, ["lang"], order_by, top_n, "rank")


def _shard_documents(
    documents: DataFrame, shards: int, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Stage the texts with one column per shard for column pruning, and return them with an estimated word count."""
    lang = f"binary(coalesce(lang, '{UNDETERMINED_LANG}')) AS lang"
    texts = documents.filter("text <> ''").selectExpr(
        lang, "binary(text)", f"pmod(xxhash64(text), {shards}) AS shard"
    )
    columns = [f"text_{shard}" for shard in range(shards)]
    sharded = texts.selectExpr(
        "lang",
        *(f"IF(shard = {i}, text, NULL) AS {name}" for i, name in enumerate(columns)),
    )
    total_bytes = f"coalesce(sum(length(coalesce({', '.join(columns)}))), 0)"
    corpus, metrics = workspace.stage_measured(sharded, words=f"{total_bytes} DIV 6")
    return corpus, metrics["words"]


def _scan(corpus: DataFrame, stop: ShardScan, known: Broadcast) -> DataFrame:
    def count_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return stop.count(batches, FrequentPhraseSketch(known.value))

    shard = corpus.selectExpr(
        "lang", _LANG_HASH, f"text_{stop.number % stop.shards} AS text"
    ).filter("text IS NOT NULL")
    return shard.mapInArrow(count_phrases, COUNTER_SCHEMA).selectExpr(
        "*", "0L AS before"
    )


def _collect_cell_bitmap(
    phrases: DataFrame, milestones: FrequentPhraseSketch, max_words: int
) -> np.ndarray:
    """Return a mask of the phrases' sketch cells. It is collected as a bitmap, which is smaller than the sketch."""
    num_cells = len(milestones.stops)
    hash_to_cells = partial(milestone_cells, cells=num_cells, max_words=max_words)
    cells = phrases.selectExpr(_LANG_HASH, "phrase AS text").mapInArrow(
        hash_to_cells, "cell bigint"
    )
    masks = aggregate(
        cells, ["cell DIV 64 AS word"], "bit_or(shiftleft(1L, int(cell % 64))) AS bits"
    ).toArrow()
    bitmap = np.zeros(math.ceil(num_cells / 64), "<i8")
    bitmap[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return np.unpackbits(
        bitmap.view(np.uint8), count=num_cells, bitorder="little"
    ).view(bool)
