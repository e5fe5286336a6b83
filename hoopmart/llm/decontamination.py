"""Detect benchmark text in training documents using spaced seeds (Ma, Tromp and Li, 2002; Kucherov et al., 2005).

A mask hashes some words of a span and ignores the rest, so a substitution at an ignored position does not change the
hash. Both sides are hashed under all masks and joined on the hashes, and the words around each hit are then compared.
The masks are lossless: every overlap within the tolerance contains a hit.

A seed shared by many items, such as one from "which of the following is true", would pair each of them with every
document that contains it. It is replaced by seeds for all surrounding windows, under every mask that ignores exactly
the allowed number of substitutions. Those seeds match only true overlaps.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.text import first_matching_label, let
from hoopmart.llm import arrays
from hoopmart.llm.bloom import broadcast_bloom_filter, probe
from hoopmart.llm.corpus import (
    ROW_KEY,
    Workspace,
    persist_result,
    row_key,
    exclude_rows_by_key,
)
from hoopmart.operators.frames import aggregate

log = logging.getLogger(__name__)

# A seed is common if it occurs in the benchmark more than this many times.
_RARE_SEED_USES = 16
# Number of common seeds whose surrounding windows are hashed per batch.
_COMMON_SEED_BATCH_SIZE = 1_024
# Seeds are grouped into passages of about this many words, regardless of text length.
_PASSAGE_WORDS = 128
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_PASSAGE_SCHEMA = """id bigint, row_id bigint, row_variant int, n_words bigint, start bigint, words array<bigint>,
    seeds array<struct<seed: bigint, position: bigint, context: bigint>>"""


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks and match tolerance. An overlap spans at least ``window`` words, at most ``substitutions`` differing.

    An item with at least ``min_item_words`` but fewer than ``window`` words must match exactly and in full. Shorter
    items are no evidence of contamination and never match; ``get_item_check_modes`` lists them. In a mask, 1 marks a
    hashed word and 0 an ignored one.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError("no mask fits the shortest item")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(
                hashed_positions.isdisjoint(mismatches)
                for hashed_positions in placements
            ):
                raise ValueError(
                    f"every mask misses an overlap with substitutions at {mismatches}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, flag in enumerate(mask) if flag == "1"]
            for mask in self.masks
        ]

    @cached_property
    def exact_masks(self) -> tuple[np.ndarray, np.ndarray]:
        """Masks and their spans: one per combination of substituted positions and one per short item length."""
        positions = range(self.window)
        short_lengths = range(self.min_item_words, self.window)
        window_masks = [
            [i not in ignored for i in positions]
            for ignored in combinations(positions, self.substitutions)
        ]
        masks = [
            *window_masks,
            *([i < length for i in positions] for length in short_lengths),
        ]
        return np.array(masks, np.uint64), np.array(
            [*[self.window] * len(window_masks), *short_lengths]
        )


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, the document's zero-based ``first_word`` and ``last_word`` in any overlap,
    ``item_words``, ``covered_words`` (the number of item words in an overlap), and the document's ``ROW_KEY``. Words
    are runs of letters and digits; case, punctuation and line breaks are ignored.

    Null and empty texts never match, and long texts are searched in full. The number of items too short to check is
    logged as a warning. Duplicate rows count once, while distinct texts with the same id or a null id are checked
    separately. Other columns are ignored. If either input is empty, the result is empty.
    """
    if (
        n_skipped := get_item_check_modes(benchmark, seeds)
        .filter("check = 'none'")
        .count()
    ):
        log.warning(
            "%d benchmark items have fewer than %d words and are not checked",
            n_skipped,
            seeds.min_item_words,
        )
    with Workspace(documents.sparkSession) as workspace:
        texts, items = _build_candidate_passages(documents, benchmark, seeds, workspace)
        diagonals = _diagonals(texts, items)
        aligned = diagonals.join(
            _pack_passage_struct(items, "item"), "item_passage"
        ).join(_pack_passage_struct(texts, "text"), "text_passage")
        matched_spans = aligned.selectExpr(
            *(f"text.{name}" for name in ROW_KEY),
            "text.id AS doc_id",
            "item.id AS item_id",
            "item.row_variant AS item_variant",
            "item.n_words AS item_words",
            "shift",
            f"inline({_fuzzy_overlaps_expr(seeds)})",
        )
        overlaps = aggregate(
            matched_spans.selectExpr(
                "*", "explode(sequence(low, high - 1)) AS position"
            ),
            ["doc_id", "item_id", "item_variant", "item_words", *ROW_KEY],
            "min(position + shift) AS first_word",
            "max(position + shift) AS last_word",
            "bigint(size(collect_set(position))) AS covered_words",
        )
        overlap_columns = ("first_word", "last_word", "item_words", "covered_words")
        return persist_result(
            overlaps.select("doc_id", "item_id", *overlap_columns, *ROW_KEY)
        )


def get_item_check_modes(
    benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each item's ``item_id``, ``item_words`` and ``check`` mode: ``tolerant``, ``verbatim`` or ``none``."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(_tokenize_and_hash(texts)[1])

    word_count = F.arrow_udf(count_words, "bigint")(F.make_valid_utf8("text")).alias(
        "item_words"
    )
    modes = {
        "tolerant": f"item_words >= {seeds.window}",
        "verbatim": f"item_words >= {seeds.min_item_words}",
    }
    return benchmark.select("item_id", word_count).selectExpr(
        "*", f"{first_matching_label(modes, default='none')} AS check"
    )


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, sorted ``item_ids`` and maximum item ``coverage``."""
    matches = aggregate(
        find_benchmark_overlaps(documents, benchmark, seeds),
        ROW_KEY,
        "sort_array(collect_set(item_id)) AS item_ids",
        "max(covered_words / item_words) AS coverage",
    )
    joined = documents.selectExpr("doc_id", *row_key()).join(
        matches, list(ROW_KEY), "left"
    )
    return joined.selectExpr(
        "doc_id",
        "coverage IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(coverage, 0D) AS coverage",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return exclude_rows_by_key(
        documents, find_benchmark_overlaps(documents, benchmark, seeds)
    )


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.concat_text_bytes(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    # Outside ASCII, Latin-1 symbols (U+0080 to U+00BF) and general punctuation (U+2000 to U+207F) are word delimiters.
    for is_lead_byte, width in (
        (data[:-1] == 0xC2, 2),
        ((data[:-1] == 0xE2) & (data[1:] < 0x82), 3),
    ):
        in_word[np.flatnonzero(is_lead_byte)[:, None] + np.arange(width)] = False
    return arrays.hash_words(data, offsets, in_word)


def _build_candidate_passages(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the document passages that may contain a benchmark seed, and all benchmark passages."""
    base_seeds = _build_passages(benchmark, "item_id", seeds).selectExpr(
        "explode(seeds.seed) AS hash"
    )
    is_common = f"uses > {_RARE_SEED_USES}"
    base_seeds, base_metrics = workspace.stage_measured(
        aggregate(base_seeds, ["hash"], "count(*) AS uses"),
        seeds="count(*)",
        common=f"count_if({is_common})",
    )
    common = broadcast_bloom_filter(
        base_seeds.filter(is_common), base_metrics["common"]
    )
    items = _build_passages(benchmark, "item_id", seeds, common)
    items, item_metrics = workspace.stage_measured(
        items, seeds="coalesce(sum(size(seeds)), 0)"
    )
    hashes = base_seeds.select("hash").union(items.selectExpr("explode(seeds.seed)"))
    known = broadcast_bloom_filter(
        hashes, max(base_metrics["seeds"], item_metrics["seeds"])
    )
    return (
        workspace.stage(_build_passages(documents, "doc_id", seeds, common, known)),
        items,
    )


def _diagonals(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Align passages that share a seed. Hits are deduplicated by context so multiple seeds do not fan out the join."""
    item_seeds = _explode_seeds(items, "item")
    hits = _explode_seeds(texts, "text").join(
        item_seeds.select("seed", "item_context").distinct(), "seed"
    )
    hits = hits.select("text_passage", "text_position", "item_context").distinct()
    pairs = hits.join(item_seeds.drop("seed").distinct(), "item_context")
    return pairs.selectExpr(
        "text_passage", "item_passage", "text_position - item_position AS shift"
    ).distinct()


def _build_passages(
    rows: DataFrame,
    id_column: str,
    seeds: SpacedSeeds,
    common: Broadcast | None = None,
    known: Broadcast | None = None,
) -> DataFrame:
    """Group each text's seeds into passages, including the surrounding words that a window can cover.

    For documents, only seeds that pass the ``known`` Bloom filter are kept.
    """

    def hash_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words, counts = _tokenize_and_hash(batch["text"])
            ends = np.cumsum(counts)
            seed_chunks = _iter_seed_hashes(
                words, ends, seeds, common and common.value, known and known.value
            )
            starts, hashes, contexts = map(np.concatenate, zip(*seed_chunks))
            order = np.argsort(starts, kind="stable")
            starts = starts[order]
            hashes = hashes[order].view(np.int64)
            contexts = contexts[order].view(np.int64)
            row_idx = np.searchsorted(ends, starts, side="right")
            positions = starts - (ends - counts)[row_idx]
            run_starts = arrays.find_run_starts(row_idx, positions // _PASSAGE_WORDS)
            sizes, row_idx = (
                np.diff(run_starts, append=len(starts)),
                row_idx[run_starts],
            )
            low = np.maximum(positions[run_starts] - seeds.window, 0)
            high = np.minimum(
                positions[run_starts + sizes - 1] + 2 * seeds.window, counts[row_idx]
            )
            passage_idx, word_offsets = arrays.expand_group_indices(high - low)
            passage_words = words[
                ((ends - counts)[row_idx] + low)[passage_idx] + word_offsets
            ].view(np.int64)
            seed_structs = pa.StructArray.from_arrays(
                [hashes, positions, contexts], ["seed", "position", "context"]
            )
            keys = {name: batch[name].take(row_idx) for name in ("id", *ROW_KEY)}
            payload = {
                "words": arrays.to_list_array(passage_words, high - low),
                "seeds": arrays.to_list_array(seed_structs, sizes),
            }
            yield pa.record_batch(
                {**keys, "n_words": counts[row_idx], "start": low, **payload}
            )

    keys = [f"CAST({id_column} AS bigint) AS id", *row_key(id_column)]
    texts = rows.selectExpr(*keys, "make_valid_utf8(text) AS text")
    return texts.mapInArrow(hash_seeds, _PASSAGE_SCHEMA).selectExpr(
        "*", "monotonically_increasing_id() AS passage"
    )


def _iter_seed_hashes(
    words: np.ndarray,
    ends: np.ndarray,
    seeds: SpacedSeeds,
    common: np.ndarray | None,
    known: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield positions, hashes and contexts of seeds that fit within one text. A base seed's context is its own hash."""
    for mask_idx, offsets in enumerate(seeds.offsets):
        hashes = arrays.hash_word_patterns(words, offsets, seed=mask_idx)
        starts = np.arange(len(hashes)) if known is None else probe(known, hashes)
        starts = starts[
            starts + offsets[-1] < ends[np.searchsorted(ends, starts, side="right")]
        ]
        common_idx = [] if common is None else probe(common, hashes[starts])
        rare_starts = np.delete(starts, common_idx)
        yield rare_starts, hashes[rare_starts], hashes[rare_starts]
        for i in range(0, len(common_idx), _COMMON_SEED_BATCH_SIZE):
            window_starts = starts[
                common_idx[i : i + _COMMON_SEED_BATCH_SIZE], None
            ] - np.arange(seeds.window - offsets[-1])
            yield _hash_windows(
                words, ends, np.unique(window_starts[window_starts >= 0]), seeds, known
            )


def _hash_windows(
    words: np.ndarray,
    ends: np.ndarray,
    starts: np.ndarray,
    seeds: SpacedSeeds,
    known: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the windows at ``starts`` under the exact masks, using the whole window as each seed's context."""
    masks, spans = seeds.exact_masks
    row_idx = np.searchsorted(ends, starts, side="right")
    terms = words.take(starts[:, None] + np.arange(seeds.window), mode="clip")
    terms = terms * arrays.generate_odd_multipliers(seeds.window, seed=len(seeds.masks))
    is_valid = spans <= (ends[row_idx] - starts)[:, None]
    if known is None:
        # A span shorter than a window is valid only if it covers an entire item.
        is_valid &= (spans == seeds.window) | (
            spans == np.diff(ends, prepend=0)[row_idx, None]
        )
    window_idx, mask_idx = np.nonzero(is_valid)
    hashes = arrays.mix64((terms @ masks.T)[is_valid])
    contexts = np.where(
        spans[mask_idx] == seeds.window,
        arrays.mix64(terms.sum(axis=1))[window_idx],
        hashes,
    )
    selection = slice(None) if known is None else probe(known, hashes)
    return starts[window_idx[selection]], hashes[selection], contexts[selection]


def _explode_seeds(passages: DataFrame, side: str) -> DataFrame:
    inline_expr = f"inline(seeds) AS (seed, {side}_position, {side}_context)"
    return passages.selectExpr(f"passage AS {side}_passage", inline_expr)


def _pack_passage_struct(passages: DataFrame, side: str) -> DataFrame:
    fields = ", ".join(["id", *ROW_KEY, "n_words", "start", "words"])
    return passages.selectExpr(
        f"passage AS {side}_passage", f"struct({fields}) AS {side}"
    )


def _fuzzy_overlaps_expr(seeds: SpacedSeeds) -> str:
    """Build a SQL expression for the overlaps of two aligned passages, as item word ranges [``low``, ``high``).

    A maximal span with k mismatches runs from just after one mismatch to just before the (k + 1)-th after it.
    """
    low = "greatest(item.start, text.start - shift)"
    high = "least(item.start + size(item.words), text.start + size(text.words) - shift)"
    is_mismatch = (
        "item.words[int(at - item.start)] <> text.words[int(at + shift - text.start)]"
    )
    boundaries = f"concat(array({low} - 1), filter(sequence({low}, {high} - 1), at -> {is_mismatch}), array({high}))"
    max_mismatches = f"IF(item.n_words < {seeds.window}, 0, {seeds.substitutions})"
    min_words = f"greatest(least(item.n_words, {seeds.window}), {seeds.min_item_words})"
    span = f"struct(stop + 1 AS low, stops[least(i + {max_mismatches} + 1, size(stops) - 1)] AS high)"
    return let(
        "stops",
        boundaries,
        f"filter(transform(stops, (stop, i) -> {span}), s -> s.high - s.low >= {min_words})",
    )
