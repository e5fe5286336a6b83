"""Exact substring deduplication: remove long repeated passages using Burrows-Wheeler transforms of string collections.

The column-wise construction (see ``bwt``) takes one step per symbol of its longest string, so it runs on short
fragments rather than documents. Each window of ``min_bytes`` selects an *anchor*, a shorter content-defined substring,
and consecutive windows with the same anchor form a fragment. Identical windows therefore fall in fragments with the
same anchor, so Spark can partition the fragments into many small, independent collections without missing a match.

Initially only hashes are shuffled, and they only select candidates for indexing: nothing is removed unless an index
confirms a long enough common prefix. A fragment with a unique anchor has no repeats. For fragments with equal hashes,
two occurrences are indexed and the result applies to all, so a passage may have any number of copies. Distinct
fragments that share an anchor are indexed together, which gives the exact byte boundaries of their repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopmart.functions.text import let
from hoopmart.llm import arrays
from hoopmart.llm.bwt import CollectionIndex
from hoopmart.llm.corpus import ROW_KEY, Workspace, persist_result, row_key
from hoopmart.operators.frames import aggregate, join_skewed, union_all

# Anchors with few fragments are batched into collections of about this size, so the arrays fit in the CPU cache.
_FRAGMENTS_PER_COLLECTION = 384
# Bounds memory use in the worst case: in a run of one repeated byte, every window is its own fragment.
_WINDOW_BATCH_SIZE = 1 << 16
_SPAN_COLUMNS = (*ROW_KEY, "start", "length")
_SPAN_SCHEMA = "row_id bigint, row_variant int, start int, length int"
_FRAGMENT_KEY = ["anchor", "digest"]
# Not an exact count: it only needs to distinguish one copy from several.
_COPY_COUNT_EXPR = "sum(IF(extent > length, 2, 1)) AS copies"
_IS_DUPLICATE_CANDIDATE = "rivals IS NULL"


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, max_collection_size: int = 16_384
) -> DataFrame:
    """Remove all bytes covered by a substring of ``min_bytes`` that also occurs at another position in the input.

    For each row, returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed spans as ``start`` and exclusive
    ``end``, in UTF-8 bytes) and ``kept_bytes``, which is binary because a span boundary may split a character. All
    occurrences are removed, including overlapping ones in the same text. Matches never cross documents.

    Null text is treated as empty, and very long texts are searched in full. Ids do not affect matching, so they may be
    null or duplicated, and duplicate rows count as repeats of each other. Other columns are ignored, and empty input
    produces empty output.

    A skewed anchor with more than ``max_collection_size`` distinct fragments, e.g. at the boundary of a very common
    passage, is not sent to a single task. Its fragments are split into individual windows, which are indexed in pairs;
    the result is the same.
    """
    if min_bytes < 20:
        raise ValueError("min_bytes must be at least 20")
    texts = documents.selectExpr(
        "doc_id", *row_key(), "CAST(coalesce(text, '') AS binary) AS bytes"
    )
    long_texts = texts.filter(f"length(bytes) >= {min_bytes}")
    splitter = _FragmentSplitter(min_bytes, anchor_bytes=min_bytes // 2)
    with Workspace(documents.sparkSession) as workspace:
        with Workspace(documents.sparkSession) as first_pass_workspace:
            fragments = first_pass_workspace.stage(
                splitter.cut(long_texts.selectExpr("*", "0 AS start"))
            )
            shared_anchors = aggregate(fragments, ["anchor"], _COPY_COUNT_EXPR).filter(
                "copies > 1"
            )
            fragments = workspace.stage(
                join_skewed(fragments, shared_anchors, "anchor", "left_semi")
            )
        distinct_fragments = workspace.stage(_deduplicate_fragments(fragments))
        candidate_spans = union_all(
            [
                _find_anchor_collisions(distinct_fragments),
                _get_duplicate_candidates(distinct_fragments),
            ]
        )
        candidates, metrics = workspace.stage_measured(
            _with_bytes(candidate_spans, long_texts), rivals="max(rivals)"
        )

        spans = [
            _find_occurrences(
                workspace.stage(
                    _find_full_repeats(candidates.filter(_IS_DUPLICATE_CANDIDATE))
                ),
                fragments,
            ),
            _find_partial_repeats(
                candidates.filter(f"rivals <= {max_collection_size}"), splitter
            ),
        ]
        if (metrics["rivals"] or 0) > max_collection_size:
            windows = workspace.stage(
                _FragmentSplitter(min_bytes, min_bytes).cut(
                    candidates.filter(f"rivals > {max_collection_size}")
                )
            )
            candidate_pairs = _with_bytes(
                _get_duplicate_candidates(
                    workspace.stage(_deduplicate_fragments(windows))
                ),
                long_texts,
            )
            spans.append(
                _find_occurrences(
                    workspace.stage(_find_full_repeats(candidate_pairs)), windows
                )
            )
        merged_spans = persist_result(_merge_overlapping_spans(union_all(spans)))

    df = texts.join(merged_spans, list(ROW_KEY), "left")
    df = df.selectExpr("doc_id", "bytes", "coalesce(removed, array()) AS removed")
    return df.selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "removed",
        f"{_retained_bytes_expr()} AS kept_bytes",
    )


@dataclass(frozen=True)
class _FragmentSplitter:
    """Splits byte strings into fragments so that every window belongs to exactly one fragment."""

    window_bytes: int
    anchor_bytes: int

    @property
    def choices(self) -> int:
        """The number of possible anchor start positions in a window."""
        return self.window_bytes - self.anchor_bytes + 1

    def cut(self, df: DataFrame) -> DataFrame:
        """Split ``bytes`` into fragments and return the span, ``anchor`` and ``digest`` of each.

        The input ``start`` is the offset of ``bytes`` in its document. Periodic text produces consecutive identical
        fragments, which are collapsed into one row covering ``extent`` bytes.
        """
        schema = f"{_SPAN_SCHEMA}, extent int, anchor bigint, digest bigint"
        return df.select(*ROW_KEY, "start", "bytes").mapInArrow(self.fragments, schema)

    def fragments(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "bytes"):
            data, offsets = arrays.concat_text_bytes(batch["bytes"])
            for chunk_start in range(
                0, offsets[-1] - self.window_bytes, _WINDOW_BATCH_SIZE
            ):
                chunk = data[
                    chunk_start : min(
                        chunk_start + _WINDOW_BATCH_SIZE + self.window_bytes,
                        offsets[-1],
                    )
                    + 7
                ]
                rows, starts, lengths, anchors = self._fragments_of(
                    chunk, offsets - chunk_start
                )
                digests = arrays.hash_spans(chunk, starts, lengths, seed=1)
                run_starts = arrays.find_run_starts(rows, anchors, digests)
                ends = np.maximum.reduceat(starts + lengths, run_starts)
                rows = rows[run_starts]
                starts = starts[run_starts]
                starts_in_doc = (
                    starts
                    + chunk_start
                    - offsets[rows]
                    + batch["start"].to_numpy()[rows]
                )
                hashes = (
                    values[run_starts].view(np.int64) for values in (anchors, digests)
                )
                columns = [
                    *_build_span_arrays(
                        batch, rows, starts_in_doc, lengths[run_starts]
                    ),
                    (ends - starts).astype(np.int32),
                    *hashes,
                ]
                yield pa.record_batch(
                    columns, [*_SPAN_COLUMNS, "extent", *_FRAGMENT_KEY]
                )

    def _fragments_of(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each fragment's row, start, length and anchor hash. ``data`` must end with eight bytes of padding."""
        num_windows = len(data) - 7 - self.window_bytes
        first_window = np.clip(offsets[:-1], 0, num_windows)
        rows, window_idx = arrays.expand_group_indices(
            np.clip(offsets[1:] - self.window_bytes, first_window, num_windows)
            - first_window
        )
        positions = first_window[rows] + window_idx
        anchor_starts = _minimizers(data, self.choices)[positions]
        run_starts = arrays.find_run_starts(anchor_starts)
        lengths = np.diff(run_starts, append=len(positions)) + self.window_bytes - 1
        anchors = arrays.hash_spans(
            data, anchor_starts[run_starts], np.full(len(run_starts), self.anchor_bytes)
        )
        return rows[run_starts], positions[run_starts], lengths, anchors

    def shortened(self, fragments: pa.RecordBatch) -> tuple[list[bytes], int]:
        """Replace each fragment's anchor with its hash; return the shortened strings and the new window length.

        Every window contains the whole anchor, so the same windows match at the same offsets in far fewer steps.
        """
        data, offsets = arrays.concat_text_bytes(fragments["bytes"])
        anchor_offsets = _minimizers(data, self.choices)[offsets[:-1]] - offsets[:-1]
        records = zip(
            fragments["bytes"].to_pylist(),
            anchor_offsets.tolist(),
            fragments["anchor"].to_numpy(),
        )
        strings = [
            fragment[:offset]
            + anchor.tobytes()
            + fragment[offset + self.anchor_bytes :]
            for fragment, offset, anchor in records
        ]
        return strings, self.window_bytes - self.anchor_bytes + 8


def _minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the leftmost position with the lowest 8-byte hash in each sliding window of ``window_size`` positions."""
    hashes = (
        arrays.sliding_uint64_view(data) * arrays.generate_odd_multipliers(1, seed=2)
    ) >> 32
    minima = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        shift = min(width, window_size - width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        width = width + shift
    return (minima & np.uint64(0xFFFFFFFF)).view(np.int64)


def _build_span_arrays(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list:
    return [
        *(batch[name].take(rows) for name in ROW_KEY),
        starts.astype(np.int32),
        lengths.astype(np.int32),
    ]


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Deduplicate fragments by hash, keeping the location of one occurrence and, if ``copies`` > 1, of a second."""
    first_exprs = (f"first({column}) AS {column}" for column in _SPAN_COLUMNS)
    last_exprs = (f"last({column}) AS other_{column}" for column in ROW_KEY)
    return aggregate(
        fragments,
        _FRAGMENT_KEY,
        _COPY_COUNT_EXPR,
        *first_exprs,
        *last_exprs,
        "last(start + extent - length) AS other_start",
    )


def _get_duplicate_candidates(distinct_fragments: DataFrame) -> DataFrame:
    """Return two occurrences of each fragment whose hash appears more than once."""
    locations = (
        ", ".join(f"{prefix}{name} AS {name}" for name in (*ROW_KEY, "start"))
        for prefix in ("", "other_")
    )
    pair_expr = (
        f"inline(array({', '.join(f'struct({location})' for location in locations)}))"
    )
    return distinct_fragments.filter("copies > 1").selectExpr(
        *_FRAGMENT_KEY, "bigint(NULL) AS rivals", "length", pair_expr
    )


def _find_occurrences(repeated_keys: DataFrame, fragments: DataFrame) -> DataFrame:
    return fragments.join(repeated_keys, _FRAGMENT_KEY, "left_semi").selectExpr(
        *ROW_KEY, "start", "extent AS length"
    )


def _find_anchor_collisions(distinct_fragments: DataFrame) -> DataFrame:
    """Return distinct fragments that share an anchor, skipping anchors whose fragments all have duplicates."""
    anchor_stats = aggregate(
        distinct_fragments, ["anchor"], "count(*) AS rivals", "min(copies) AS fewest"
    )
    return join_skewed(
        distinct_fragments, anchor_stats.filter("rivals > 1 AND fewest = 1"), "anchor"
    )


def _with_bytes(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    spans_by_doc = aggregate(
        fragments,
        ROW_KEY,
        "collect_list(struct(anchor, digest, rivals, start, length)) AS wanted",
    )
    struct_expr = "struct(f.anchor, f.digest, f.rivals, f.start, substring(whole, f.start + 1, f.length) AS bytes)"
    fragments_expr = let("whole", "bytes", f"transform(wanted, f -> {struct_expr})")
    # Deduplicate before the join, or a duplicated row would emit its fragments once per copy.
    distinct_texts = texts.select(*ROW_KEY, "bytes").dropDuplicates(list(ROW_KEY))
    return distinct_texts.join(spans_by_doc, list(ROW_KEY)).selectExpr(
        *ROW_KEY, f"inline({fragments_expr})"
    )


def _find_full_repeats(candidate_pairs: DataFrame) -> DataFrame:
    """Return the hashes of fragments that match a prefix of another in full. A wide-symbol index is sufficient here."""

    def find_repeated_keys(collection: pa.RecordBatch) -> pa.RecordBatch:
        index = CollectionIndex.build_wide(collection["bytes"].to_pylist())
        matches = collection.select(_FRAGMENT_KEY).filter(index.repeated_wholes())
        return matches.take(
            arrays.find_run_starts(
                *(matches[name].to_numpy() for name in _FRAGMENT_KEY)
            )
        )

    return _map_collections(
        candidate_pairs.select(*_FRAGMENT_KEY, "bytes"),
        "digest",
        find_repeated_keys,
        "anchor bigint, digest bigint",
    )


def _find_partial_repeats(
    fragments: DataFrame, splitter: _FragmentSplitter
) -> DataFrame:
    """Index each collection of fragments and return the repeated spans."""

    def find_repeated_spans(collection: pa.RecordBatch) -> pa.RecordBatch:
        strings, window_bytes = splitter.shortened(collection)
        rows, offsets = CollectionIndex.build(strings).repeated_starts(window_bytes)
        run_starts = arrays.find_run_starts(rows, offsets - np.arange(len(offsets)))
        starts = collection["start"].to_numpy()[rows[run_starts]] + offsets[run_starts]
        lengths = np.diff(run_starts, append=len(rows)) + splitter.window_bytes - 1
        return pa.record_batch(
            _build_span_arrays(collection, rows[run_starts], starts, lengths),
            list(_SPAN_COLUMNS),
        )

    return _map_collections(
        fragments.select("anchor", *ROW_KEY, "start", "bytes"),
        "anchor",
        find_repeated_spans,
        _SPAN_SCHEMA,
    )


def _map_collections(
    fragments: DataFrame,
    key: str,
    search_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    partitioned = fragments.repartition(key).sortWithinPartitions(key)
    return partitioned.mapInArrow(
        lambda batches: map(search_fn, _iter_collections(batches, key)), schema
    )


def _iter_collections(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup fragments sorted by ``key`` into small batches without splitting a key across batches."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        run_starts = arrays.find_run_starts(batch[key].to_numpy())
        boundaries = run_starts[
            arrays.find_run_starts(run_starts // _FRAGMENTS_PER_COLLECTION)
        ].tolist() or [0]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )
        remainder = batch.slice(boundaries[-1])
    if remainder:
        yield remainder


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans in each document.

    With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
    """
    spans = aggregate(
        spans, ROW_KEY, "collect_set(struct(start, start + length AS end)) AS spans"
    )
    boundaries = spans.selectExpr(
        *ROW_KEY, "sort_array(spans.start) AS starts", "sort_array(spans.end) AS ends"
    )
    starts = "filter(starts, (at, i) -> i = 0 OR at > ends[i - 1])"
    ends = "filter(ends, (at, i) -> i = size(ends) - 1 OR at < starts[i + 1])"
    return boundaries.selectExpr(
        *ROW_KEY,
        f"zip_with({starts}, {ends}, (a, b) -> struct(a AS start, b AS end)) AS removed",
    )


def _retained_bytes_expr() -> str:
    gap_lambda = "(low, high) -> CAST(substring(whole, low + 1, high - low) AS string)"
    gaps_expr = f"zip_with(concat(array(0), removed.end), concat(removed.start, array(length(whole))), {gap_lambda})"
    return let("whole", "bytes", f"CAST(array_join({gaps_expr}, '') AS binary)")
