"""Vectorised executor-side helpers to convert Arrow batches to byte buffers and compute 64-bit word and span hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time, so that its temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random odd 64-bit multipliers, deterministic for a given seed."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * _GOLDEN_RATIO_64
    ) | np.uint64(1)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of consecutive groups."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any key differs from its previous value, including the first index."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Group consecutive values into an Arrow list array with the given list sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )


def iter_slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return (offset, length) for consecutive row slices with about ``SLICE_BYTES`` of text. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = find_run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES)
    return zip(starts.tolist(), np.diff(starts, append=len(sizes)).tolist())


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset, length in iter_slice_bounds(batch[column]):
            yield batch.slice(offset, length)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one byte buffer of newline-terminated texts, and their offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    offsets = np.cumsum([0, *(len(value) + 1 for value in values)])
    return np.frombuffer(b"\n".join([*values, b"\n" * 8]), np.uint8), offsets


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes starting at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each span of a buffer from ``concat_text_bytes``. Spans must be non-empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    chunk_counts = (lengths + 7) >> 3
    span_idx, chunk_idx = expand_group_indices(chunk_counts)
    remaining = lengths[span_idx] - 8 * chunk_idx
    chunks = (
        sliding_uint64_view(data)[starts[span_idx] + 8 * chunk_idx]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    salted = chunks + remaining.astype(np.uint64) * generate_odd_multipliers(1, seed)
    return np.add.reduceat(mix64(salted), np.cumsum(chunk_counts) - chunk_counts)


def hash_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word (a maximal run of bytes selected by ``word_mask``) and the word count per text."""
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return hash_spans(data, starts, ends - starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def hash_word_patterns(
    word_hashes: np.ndarray, offsets: Iterable[int], seed: int = 0
) -> np.ndarray:
    """Combine the word hashes at the given relative offsets, for every position where all offsets are in bounds."""
    offsets = list(offsets)
    combined = np.zeros(max(len(word_hashes) - offsets[-1], 0), np.uint64)
    for offset, multiplier in zip(
        offsets, generate_odd_multipliers(len(offsets), seed)
    ):
        combined += word_hashes[offset : offset + len(combined)] * multiplier
    return mix64(combined)
