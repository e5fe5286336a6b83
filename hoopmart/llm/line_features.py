"""Language-agnostic line features: character class ratios, word statistics and repetition within the document.

Texts are processed in batches as raw bytes. Every non-ASCII character is treated as a letter.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa

from hoopmart.llm import arrays

# Each feature is quantized into this many levels so that a linear model can fit a nonlinear response to it.
FEATURE_LEVELS = 12
FEATURES = (
    *("upper", "digit", "space", "stop", "pause", "symbol", "beyond_ascii"),
    *("length", "word_length", "first_character", "last_character"),
    *(
        "doubled_words",
        "repeated_triples",
        "is_repeated",
        "document_length",
        "document_repeats",
    ),
)

_UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _SYMBOL, _BEYOND_ASCII, _LOWER, _CONTINUATION = (
    _KINDS
) = range(9)
_BYTES_BY_CHAR_CLASS = {
    _UPPER: ascii_uppercase.encode(),
    _LOWER: ascii_lowercase.encode(),
    _DIGIT: digits.encode(),
    _SPACE: whitespace.encode(),
    _STOP: b".!?",
    _PAUSE: b",;:'\"()-",
    _BEYOND_ASCII: bytes(range(0xC0, 0x100)),
    _CONTINUATION: bytes(range(0x80, 0xC0)),
}
_CHAR_CLASS_BY_BYTE = bytes(
    next(
        (
            char_class
            for char_class, class_bytes in _BYTES_BY_CHAR_CLASS.items()
            if byte in class_bytes
        ),
        _SYMBOL,
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class LineFeatures:
    """Features for the concatenated lines of a batch of texts.

    ``values`` has one row per feature, and ``characters`` holds each line's length in characters. ``counts`` holds the
    number of lines in each text, which is its number of line feeds plus one.
    """

    values: np.ndarray
    characters: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        chunks = [
            _extract_features(texts.slice(*bounds))
            for bounds in arrays.iter_slice_bounds(texts)
        ]
        if not chunks:
            return cls(
                np.empty((len(FEATURES), 0), np.uint8),
                np.empty(0, np.int64),
                np.empty(0, np.int64),
            )
        return cls(*(np.concatenate(column, axis=-1) for column in zip(*chunks)))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = arrays.concat_text_bytes(texts)
    char_classes = np.frombuffer(
        data[: offsets[-1]].tobytes().translate(_CHAR_CLASS_BY_BYTE), np.uint8
    )
    line_ends = np.flatnonzero(data[: offsets[-1]] == ord("\n"))
    line_sizes = np.diff(line_ends, prepend=-1)
    line_starts = line_ends + 1 - line_sizes
    line_counts = np.diff(np.searchsorted(line_ends, offsets))
    line_to_text = np.repeat(np.arange(len(texts)), line_counts)

    bin_indices = (
        np.repeat(np.arange(len(line_ends)) * len(_KINDS), line_sizes) + char_classes
    )
    class_counts = (
        np.bincount(bin_indices, minlength=len(line_ends) * len(_KINDS))
        .reshape(-1, len(_KINDS))
        .T
    )
    class_counts[_SPACE] -= 1
    char_counts = line_sizes - 1 - class_counts[_CONTINUATION]

    word_boundaries = np.flatnonzero(np.diff(char_classes != _SPACE, prepend=False))
    word_starts = word_boundaries[::2]
    word_ends = word_boundaries[1::2]
    cumulative_word_counts = np.searchsorted(word_starts, line_ends)
    word_counts = np.diff(cumulative_word_counts, prepend=0)
    word_to_line = np.repeat(np.arange(len(line_ends)), word_counts)
    # Salt the hashes per text so that duplicates are only detected within the same text.
    salts = arrays.generate_odd_multipliers(len(texts), seed=1)[line_to_text]
    hashes = (
        arrays.hash_spans(data, word_starts, word_ends - word_starts)
        + salts[word_to_line]
    )
    adjacent_duplicates = np.bincount(
        word_to_line[1:][hashes[1:] == hashes[:-1]], minlength=len(line_ends)
    )
    duplicate_trigrams = np.bincount(
        word_to_line[2:][
            _flag_duplicate_hashes(arrays.hash_word_patterns(hashes, range(3)))
        ],
        minlength=len(line_ends),
    )

    def sum_per_text(line_values: np.ndarray) -> np.ndarray:
        return np.bincount(line_to_text, line_values)[line_to_text]

    def get_char_class(positions: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        return np.where(
            word_counts > 0,
            np.append(char_classes[positions], _SPACE)[word_indices],
            _SPACE,
        )

    values = [
        *(
            _quantize_ratio(class_counts[char_class], char_counts)
            for char_class in range(_LOWER)
        ),
        np.log2(char_counts + 1),
        np.sqrt(8 * (char_counts - class_counts[_SPACE]) / np.maximum(word_counts, 1)),
        get_char_class(word_starts, cumulative_word_counts - word_counts),
        get_char_class(word_ends - 1, cumulative_word_counts - 1),
        _quantize_ratio(adjacent_duplicates, word_counts),
        _quantize_ratio(duplicate_trigrams, word_counts),
        _flag_duplicate_hashes(arrays.hash_spans(data, line_starts, line_sizes) + salts)
        & (word_counts > 0),
        np.log2(sum_per_text(char_counts) / 16 + 1),
        _quantize_ratio(sum_per_text(duplicate_trigrams), sum_per_text(word_counts)),
    ]
    return (
        np.minimum(values, FEATURE_LEVELS - 1).astype(np.uint8),
        char_counts,
        line_counts,
    )


def _quantize_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Quantize a ratio to a feature level. Only zero maps to level 0, and small ratios get the finest resolution."""
    return np.ceil(
        (FEATURE_LEVELS - 1) * np.sqrt(numerator / np.maximum(denominator, 1))
    )


def _flag_duplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes that equal an earlier one. Relies on dictionary codes being assigned in order of first appearance."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
