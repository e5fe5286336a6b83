"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

This is the BCR construction with LCP values (Bauer, Cox, Rosone and Sciortino, 2012). Each step extends the most
recently inserted suffix of every string by one symbol, and merges the extended suffixes into both arrays in one
sequential pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

END_MARKER = -1


@dataclass(frozen=True)
class CollectionIndex:
    """A BWT index with one row per suffix of each string, in sorted order. Each string has its own end marker.

    ``bwt`` holds the symbol preceding each suffix. ``lcp`` holds each suffix's common prefix length with the previous
    row, plus one trailing zero. ``whole_rows`` maps each string to the row of its full-length suffix.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    whole_rows: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, strings: Sequence[bytes]) -> CollectionIndex:
        """Index at least one string. The cost is the total length times half the average length, so keep them short."""
        lengths = np.array([len(string) for string in strings])
        return cls._of_symbols(_to_padded_matrix(strings, lengths.max()), lengths)

    @classmethod
    def build_wide(cls, strings: Sequence[bytes]) -> CollectionIndex:
        """Index with 8-byte symbols. This is much cheaper than ``build``, but only finds 8-byte-aligned matches.

        Each string is terminated with a 0x01 byte before zero-padding, so that distinct strings stay distinct.
        """
        lengths = np.array([len(string) // 8 + 1 for string in strings])
        words = _to_padded_matrix(
            [string + b"\1" for string in strings], 8 * lengths.max()
        ).view(np.uint64)
        alphabet, symbols = np.unique(words, return_inverse=True)
        symbols = symbols.reshape(words.shape).astype(
            np.min_scalar_type(2 * len(alphabet))
        )
        # Use a separate alphabet for final symbols, so that a string cannot match the prefix of a longer one.
        symbols[np.arange(len(strings)), lengths - 1] += len(alphabet)
        return cls._of_symbols(symbols, lengths)

    @classmethod
    def _of_symbols(cls, symbols: np.ndarray, lengths: np.ndarray) -> CollectionIndex:
        width = symbols.shape[1]
        longest_first = np.argsort(-lengths, kind="stable")
        # Column c holds the symbol before position c. A string becomes active at c = its length, so all finish at c = 0.
        columns = np.pad(symbols[longest_first], ((0, 0), (1, 0))).T.copy()
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(width + 1), side="right"
        )

        bwt = np.empty(0, symbols.dtype)
        lcp = np.zeros(1, np.min_scalar_type(width + 1))
        rows = string_ids = np.empty(0, np.intp)
        for column in range(width, -1, -1):
            markers = np.arange(len(rows), active_counts[column])
            order, ranks, prev_lcp, next_lcp = _extend_suffixes(bwt, lcp, rows)
            extended_rows = ranks + active_counts[column]
            rows = np.concatenate([markers, extended_rows])
            string_ids = np.concatenate([markers, string_ids[order]])
            bwt, lcp = _insert_empty_rows(bwt, lcp, rows)
            bwt[rows] = columns[column][string_ids]
            lcp[extended_rows + 1] = next_lcp
            lcp[extended_rows] = prev_lcp

        bwt = bwt.astype(np.promote_types(bwt.dtype, np.int8))
        bwt[rows] = END_MARKER
        whole_rows = np.empty_like(rows)
        whole_rows[longest_first[string_ids]] = rows
        return cls(bwt, lcp, whole_rows, lengths)

    def repeated_starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index and offset of each substring of this length that is repeated in the collection."""
        is_repeated = np.maximum(self.lcp[:-1], self.lcp[1:]) >= length
        next_row = np.argsort(self.bwt, kind="stable")
        repeat_mask = np.zeros(
            (len(self.lengths), max(self.lengths.max() - length + 1, 0)), bool
        )
        rows = self.whole_rows
        for offset in range(repeat_mask.shape[1]):
            repeat_mask[:, offset] = is_repeated[rows] & (
                offset + length <= self.lengths
            )
            rows = next_row[rows]
        return np.nonzero(repeat_mask)

    def repeated_wholes(self) -> np.ndarray:
        """Return a mask of the strings that also occur in full elsewhere in the collection."""
        return (
            np.maximum(self.lcp[self.whole_rows], self.lcp[self.whole_rows + 1])
            >= self.lengths
        )


def _to_padded_matrix(strings: Sequence[bytes], width: int) -> np.ndarray:
    padded = b"".join(string.ljust(width, b"\0") for string in strings)
    return np.frombuffer(padded, np.uint8).reshape(len(strings), width)


def _extend_suffixes(
    bwt: np.ndarray, lcp: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Extend each suffix in ``rows`` by prepending its BWT symbol. ``rows`` must be in ascending order.

    Return the sort order of the extended suffixes and, in that order, their ranks and their LCP values with the
    previous and next suffixes. Those neighbours come from the nearest rows with the same symbol.
    """
    if not len(rows):
        return rows, rows, rows, rows
    sorted_rows = np.argsort(bwt, kind="stable")
    is_active = np.zeros(len(bwt), bool)
    is_active[rows] = True
    symbols = bwt[rows]
    order = np.argsort(symbols, kind="stable")
    ranks = np.empty_like(rows)
    ranks[order] = np.flatnonzero(is_active.take(sorted_rows))
    prev_rows = sorted_rows.take(ranks - 1, mode="clip")
    next_rows = sorted_rows.take(ranks + 1, mode="clip")
    prev_lcp = _compute_extended_lcp(
        lcp, np.where(bwt[prev_rows] == symbols, prev_rows, rows), rows
    )
    next_lcp = _compute_extended_lcp(
        lcp, rows, np.where(bwt[next_rows] == symbols, next_rows, rows)
    )
    return order, ranks[order], prev_lcp[order], next_lcp[order]


def _compute_extended_lcp(
    lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of rows plus one, or zero where both are the same row."""
    # In descending order, ``reduceat`` skips the gaps between the ranges instead of scanning them.
    bounds = np.empty(2 * len(start_rows), np.intp)
    bounds[0::2], bounds[1::2] = start_rows[::-1] + 1, end_rows[::-1] + 1
    return np.where(
        start_rows < end_rows, np.minimum.reduceat(lcp, bounds)[-2::-2] + 1, 0
    )


def _insert_empty_rows(
    bwt: np.ndarray, lcp: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Copy both arrays sequentially, inserting zeros at the output positions in ``rows``."""
    is_existing = np.ones(len(lcp) + len(rows), bool)
    is_existing[rows] = False
    new_bwt = np.zeros(len(is_existing) - 1, bwt.dtype)
    new_lcp = np.zeros(len(is_existing), lcp.dtype)
    new_bwt[is_existing[:-1]] = bwt
    new_lcp[is_existing] = lcp
    return new_bwt, new_lcp
