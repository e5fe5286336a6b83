"""A bounded-size Bloom filter that drops most unmatched rows before a join.

The exact join still runs afterwards, so a saturated filter only prunes fewer rows. A hash's low bits select a 64-bit
cell, and three fields of its high bits each select one bit in that cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.frames import aggregate

# 32 MB, which keeps the false positive rate low for up to about 30 million hashes.
MAX_CELLS = 1 << 22

_HASH_SHIFTS = (58, 52, 46)


def broadcast_bloom_filter(hashes: DataFrame, expected_count: int) -> Broadcast:
    """Build and broadcast a Bloom filter over the ``hash`` column, sized for about ``expected_count`` values."""
    cells = np.zeros(min(1 << (8 * expected_count).bit_length(), MAX_CELLS), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
        for shift in _HASH_SHIFTS
    )
    cell_masks = aggregate(
        hashes, [f"hash & {len(cells) - 1} AS cell"], f"bit_or({mask_expr}) AS bits"
    ).toArrow()
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def probe(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    bits = cells.take(hashes.view(np.int64) & (len(cells) - 1))
    indices = np.flatnonzero((bits >> (hashes >> _HASH_SHIFTS[0])) & 1)
    for shift in _HASH_SHIFTS[1:]:
        indices = indices[(bits[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1]
    return indices


def may_contain(cells: Broadcast, hash_column: Column) -> Column:
    """Return a boolean column that is true where the hash may be in the filter. Hashes must not be null."""

    def passes_filter(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[probe(cells.value, hashes.to_numpy().view(np.uint64))] = True
        return pa.array(mask)

    return F.arrow_udf(passes_filter, "boolean")(hash_column)
