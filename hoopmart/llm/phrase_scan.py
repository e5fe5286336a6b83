"""Task-side logic for one step of the cyclic scan: find and count the phrases that have active counters."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopmart.llm import arrays

# Sentinel step for a phrase that has not reached the frequency threshold.
NEVER_FREQUENT = 255
COUNTER_SCHEMA = (
    "lang binary, phrase binary, words tinyint, opened smallint, occurrences bigint"
)

_SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{_SEGMENT_DELIMITERS}".encode(),
    f"{ascii_lowercase} {'\n' * len(_SEGMENT_DELIMITERS)}".encode(),
)
# A task aggregates and flushes its buffered phrase occurrences once it has this many.
_MAX_PENDING_PHRASES = 500_000


@dataclass(frozen=True)
class FrequentPhraseSketch:
    """Sketch of the scan step at which each phrase became frequent, stored in a power-of-two number of one-byte cells.

    Each phrase hashes to two cells, and each cell keeps the earliest step written to it. Collisions can therefore make
    a phrase appear frequent too early, but never too late, and a step never changes once read. Starting a counter
    early costs time but does not affect correctness.
    """

    stops: np.ndarray

    @classmethod
    def blank(cls, bits: int) -> FrequentPhraseSketch:
        return cls(np.full(1 << bits, NEVER_FREQUENT, np.uint8))

    @staticmethod
    def cells_of(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        mixed = arrays.mix64(hashes).view(np.int64)
        return mixed & (cells - 1), (mixed >> 32) & (cells - 1)

    def mark(self, cell_mask: np.ndarray, step: int) -> None:
        np.minimum(self.stops, step, out=self.stops, where=cell_mask)

    def frequent_from(self, hashes: np.ndarray) -> np.ndarray:
        return np.maximum(*map(self.stops.take, self.cells_of(hashes, len(self.stops))))


@dataclass(frozen=True)
class WordBatch:
    """Tokenized texts: each word with its row index, a language-specific hash and an end-of-segment flag."""

    texts: pa.Array
    rows: np.ndarray
    hashes: np.ndarray
    ends_piece: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lang_hashes: pa.Array) -> WordBatch:
        data, offsets = arrays.concat_text_bytes(texts)
        normalized = data.tobytes().translate(_NORMALIZATION_TABLE)
        data = np.frombuffer(normalized, np.uint8)
        is_delimiter = data == ord("\n")
        boundaries = np.flatnonzero(
            np.diff(is_delimiter | (data == ord(" ")), prepend=True)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        follows_delimiter = np.zeros(len(starts) + 1, bool)
        follows_delimiter[np.searchsorted(starts, np.flatnonzero(is_delimiter))] = True
        buffers = [
            None,
            pa.py_buffer(np.cumsum(np.append(0, lengths))),
            pa.py_buffer(normalized.translate(None, b" \n")),
        ]
        hashes = (
            arrays.hash_spans(data, starts, lengths)
            + lang_hashes.to_numpy().view(np.uint64)[rows]
        )
        return cls(
            pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
            rows,
            hashes,
            follows_delimiter[1:],
        )

    def phrases(self, starts: np.ndarray, length: int) -> pa.Array:
        words = (self.texts.take(starts + offset) for offset in range(length))
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()))


@dataclass(frozen=True)
class ShardScan:
    """Shard scan at zero-based step ``number``. A counter is active for ``shards`` steps, so it sees each text once."""

    number: int
    shards: int
    max_words: int

    def count(
        self, batches: Iterable[pa.RecordBatch], sketch: FrequentPhraseSketch
    ) -> Iterator[pa.RecordBatch]:
        """Count phrases in (``lang``, ``lang_hash``, ``text``) batches and yield ``COUNTER_SCHEMA`` batches."""
        pending, num_pending = [], 0
        for batch in arrays.split_batches(batches):
            for occurrences in self._sightings(batch, sketch):
                pending.append(occurrences)
                num_pending += len(occurrences)
            if num_pending >= _MAX_PENDING_PHRASES:
                yield from _aggregate_phrase_counts(pending)
                pending, num_pending = [], 0
        if pending:
            yield from _aggregate_phrase_counts(pending)

    def _sightings(
        self, batch: pa.RecordBatch, sketch: FrequentPhraseSketch
    ) -> Iterator[pa.Table]:
        """Yield occurrences of phrases with active counters, extending them only where both subphrases are frequent."""
        words = WordBatch.of(batch["text"], batch["lang_hash"])
        starts = np.arange(len(words.rows))
        hashes = np.zeros(len(starts), np.uint64)
        opened_at = np.zeros(len(starts), np.uint8)
        for length, multiplier in enumerate(
            _get_position_multipliers(self.max_words), 1
        ):
            active = np.flatnonzero(opened_at >= max(self.number - self.shards + 1, 0))
            if len(active):
                yield pa.table(
                    {
                        "lang": batch["lang"].take(words.rows[starts[active]]),
                        "phrase": words.phrases(starts[active], length).cast(
                            pa.binary()
                        ),
                        "words": np.full(len(active), length, np.int8),
                        "opened": opened_at[active].astype(np.int16),
                    }
                )
            last_idx = starts + length - 1
            hashes = hashes + words.hashes[last_idx] * multiplier
            frequent_at = np.maximum(opened_at, sketch.frequent_from(hashes))
            both_frequent_at = np.maximum(frequent_at[:-1], frequent_at[1:])
            extendable = np.flatnonzero(
                (both_frequent_at <= self.number)
                & (np.diff(starts) == 1)
                & ~words.ends_piece[last_idx[:-1]]
            )
            starts = starts[extendable]
            hashes = hashes[extendable]
            opened_at = both_frequent_at[extendable]


def milestone_cells(
    batches: Iterable[pa.RecordBatch], cells: int, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sketch cell indices for phrases given as ``text`` and ``lang_hash`` columns."""
    for batch in arrays.split_batches(batches):
        words = WordBatch.of(batch["text"], batch["lang_hash"])
        phrase_starts = arrays.find_run_starts(words.rows)
        positions = np.arange(len(words.rows)) - phrase_starts[words.rows]
        hashes = np.add.reduceat(
            words.hashes * _get_position_multipliers(max_words)[positions],
            phrase_starts,
        )
        yield pa.record_batch(
            {"cell": np.concatenate(FrequentPhraseSketch.cells_of(hashes, cells))}
        )


def _get_position_multipliers(max_words: int) -> np.ndarray:
    return arrays.generate_odd_multipliers(max_words, seed=1)


def _aggregate_phrase_counts(occurrences: list[pa.Table]) -> list[pa.RecordBatch]:
    """Count occurrences per phrase and add an empty-phrase row with each language's total word count."""
    key_cols = occurrences[0].column_names
    counts = (
        pa.concat_tables(occurrences)
        .group_by(key_cols, use_threads=False)
        .aggregate([([], "count_all")])
    )
    counts = counts.select([*key_cols, "count_all"]).rename_columns(
        [*key_cols, "occurrences"]
    )
    unigrams_by_lang = counts.filter(pc.equal(counts["words"], 1)).group_by(
        "lang", use_threads=False
    )
    totals = [
        {
            "lang": row["lang"],
            "phrase": b"",
            "words": 0,
            "opened": 0,
            "occurrences": row["occurrences_sum"],
        }
        for row in unigrams_by_lang.aggregate([("occurrences", "sum")]).to_pylist()
    ]
    return pa.concat_tables(
        [counts, pa.Table.from_pylist(totals, counts.schema)]
    ).to_batches(50_000)
