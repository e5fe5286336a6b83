from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hoopmart.llm import queries, repeats
from hoopmart.llm.bwt import END_MARKER, CollectionIndex
from hoopmart.llm.repeats import remove_repeats
from tests.llm.corpora import EDGE_CASE_TEXTS, count_rows, documents, generate_words


def brute_force_repeats(rows, length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                removal_mask[i : i + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                tuple(match.span() for match in re.finditer(b"x+", removal_mask)),
                deduplicated,
            )
        )
    return results


def collect_repeats(df) -> Counter:
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), bytes(deduplicated))
        for doc_id, size, spans, deduplicated in df.collect()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"ab\0\xff"), max_size=12).map(bytes),
        min_size=1,
        max_size=6,
    )
)
def test_index_matches_naive_suffix_sort(strings):
    longest_first = sorted(strings, key=len, reverse=True)
    suffixes = sorted(
        (string[offset:], string_id, string[offset - 1] if offset else END_MARKER)
        for string_id, string in enumerate(longest_first)
        for offset in range(len(string) + 1)
    )
    index = CollectionIndex.build(strings)
    assert index.bwt.tolist() == [symbol for _, _, symbol in suffixes]
    assert index.lcp.tolist() == [
        0,
        *(len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])),
        0,
    ]
    assert [suffixes[row][0] for row in index.whole_rows] == strings


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\1", bytes(7)]), max_size=5).map(b"".join),
        min_size=1,
        max_size=9,
    )
)
def test_wide_symbol_index_flags_strings_that_are_suffixes_of_others(strings):
    suffix_counts = Counter(
        string[offset:] for string in strings for offset in range(0, len(string) + 1, 8)
    )
    is_repeated = CollectionIndex.build_wide(strings).repeated_wholes()
    assert is_repeated.tolist() == [suffix_counts[string] > 1 for string in strings]


def test_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    def cut_with_collisions(splitter, df):
        return original_cut(splitter, df).withColumns(
            dict.fromkeys(("anchor", "digest"), F.expr("row_id DIV 2"))
        )

    original_cut = repeats._FragmentSplitter.cut
    monkeypatch.setattr(repeats._FragmentSplitter, "cut", cut_with_collisions)
    rows = list(enumerate(["a" * 200, "b" * 200, "c" * 200, "c" * 200]))
    assert count_rows(
        remove_repeats(documents(spark, rows)).filter("size(removed) > 0"), "doc_id"
    ).keys() == {(2,), (3,)}


@pytest.mark.parametrize(
    ("length", "max_collection"), [(200, 16_384), (200, 3), (20, 16_384)]
)
def test_remove_repeats_matches_brute_force(spark, length, max_collection):
    rng = random.Random(1)
    passage = " ".join(generate_words(1, 150))
    digits = "".join(rng.choices("0123456789", k=1000))
    texts = [
        *(
            " ".join(generate_words(10 + n, n))
            + passage[rng.randrange(300) :]
            + " ".join(generate_words(90 + n, 9))
            for n in range(40)
        ),
        *(f"{delimiter}{digits[:200]}{delimiter}" for delimiter in "ab"),
        *(f"{delimiter}{digits[200:399]}{delimiter}" for delimiter in "cd"),
        # A repeated substring split in half across two adjacent documents.
        *(digits[400:700], digits[400:550], digits[550:700]),
        *(f"{prefix}{digits[700:950]}{suffix}" for prefix, suffix in ("éé", "èè")),
        *(
            "z" * 200,
            "y" * 201,
            "ab" * 700,
            "w" * 5000,
            " ".join(generate_words(2, 40) * 3),
        ),
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_TEXTS,
        (None, passage),
        (0, digits[::-1]),
        *[(7000, " ".join(generate_words(3, 60)))] * 2,
    ]
    assert collect_repeats(
        remove_repeats(documents(spark, rows), length, max_collection)
    ) == Counter(brute_force_repeats(rows, length))


def test_removes_repeats_from_very_long_text(spark):
    long_text = " ".join(generate_words(4, 110_000))
    rows = [(1, long_text + long_text[1000:2000]), (2, long_text[300_000:600_000])]
    assert collect_repeats(remove_repeats(documents(spark, rows))) == Counter(
        brute_force_repeats(rows, 200)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    assert count_rows(queries.repeat_removal(spark, data_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeats(rows, 200)
    )
