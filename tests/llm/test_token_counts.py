from __future__ import annotations

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hoopmart.llm import queries
from hoopmart.llm.token_counts import count_tokens, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows,
    documents,
    generate_words,
    with_broken_utf8,
)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def count_tokens_unchunked(name: str, rows) -> Counter:
    if name.endswith(".model"):
        tokenizer, options = SentencePieceProcessor(model_file=tokenizer_path(name)), {}
    else:
        tokenizer, options = Tokenizer.from_file(tokenizer_path(name)), {
            "add_special_tokens": False
        }
    return Counter(
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", **options)),
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_unchunked_counts(spark, name):
    # Generate random texts so that edge-case characters fall on chunk boundaries.
    rng = random.Random(1)
    fragments = [
        *generate_words(1, 9),
        " ",
        " ",
        " " * 21,
        "\n\n",
        "😀",
        "漢字",
        "e\u0301",
        "'ll",
        "1234",
        "===",
    ]
    fragments += ["</s>", "<|endoftext|>", "▁"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(2_000))) for _ in range(40)
    ]
    repetitive_texts = [
        "a" * 3_001,
        " " * 3_000,
        "ab" * 2_000,
        "😀" * 999,
        f"{random_texts[0]}{'=' * 900}{random_texts[1]}",
    ]
    rows = [
        *enumerate([*random_texts, *repetitive_texts]),
        *EDGE_CASE_TEXTS,
        (None, random_texts[2]),
        (0, random_texts[0]),
        (0, random_texts[3]),
    ]
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_path(name), chunk_bytes=301, overlap_bytes=150
    )
    assert count_rows(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == count_tokens_unchunked(name, rows)
    assert counts_df.filter("n_chunks > 10").count() > 10


def test_chunks_long_texts_and_widens_overlap_only_where_needed(spark):
    long_text = " ".join(generate_words(2, 150_000))
    rows = [
        (1, long_text),
        (2, "x " * 16_300 + "a" * 600 + " x" * 20_000),
        (3, "a" * 70_000),
    ]
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_path(SENTENCEPIECE_MODEL)
    )
    assert count_rows(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == count_tokens_unchunked(SENTENCEPIECE_MODEL, rows)
    assert count_rows(counts_df, "doc_id", "n_chunks").keys() == {
        (1, len(long_text.encode()) // 32_768 + 1),
        (2, 3),
        (3, 1),
    }


def test_invalid_utf8_is_counted_as_replacement_character(spark):
    counts_df = count_tokens(
        with_broken_utf8(documents(spark, [(1, "text")])),
        tokenizer_path(SENTENCEPIECE_MODEL),
    )
    assert count_rows(counts_df.drop("n_chunks")) == count_tokens_unchunked(
        SENTENCEPIECE_MODEL, [(1, "text \ufffd")]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_path(SENTENCEPIECE_MODEL)).count()
        == 0
    )


def test_query_matches_sentencepiece(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (*row, row[2] > 4096)
        for row in count_tokens_unchunked(SENTENCEPIECE_MODEL, rows)
    )
    assert count_rows(queries.token_counts(spark, data_dir)) == expected
