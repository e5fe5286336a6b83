"""Compute exact token counts for texts of any length by encoding overlapping chunks and merging their counts.

Large texts are split into chunks that are encoded in separate tasks. Tokens near the edges of a chunk may differ from
those of the full text, so adjacent chunks are merged at a shared token boundary within their overlap. The boundary must
be provably stable: no text on one side can change the tokens on the other. If any overlap has no such boundary, the
text is retried with larger overlaps until, in the worst case, it is a single chunk.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hoopmart.functions.text import let
from hoopmart.llm import arrays
from hoopmart.llm.corpus import Workspace, persist_result
from hoopmart.llm.encoders import Encoder, load_encoder
from hoopmart.operators.frames import aggregate, union_all

_OVERLAP_GROWTH_FACTOR = 4
_BOUNDARY_MAP_TYPE = pa.map_(pa.int64(), pa.int64())


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    chunk_bytes: int = 32_768,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Count the tokens in each row's ``text``, returning ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks``.

    ``tokenizer`` is the path of a SentencePiece ``.model`` file or a ``.json`` file for the ``tokenizers`` library. It
    is read on the driver and broadcast to the executors. The count equals the length of the library's encoding of the
    full text, without added special tokens, truncation or padding.

    A null text is treated as empty, and invalid UTF-8 is counted as replacement characters. Ids are passed through, so
    they may be null or duplicated. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 < overlap_bytes <= chunk_bytes:
        raise ValueError("overlap_bytes must be positive and at most chunk_bytes")
    spark = documents.sparkSession
    path = Path(tokenizer)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"suffix": path.suffix, "content": path.read_bytes()}
    )
    utf8_expr = "CAST(make_valid_utf8(coalesce(text, '')) AS binary) AS bytes"
    texts_df = documents.selectExpr("CAST(doc_id AS bigint) AS doc_id", utf8_expr)
    needs_chunking = f"length(bytes) > {chunk_bytes + overlap_bytes}"

    with Workspace(spark) as workspace:
        large_texts_df = texts_df.filter(needs_chunking).selectExpr(
            "*", "monotonically_increasing_id() AS text_id"
        )
        pending_df, completed_dfs = workspace.stage(large_texts_df), []
        for attempt in count():
            overlap = overlap_bytes * _OVERLAP_GROWTH_FACTOR**attempt
            chunks_df = workspace.stage(
                _encode_chunks(
                    pending_df, tokenizer_broadcast, max(chunk_bytes, overlap), overlap
                )
            )
            counts_df, metrics = workspace.stage_measured(
                _merge_chunk_counts(chunks_df), failed="count_if(n_tokens IS NULL)"
            )
            completed_dfs.append(
                counts_df.filter("n_tokens IS NOT NULL").drop("text_id")
            )
            if not metrics["failed"]:
                break
            pending_df = workspace.stage(
                pending_df.join(
                    counts_df.filter("n_tokens IS NULL"), "text_id", "left_semi"
                )
            )
        return _count_unchunked(
            texts_df.filter(f"NOT {needs_chunking}"), tokenizer_broadcast
        ).unionByName(persist_result(union_all(completed_dfs)))


def _get_encoder(tokenizer_broadcast: Broadcast) -> Encoder:
    """Return the encoder, caching it in the broadcast value.

    Python workers reuse broadcast values across tasks, so each worker parses the vocabulary only once.
    """
    payload = tokenizer_broadcast.value
    if "encoder" not in payload:
        payload["encoder"] = load_encoder(payload["suffix"], payload["content"])
    return payload["encoder"]


def _count_unchunked(texts_df: DataFrame, tokenizer_broadcast: Broadcast) -> DataFrame:
    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "bytes"):
            values = batch["bytes"].to_pylist()
            counts = _get_encoder(tokenizer_broadcast).counts(
                [value.decode() for value in values]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": list(map(len, values)),
                    "n_tokens": counts,
                }
            )

    counts_df = texts_df.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return counts_df.selectExpr("*", "1L AS n_chunks")


def _encode_chunks(
    texts_df: DataFrame, tokenizer_broadcast: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Split texts into overlapping chunks and encode each chunk.

    ``total`` is the chunk's token count. ``head`` and ``tail`` cover its two overlaps, mapping the byte offset of each
    stable boundary to the number of tokens before it in the chunk.
    """

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "bytes"):
            totals, heads, tails = zip(
                *(
                    _encode_chunk(
                        _get_encoder(tokenizer_broadcast),
                        chunk,
                        chunk_index * stride,
                        stride,
                        overlap,
                    )
                    for chunk_index, chunk in zip(
                        batch["number"].to_pylist(), batch["bytes"].to_pylist()
                    )
                )
            )
            token_columns = {
                "total": list(totals),
                "head": pa.array(heads, _BOUNDARY_MAP_TYPE),
                "tail": pa.array(tails, _BOUNDARY_MAP_TYPE),
            }
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in batch.schema.names[:-1]},
                    **token_columns,
                }
            )

    starts_expr = (
        f"sequence(0L, greatest(length(whole) - {overlap + 1}L, 0), {stride}L)"
    )
    substring_expr = (
        f"substring(whole, int(at + 1), int(least({stride + overlap}L, length(whole))))"
    )
    chunks_expr = let(
        "whole", "bytes", f"transform({starts_expr}, at -> {substring_expr})"
    )
    chunks_df = texts_df.selectExpr(
        "text_id", "doc_id", "bigint(length(bytes)) AS n_bytes", "bytes"
    )
    chunks_df = chunks_df.selectExpr(
        "text_id", "doc_id", "n_bytes", f"posexplode({chunks_expr}) AS (number, bytes)"
    )
    schema = """text_id bigint, doc_id bigint, n_bytes bigint, number int,
        total bigint, head map<bigint, bigint>, tail map<bigint, bigint>"""
    return chunks_df.repartition("text_id", "number").mapInArrow(
        encode_partition, schema
    )


def _encode_chunk(
    encoder: Encoder, chunk: bytes, start: int, stride: int, overlap: int
) -> tuple[int, list, list]:
    # A chunk may start mid-character. Skip the UTF-8 continuation bytes, as the previous chunk has the full character.
    skipped_bytes = (
        next(
            (offset for offset, byte in enumerate(chunk[:4]) if byte & 0xC0 != 0x80), 0
        )
        if start
        else 0
    )
    text = chunk[skipped_bytes:].decode(errors="replace")
    head_chars = len(chunk[skipped_bytes:overlap].decode(errors="replace"))
    tail_chars = len(chunk[stride:].decode(errors="replace"))
    total_tokens, boundaries = encoder.stable_boundaries(text, head_chars, tail_chars)
    head = [
        (skipped_bytes + len(text[:offset].encode()), n_tokens)
        for offset, n_tokens in boundaries
        if offset <= head_chars
    ]
    tail_start = max(len(text) - tail_chars, 0)
    tail_byte_offset = skipped_bytes + len(text[:tail_start].encode())
    tail = [
        (tail_byte_offset + len(text[tail_start:offset].encode()), n_tokens)
        for offset, n_tokens in boundaries
        if offset >= tail_start
    ]
    return (
        total_tokens,
        [(start + offset, n_tokens) for offset, n_tokens in head if offset < overlap],
        [(start + offset, n_tokens) for offset, n_tokens in tail if offset >= stride],
    )


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Return each text's token count, or null if two adjacent chunks share no stable boundary.

    Each overlap is deduplicated by dropping the left chunk's tokens after the boundary and the right chunk's before it.
    """
    left_df = chunks_df.selectExpr(
        "text_id", "number + 1 AS number", "total AS left_total", "tail AS left_tail"
    )
    chunk_pairs_df = chunks_df.join(left_df, ["text_id", "number"], "left").selectExpr(
        "*",
        "array_min(array_intersect(map_keys(left_tail), map_keys(head))) AS boundary",
    )
    overlap_tokens_expr = "left_total - try_element_at(left_tail, boundary) + try_element_at(head, boundary)"
    return aggregate(
        chunk_pairs_df,
        ["text_id", "doc_id", "n_bytes"],
        f"IF(count(boundary) = count(*) - 1, sum(total - coalesce({overlap_tokens_expr}, 0)), NULL) AS n_tokens",
        "count(*) AS n_chunks",
    )
