"""A common interface for SentencePiece and Hugging Face tokenizers, each with its own boundary stability check."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Protocol

# Splitting text can change how nearby characters are normalised or tokenized, so ignore boundaries this near a split.
_GUARD_CHARS = 16


class Encoder(Protocol):
    def counts(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""

    def stable_boundaries(
        self, text: str, head: int, tail: int
    ) -> tuple[int, list[tuple[int, int]]]:
        """Return the token count and the stable boundaries in the first ``head`` or last ``tail`` characters, each as
        (character offset, number of preceding tokens)."""


def load_encoder(suffix: str, content: bytes) -> Encoder:
    if suffix not in _ENCODERS_BY_SUFFIX:
        raise ValueError(
            f"a tokenizer file must end in one of {', '.join(_ENCODERS_BY_SUFFIX)}"
        )
    return _ENCODERS_BY_SUFFIX[suffix](content)


class SentencePieceEncoder:
    """SentencePiece encoder. Tokens are vocabulary pieces, so a boundary is stable if no piece could span it."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=content)
        self._pieces = set(self._model.id_to_piece(list(range(len(self._model)))))
        self._reach = max(map(len, self._pieces))

    def counts(self, texts: list[str]) -> list[int]:
        return [len(self._model.encode(text)) for text in texts]

    def stable_boundaries(
        self, text: str, head: int, tail: int
    ) -> tuple[int, list[tuple[int, int]]]:
        encoding = self._model.encode_as_offset_mapping(text)
        candidates = _iter_inner_boundaries(
            encoding["offsets"], len(text), head, tail, _GUARD_CHARS + self._reach
        )
        return len(encoding["ids"]), [
            (offset, idx)
            for offset, idx in candidates
            if self._is_stable(encoding, idx)
        ]

    def _is_stable(self, encoding: dict, token_idx: int) -> bool:
        left_context = "".join(
            encoding["pieces"][max(token_idx - self._reach, 0) : token_idx]
        )
        right_context = "".join(encoding["pieces"][token_idx : token_idx + self._reach])
        return not any(
            left_context[-left_chars:] + right_context[:right_chars] in self._pieces
            for left_chars in range(1, self._reach)
            for right_chars in range(1, self._reach - left_chars + 1)
        )


class HuggingFaceEncoder:
    """Encoder backed by ``tokenizers``. Pre-tokens are encoded independently, so boundaries between them are stable."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._reach = max(
            (
                len(token.content)
                for token in self._model.get_added_tokens_decoder().values()
            ),
            default=0,
        )

    def counts(self, texts: list[str]) -> list[int]:
        return [
            len(self._model.encode(text, add_special_tokens=False)) for text in texts
        ]

    def stable_boundaries(
        self, text: str, head: int, tail: int
    ) -> tuple[int, list[tuple[int, int]]]:
        encoding = self._model.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        candidates = _iter_inner_boundaries(
            encoding.offsets, len(text), head, tail, _GUARD_CHARS + self._reach
        )
        return len(word_ids), [
            (offset, idx)
            for offset, idx in candidates
            if word_ids[idx - 1] != word_ids[idx]
        ]


def _iter_inner_boundaries(
    offsets: Sequence[tuple[int, int]],
    text_length: int,
    head: int,
    tail: int,
    margin: int,
) -> Iterator[tuple[int, int]]:
    """Yield (offset, index) for head and tail tokens that start a new character at least ``margin`` from either end."""
    for token_idx in range(1, len(offsets)):
        offset = offsets[token_idx][0]
        if (
            offset <= head or offset >= text_length - tail
        ) and margin <= offset <= text_length - margin:
            previous_start, previous_end = offsets[token_idx - 1]
            if previous_start < offset and previous_end <= offset:
                yield offset, token_idx


_ENCODERS_BY_SUFFIX = {".model": SentencePieceEncoder, ".json": HuggingFaceEncoder}
