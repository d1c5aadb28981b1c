"""Exact token counts for texts of any length, tokenizing one bounded chunk at a time.

Splitting a text changes the tokens near the boundary, so chunks overlap and are joined at a *seam*: a token that
both chunks produce at the same offsets, away from either boundary. This is exact for both tokenizer types:

- Byte-pair encoding of the whole text (SentencePiece): a token sequence is the encoding of its text if and only if
  each adjacent pair is the encoding of its own text. Around a shared token, every pair comes from a single chunk.
- Encoding after pre-tokenization (``tokenizers``): words are split from left to right and encoded
  independently, so the chunks agree from their first shared word start. Only word starts can be seams.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from shelfrank.llm.rows import with_arrow_columns

# Normalization can change up to this many characters at a chunk boundary.
_EDGE_CHARS = 8
_OVERLAP_GROWTH_FACTOR = 4


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def with_token_counts(
    docs: DataFrame,
    tokenizer: str | Path,
    *,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the token count of the whole text without added special tokens, and ``n_chunks``.

    ``tokenizer`` is a ``tokenizers`` file (.json) or a SentencePiece BPE model (.model). It is serialized with
    the tasks, so executors need no local copy. If two chunks cannot be aligned, the overlap is increased, and
    as a last resort the chunk size. A null or empty text counts as one chunk with no tokens.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    path = Path(tokenizer)
    if path.suffix not in _ENCODERS:
        raise ValueError(
            f"{path.name} is none of the tokenizer files {sorted(_ENCODERS)}"
        )

    def count_batch(encoder: _Encoder, texts: pa.Array) -> list:
        return list(
            zip(
                *(
                    _count_tokens(encoder, text, chunk_chars, overlap_chars)
                    for text in texts.to_pylist()
                )
            )
        )

    load_encoder = partial(_ENCODERS[path.suffix], path.read_bytes())
    return with_arrow_columns(
        docs, "n_tokens long, n_chunks int", count_batch, text_col, setup=load_encoder
    )


@dataclass(frozen=True)
class _Chunk:
    """The tokens of ``text[start:end]``, with their chunk-relative offsets and word indices."""

    start: int
    end: int
    ids: list[int]
    offsets: list[tuple[int, int]]
    words: list[int] | range

    def seams(
        self, token_indices: range, low: int, high: int
    ) -> Iterator[tuple[tuple[int, int, int], int]]:
        """Yield ``(start, end, id), index`` for each given token that starts a word and lies in ``[low, high]``."""
        for index in token_indices:
            start, end = self.offsets[index]
            if (
                low <= self.start + start < self.start + end <= high
                and self.words[index] != self.words[index - 1]
            ):
                yield (self.start + start, self.start + end, self.ids[index]), index


class _SentencePieceEncoder:
    def __init__(self, model_bytes: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self.margin = _EDGE_CHARS

    def count(self, text: str) -> int:
        return len(self.model.encode(text))

    def encode(self, text: str, start: int, end: int) -> _Chunk:
        tokens = self.model.encode_as_offset_mapping(text[start:end])
        return _Chunk(
            start, end, tokens["ids"], tokens["offsets"], range(len(tokens["ids"]))
        )


class _HuggingFaceEncoder:
    def __init__(self, model_bytes: bytes):
        self.model = tokenizers.Tokenizer.from_buffer(model_bytes)
        self.model.no_truncation()
        self.model.no_padding()
        added_tokens = self.model.get_added_tokens_decoder().values()
        self.margin = _EDGE_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def count(self, text: str) -> int:
        return len(self.model.encode(text, add_special_tokens=False))

    def encode(self, text: str, start: int, end: int) -> _Chunk:
        tokens = self.model.encode(text[start:end], add_special_tokens=False)
        return _Chunk(start, end, tokens.ids, tokens.offsets, tokens.word_ids)


_Encoder = _SentencePieceEncoder | _HuggingFaceEncoder
_ENCODERS = {".model": _SentencePieceEncoder, ".json": _HuggingFaceEncoder}


def _count_tokens(
    encoder: _Encoder, text: str, chunk_chars: int, overlap: int
) -> tuple[int, int]:
    """Return the token and chunk counts. ``total`` counts all tokens before index ``first_idx`` of ``left``."""
    if len(text) <= chunk_chars:
        return encoder.count(text), 1
    left = encoder.encode(text, 0, chunk_chars)
    first_idx = 0
    total = 0
    n_chunks = 1
    while left.end < len(text):
        alignment = _align_next_chunk(
            encoder, text, left, first_idx, chunk_chars, overlap
        )
        if alignment is None:
            return _count_tokens(
                encoder, text, _OVERLAP_GROWTH_FACTOR * chunk_chars, overlap
            )
        right, left_idx, right_idx = alignment
        left, first_idx, total, n_chunks = (
            right,
            right_idx,
            total + left_idx - first_idx,
            n_chunks + 1,
        )
    return total + len(left.ids) - first_idx, n_chunks


def _align_next_chunk(
    encoder: _Encoder,
    text: str,
    left: _Chunk,
    first_idx: int,
    chunk_chars: int,
    overlap: int,
) -> tuple[_Chunk, int, int] | None:
    """Return the next chunk and the seam's index in each chunk, or None if no overlap up to a full chunk has a seam."""
    while overlap <= chunk_chars:
        # Start on a token boundary to keep both chunks aligned within a long run of one repeated character.
        tail = len(left.ids)
        while (
            tail > first_idx
            and left.start + left.offsets[tail - 1][0] >= left.end - overlap
        ):
            tail -= 1
        start = (
            left.start + left.offsets[tail][0]
            if tail < len(left.ids)
            else left.end - overlap
        )
        right = encoder.encode(text, start, left.end + chunk_chars)
        low = start + encoder.margin
        high = left.end - encoder.margin
        left_candidates = dict(left.seams(range(tail, len(left.ids)), low, high))
        for token, right_idx in right.seams(range(1, len(right.ids)), low, high):
            if token in left_candidates:
                return right, left_candidates[token], right_idx
        overlap *= _OVERLAP_GROWTH_FACTOR
    return None
