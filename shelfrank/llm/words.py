"""Vectorized word tokenization and hashing over the bytes of a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from shelfrank.llm.rows import with_arrow_columns

SPACE = ord(" ")
# An odd multiplier for rolling hashes, followed by the two SplitMix64 finalizer multipliers.
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def _build_translation_table(word_chars: set[str]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII outside ``word_chars`` to spaces."""
    return bytes(
        byte if byte > 127 or chr(byte) in word_chars else SPACE
        for byte in bytes(range(256)).lower()
    )


# Translation tables that define the word characters. Non-ASCII characters are always included.
NON_WHITESPACE = _build_translation_table(
    set(map(chr, range(128))) - set(string.whitespace)
)
LETTERS_AND_DIGITS = _build_translation_table(
    set(string.ascii_lowercase + string.digits)
)
LETTERS = _build_translation_table(set(string.ascii_lowercase))


@dataclass(frozen=True)
class WordBatch:
    """A tokenized batch of texts. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``.

    ``data`` holds the concatenated texts, each surrounded by spaces. ``starts`` and ``ends`` are the byte offsets
    of the words in it, and ``text_starts`` are those of the texts.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed eight bytes at a time."""
        sizes = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(prefixes ^ sizes.astype(np.uint64) * ROLLING_HASH_BASE)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            blocks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ blocks)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow string array."""
        sizes = self.ends[indices] - self.starts[indices]
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        word_bytes = self.data[concat_ranges(self.starts[indices], sizes)]
        return pa.StringArray.from_buffers(
            len(indices), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )


def split_words(texts: pa.Array, byte_table: bytes) -> WordBatch:
    """Lowercase A-Z and split texts into maximal runs of the word characters defined by ``byte_table``."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    data = np.frombuffer(
        b" ".join([b"", *encoded, b" " * 8]).translate(byte_table), np.uint8
    )
    text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return WordBatch(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def split_unicode_words(texts: pa.Array, byte_table: bytes) -> WordBatch:
    """Like :func:`split_words`, but lowercase all scripts and keep only letters and marks outside ASCII."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\x00-\x7F]+", " "),
        byte_table,
    )


def with_word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, the number of words delimited by ASCII whitespace."""
    return with_arrow_columns(
        docs,
        "n_words long",
        lambda texts: [split_words(texts, NON_WHITESPACE).counts()],
        text_col,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def to_list_column(arrays: list[np.ndarray]) -> pa.Array:
    """Convert one or more arrays to an Arrow list column with one row per array."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays)
    )
