"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke 2008).

Common words such as articles are frequent in prose but rare in menus, buttons and banners. A signature combines
one of these anchor words with the chain of content words after it, so a fingerprint captures a page's main
content and ignores boilerplate.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    lit,
    size,
    when,
)

from shelfrank.llm.layout import scratch_space
from shelfrank.llm.rows import with_arrow_columns, row_key, text_of
from shelfrank.llm.set_matching import (
    build_prefix_filter_cells,
    cluster_similar_sets,
    find_spanning_edges,
)
from shelfrank.llm.set_tiles import Similarity
from shelfrank.llm.words import (
    LETTERS_AND_DIGITS,
    ROLLING_HASH_BASE,
    to_list_column,
    sorted_unique,
    split_unicode_words,
)
from shelfrank.operators.skew import broadcast_if_small

# Articles and the word for "is" in English, German, French and Spanish.
ANCHORS = tuple("""
    a an the is
    der die das ein eine ist
    le la les un une est
    el los las una es
    """.split())
# Other function words in the same languages, skipped when building chains.
STOP_WORDS = tuple("""
    and are as at be by for from in it of on or that this to was with
    auf dem den des für im mit nicht sich und von zu
    au avec dans de du en et par pas pour que qui sur
    con del no para por se su y
    """.split())
# Approximates the frequency of anchors in prose.
_WORDS_PER_FALLBACK_ANCHOR = 8


@dataclass(frozen=True)
class SpotSigs:
    """Extracts signatures: an anchor plus ``chain_length`` following content words, at a stride of ``distance``.

    Chains are truncated at the end of the text. After ``max_gap`` words without an anchor, as in a long table
    or another language, fallback anchors are selected by word hash. If a text still has no signature, every
    word becomes an anchor, so only texts with no words have an empty fingerprint.
    """

    anchors: tuple[str, ...] = ANCHORS
    stop_words: tuple[str, ...] = STOP_WORDS
    chain_length: int = 3
    distance: int = 1
    max_gap: int = 30

    def fingerprints(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct signatures as sorted 64-bit hashes."""
        words = split_unicode_words(texts, LETTERS_AND_DIGITS)
        hashes, text_ids = words.hashes(), words.owners()
        anchor_hashes = _distinct_hashes(self.anchors)
        vocab_ids = pd.Index(
            _distinct_hashes(self.anchors + self.stop_words)
        ).get_indexer(hashes)
        content_hashes = np.append(hashes[vocab_ids < 0], np.uint64(0))
        content_offsets = np.append(0, np.cumsum(vocab_ids < 0))
        content_ends = content_offsets[words.bounds[1:]]

        is_anchor = (vocab_ids >= 0) & (vocab_ids < len(anchor_hashes))
        positions = np.arange(len(hashes))
        gaps = positions - np.maximum.accumulate(
            np.where(is_anchor, positions, words.bounds[text_ids])
        )
        anchor_idx = np.flatnonzero(
            is_anchor
            | (gaps > self.max_gap) & (hashes % _WORDS_PER_FALLBACK_ANCHOR == 0)
        )
        anchor_idx = anchor_idx[
            content_offsets[anchor_idx] < content_ends[text_ids[anchor_idx]]
        ]
        if (
            lacks_anchor := np.bincount(text_ids[anchor_idx], minlength=len(texts)) == 0
        ).any():
            anchor_idx = np.sort(
                np.concatenate([anchor_idx, np.flatnonzero(lacks_anchor[text_ids])])
            )

        signatures = hashes[anchor_idx]
        ends = content_ends[text_ids[anchor_idx]]
        for step in range(1, self.chain_length + 1):
            content_idx = content_offsets[anchor_idx + 1] + step * self.distance - 1
            signatures = (
                signatures * ROLLING_HASH_BASE
                + content_hashes[np.where(content_idx < ends, content_idx, -1)]
            )
        per_text = np.split(
            signatures.view(np.int64), np.searchsorted(anchor_idx, words.bounds[1:-1])
        )
        return [sorted_unique(text_signatures) for text_signatures in per_text]


def _distinct_hashes(words: tuple[str, ...]) -> np.ndarray:
    return pd.unique(
        split_unicode_words(pa.array(words, pa.string()), LETTERS_AND_DIGITS).hashes()
    )


def with_fingerprints(
    docs: DataFrame,
    *,
    spot_sigs: SpotSigs = SpotSigs(),
    text_cols: Sequence[str] = ("text",),
    output_cols: Sequence[str] = ("fingerprint",),
) -> DataFrame:
    """Add a sorted array of signatures for each of ``text_cols``. It is empty if the text is null or has no words.

    A fingerprint depends only on the text's words, so it can be stored and compared across runs.
    """

    def compute_fingerprints(*columns: pa.Array) -> list[pa.Array]:
        return [to_list_column(spot_sigs.fingerprints(column)) for column in columns]

    output_schema = ", ".join(f"`{name}` array<long>" for name in output_cols)
    return with_arrow_columns(
        docs,
        output_schema,
        compute_fingerprints,
        text_cols[0],
        *map(text_of, text_cols[1:]),
    )


def jaccard_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1. Two empty fingerprints score 1."""
    total_size = size(fingerprint) + size(other)
    overlap = size(array_intersect(fingerprint, other))
    return when(total_size == 0, 1.0).otherwise(overlap / (total_size - overlap))


def cluster_fingerprints(
    docs: DataFrame,
    *,
    threshold: float = 0.75,
    id_col: str = "doc_id",
    fingerprint_col: str = "fingerprint",
) -> DataFrame:
    """Return ``doc_id, n_signatures, class_id`` per input row; ``class_id`` is its connected component's smallest id.

    Documents match if their :func:`jaccard_similarity` is at least ``threshold``. The result is exact, although
    only fingerprints in the same size partition that share one of their rarest signatures are compared.

    Empty or null fingerprints never match, and rows with a null id get a null ``class_id``. Rows with the same
    id are treated as one document, which matches another if any of its fingerprints does.
    """
    similarity = Similarity.of(threshold)
    sets = docs.select(
        col(id_col).cast("long").alias("id"),
        coalesce(array_size(fingerprint_col), lit(0)).cast("long").alias("size"),
        row_key(fingerprint_col).alias("digest"),
        col(fingerprint_col).alias("members"),
    )
    with scratch_space(docs.sparkSession, "fingerprints") as materialize:

        def find_edges(distinct_sets: DataFrame) -> DataFrame:
            cells = build_prefix_filter_cells(distinct_sets, similarity, materialize)
            candidates = distinct_sets.join(
                broadcast_if_small(cells.select("id")), "id", "left_semi"
            )
            return find_spanning_edges(
                cells, materialize(candidates), similarity, materialize
            )

        return cluster_similar_sets(materialize(sets), find_edges, materialize).toDF(
            "doc_id", "n_signatures", "class_id"
        )
