"""Near-duplicate document detection using MinHash (Broder 1997) with LSH banding.

Texts are scanned twice; only the second pass, over candidates, materializes shingle sets. Signatures
generate and screen candidate pairs, and every edge is verified against the full sets.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from shelfrank.llm.layout import Materializer, scratch_space
from shelfrank.llm.rows import with_arrow_columns, unique_column_name
from shelfrank.llm.set_matching import (
    get_sets_per_block,
    merge_buckets,
    build_prefix_filter_cells,
    cluster_similar_sets,
    find_spanning_edges,
)
from shelfrank.llm.set_tiles import Similarity
from shelfrank.llm.words import (
    NON_WHITESPACE,
    ROLLING_HASH_BASE,
    to_list_column,
    mix64,
    sorted_unique,
    split_words,
)
from shelfrank.operators.ranks import position
from shelfrank.operators.skew import broadcast_if_small, lookup_join
from shelfrank.runtime import materialize_as_parquet

# Probability that signature screening rejects a pair whose similarity is exactly at the threshold.
_SCREENING_FALSE_NEGATIVE_RATE = 1e-7
_SHINGLE_BATCH_SIZE = 1_024
_BYTES_PER_MINHASH = 4


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters. A pair with similarity ``s`` is missed with probability ``(1 - s**rows)**bands``.

    With the defaults, the false negative rate is 5e-6 at similarity 0.75 and 5e-8 at 0.8.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 4
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = split_words(texts, NON_WHITESPACE)
        hashes = words.hashes()
        offsets = words.bounds.tolist()
        shingles = hashes.copy()
        word_counts = words.counts()
        for length in range(1, self.shingle_words):
            short_text_offsets = words.bounds[:-1][
                (word_counts > 0) & (word_counts <= length)
            ]
            short_text_hashes = shingles[short_text_offsets]
            shingles[:-length] = (
                shingles[:-length] * ROLLING_HASH_BASE + hashes[length:]
            )
            shingles[short_text_offsets] = short_text_hashes
        sizes = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        ).tolist()
        return [
            sorted_unique(shingles[start : start + size].view(np.int64))
            for start, size in zip(offsets, sizes)
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> list[bytes]:
        """Compute each set's minimum under every hash ``(a * x + b) mod 2**32``, with random odd ``a`` and random ``b``."""
        random_bits = mix64(
            (np.arange(self.bands * self.rows, dtype=np.uint64) + (self.seed << 32) + 1)
            * ROLLING_HASH_BASE
        )[:, None]
        multipliers = random_bits.astype(np.uint32) | 1
        increments = (random_bits >> 32).astype(np.uint32)
        signatures = []
        for shingles in shingle_sets:
            keys = (shingles >> 32).astype(np.uint32)
            min_hashes = np.full(len(random_bits), 2**32 - 1, np.uint32)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hashes = multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]
                hashes += increments
                np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
            signatures.append(min_hashes.tobytes())
        return signatures

    def least_agreement(self, threshold: float) -> int:
        """Return a high-probability lower bound on matching signature positions for a pair at ``threshold``."""
        n = self.bands * self.rows
        pmf = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n + 1)
        )
        return next(
            k
            for k, cdf in enumerate(accumulate(pmf))
            if cdf > _SCREENING_FALSE_NEGATIVE_RATE
        )


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.75,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id, n_shingles, component_id, kept`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text is represented by its distinct shingles,
    or by its full word sequence if it is shorter than one shingle. Two documents share an edge if their Jaccard
    similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    that document is marked ``kept``. Ids must be integers.

    A text that is null or has no words has an empty set and no edges. A row with a null id also has no edges; it
    is kept and has no component. Rows with the same id are treated as one document with the edges of all its texts.
    """
    similarity = Similarity.of(threshold, minhash.least_agreement(threshold))
    texts = docs.select(col(doc_id).cast("long").alias("id"), col(text).alias("text"))
    with scratch_space(docs.sparkSession, "minhash") as materialize:
        sketches = with_arrow_columns(
            texts,
            "size long, digest binary, signature binary",
            partial(_compute_sketches, minhash),
            "text",
        )
        find_edges = partial(
            _find_verified_edges, texts, minhash, similarity, materialize
        )
        clusters = cluster_similar_sets(
            materialize(sketches.drop("text")), find_edges, materialize
        )
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return clusters.toDF("doc_id", "n_shingles", "component_id").withColumn(
        "kept", is_representative
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.75,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`cluster_near_duplicates`. For duplicate ids, keep one row whose text sorts first."""
    clusters = cluster_near_duplicates(
        docs, threshold=threshold, minhash=minhash, doc_id=doc_id, text=text
    )
    key_col = unique_column_name(docs, "listed_id")
    rank_col = unique_column_name(docs, "place")
    id_counts = (
        clusters.filter(col("doc_id").isNotNull())
        .groupBy(col("doc_id").alias(key_col), "kept")
        .count()
    )
    ids_to_deduplicate = materialize_as_parquet(
        id_counts.filter(~col("kept") | (col("count") > 1)), "duplicates"
    )
    join_condition = col(doc_id) == col(key_col)
    unique_docs = docs.join(
        broadcast_if_small(ids_to_deduplicate.select(key_col)),
        join_condition,
        "left_anti",
    )
    repeated_ids = ids_to_deduplicate.filter("kept").select(key_col)
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        broadcast_if_small(repeated_ids), join_condition, "left_semi"
    )
    ranked_docs = repeated_docs.withColumn(
        rank_col, position([doc_id], [text, to_json(struct("*"))])
    )
    return unique_docs.union(ranked_docs.filter(col(rank_col) == 1).drop(rank_col))


def _compute_sketches(minhash: MinHash, texts: pa.Array) -> tuple:
    shingle_sets = minhash.shingle_sets(texts)
    return (
        list(map(len, shingle_sets)),
        list(map(xxhash.xxh3_128_digest, shingle_sets)),
        minhash.signatures(shingle_sets),
    )


def _compute_shingle_sets(minhash: MinHash, texts: pa.Array) -> tuple:
    shingle_sets = minhash.shingle_sets(texts)
    return (
        list(map(len, shingle_sets)),
        to_list_column(shingle_sets),
        minhash.signatures(shingle_sets),
    )


def _find_verified_edges(
    texts: DataFrame,
    minhash: MinHash,
    similarity: Similarity,
    keep: Materializer,
    sketches: DataFrame,
) -> DataFrame:
    """Find verified edges between documents that share an LSH bucket.

    An oversized bucket usually comes from a passage shared by otherwise dissimilar documents. These are matched
    by prefix filtering on their rarest shingles instead, which prunes dissimilar pairs without losing any edges.
    """
    cells = keep(_build_lsh_cells(sketches, minhash, keep))
    candidates = texts.join(broadcast_if_small(cells.select("id")), "id", "left_semi")
    output_schema = "size long, members array<long>, signature binary"
    shingle_sets = keep(
        with_arrow_columns(
            candidates, output_schema, partial(_compute_shingle_sets, minhash), "text"
        )
        .drop("text")
        .filter("size > 0")
    )
    overflow_ids = cells.filter(col("leader").isNull()).select("id")
    if not overflow_ids.isEmpty():
        overflow_sets = shingle_sets.join(
            broadcast_if_small(overflow_ids), "id", "left_semi"
        )
        cells = cells.filter(col("leader").isNotNull()).unionByName(
            build_prefix_filter_cells(overflow_sets, similarity, keep)
        )
    return find_spanning_edges(cells, shingle_sets, similarity, keep)


def _build_lsh_cells(
    sketches: DataFrame, minhash: MinHash, keep: Materializer
) -> DataFrame:
    """Group documents that share a signature band into cells. Buckets larger than one block get a null ``leader``."""
    band_bytes = minhash.rows * _BYTES_PER_MINHASH
    bands = sketches.select(
        "id",
        "size",
        "signature",
        explode(lit(list(range(minhash.bands)))).alias("band"),
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    memberships = bands.select(bucket.alias("bucket"), "id", "size")
    leader = when(count("*") <= get_sets_per_block(sketches.sparkSession), F.min("id"))
    buckets = memberships.groupBy("bucket").agg(
        count("*").alias("pull"), leader.alias("leader")
    )
    return merge_buckets(
        lookup_join(memberships, keep(buckets.filter(col("pull") > 1)), ["bucket"])
    )
