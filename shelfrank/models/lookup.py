"""Distributed embedding lookup.

Examples are split into blocks of bounded size. Each block's distinct slots are joined to the embedding table,
and its examples and embeddings are co-located in one task. Even a frequently used embedding is shuffled
only once per block. The task keeps the embeddings in memory and streams the examples in batches.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from shelfrank.functions.matrices import append_rows, group_batches_by, to_matrix
from shelfrank.models.features import EMBEDDING_WIDTH
from shelfrank.runtime import (
    get_max_parallelism,
    empty_dataframe,
    get_shuffle_partitions,
)

BLOCK_ROWS = 200_000
# Examples per matrix multiplication, sized to keep intermediate results in the CPU cache.
CHUNK_ROWS = 256

_IDS_PER_PARTITION = 2**33
# A prime, so that the blocks of one partition go to different tasks.
_BLOCK_STRIDE = 100_003
_SUPPLY_SCHEMA = "block int, slot bigint, row_values array<float>"
# Embeddings used by the same number of blocks are split into this many buckets, so a subset can be broadcast.
_PARTS_PER_DEMAND = 16


class EmbeddingRows(NamedTuple):
    """An in-memory embedding lookup table that preserves the stored precision.

    ``places`` maps each of the sorted ``slots`` to its row index in ``values``. A missing slot resolves to the
    last row, which is all zeros.
    """

    slots: np.ndarray
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, batches: Iterable[pa.RecordBatch]) -> "EmbeddingRows":
        slots = np.zeros(0, np.int64)
        values = np.zeros(0, np.float32)
        for batch in batches:
            slots = append_rows(slots, batch["slot"].to_numpy(zero_copy_only=False))
            values = append_rows(
                values,
                to_matrix(batch["row_values"], None).reshape(-1, EMBEDDING_WIDTH),
            )
        slots = np.append(slots, np.iinfo(np.int64).max)
        indexes = np.argsort(slots, kind="stable")
        return cls(
            slots[indexes],
            indexes,
            append_rows(values, np.zeros((1, EMBEDDING_WIDTH), values.dtype)),
        )

    def take(self, slots: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        indexes = np.searchsorted(self.slots, slots)
        return self.values[
            np.where(self.slots[indexes] == slots, self.places[indexes], -1)
        ].astype(dtype, copy=False)


def chunk_slices(length: int, size: int = CHUNK_ROWS) -> list[slice]:
    return [slice(start, start + size) for start in range(0, length, size)]


def compute_num_blocks(spark: SparkSession, examples: int) -> int:
    """Return a block count that respects the block size limit and uses the available parallelism."""
    return max(
        math.ceil(examples / BLOCK_ROWS),
        min(get_shuffle_partitions(spark), math.ceil(examples / CHUNK_ROWS)),
        1,
    )


def sequential_block_id() -> Column:
    """Return a block ID for every ``BLOCK_ROWS`` consecutive rows in a partition. Materialize it before use."""
    row_in_partition = monotonically_increasing_id() % _IDS_PER_PARTITION
    return (
        spark_partition_id()
        + (row_in_partition / BLOCK_ROWS).cast("int") * _BLOCK_STRIDE
    )


def get_required_slots(blocks: DataFrame) -> DataFrame:
    return blocks.select("block", explode("slots").alias("slot")).distinct()


def get_required_embeddings(blocks: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return one row per required embedding, with the ``blocks`` that use it."""
    usage = (
        get_required_slots(blocks)
        .repartition("slot")
        .groupBy("slot")
        .agg(collect_list("block").alias("blocks"))
    )
    return usage.join(embeddings, "slot")


def broadcast_rows(df: DataFrame) -> Broadcast:
    """Broadcast a bounded number of embedding rows as Arrow batches."""
    return df.sparkSession.sparkContext.broadcast(
        df.select("slot", "row_values").toArrow().to_batches()
    )


def split_hot_embeddings(
    embeddings: DataFrame, max_broadcast_rows: int
) -> tuple[DataFrame, Broadcast | None]:
    """Split materialized embeddings with a ``blocks`` column into per-``block`` copies and a broadcast of hot rows.

    Embeddings of active users and popular items would account for most of the copies, so those used by the most
    blocks are broadcast instead, up to ``max_broadcast_rows``.
    """
    num_blocks = array_size("blocks")
    priority = num_blocks * _PARTS_PER_DEMAND + col("slot") % _PARTS_PER_DEMAND
    counts = dict(
        sorted(
            embeddings.filter(num_blocks > 1).groupBy(priority).count().collect(),
            reverse=True,
        )
    )
    hot_levels = [
        level
        for level, total in zip(counts, accumulate(counts.values()))
        if total <= max_broadcast_rows
    ]
    hot_broadcast = (
        broadcast_rows(embeddings.filter(priority >= hot_levels[-1]))
        if hot_levels
        else None
    )
    cold_df = embeddings.filter(priority < hot_levels[-1]) if hot_levels else embeddings
    return (
        cold_df.select(explode("blocks").alias("block"), "slot", "row_values"),
        hot_broadcast,
    )


def map_blocks(
    blocks: DataFrame,
    num_blocks: int,
    embeddings: DataFrame,
    batch_fn: Callable[[pa.Table, EmbeddingRows], pa.Table],
    schema: StructType | str,
    required_slots: DataFrame | None = None,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of examples, passing the embeddings for its block's ``slots``."""
    lookup_df = (
        get_required_slots(blocks) if required_slots is None else required_slots
    ).join(embeddings, "slot")
    return map_blocks_with_embeddings(blocks, num_blocks, lookup_df, batch_fn, schema)


def map_blocks_with_embeddings(
    blocks: DataFrame,
    num_blocks: int,
    lookup_df: DataFrame | None,
    batch_fn: Callable[[pa.Table, EmbeddingRows], pa.Table],
    schema: StructType | str,
    broadcast_embeddings: Broadcast | None = None,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`map_blocks`, but with an optional ``lookup_df`` of embeddings already assigned to a ``block``.

    Every block also receives ``broadcast_embeddings``. Examples are sorted by ``sort_cols`` within each block.
    """

    def process(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Process a partition sorted by ``side``: ``2 * block`` for embeddings, ``2 * block + 1`` for examples."""
        expected_side = None
        broadcast_batches = broadcast_embeddings.value if broadcast_embeddings else []
        for side, side_batches in group_batches_by(batches, "side"):
            if side != expected_side:
                embeddings = EmbeddingRows.from_arrow(broadcast_batches)
            if side % 2 == 0:
                embeddings = EmbeddingRows.from_arrow(
                    chain(broadcast_batches, side_batches)
                )
                expected_side = side + 1
            else:
                for batch in side_batches:
                    yield from batch_fn(
                        pa.table(batch["example"].flatten(), names=columns), embeddings
                    ).to_batches()

    columns = blocks.columns
    embedding_side = col("block").cast("long") * 2
    lookup_df = (
        empty_dataframe(blocks.sparkSession, _SUPPLY_SCHEMA)
        if lookup_df is None
        else lookup_df
    )
    examples_df = blocks.select(
        (embedding_side + 1).alias("side"), struct(*columns).alias("example")
    )
    embeddings_df = lookup_df.select(embedding_side.alias("side"), "slot", "row_values")
    df = repartition_by_block(
        embeddings_df.unionByName(examples_df, allowMissingColumns=True),
        num_blocks,
        shiftright("side", 1),
    )
    return df.sortWithinPartitions(
        "side", *[col("example")[name] for name in sort_cols]
    ).mapInArrow(process, schema)


def repartition_by_block(df: DataFrame, num_blocks: int, block: Column) -> DataFrame:
    return df.repartitionById(
        min(num_blocks, get_max_parallelism(df.sparkSession)), block.cast("int")
    )
