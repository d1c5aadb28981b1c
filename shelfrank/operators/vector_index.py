"""An inverted-file (IVF) index for cosine search: vectors partitioned into cells around k-means centroids.

See Jégou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011), without the
quantization. Only the centroids are ever collected or broadcast, and there are at most ``MAX_CELLS``.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfrank.functions.hashing import uniform
from shelfrank.functions.matrices import (
    split_row_chunks,
    safe_row_norms,
    to_list_array,
    to_matrix,
    to_normalized_matrix,
)
from shelfrank.runtime import core_count, materialize, repartition_by_keys

MAX_CELLS = 16_384
CELL_SCHEMA = "cell int, centroid array<double>, size bigint, min_cosine double"
MEMBER_SCHEMA = (
    "item_id string, embedding array<float>, cell int, centroid_cosine double"
)

_KMEANS_ITERATIONS = 3
# Centroids are summed in fixed point, so they do not depend on the order of additions.
_FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class Cells:
    """Per-cell metadata: unit centroid, member count, and minimum member-to-centroid cosine similarity."""

    centroids: np.ndarray
    sizes: np.ndarray
    min_cosines: np.ndarray

    def __len__(self) -> int:
        return len(self.centroids)

    def to_arrow(self) -> pa.Table:
        columns = [
            np.arange(len(self), dtype=np.int32),
            to_list_array(self.centroids),
            self.sizes,
            self.min_cosines,
        ]
        return pa.table(columns, names=["cell", "centroid", "size", "min_cosine"])

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "Cells":
        table = table.sort_by("cell")
        return cls(
            to_matrix(table["centroid"]),
            table["size"].to_numpy(),
            table["min_cosine"].to_numpy(),
        )


@dataclass(frozen=True)
class VectorIndex:
    cells: Cells
    members: DataFrame


def build_index(
    items: DataFrame, cell_count: int | None = None, seed: int = 0
) -> VectorIndex:
    """Build an IVF index by running k-means over all ``item_id, embedding`` rows.

    ``cell_count`` defaults to the square root of the item count, capped at ``MAX_CELLS``. An explicit value
    outside 1 to ``MAX_CELLS`` raises ``ValueError``.
    """
    if cell_count is not None and not 0 < cell_count <= MAX_CELLS:
        raise ValueError(f"an index has from 1 to {MAX_CELLS} cells, not {cell_count}")
    items = materialize(
        repartition_by_keys(items.select("item_id", "embedding"), "item_id")
    )
    shuffled = items.orderBy(uniform("index", seed, "item_id"), "item_id")
    centroids = to_normalized_matrix(
        shuffled.limit(
            cell_count or min(math.isqrt(items.count()), MAX_CELLS)
        ).toArrow()["embedding"]
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _update_centroids(items, centroids)
    members = materialize(_assign_cells(items, centroids))

    cell_stats = (
        members.groupBy("cell").agg(count("*"), F.min("centroid_cosine")).toArrow()
    )
    cell_ids, sizes, min_cosines = (column.to_numpy() for column in cell_stats.columns)
    cells = Cells(
        centroids, np.zeros(len(centroids), np.int64), np.ones(len(centroids))
    )
    cells.sizes[cell_ids], cells.min_cosines[cell_ids] = sizes, min_cosines
    return VectorIndex(cells, members)


def _find_nearest_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # Round so that identical centroids tie exactly despite floating-point error in the dot products.
    return np.concatenate(
        [
            np.round(chunk @ centroids.T, 9).argmax(axis=1)
            for chunk in split_row_chunks(vectors, len(centroids))
        ]
    )


def _assign_cells(items: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_bc = items.sparkSession.sparkContext.broadcast(centroids)

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_normalized_matrix(batch["embedding"])
            cell_ids = _find_nearest_cells(vectors, centroids_bc.value)
            cosines = np.einsum("ij,ij->i", vectors, centroids_bc.value[cell_ids])
            yield batch.append_column(
                "cell", pa.array(cell_ids, pa.int32())
            ).append_column("centroid_cosine", pa.array(cosines))

    return items.mapInArrow(assign_batches, MEMBER_SCHEMA)


def _update_centroids(items: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration: set each non-empty cell's centroid to the normalized mean of its members."""
    centroids_bc = items.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids_bc.value.shape, np.int64)
        for batch in batches:
            vectors = to_normalized_matrix(batch["embedding"])
            np.add.at(
                sums,
                _find_nearest_cells(vectors, centroids_bc.value),
                np.rint(vectors * _FIXED_POINT_SCALE).astype(np.int64),
            )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": flat_indices, "total": sums.ravel()[flat_indices]}
        )

    # Every task emits sums for nearly all cells, so cap the partition count regardless of input size.
    items = items.coalesce(2 * core_count(items.sparkSession))
    totals = (
        items.mapInArrow(compute_partial_sums, "place bigint, total bigint")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    sums = np.zeros(centroids.shape)
    sums.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.where(
        sums.any(axis=1, keepdims=True), sums / safe_row_norms(sums), centroids
    )
