"""Tiled matrix multiplication for vector search, with a bounded tile size.

A region is a group of cells, and a visit is a query routed to a region. A region's members are partitioned into
shards and its queries into lanes; a tile pairs one shard with one lane. This spreads both large and hot regions
across tasks. A task holds a tile's shard in memory, streams the lane's queries in small batches, and emits only
each query's top ``k``, so the full set of query-item pairs is never materialized as rows.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from shelfrank.functions.arrays import index_range
from shelfrank.functions.matrices import (
    append_rows,
    group_batches_by,
    safe_row_norms,
    runs,
    to_matrix,
    to_normalized_matrix,
)
from shelfrank.functions.scores import SCORE_SCALE
from shelfrank.runtime import get_max_parallelism

# A shard of 64-dimensional float32 vectors takes about 75 MB. A lane is never fully loaded into memory.
TILE_ITEMS = 262_144
TILE_QUERIES = 262_144
HIT_SCHEMA = "query_id string, item_id string, score double, rank int"
# A score this far below a threshold still meets it, to allow for floating-point error.
FLOOR_TOLERANCE = 1e-6

# A lane must have enough queries to justify replicating the shard for it.
_MIN_LANE_QUERIES = 128
_MOST_COPIES_PER_QUERY = 64
_HITS_PER_BATCH = 2**18
# Matrix products of this shape fit in the CPU cache.
_PRODUCT_QUERIES, _PRODUCT_ITEMS = 256, 1_024
_HITS = pa.schema(
    {"query_id": "string", "item_id": "string", "score": "double", "rank": "int32"}
)
# A sort key packs the quantized score (high bits) and the item's rank by id (low bits), so one comparison
# orders by both.
_PLACES, _NO_KEY = 2**32, np.iinfo(np.int64).min


class Tiling:
    """The shard and lane layout of each probed region, derived from its member and visit counts."""

    def __init__(
        self,
        member_counts: Mapping[int, int],
        visit_counts: Mapping[int, int],
        cores: int,
    ):
        self.regions = np.array(list(visit_counts), np.int32)
        visits = np.array(list(visit_counts.values()))
        region_sizes = np.array([member_counts[region] for region in self.regions])
        self.shards = np.ceil(region_sizes / TILE_ITEMS).clip(1).astype(np.int64)
        min_lane_size = np.maximum(
            region_sizes / self.shards / _MOST_COPIES_PER_QUERY, _MIN_LANE_QUERIES
        )
        lane_size = np.maximum(
            np.ceil((visits * self.shards).sum() / cores), min_lane_size
        )
        self.lanes = (
            np.maximum(np.rint(visits / lane_size), np.ceil(visits / TILE_QUERIES))
            .clip(1)
            .astype(np.int64)
        )

    def best_hits(self, visits: DataFrame, members: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` members per visit and shard that are in the visit's ``cells`` and meet its threshold.

        ``visits`` has ``region, cells, query_id, embedding, floor`` (the score threshold) and ``members`` has
        ``region, cell, item_id, embedding``.
        """
        query_side = self._with_tile(visits, "lane", "shard", "query_id").select(
            (col("tile") * 2 + 1).alias("side"),
            "cells",
            "query_id",
            col("embedding").alias("query"),
            "floor",
        )
        item_side = self._with_tile(members, "shard", "lane", "item_id").select(
            (col("tile") * 2).alias("side"), "cell", "item_id", "embedding"
        )
        partition_count = int(
            np.clip(
                (self.shards * self.lanes).sum(),
                1,
                get_max_parallelism(visits.sparkSession),
            )
        )
        return (
            item_side.unionByName(query_side, allowMissingColumns=True)
            .repartitionById(partition_count, shiftright("side", 1))
            .sortWithinPartitions("side", "cell")
            .mapInArrow(lambda batches: _search_tiles(batches, k), HIT_SCHEMA)
        )

    def _with_tile(
        self, df: DataFrame, partition_axis: str, replicate_axis: str, id_column: str
    ) -> DataFrame:
        """Add ``tile`` by hashing rows to their region's lanes and replicating them to its shards, or vice versa."""
        tile_counts = self.shards * self.lanes
        layout = {
            "region": self.regions,
            "shards": self.shards,
            "lanes": self.lanes,
            "first": tile_counts.cumsum() - tile_counts,
        }
        if len(self.regions) == 1:
            region_rows = df.filter(col("region") == self.regions.item())
            with_layout = region_rows.withColumns(
                {name: lit(values.item()) for name, values in layout.items()}
            )
        else:
            # Safe to broadcast: the layout has at most one row per cell, and the cell count is bounded.
            with_layout = df.join(
                broadcast(df.sparkSession.createDataFrame(pa.table(layout))), "region"
            )
        return (
            with_layout.withColumn(
                partition_axis, pmod(xxhash64(id_column), f"{partition_axis}s")
            )
            .withColumn(replicate_axis, explode(index_range(col(f"{replicate_axis}s"))))
            .withColumn(
                "tile",
                (col("first") + col("shard") * col("lanes") + col("lane")).cast("int"),
            )
        )


def group_cells_into_regions(
    centroids: np.ndarray, cell_sizes: np.ndarray, min_regions: int
) -> np.ndarray:
    """Return each cell's region. Groups of cells are bisected along their principal axis until they fit in a shard,
    so a query's probed cells span few regions. Given enough cells, there are at least ``min_regions``.
    """

    def split(cells: np.ndarray, region_count: int) -> Iterator[np.ndarray]:
        region_count = max(
            region_count, math.ceil(cell_sizes[cells].sum() / TILE_ITEMS)
        )
        if region_count <= 1 or len(cells) == 1:
            yield cells
            return
        centered = centroids[cells] - centroids[cells].mean(axis=0)
        cells = cells[
            np.argsort(
                centered @ np.linalg.eigh(centered.T @ centered).eigenvectors[:, -1]
            )
        ]
        cumulative_sizes = cell_sizes[cells].cumsum()
        split_index = np.searchsorted(
            cumulative_sizes, cumulative_sizes[-1] * (region_count // 2) / region_count
        ).clip(1, len(cells) - 1)
        yield from split(cells[:split_index], region_count // 2)
        yield from split(cells[split_index:], region_count - region_count // 2)

    regions = np.zeros(len(cell_sizes), np.int32)
    for region, cells in enumerate(split(np.arange(len(cell_sizes)), min_regions)):
        regions[cells] = region
    return regions


def _search_tiles(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Search tiles in batches sorted by ``side``: a tile's members have an even value, its queries the next one."""
    shard = query_side = None
    for side, side_batches in group_batches_by(batches, "side"):
        if side % 2 == 0:
            del shard
            shard, query_side = _Shard(side_batches), side + 1
        elif side == query_side and k > 0:
            for queries in side_batches:
                for query_slice in _slices(
                    0, len(queries), max(1, _HITS_PER_BATCH // k)
                ):
                    yield shard.best_hits(queries[query_slice], k)


def _slices(start: int, stop: int, size: int) -> list[slice]:
    return [
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    ]


class _Shard:
    """A tile's members, sorted by cell. Keeps one copy of the raw vectors and normalizes them in chunks."""

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        ids = []
        cells = []
        norms = []
        self.vectors = np.zeros(0)
        for batch in batches:
            # Copy the columns, since a view would keep the whole batch in memory.
            ids.append(batch["item_id"].take(np.arange(len(batch))))
            cells.append(batch["cell"].to_numpy().copy())
            vectors = to_matrix(batch["embedding"], None)
            norms.append(safe_row_norms(vectors.astype(np.float64)))
            self.vectors = append_rows(self.vectors, vectors)
        self.ids = pa.concat_arrays(ids)
        self.cells = runs(np.concatenate(cells))
        self.lengths = np.vstack(norms)
        self.by_id = pc.sort_indices(self.ids).to_numpy().astype(np.int64)
        self.places = np.argsort(self.by_id)

    def units(self, indices: slice | np.ndarray) -> np.ndarray:
        return self.vectors[indices] / self.lengths[indices]

    def best_hits(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query's top ``k`` members in its cells that meet its threshold. Ties go to the larger id."""
        vectors = to_normalized_matrix(queries["query"])
        top_k = _TopKBuffer(queries["floor"].to_numpy(), k)
        cells = queries["cells"].flatten().to_numpy()
        cell_order = np.argsort(cells, kind="stable")
        probe_queries = np.repeat(
            np.arange(len(queries)), queries["cells"].value_lengths().to_numpy()
        )[cell_order]
        for cell, probes in runs(cells[cell_order]).items():
            members = self.cells.get(cell, slice(0, 0))
            for item_slice in _slices(members.start, members.stop, _PRODUCT_ITEMS):
                item_vectors = self.units(item_slice)
                for probe_slice in _slices(probes.start, probes.stop, _PRODUCT_QUERIES):
                    top_k.offer(
                        probe_queries[probe_slice],
                        vectors[probe_queries[probe_slice]] @ item_vectors.T,
                        self.places[item_slice],
                    )

        query_indices, id_ranks, ranks = top_k.ranked()
        item_indices = self.by_id[id_ranks]
        scores = np.empty(len(query_indices))
        for hit_slice in _slices(0, len(query_indices), _PRODUCT_QUERIES):
            scores[hit_slice] = np.einsum(
                "ij,ij->i",
                vectors[query_indices[hit_slice]],
                self.units(item_indices[hit_slice]),
            )
        columns = [
            queries["query_id"].take(query_indices),
            self.ids.take(item_indices),
            scores.clip(-1, 1),
            ranks,
        ]
        return pa.record_batch(columns, schema=_HITS)


class _TopKBuffer:
    """Sort keys of each query's top items so far. Past ``2 * k`` they are pruned to ``k``, raising its threshold."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self.k = k
        self.floors = thresholds - FLOOR_TOLERANCE
        self.keys = np.full((len(thresholds), 2 * k), _NO_KEY)
        self.filled = np.zeros(len(thresholds), np.int64)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, id_ranks: np.ndarray
    ) -> None:
        """Insert scores that meet their query's threshold. ``scores`` has a row per query and a column per item."""
        flat_indices = np.flatnonzero(scores >= self.floors[query_indices, None])
        if not len(flat_indices):
            return
        counts = np.diff(
            np.searchsorted(
                flat_indices, np.arange(len(query_indices) + 1) * len(id_ranks)
            )
        )
        if (exceeds_k := counts > self.k).any():
            self._cut(
                query_indices[exceeds_k], _encode_sort_keys(scores[exceeds_k], id_ranks)
            )
            flat_indices = flat_indices[np.repeat(~exceeds_k, counts)]
            counts = np.where(exceeds_k, 0, counts)
        if (would_overflow := self.filled[query_indices] + counts > 2 * self.k).any():
            self._cut(query_indices[would_overflow])
        row, column = np.divmod(flat_indices, len(id_ranks))
        free_slots = (self.filled[query_indices] - counts.cumsum() + counts)[
            row
        ] + np.arange(len(row))
        self.keys[query_indices[row], free_slots] = _encode_sort_keys(
            scores.ravel()[flat_indices], id_ranks[column]
        )
        self.filled[query_indices] += counts

    def ranked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, item rank by id, and result rank for each query's top ``k`` hits."""
        top_keys = np.sort(self.keys, axis=1)[:, ::-1][:, : self.k]
        query_indices, positions = np.nonzero(top_keys != _NO_KEY)
        return (
            query_indices,
            top_keys[query_indices, positions] % _PLACES,
            positions + 1,
        )

    def _cut(self, query_indices: np.ndarray, *extra_keys: np.ndarray) -> None:
        keys = np.hstack([self.keys[query_indices], *extra_keys])
        keys.partition(-self.k, axis=1)
        self.keys[query_indices, : self.k], self.keys[query_indices, self.k :] = (
            keys[:, -self.k :],
            _NO_KEY,
        )
        self.filled[query_indices] = self.k
        new_thresholds = keys[:, -self.k] // _PLACES / SCORE_SCALE - FLOOR_TOLERANCE
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], new_thresholds
        )


def _encode_sort_keys(scores: np.ndarray, id_ranks: np.ndarray) -> np.ndarray:
    return np.rint(scores * SCORE_SCALE).astype(np.int64) * _PLACES + id_ranks
