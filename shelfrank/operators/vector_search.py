"""Top-k cosine search of many query vectors over many item vectors.

``queries`` has ``query_id, embedding`` and ``items`` has ``item_id, embedding``; both are read more than
once. Results are ``query_id, item_id, score, rank``, and cosine similarity with an all-zero vector is 0.

The caller chooses between two methods. Brute-force search scores every pair in bounded tiles. Index search probes
each query's cells from nearest to farthest, in rounds, and never scores a pair twice. After the first round a
query has a score threshold (the ``floor`` column), its k-th best score so far. Cells and items that cannot reach
the threshold are pruned. Neighboring cells form a region, and each round routes a query to a region at most once.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    exists,
    inline,
    lit,
    posexplode,
    when,
)

from shelfrank.functions.matrices import (
    split_row_chunks,
    to_bytes,
    to_matrix,
    to_normalized_matrix,
)
from shelfrank.functions.scores import SCORE_SCALE, ranking_order, quantize_score
from shelfrank.operators.ranks import top_n_per_key
from shelfrank.operators.skew import broadcast_if_small, lookup_join
from shelfrank.operators.vector_index import Cells, VectorIndex, build_index
from shelfrank.operators.vector_tiles import (
    FLOOR_TOLERANCE,
    HIT_SCHEMA,
    Tiling,
    group_cells_into_regions,
)
from shelfrank.runtime import (
    core_count,
    materialize,
    empty_dataframe,
    repartition_by_keys,
    materialize_as_parquet,
)

logger = logging.getLogger(__name__)

TARGET_RECALL = 0.97

# A query's first round probes at least this many cells, and this many items per requested result.
_FIRST_CELLS, _FIRST_ITEMS_PER_HIT = 6, 3
# Sentinel below any cosine similarity, used as the threshold until a query has k hits.
_NO_THRESHOLD = -2.0
_ROUTE_SCHEMA = """query_id string, embedding binary, floor double, gained bigint, passed bigint,
                   visits array<struct<region: int, cells: array<int>>>"""


def brute_force_search(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return the exact top ``k`` items for each query. This is the fastest method when most cells cannot be pruned.

    Items are hash-partitioned into shards, so each shard returns only slightly more than its expected share of a
    query's top ``k``. In the rare case that a query exhausts a shard's quota, it is rerun with ``k`` hits per shard.
    """
    counts = queries.select(lit(0).alias("cell")).union(items.select(lit(1)))
    counts = dict.fromkeys((0, 1), 0) | _count_rows_per_cell(counts)
    member_counts = {0: counts[1]}
    cores = core_count(queries.sparkSession)
    tiling = Tiling(member_counts, {0: counts[0]}, cores)
    visits = queries.withColumns(
        {"region": lit(0), "cells": lit([0]), "floor": lit(_NO_THRESHOLD)}
    )
    members = items.withColumns({"region": lit(0), "cell": lit(0)})
    if tiling.shards.item() == 1:
        return tiling.best_hits(visits, members, k)
    if (shard_quota := _top_k_per_shard(k, tiling.shards.item())) >= k:
        return _top_k_hits(tiling.best_hits(visits, members, k), k)

    hits = tiling.best_hits(visits, members, shard_quota).withColumn(
        "is_last", col("rank") == shard_quota
    )
    hits = repartition_by_keys(
        hits, "query_id", most_rows=counts[0] * tiling.shards.item() * shard_quota
    )
    top_hits = materialize_as_parquet(_top_k_hits(hits, k), "hits", compression="zstd")
    rescan_ids = (
        top_hits.filter(col("is_last") & (col("rank") < k))
        .select(col("query_id").alias("unsure"))
        .distinct()
    )
    if not (rescan_count := rescan_ids.count()):
        return top_hits.drop("is_last")
    rescan_ids = broadcast_if_small(materialize(rescan_ids))
    join_condition = col("query_id").eqNullSafe(col("unsure"))
    hits = Tiling(member_counts, {0: rescan_count}, cores).best_hits(
        visits.join(rescan_ids, join_condition, "left_semi"), members, k
    )
    return (
        top_hits.drop("is_last")
        .join(rescan_ids, join_condition, "left_anti")
        .union(_top_k_hits(hits, k))
    )


def search_index(
    queries: DataFrame, index: VectorIndex, k: int, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Return the top ``k`` items for each query at roughly ``target_recall``. A ``target_recall`` of 1 is exact.

    Otherwise each round at least doubles the number of cells a query has considered. A query stops early once its
    future new hits, extrapolated from their latest decay rate, total no more than the misses the target allows.
    """
    spark = queries.sparkSession
    exact = target_recall >= 1
    final_hits = pending_hits = empty_dataframe(spark, HIT_SCHEMA)
    if not index.cells:
        return final_hits
    members, cell_sizes = _cap_duplicate_vectors(index, k)
    # More regions replicate more queries; fewer regions need more lanes, which replicate members.
    regions = group_cells_into_regions(
        index.cells.centroids, index.cells.sizes, math.isqrt(2 * core_count(spark))
    )
    initial_state = {
        "floor": lit(_NO_THRESHOLD),
        "passed": lit(0),
        "gained": lit(0).cast("long"),
    }
    active_queries = repartition_by_keys(
        queries.select("query_id", "embedding"), "query_id"
    ).withColumns(initial_state)
    while True:
        routed = materialize(
            _route_queries(active_queries, index.cells, regions, k, exact)
        )
        visits = routed.select("query_id", "embedding", "floor", inline("visits"))
        if (hits := _probe_cells(visits, members, cell_sizes, regions, k)) is None:
            return final_hits.union(pending_hits)
        merged = hits.withColumn("is_new", lit(True)).union(
            pending_hits.withColumn("is_new", lit(False))
        )
        top_hits = materialize_as_parquet(
            _top_k_hits(repartition_by_keys(merged, "query_id"), k), "hits"
        )

        active_queries = materialize(
            _filter_active_queries(routed, top_hits, k, target_recall)
        )
        top_hits = top_hits.drop("is_new")
        active_ids = active_queries.select("query_id")
        if not (active_count := active_ids.count()):
            return final_hits.union(top_hits)
        final_hits = final_hits.union(
            lookup_join(
                top_hits, active_ids, ["query_id"], "left_anti", most_rows=active_count
            )
        )
        pending_hits = lookup_join(
            top_hits, active_ids, ["query_id"], "left_semi", most_rows=active_count
        )


def build_knn_graph(
    items: DataFrame, k: int, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbors of each non-zero vector, excluding itself.

    The output columns are ``item_id, neighbor_id, score, rank``.
    """
    index = build_index(items.filter(exists("embedding", lambda value: value != 0)))
    hits = search_index(
        index.members.withColumnRenamed("item_id", "query_id"),
        index,
        k + 1,
        target_recall,
    )
    return _top_k_hits(hits.filter(col("query_id") != col("item_id")), k).toDF(
        "item_id", "neighbor_id", "score", "rank"
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(hits, ["query_id"], ranking_order(quantize_score("score")), k)


def _probe_cells(
    visits: DataFrame,
    members: DataFrame,
    cell_sizes: dict[int, int],
    regions: np.ndarray,
    k: int,
) -> DataFrame | None:
    """Return the hits for ``visits``, or None if it is empty. Only members of probed cells are shuffled."""
    spark = visits.sparkSession
    probes = visits.select(posexplode("cells").alias("place", "cell"))
    if not (
        probe_counts := probes.groupBy("cell")
        .agg(count("*"), count_if(col("place") == 0))
        .collect()
    ):
        return None
    logger.info(
        "vector search scores %d pairs",
        sum(cell_sizes.get(cell, 0) * n for cell, n, _ in probe_counts),
    )
    member_counts, visit_counts = Counter(), Counter()
    for cell, _, first_probe_count in probe_counts:
        member_counts[regions[cell]] += cell_sizes.get(cell, 0)
        visit_counts[regions[cell]] += first_probe_count
    probed_cells = np.array([cell for cell, *_ in probe_counts], np.int32)
    region_lookup = broadcast(
        spark.createDataFrame(
            pa.table({"cell": probed_cells, "region": regions[probed_cells]})
        )
    )
    return Tiling(member_counts, visit_counts, core_count(spark)).best_hits(
        visits, members.join(region_lookup, "cell"), k
    )


def _top_k_per_shard(k: int, shard_count: int) -> int:
    """Return a shard's expected share of ``k`` hits plus a margin of five standard deviations."""
    return math.ceil(k / shard_count + 5 * math.sqrt(k / shard_count)) + 3


def _filter_active_queries(
    routed: DataFrame, top_hits: DataFrame, k: int, target_recall: float
) -> DataFrame:
    """Return queries that need another round, with their threshold (``floor``) and new hit count (``gained``)."""
    threshold = when(count("*") == k, F.min("score")).otherwise(_NO_THRESHOLD)
    progress = top_hits.groupBy("query_id").agg(
        threshold.alias("floor"), count_if("is_new").alias("gained")
    )
    gain = col("gained")
    previous_gain = col("before")
    is_active = lit(target_recall >= 1) | (
        gain * gain > (previous_gain - gain) * (1 - target_recall) * k
    )
    previous_state = routed.select(
        "query_id", "embedding", "passed", gain.alias("before")
    )
    return (
        repartition_by_keys(previous_state, "query_id")
        .join(progress, "query_id")
        .filter(is_active)
        .drop("before")
    )


def _count_rows_per_cell(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("cell").count().collect())


def _cap_duplicate_vectors(
    index: VectorIndex, k: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return the members that can appear in a result, and their count per cell.

    Among identical vectors, only the ``k`` largest ids can be returned. Clustering cannot separate duplicates,
    so the rest are dropped when cell sizes are skewed.
    """
    cell_sizes = index.cells.sizes
    if cell_sizes.max(initial=0) <= max(
        k, 16 * cell_sizes.sum() / max(1, len(cell_sizes))
    ):
        return index.members, dict(enumerate(cell_sizes.tolist()))
    members = materialize(
        top_n_per_key(index.members, ["cell", "embedding"], [desc("item_id")], k).drop(
            "rank"
        )
    )
    return members, _count_rows_per_cell(members)


def _build_probe_lists(
    probe_counts: np.ndarray, cells: np.ndarray, regions: np.ndarray
) -> pa.Array:
    """Group each query's cells by region into a list of ``region, cells`` structs.

    ``cells`` is flattened in query order, with ``probe_counts`` giving the number of cells per query.
    """
    keys = (
        np.repeat(np.arange(len(probe_counts)), probe_counts) * len(regions)
        + regions[cells]
    )
    order = np.argsort(keys, kind="stable")
    visit_keys, starts = np.unique(keys[order], return_index=True)
    cells = cells[order].astype(np.int32)
    cell_lists = pa.ListArray.from_arrays(
        np.append(starts, len(cells)).astype(np.int32), cells
    )
    entries = pa.StructArray.from_arrays(
        [pa.array(regions[cells[starts]]), cell_lists], ["region", "cells"]
    )
    offsets = np.searchsorted(
        visit_keys, np.arange(len(probe_counts) + 1) * len(regions)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


def _route_queries(
    queries: DataFrame, cells: Cells, regions: np.ndarray, k: int, exact: bool
) -> DataFrame:
    """Add ``visits``, the cells each query probes in its next round, grouped by region.

    Cells that cannot reach the query's threshold are pruned but still count toward ``passed``.
    """
    cells_bc = queries.sparkSession.sparkContext.broadcast(
        (cells.centroids, cells.sizes, cells.min_cosines)
    )
    cell_ranks = np.arange(len(cells))

    def select_cells(
        vectors: np.ndarray, thresholds: np.ndarray, starts: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        centroids, cell_sizes, min_cosines = cells_bc.value
        cosines = vectors @ centroids.T
        order = np.argsort(
            np.where(cell_sizes > 0, -np.rint(cosines * SCORE_SCALE), np.inf),
            axis=1,
            kind="stable",
        )
        sizes = cell_sizes[order]
        initial_nprobe = np.maximum(
            (sizes.cumsum(axis=1) - sizes < _FIRST_ITEMS_PER_HIT * k).sum(axis=1),
            _FIRST_CELLS,
        )
        ends = np.where(
            starts == 0,
            initial_nprobe,
            (
                len(cell_ranks)
                if exact
                else np.where(starts == initial_nprobe, 2, 4) * starts
            ),
        )
        # The angle to any member is at least the angle to the centroid minus the cell's angular radius.
        min_angles = np.arccos(cosines.clip(-1, 1)) - np.arccos(min_cosines.clip(-1, 1))
        is_candidate = np.take_along_axis(
            np.cos(min_angles.clip(0)) >= thresholds[:, None] - FLOOR_TOLERANCE,
            order,
            axis=1,
        )
        probe_mask = (
            (starts[:, None] <= cell_ranks)
            & (cell_ranks < ends[:, None])
            & is_candidate
            & (sizes > 0)
        )
        return (
            _build_probe_lists(probe_mask.sum(axis=1), order[probe_mask], regions),
            ends,
        )

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices in split_row_chunks(np.arange(len(batch)), len(cell_ranks)):
                chunk = batch.take(row_indices)
                visits, ends = select_cells(
                    to_normalized_matrix(chunk["embedding"]),
                    chunk["floor"].to_numpy(),
                    chunk["passed"].to_numpy(),
                )
                # A query is replicated to each of its regions, and bytes are much cheaper to copy than an array.
                embedding_bytes = to_bytes(to_matrix(chunk["embedding"], np.float32))
                columns = {
                    "query_id": chunk["query_id"],
                    "embedding": embedding_bytes,
                    "floor": chunk["floor"],
                }
                yield pa.record_batch(
                    columns
                    | {"gained": chunk["gained"], "passed": ends, "visits": visits}
                )

    return queries.mapInArrow(route_batches, _ROUTE_SCHEMA)
