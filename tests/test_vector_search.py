import logging
import tracemalloc
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from shelfrank import runtime
from shelfrank.functions.matrices import to_list_array
from shelfrank.operators import vector_tiles
from shelfrank.operators.vector_index import MAX_CELLS, build_index
from shelfrank.operators.vector_search import (
    build_knn_graph,
    brute_force_search,
    search_index,
)
from shelfrank.plans import recall, recall_sql, vectors
from tests.by_hand import with_ranks
from tests.compare import assert_same_rows, collect_rows, run_sql, collect_sorted_tuples
from tests.shops import make_dataframe


def generate_clustered_vectors(count: int, seed: int) -> dict[str, list[float]]:
    centers = np.random.default_rng(0).normal(size=(12, 8))
    rng = np.random.default_rng(seed)
    points = centers[rng.integers(12, size=count)] + rng.normal(0, 0.4, (count, 8))
    points *= rng.uniform(1, 9, (count, 1))
    return dict(zip(map(str, range(count)), points.astype(np.float32).tolist()))


def table(spark, vectors: dict, id_column: str):
    return make_dataframe(
        spark, list(vectors.items()), f"{id_column} string, embedding array<float>"
    )


def brute_force_cosine_search(queries: dict, items: dict) -> list[dict]:
    def normalize(vectors: dict) -> np.ndarray:
        return np.array(
            [
                np.divide(vector, np.linalg.norm(vector) or 1)
                for vector in vectors.values()
            ]
        )

    scores = (normalize(queries) @ normalize(items).T).tolist()
    pairs = [
        {"query_id": q, "item_id": i, "score": s}
        for q, row in zip(queries, scores)
        for i, s in zip(items, row)
    ]
    return with_ranks(pairs, ["query_id"], "score")


DUPLICATE_VECTOR = [1.0] * 8
ITEMS = (
    generate_clustered_vectors(400, 1)
    | {f"copy{i}": DUPLICATE_VECTOR for i in range(600)}
    | {"zero": [0.0] * 8}
)
QUERIES = generate_clustered_vectors(30, 2) | {
    "like the copies": DUPLICATE_VECTOR,
    "zero": [0.0] * 8,
}


@pytest.mark.parametrize("indexed", [False, True])
def test_exact_search_over_many_tiles(spark, monkeypatch, indexed):
    monkeypatch.setattr(vector_tiles, "TILE_ITEMS", 20)
    monkeypatch.setattr(vector_tiles, "TILE_QUERIES", 9)
    queries = table(spark, QUERIES, "query_id")
    items = table(spark, ITEMS, "item_id")
    actual = (
        search_index(queries, build_index(items, 40), 25, 1.0)
        if indexed
        else brute_force_search(queries, items, 25)
    )
    assert_same_rows(
        actual,
        [hit for hit in brute_force_cosine_search(QUERIES, ITEMS) if hit["rank"] <= 25],
    )


@pytest.fixture
def traffic(monkeypatch) -> list[tuple[int, int]]:
    """Record the number of probes sent to the tiles and hits returned in each search pass."""
    pass_counts = []
    original_best_hits = vector_tiles.Tiling.best_hits

    def best_hits_spy(self, probes, members, k):
        hits = original_best_hits(self, probes, members, k)
        pass_counts.append((probes.count(), hits.count()))
        return hits

    monkeypatch.setattr(vector_tiles.Tiling, "best_hits", best_hits_spy)
    return pass_counts


def test_brute_force_search_avoids_fetching_full_top_k_per_shard(
    spark, monkeypatch, traffic
):
    monkeypatch.setattr(vector_tiles, "TILE_ITEMS", 400)
    queries = generate_clustered_vectors(5, 2)
    items = generate_clustered_vectors(3200, 1)
    actual = brute_force_search(
        table(spark, queries, "query_id"), table(spark, items, "item_id"), 300
    )
    assert_same_rows(
        actual,
        [
            hit
            for hit in brute_force_cosine_search(queries, items)
            if hit["rank"] <= 300
        ],
    )
    assert sum(hits for _, hits in traffic) < 2 * 5 * 300


def test_brute_force_search_scales_merge_tasks_with_hit_count(spark, monkeypatch):
    monkeypatch.setattr(vector_tiles, "TILE_ITEMS", 300)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 1000)
    queries = generate_clustered_vectors(120, 2)
    items = generate_clustered_vectors(600, 1)
    actual = brute_force_search(
        table(spark, queries, "query_id"), table(spark, items, "item_id"), 100
    )
    assert_same_rows(
        actual,
        [
            hit
            for hit in brute_force_cosine_search(queries, items)
            if hit["rank"] <= 100
        ],
    )
    assert len(actual.inputFiles()) > 2 * runtime.get_shuffle_partitions(spark)


def test_brute_force_search_is_exact_when_top_k_is_in_one_shard(spark, monkeypatch):
    monkeypatch.setattr(vector_tiles, "TILE_ITEMS", 100)
    items = generate_clustered_vectors(800, 1)
    shard_items = table(spark, items, "item_id").filter(
        "pmod(xxhash64(item_id), 8) = 0"
    )
    items |= {
        item: DUPLICATE_VECTOR
        for (item,) in collect_sorted_tuples(shard_items, "item_id")
    }
    actual = brute_force_search(
        table(spark, QUERIES, "query_id"), table(spark, items, "item_id"), 60
    )
    assert_same_rows(
        actual,
        [hit for hit in brute_force_cosine_search(QUERIES, items) if hit["rank"] <= 60],
    )


def test_query_is_sent_once_to_colocated_cells(spark, monkeypatch, traffic):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    queries = table(spark, generate_clustered_vectors(40, 2), "query_id")
    items = table(spark, generate_clustered_vectors(3000, 1), "item_id")
    assert search_index(queries, build_index(items), 10).count() == 40 * 10
    assert (
        max(probes for probes, _ in traffic) <= 2 * 40
        and max(hits for _, hits in traffic) <= 2 * 40 * 10
    )


def test_small_query_overflow_does_not_increase_item_replication():
    tiling = vector_tiles.Tiling(
        dict.fromkeys(range(4), 200_000),
        dict(enumerate([20_100, 20_100, 20_100, 19_700])),
        8,
    )
    assert tiling.lanes.tolist() == [2] * 4


def test_tile_peak_memory_does_not_grow_with_query_count():
    def make_batch(
        side: int, count: int, id_column: str, vector_column: str, **constants
    ) -> pa.RecordBatch:
        columns = {
            name: [value] * count for name, value in {"side": side, **constants}.items()
        }
        points = to_list_array(np.random.default_rng(side).normal(size=(count, 8)))
        return pa.record_batch(
            {**columns, id_column: list(map(str, range(count))), vector_column: points}
        )

    def measure_peak_memory(query_count: int) -> int:
        tile = make_batch(0, 3000, "item_id", "embedding", cell=0), make_batch(
            1, query_count, "query_id", "query", cells=[0], floor=-2.0
        )
        tracemalloc.start()
        try:
            assert (
                sum(map(len, vector_tiles._search_tiles(tile, 500)))
                == query_count * 500
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.2 * measure_peak_memory(1000) > measure_peak_memory(8000)


def test_tile_keeps_one_copy_of_vectors_without_upcasting():
    def make_batch(
        side: int,
        start: int,
        count: int,
        id_column: str,
        vector_column: str,
        **constants,
    ) -> pa.RecordBatch:
        columns = {
            name: [value] * count for name, value in {"side": side, **constants}.items()
        }
        points = to_list_array(
            np.random.default_rng(start).standard_normal((count, 64), np.float32)
        )
        return pa.record_batch(
            {
                **columns,
                id_column: list(map(str, range(start, start + count))),
                vector_column: points,
            }
        )

    item_batches = (
        make_batch(0, start, 1000, "item_id", "embedding", cell=0)
        for start in range(0, 60_000, 1000)
    )
    tile = chain(
        item_batches,
        [make_batch(1, 59_000, 3, "query_id", "query", cells=[0], floor=-2.0)],
    )
    tracemalloc.start()
    try:
        [hits] = vector_tiles._search_tiles(tile, 1)
        assert tracemalloc.get_traced_memory()[1] < 1.5 * 60_000 * 64 * 4
    finally:
        tracemalloc.stop()
    assert hits["item_id"].to_pylist() == ["59000", "59001", "59002"]
    assert hits["score"].to_pylist() == pytest.approx([1] * 3, abs=1e-14)


def test_exact_search_of_clustered_vectors_prunes_most_pairs(spark, caplog):
    caplog.set_level(logging.INFO, "shelfrank")
    queries = generate_clustered_vectors(40, 2)
    items = generate_clustered_vectors(3000, 1)
    actual = search_index(
        table(spark, queries, "query_id"),
        build_index(table(spark, items, "item_id")),
        10,
        1.0,
    )
    assert_same_rows(
        actual,
        [hit for hit in brute_force_cosine_search(queries, items) if hit["rank"] <= 10],
    )
    assert (
        sum(record.args[0] for record in caplog.records if "pairs" in record.msg)
        < 0.3 * 40 * 3000
    )


def test_build_index_fits_all_vectors_and_enforces_max_cells(spark):
    items = generate_clustered_vectors(1000, 1)
    unit_vector_sum = sum(
        np.divide(vector, np.linalg.norm(vector)) for vector in items.values()
    )
    [centroid] = build_index(table(spark, items, "item_id"), 1).cells.centroids
    assert centroid == pytest.approx(
        unit_vector_sum / np.linalg.norm(unit_vector_sum), abs=1e-6
    )
    with pytest.raises(ValueError, match="cells"):
        build_index(table(spark, items, "item_id"), MAX_CELLS + 1)


def test_search_returns_no_rows_for_empty_queries_or_items(spark):
    queries = table(spark, QUERIES, "query_id")
    items = table(spark, ITEMS, "item_id")
    assert brute_force_search(queries.limit(0), items, 5).isEmpty()
    assert brute_force_search(queries, items.limit(0), 5).isEmpty()
    assert search_index(
        queries, build_index(items.limit(0)), 5, target_recall=0.9
    ).isEmpty()


def test_approximate_search_has_high_recall(spark, sample_data):
    exact = {
        (row["request_id"], row["item_id"]): row["score"]
        for row in run_sql(sample_data, recall_sql.VECTOR_RECALL_EXACT)
    }
    rows = collect_rows(recall.vector_recall_approx(spark, sample_data))
    approx = {(row["request_id"], row["item_id"]): row["score"] for row in rows}
    assert len(rows) == len(approx) == len(exact) and len(
        approx.keys() & exact.keys()
    ) > 0.95 * len(exact)
    assert all(
        abs(approx[pair] - exact[pair]) < 1e-9 for pair in approx.keys() & exact.keys()
    )
    assert_same_rows(rows, with_ranks(rows, ["request_id"], "score"))


def test_knn_graph_has_k_neighbors_per_item_and_high_recall(spark):
    items = generate_clustered_vectors(300, 1) | {
        f"copy{i}": DUPLICATE_VECTOR for i in range(150)
    }
    non_self_hits = [
        hit
        for hit in brute_force_cosine_search(items, items)
        if hit["query_id"] != hit["item_id"]
    ]
    cosines = {(hit["query_id"], hit["item_id"]): hit["score"] for hit in non_self_hits}
    kth_scores = {
        hit["query_id"]: hit["score"]
        for hit in with_ranks(non_self_hits, ["query_id"], "score")
        if hit["rank"] == 16
    }

    edges = collect_sorted_tuples(
        build_knn_graph(table(spark, items | {"zero": [0.0] * 8}, "item_id"), 16)
    )
    assert sorted((item, rank) for item, *_, rank in edges) == [
        (i, n) for i in sorted(items) for n in range(1, 17)
    ]
    assert all(
        abs(score - cosines[item, neighbor]) < 1e-9
        for item, neighbor, score, _ in edges
    )
    assert (
        np.mean([score >= kth_scores[item] - 1e-9 for item, _, score, _ in edges])
        > 0.93
    )


def test_knn_graph_is_fully_connected_for_small_catalog(spark, shop_with):
    vector_rows = [
        {"owner_id": item_id, "owner_kind": "item", "embedding": v}
        for item_id, v in generate_clustered_vectors(5, 1).items()
    ]
    assert (
        vectors.item_neighbor_graph(spark, shop_with(tower_vectors=vector_rows)).count()
        == 5 * 4
    )


def test_index_is_reused_until_vectors_change(spark, shop_with, store, monkeypatch):
    vector_rows = [
        {"owner_id": item_id, "owner_kind": "item", "embedding": v}
        for item_id, v in generate_clustered_vectors(50, 1).items()
    ]
    data = shop_with(tower_vectors=vector_rows[:49])
    index_rows = collect_sorted_tuples(vectors.vector_index_build(spark, data, store))
    assert len(index_rows) == 49 and len({cell for _, cell, _ in index_rows}) > 3

    monkeypatch.setattr(vectors, "build_index", lambda *_: 1 / 0)
    assert (
        collect_sorted_tuples(vectors.vector_index_build(spark, data, store))
        == index_rows
    )
    with pytest.raises(ZeroDivisionError):
        vectors.vector_index_build(
            spark, shop_with(tower_vectors=vector_rows[49:]), store
        )
